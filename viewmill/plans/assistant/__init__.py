"""Safety, evaluation and telemetry jobs for the catalogue assistant."""
