"""Idempotent warehouse ingestion that handles reruns, retries and late-arriving data."""
