"""Exceptions that a scheduler is expected to handle."""


class DataValidationError(Exception):
    """The data failed a validation check. Retrying with the same input will fail again."""


class ServiceUnavailableError(Exception):
    """An external service rejected a request. A later retry may succeed."""


class ConvergenceError(Exception):
    """An iterative fit reached its iteration limit before converging within tolerance."""
