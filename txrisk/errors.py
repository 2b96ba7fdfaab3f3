"""Exceptions that callers can handle."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, JSON document or model does not exist."""


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the job requires."""
