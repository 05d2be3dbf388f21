"""Exceptions raised when a job's inputs fail validation."""


class InputError(ValueError):
    """A required table, column or setting is missing or invalid."""


class SensitiveColumnError(InputError):
    """A source has columns whose names suggest personally identifiable information (PII)."""


class MissingModelError(InputError):
    """No usable model was found at the expected path."""


class TooLargeError(InputError):
    """A table that must be small, such as settings or a model, exceeds its size limit."""
