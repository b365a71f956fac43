"""Exceptions raised by comparison and sync jobs."""


class DriftmendError(Exception):
    """Base class for all errors explicitly raised by this library."""


class OptionError(DriftmendError, ValueError):
    """The options conflict with each other or with the table."""


class SchemaError(DriftmendError):
    """A key or compared column is missing from the source or target, or is unsupported."""


class KeyViolation(DriftmendError):
    """Key columns contain nulls or duplicates."""


class VerificationError(DriftmendError):
    """The written output does not match the expected result."""
