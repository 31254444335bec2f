"""Exceptions that callers are expected to handle."""


class LedgerError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(LedgerError):
    """Raised when a path does not exist or contains no input data."""


class InvalidHeaderError(LedgerError):
    """Raised when a header file has fewer columns than the export."""


class UnreadableValueError(LedgerError):
    """Raised in strict mode when a date or number cannot be parsed."""


class ModelFitError(LedgerError):
    """Raised when a model cannot be fitted to the quality its job requires."""
