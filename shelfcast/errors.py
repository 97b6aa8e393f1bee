"""Exceptions for user-actionable job failures."""


class ShelfcastError(Exception):
    """Base class for all shelfcast exceptions."""


class MissingColumnError(ShelfcastError):
    """An input is missing a required column."""


class DataQualityError(ShelfcastError):
    """An input cannot be read, or a job in strict mode found rows that it would otherwise reject."""


class ModelError(ShelfcastError):
    """A model cannot be trained, or a saved model cannot be used."""


class OptionError(ShelfcastError, ValueError):
    """A job option is outside its valid range."""


class StorageError(ShelfcastError):
    """A storage location is not configured or is in an unexpected state."""
