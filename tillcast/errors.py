"""Exceptions raised by jobs for invalid inputs or configuration."""


class TillcastError(Exception):
    """Base class for all errors raised by this package."""


class ConfigurationError(TillcastError, ValueError):
    """A setting is missing or has an invalid value."""


class MissingInputError(TillcastError, FileNotFoundError):
    """An input file, directory or saved model does not exist."""


class MissingColumnError(TillcastError, ValueError):
    """An input is missing a required column."""


class InvalidDateError(TillcastError, ValueError):
    """A string cannot be parsed as a valid date in strict mode."""


class NoHistoryError(TillcastError, ValueError):
    """There is no training data because no customer made a purchase before the cutoff."""


class UnknownTaskError(TillcastError, LookupError):
    """The configuration has no entry for the requested task."""


class DestinationError(TillcastError, ValueError):
    """An export destination is not writable."""


class UnknownHostError(DestinationError):
    """No writer supports the destination type."""


class MissingNameError(DestinationError):
    """The destination is missing a required identifier."""


class SqlFileError(TillcastError):
    """A SQL file is empty or contains a statement that Spark or the database rejects."""


class IncompleteWriteError(TillcastError):
    """Post-write verification failed: the destination does not match what was written."""
