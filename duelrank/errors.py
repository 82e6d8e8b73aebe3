"""Exceptions raised by jobs for invalid input or saved state."""


class DuelrankError(Exception):
    """Base class for all Duelrank errors."""


class MissingTableError(DuelrankError):
    """A required input table does not exist."""


class SchemaError(DuelrankError):
    """A source column is missing or has an unsupported type."""


class EmptyTrainingSetError(DuelrankError):
    """The ratings contain no positive examples, or no user has an unrated movie."""


class SavedStateError(DuelrankError):
    """Saved state is missing, belongs to another run, or was changed by another writer."""
