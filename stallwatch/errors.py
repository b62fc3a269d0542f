"""User-facing exceptions. The CLI prints them without a stack trace."""


class StallwatchError(Exception):
    """Base class for errors caused by the input rather than by a bug."""


class MissingInputError(StallwatchError, FileNotFoundError):
    """Raised when a table or model does not exist at the given path."""

    def __init__(self, input_name: str, path: str):
        super().__init__(f"{input_name} not found at {path}")
        self.path = path


class ColumnError(StallwatchError, ValueError):
    """Raised when a table is missing required columns or has a duplicate column."""


class MalformedCsvError(StallwatchError, ValueError):
    """Raised when an improperly terminated quoted field makes CSV record boundaries ambiguous."""


class UnparseableDatesError(StallwatchError, ValueError):
    """Raised when dates cannot be parsed in strict mode."""


class NotEnoughRowsError(StallwatchError, ValueError):
    """Raised when the training or validation set is empty."""


class ConcurrentWriteError(StallwatchError):
    """Raised when another job published the same output first."""
