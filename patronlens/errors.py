"""Exceptions for invalid job input that the user must fix."""


class InputError(ValueError):
    """Base class that lets callers distinguish invalid input from internal job failures."""


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""


class UnreadableDatesError(InputError):
    """Raised when a strict load encounters a string that cannot be parsed as a valid date."""


class MissingModelError(InputError):
    """Raised when a required model or its training metadata is missing from the model store."""


class TooFewCustomersError(InputError):
    """Raised when there are too few distinct customers for the requested number of clusters."""
