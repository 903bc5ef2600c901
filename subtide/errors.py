"""Exceptions for errors that the user can fix."""


class UnusableInput(ValueError):
    """Raised when a required export, table or setting is missing or malformed."""


class IncompleteRefreshError(RuntimeError):
    """Raised when the layers under a root directory are not all from the same completed run."""
