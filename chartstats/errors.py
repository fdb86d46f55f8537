"""Exceptions raised by jobs on invalid input."""


class RejectedInput(ValueError):
    """Raised when a job encounters invalid input in strict mode."""
