"""Errors that callers may want to catch."""


class RejectedInput(ValueError):
    """Raised in strict mode, before anything is written, if any input fails validation."""
