"""Exceptions that abort a job."""


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has an unexpected type."""


class CheckFailed(RuntimeError):
    """A job's validation check failed, so its output was not published."""


def require(condition: bool, message: str) -> None:
    """Raise ``CheckFailed`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise CheckFailed(message)
