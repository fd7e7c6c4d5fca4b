"""Exceptions that callers can handle."""


class FeedsiftError(Exception):
    """Base class for errors caused by a job's input or arguments, as opposed to internal failures."""


class MissingInputError(FeedsiftError, FileNotFoundError):
    """Raised when an input path does not exist."""


class MissingTableError(MissingInputError):
    """Raised when a required table is missing from a directory."""

    def __init__(self, table: str, directory: str):
        super().__init__(f"Table '{table}' not found in {directory}")


class MissingColumnError(FeedsiftError, ValueError):
    """Raised when a table is missing columns declared in its schema."""


class InvalidRequestError(FeedsiftError, ValueError):
    """Raised when a request has an invalid limit, id or search condition."""


class SearchSyntaxError(InvalidRequestError):
    """Raised when a keyword query is malformed."""


class ArticleNotFoundError(FeedsiftError, LookupError):
    """Raised when no article has the requested id."""
