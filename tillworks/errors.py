"""Exceptions caused by a job's input rather than by a bug in the job."""


class LoadError(RuntimeError):
    """Base class for load failures; the message gives the cause."""


class ExportRefusedError(LoadError):
    """The export violates a warehouse constraint, so the warehouse was left unchanged."""


class FeedUnreachableError(LoadError):
    """The product feed did not respond."""


class FetchFailedError(LoadError):
    """The product feed responded, but a page was missing or a record was invalid."""


class SourceError(LoadError):
    """A source is missing or cannot be read as the job requires."""


class StatementNotAllowedError(LoadError):
    """A warehouse reader received a SQL statement that is not read-only."""
