"""Exceptions raised when a job fails validation or cannot complete."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager


class JobError(RuntimeError):
    """Base class for job failures that the user can act on."""


class MissingTableError(JobError):
    """A required table does not exist."""


class MissingColumnsError(JobError):
    """A table is missing required columns."""


class NoInputError(JobError):
    """The input has no usable data, so the destination was left unchanged."""


class ColumnCaseConflictError(JobError):
    """Operation types would produce column names that differ only in case."""


class TooManyColumnsError(JobError):
    """The output table would exceed the column limit."""


class WriteError(JobError):
    """A table could not be written."""


@contextmanager
def logging_refusal(refusal: type[JobError]) -> Iterator[None]:
    """Log and suppress the given error type, for callers that can return a correct result without the write."""
    try:
        yield
    except refusal as error:
        logging.getLogger(__package__).error("%s", error)
