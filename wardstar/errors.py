"""Exceptions that callers can handle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class WardstarError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(WardstarError):
    """A required path or setting is missing."""


class MissingColumnsError(WardstarError):
    """A CSV file's header is missing required columns."""

    def __init__(self, file: str, columns: Sequence[str]):
        super().__init__(f"{file} lacks the required columns: {', '.join(columns)}")
        self.file = file
        self.columns = list(columns)


class UnreadableFileError(WardstarError):
    """A CSV file cannot be read, and skipping it would cause data loss."""


class EncodingError(UnreadableFileError):
    """A CSV file is not UTF-8, so loading it would corrupt the names it contains."""


class RuleViolationError(WardstarError):
    """A job in strict mode found rows that violate the warehouse's validation rules; nothing was published."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        summary = ", ".join(
            f"{rule}({column}): {count}"
            for (rule, column), count in sorted(violations.items())
        )
        super().__init__(f"rows break the warehouse's rules: {summary}")
        self.violations = dict(violations)


class IntegrityError(WardstarError):
    """The tables written by a load are inconsistent with each other and were not published."""


class PublishConflictError(WardstarError):
    """A concurrent writer published first; the job can be retried against the latest snapshot."""


class UnknownReportError(WardstarError, ValueError):
    """No report exists with the requested name."""


class NoDataError(WardstarError):
    """No data is available for reporting or model training."""
