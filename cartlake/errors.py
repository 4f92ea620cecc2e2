"""Exceptions raised when a job's input or data quality checks fail."""


class MissingInputError(FileNotFoundError):
    """An input file, directory or table does not exist."""


class BadInputError(ValueError):
    """An input exists but cannot be loaded: it is empty, malformed or missing columns."""


class MissingColumnsError(BadInputError):
    """Required ``columns`` are missing."""

    def __init__(self, source_name: str, columns: list[str]):
        self.columns = columns
        super().__init__(f"Columns {', '.join(columns)} are missing from {source_name}")


class QualityError(ValueError):
    """Quality checks failed. ``failures`` maps each failed check, in order, to its row count."""

    def __init__(self, subject: str, failures: dict[str, int]):
        self.failures = failures
        summary = ", ".join(
            f"{name} ({count} rows)" for name, count in failures.items()
        )
        super().__init__(f"{subject} failed its checks: {summary}")
