"""Error handling for files that fail validation."""

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 5


class RejectedFilesError(Exception):
    """A fail-fast load aborted without writing any data. ``refused`` holds the rejected files."""

    def __init__(self, rejected: DataFrame):
        super().__init__(format_rejected_files(rejected))
        self.refused = rejected


def format_rejected_files(rejected: DataFrame) -> str:
    """Format the first few rejected files and their ``reason`` for an error message."""
    examples = (
        rejected.select("file_name", "reason").orderBy("file_name").take(_MAX_EXAMPLES)
    )
    return "; ".join(f"{name}: {reason}" for name, reason in examples)


def require_no_rejections(validation_results: DataFrame) -> None:
    """Raise :class:`RejectedFilesError` if any file has a rejection ``reason``."""
    rejected = validation_results.filter("reason IS NOT NULL")
    if not rejected.isEmpty():
        raise RejectedFilesError(rejected)
