"""Landing zone for delivered CSV files, with one directory per dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, regexp_replace, url_encode

from cartlake.errors import MissingInputError
from cartlake.sources.documents import write_documents
from cartlake.sources.schemas import CSV_DATASETS
from cartlake.sources.storage import has_files

# Escapes that ``url_encode`` does not apply. It encodes a space as a plus sign.
_EXTRA_ESCAPES = {r"\+": "%20", r"\*": "%2A", r"^_": "%5F", r"^\.|\.(?!csv$)": "%2E"}


def landing_folders(
    root: str, datasets: Sequence[str] = CSV_DATASETS
) -> dict[str, str]:
    """Map each dataset to its directory under the landing zone ``root``."""
    return {dataset: f"{root}/{dataset}" for dataset in datasets}


def require_inputs(spark: SparkSession, inputs: Mapping[str, str]) -> None:
    """Raise a single ``MissingInputError`` listing any datasets that have no input files."""
    missing = [
        f"{name} ({path})"
        for name, path in inputs.items()
        if not has_files(spark, path)
    ]
    if missing:
        raise MissingInputError(f"No input files for {', '.join(missing)}")


def _encode_file_name(column: str) -> Column:
    """Percent-encode a file name so it is not treated as hidden, compressed, a glob or a path."""
    encoded = url_encode(column)
    for pattern, escape in _EXTRA_ESCAPES.items():
        encoded = regexp_replace(encoded, pattern, escape)
    return encoded


def land_files(
    files_df: DataFrame, root: str, datasets: Sequence[str] = CSV_DATASETS
) -> dict[str, str]:
    """Write rows of ``file_name``, ``dataset`` and ``content`` as files in a landing zone.

    Returns the directory of each dataset in ``datasets``. Files of other datasets are skipped.
    """
    documents_df = files_df.filter(col("dataset").isin(*datasets)).select(
        concat_ws("/", "dataset", _encode_file_name("file_name")).alias("path"),
        col("content").alias("text"),
    )
    write_documents(documents_df, root)
    return landing_folders(root, datasets)
