"""Load JSON API responses into a DataFrame, with one request per year."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from http.client import HTTPException
from threading import Thread
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.values import null_to_false
from cartlake.sources.documents import to_arrow_uri
from cartlake.sources.storage import new_folder_path, store

RESPONSE_SCHEMA = "url string, request_year bigint, http_status int, body string"
_HEADERS = {"Accept": "application/json", "User-Agent": "cartlake"}


def is_successful_response() -> Column:
    """Return a boolean column that is true when ``http_status`` is non-null and below 400."""
    return null_to_false(col("http_status") < 400)


def fetch_years(
    spark: SparkSession,
    url_template: str,
    first_year: int,
    last_year: int,
    staging_path: str | None = None,
    timeout_seconds: float = 30,
    parallel_requests: int = 8,
    opener: Callable = urlopen,
) -> DataFrame:
    """Fetch ``url_template`` for each year in an inclusive range, substituting ``{year}``.

    Requests run on executors against ``http``, ``https`` or ``file`` URLs, or a mirror of the API
    in shared storage. A failed request has a null ``body``; ``http_status`` is also null if no
    complete response arrived within ``timeout_seconds``. Other years are unaffected. Responses are
    staged before being returned, so reading the result never calls the API again.

    ``opener`` replaces ``urlopen``, for example to add credentials.
    """
    if "{year}" not in url_template:
        raise ValueError("The address template must contain {year}")
    is_mirror = not url_template.startswith(("http:", "https:", "file:"))
    mirror_template = to_arrow_uri(url_template)

    # Nested so that they are pickled by value and executors do not need this package installed.
    def read_mirror(year: int) -> str:
        file_system, path = fs.FileSystem.from_uri(
            mirror_template.replace("{year}", str(year))
        )
        with file_system.open_input_stream(path) as stream:
            return stream.read().decode(errors="replace")

    def fetch(url: str, year: int) -> tuple[int | None, str | None]:
        try:
            if is_mirror:
                return 200, read_mirror(year)
            with opener(
                Request(url, headers=_HEADERS), timeout=timeout_seconds
            ) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_with_timeout(year: int) -> tuple[str, int, int | None, str | None]:
        url = url_template.replace("{year}", str(year))
        future = Future()

        def resolve_future() -> None:
            try:
                future.set_result(fetch(url, year))
            except Exception as error:
                future.set_exception(error)

        # Socket timeouts reset on every byte received and mirror reads have no timeout, so run
        # the request in a daemon thread that can be abandoned at the deadline.
        Thread(target=resolve_future, daemon=True).start()
        completed = wait([future], timeout_seconds).done
        return url, year, *(future.result() if completed else (None, None))

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [fetch_with_timeout(int(year)) for year in batch["id"]]
            yield pd.DataFrame(
                responses, columns=["url", "request_year", "http_status", "body"]
            )

    num_partitions = max(1, min(parallel_requests, last_year - first_year + 1))
    years_df = spark.range(first_year, last_year + 1, numPartitions=num_partitions)
    path = staging_path or new_folder_path(spark, "answers")
    return store(years_df.mapInPandas(fetch_partition, RESPONSE_SCHEMA), path)
