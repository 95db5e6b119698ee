"""Fetching the product API in parallel.

The pages (or endpoints) of the API are listed in a table and fetched where its rows lie, so neither the
list nor the bodies pass through the driver. A response becomes a row with ``fetch_id``,
``source_url``, ``fetched_at``, ``status``, ``content_type`` and ``body``, the shape of a stored fetch
log. :func:`fetch_all_pages` gives either the whole catalog or an error that names the page at
fault. ``file://`` URLs work as well, for landed copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import work_folder
from stockroom.sources.feed import holds_products, is_json_array, one_line, parse_catalog_feed, succeeded

RESPONSE_SCHEMA = (
    "fetch_id bigint, source_url string, fetched_at timestamp_ntz, status int, content_type string, body string"
)


class PageError(RuntimeError):
    """A page of the product API that could not be fetched or read; names the page."""


def fetch_pages(pages: DataFrame, timeout: float = 30.0, attempts: int = 3) -> DataFrame:
    """Responses of the pages listed by ``fetch_id`` and ``source_url``, in the shape of a fetch log.

    A host that stays unreachable gives a row without status and with the error as its body.
    Every evaluation fetches again, so write the result before using it twice.
    """

    def run(batches: Iterator) -> Iterator:
        import datetime
        import urllib.error
        import urllib.request

        def fetch(url: str) -> tuple:
            error: Exception | None = None
            for _ in range(attempts):
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as response:
                        kind = response.headers.get_content_type() if response.headers else None
                        return response.getcode() or 200, kind, response.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as refused:
                    return refused.code, refused.headers.get_content_type(), refused.read().decode("utf-8", errors="replace")
                except (OSError, ValueError) as failure:
                    error = failure
            return None, None, str(error)

        for batch in batches:
            now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
            status, kind, body = zip(*map(fetch, batch["source_url"]), strict=True)
            yield batch.assign(fetched_at=now, status=status, content_type=kind, body=body).astype({"status": "Int32"})

    listed = pages.select(F.col("fetch_id").cast("long").alias("fetch_id"), "source_url")
    return listed.mapInPandas(run, RESPONSE_SCHEMA)


def with_problems(responses: DataFrame) -> DataFrame:
    """The responses with ``problem``, which says why a page fails and is null for a good one.

    Each body is put on one line and read once, in columns that later expressions share.
    """
    lines = responses.withColumn("line", one_line(F.col("body")))
    judged = lines.withColumn("good", is_json_array(F.col("line")) & holds_products(F.col("line")))
    problem = (
        F.when(F.col("status").isNull(), F.concat(F.lit("not reached: "), F.substring("body", 1, 200)))
        .when(~succeeded(F.col("status")), F.concat(F.lit("HTTP status "), F.col("status").cast("string")))
        .when(~F.col("good"), F.lit("body is not a JSON array of products"))
    )
    return judged.select(*responses.columns, problem.alias("problem"))


def fetch_all_pages(pages: DataFrame, timeout: float = 30.0, attempts: int = 3) -> DataFrame:
    """Product records of every listed page; raises :class:`PageError` if any page fails.

    Pages are fetched and judged in parallel and kept in the session's work folder. A page fails when it
    has no successful status or its body is not a JSON array of product objects.
    """
    spark = pages.sparkSession
    kept = work_folder(spark, "api_pages")
    with_problems(fetch_pages(pages, timeout, attempts)).write.parquet(kept)
    responses = spark.read.schema(f"{RESPONSE_SCHEMA}, problem string").parquet(kept)
    first = responses.where("problem is not null").agg(F.min_by(F.struct("source_url", "problem"), "fetch_id")).first()[0]
    if first is not None:
        raise PageError(f"{first['source_url']}: {first['problem']}")
    return parse_catalog_feed(responses.drop("problem"))


def fetch_catalog(spark: SparkSession, urls: Sequence[str], timeout: float = 30.0, urls_per_task: int = 1) -> DataFrame:
    """Product records of all pages of a short list; raises :class:`PageError` if any page fails."""
    pages = spark.createDataFrame(list(enumerate(urls)), "fetch_id long, source_url string")
    return fetch_all_pages(pages.repartition(max(1, -(-len(urls) // urls_per_task))), timeout)
