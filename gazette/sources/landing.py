"""HTTP landing: one GET per request row, run on executors, each row landing a body or an error.

Requests are spread over ``partitions`` tasks and each task keeps a few requests in
flight, so the partition count and ``concurrency`` together cap the load put on the
provider. There is no retry; a failure affects that row only. The transport is a
parameter, so tests can land responses from an in-process fake.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.numbering import number_rows
from gazette.session import ship_package

Transport = Callable[[str, float], tuple]

LANDED_SCHEMA = "zone_id bigint, url string, fetched_at timestamp, body string, error string"
USER_AGENT = "Mozilla/5.0"


def http_get(url: str, timeout: float) -> tuple:
    """GET a URL; return (body, None), or (None, cause) on any failure, bad UTF-8 included."""
    try:
        req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.read().decode("utf-8"), None
    except Exception as exc:
        return None, str(exc) or type(exc).__name__


def _fetcher(transport: Transport, timeout: float, concurrency: int):
    def call(url):
        if url is None:
            return None, "city is null"
        try:
            return transport(url, timeout)
        except Exception as exc:
            return None, str(exc) or type(exc).__name__

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(call, pdf["url"].tolist()))
                now = dt.datetime.now(dt.timezone.utc)
                yield pd.DataFrame(
                    {
                        "zone_id": pdf["id"],
                        "url": pdf["url"],
                        "fetched_at": [now] * len(pdf),
                        "body": [r[0] for r in results],
                        "error": [r[1] for r in results],
                    }
                )

    return run


def fetch_responses(
    requests: DataFrame,
    transport: Transport = http_get,
    timeout: float = 10.0,
    partitions: int | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Land one response per request row (id, url): zone_id, url, fetched_at, body, error.

    Write the result once before parsing it: a rerun task would otherwise fetch again.
    """
    ship_package(requests.sparkSession)
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.select("id", "url").repartition(n).mapInPandas(_fetcher(transport, timeout, concurrency), LANDED_SCHEMA)


def with_run_fields(landed: DataFrame, run_date: dt.date, start_seq) -> DataFrame:
    """Stamp landed rows with the run date and a landing sequence number per zone order."""
    dated = landed.withColumn("forecast_date", F.lit(run_date))
    return number_rows(dated, ["zone_id"], name="seq", start=start_seq).select(
        "seq", "zone_id", "forecast_date", "fetched_at", "body", "error"
    )
