"""Fetching the candidate-list endpoint for a table of requests.

Requests are spread over ``tasks`` Spark tasks, each running a pool of
``threads`` workers, so at most ``tasks x threads`` requests are in flight
(ten by default, as the endpoint tolerates). Each outcome becomes a
response row; failures are rows too, with a null status for a request
that got no answer. Fetching has side effects: every action on the lazy
result fetches again, and so may task retries. Write the result once and
read it back (``fetch_to_table``).

The transport is a function ``(url, row) -> (status, body, error)``; the
default one uses ``urllib`` with TLS verification. Tests pass a transport
that answers without a network.
"""

from __future__ import annotations

import datetime as dt
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value

Transport = Callable[[str, dict], tuple]

FETCH_SCHEMA = "request_id string, status int, body string, error string, fetched_at timestamp"


def urllib_transport(timeout: float = 30.0) -> Transport:
    """GET with ``urllib``; HTTP errors keep their status, others have none."""
    def get(url: str, row: dict) -> tuple:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                charset = response.headers.get_content_charset() or "utf-8"
                return response.status, response.read().decode(charset, errors="replace"), None
        except urllib.error.HTTPError as error:
            return error.code, None, f"HTTPError: {error.code} {error.reason}"
        except Exception as error:
            return None, None, repr(error)
    return get


# Responses that a task holds at once. Bodies are large, so they are passed on in
# small parts, however many requests Spark hands to the task together.
HELD_RESPONSES = 100


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), HELD_RESPONSES):
            yield batch.iloc[start:start + HELD_RESPONSES]


def _fetch_batches(base_url: str, threads: int, transport: Transport, keep: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in _parts(batches):
                records = batch.to_dict("records")

                def one(record: dict) -> tuple:
                    at = dt.datetime.now(dt.timezone.utc)
                    try:
                        status, body, error = transport(base_url + record["request_id"], record)
                    except Exception as failure:
                        status, body, error = None, None, repr(failure)
                    return status, body, error, at

                results = list(pool.map(one, records))
                out = pd.DataFrame({
                    "request_id": batch["request_id"].tolist(),
                    "status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                    "error": [r[2] for r in results],
                    "fetched_at": pd.to_datetime([r[3] for r in results], utc=True),
                })
                for k in keep:
                    out[k] = batch[k].tolist()
                yield out
    return run


def fetch_requests(requests: DataFrame, base_url: str, max_in_flight: int = 10, threads: int = 2,
                   transport: Transport | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One response row per row of ``requests`` (column ``request_id``).

    Columns: request_id, status, body, error, fetched_at, then ``keep``.
    """
    threads = max(1, min(threads, max_in_flight))
    tasks = max(1, max_in_flight // threads)
    kept = [f"`{k}` {requests.schema[k].dataType.simpleString()}" for k in keep]
    schema = ", ".join([FETCH_SCHEMA, *kept])
    spread = requests.select("request_id", *keep).repartition(tasks)
    return spread.mapInPandas(_fetch_batches(base_url, threads, transport or urllib_transport(), list(keep)), schema)


def fetch_to_table(spark: SparkSession, requests: DataFrame, base_url: str, out_dir: str,
                   **options) -> DataFrame:
    """Fetch once, append the responses as Parquet under ``out_dir`` (in the
    layout of the landing table) and read them back, so later actions do
    not fetch again. ``keep`` columns reach the transport but are not
    stored."""
    fetched = fetch_requests(requests, base_url, **options)
    ids = fetched.withColumn("response_id", F.xxhash64("request_id", "fetched_at", "status", "body")) \
        .withColumn("recorded_at", F.current_timestamp())
    path = os.path.join(out_dir, "responses")
    ids.select("response_id", "request_id", "status", "body", "error", "fetched_at", "recorded_at") \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path)


ship_by_value(__name__)
