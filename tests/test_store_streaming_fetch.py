"""The incremental candidate store, the streaming jobs and the fetcher.

Bodies and ids are made up for the tests.
"""

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from conftest import landing
from quotaflow.plans.quota import quota_report
from quotaflow.plans.responses import raw_candidates, raw_candidates_from
from quotaflow.plans.seats import seat_allocations
from quotaflow.sources.fetch import fetch_requests, fetch_to_table
from quotaflow.sources.landing import RESPONSES_SCHEMA

T0 = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)


def body(names):
    rows = [["<b>P</b>", "<small>Dapil</small><b>D 1</b>", f"<small>No</small><b>{i + 1}</b>", "", n, "PEREMPUAN"]
            for i, n in enumerate(names)]
    return json.dumps({"data": rows})


def responses(spark, records):
    rows = [(rid, req, 200, body(names), None, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h + lag))
            for rid, req, names, h, lag in records]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def names_of(df):
    return sorted((r.request_id, r.name) for r in df.collect())


def split_by_landing_day(d, folder):
    """Lay the landing responses out as one file per landing day, in order."""
    t = pq.read_table(os.path.join(d, "responses.parquet"))
    days = sorted({v.date() for v in t.column("recorded_at").to_pylist()})
    recorded = t.column("recorded_at").to_pylist()
    for i, day in enumerate(days):
        mask = pa.array([v.date() == day for v in recorded])
        pq.write_table(t.filter(mask), os.path.join(folder, f"part-{i:04d}.parquet"))


def test_fetcher_records_every_outcome(spark, scratch):
    def transport(url, row):
        if url.endswith("=1"):
            return 200, '{"data": []}', None
        if url.endswith("=2"):
            return 503, None, "HTTPError: 503"
        raise TimeoutError("made-up timeout")

    requests = spark.createDataFrame([(f"x?kode_dapil={i}",) for i in (1, 2, 3)], "request_id string")
    got = {r.request_id: (r.status, r.error) for r in fetch_requests(requests, "https://h/", transport=transport).collect()}
    assert got["x?kode_dapil=1"] == (200, None)
    assert got["x?kode_dapil=2"] == (503, "HTTPError: 503")
    assert got["x?kode_dapil=3"][0] is None and "TimeoutError" in got["x?kode_dapil=3"][1]
    landed = fetch_to_table(spark, requests, "https://h/", os.path.join(scratch, "f"), transport=transport)
    assert landed.count() == 3 and raw_candidates_from(landed).count() == 0


def test_fetcher_passes_responses_on_in_small_parts():
    from quotaflow.sources.fetch import _fetch_batches
    requests = pd.DataFrame({"request_id": [f"r{i}" for i in range(1050)]})
    run = _fetch_batches("https://h/", 2, lambda url, row: (200, url, None), [])
    parts = list(run(iter([requests])))
    assert max(map(len, parts)) <= 100
    assert [url for part in parts for url in part["body"]] == [f"https://h/r{i}" for i in range(1050)]
