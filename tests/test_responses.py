"""Outcomes of recorded responses and the strict candidate extraction.

All bodies and names below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import landing
from quotaflow.plans.responses import (current_payloads, payload_rows_of, raw_candidates_from, response_outcomes,
                                       response_outcomes_from)
from quotaflow.sources.landing import RESPONSES_SCHEMA

T0 = dt.datetime(2023, 9, 1, 8, 0, tzinfo=dt.timezone.utc)


def row(cells_party="Partai A", label="ACEH I", position="1", name="CALON 1", gender="LAKI - LAKI"):
    return [f"<b> {cells_party} </b>", f"<small>Dapil</small><b>{label}</b>", f"<small>No</small><b>{position}</b>",
            "<img src='x.jpg'>", name, gender, "<small>Domisili</small><br>X"]


def body(rows):
    return json.dumps({"draw": 1, "data": rows})


def frame(spark, records):
    out = []
    for i, (request, status, text, minutes) in enumerate(records, start=1):
        at = T0 + dt.timedelta(minutes=minutes)
        out.append((i, request, status, text, None, at, at))
    return spark.createDataFrame(out, RESPONSES_SCHEMA)


def outcomes(spark, records):
    return {r.response_id: r.outcome for r in response_outcomes_from(frame(spark, records)).collect()}


def test_outcome_classes(spark):
    got = outcomes(spark, [
        ("a", None, None, 0), ("a", 404, "<html/>", 1), ("a", 204, None, 2), ("a", 200, "<html>x</html>", 3),
        ("a", 200, "{}", 4), ("a", 200, '{"data": null}', 5), ("a", 200, body([row(), []]), 6),
        ("a", 200, '{"data": []}', 7), ("a", 200, body([row()[:5]]), 8), ("a", 200, body([row(position="x")]), 9),
        ("a", 200, body([row()]), 10), ("a", 200, body([row()]) + " junk", 11), ("a", 200, body([row(), None]), 12),
    ])
    assert got == {1: "no_response", 2: "not_ok", 3: "not_ok", 4: "not_json", 5: "no_data", 6: "no_data",
                   7: "spoiled", 8: "empty", 9: "malformed", 10: "malformed", 11: "usable", 12: "not_json",
                   13: "spoiled"}


@pytest.mark.parametrize("text, outcome", [
    ("{'data': []}", "not_json"), ('{"data": []}] junk', "not_json"), ('{"data": ["a\tb"]}', "not_json"),
    ('1, "x": 2', "not_json"), ('{"data": "[x]"}', "no_data"), ('{"data": [[]]}', "spoiled"),
    ('{"data": ["x"]}', "malformed"), ('{"data": [["a"], "x"]}', "malformed")])
def test_outcomes_of_unusual_bodies(spark, text, outcome):
    assert outcomes(spark, [("a", 200, text, 0)]) == {1: outcome}


def test_ordinary_bodies_are_judged_without_making_variants(spark):
    # Variants refuse repeated keys here, so a body that needs one is not_json.
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert outcomes(spark, [("a", 200, '{"draw": 1, "draw": 2, ' + body([row()])[1:], 0)]) == {1: "usable"}
    finally:
        spark.conf.set(setting, before)


# Made up for this test: bodies that try to pass for one value, or hold the mark that follows a body.
@pytest.mark.parametrize("text, outcome", [
    ('{"data": [["x"]]}, {"mark": 7305918264}] [1', "not_json"), ('{"data": [["x"]]}, {"data": [["x"]]}', "not_json"),
    ('{"data": [["x"]]}] [1', "not_json"), (body([row(name="7305918264")]), "usable"), ("{'data': [['x']]}", "not_json")])
def test_only_a_single_value_is_usable(spark, text, outcome):
    assert outcomes(spark, [("a", 200, text, 0)]) == {1: outcome}


@pytest.mark.parametrize("text, fails", [('{"a": 1}', True), ('{"data": null}', True), ('{"data": "x"}', False)])
def test_a_response_without_data_stops_the_extraction(spark, text, fails):
    responses = frame(spark, [("a", 200, text, 0)])
    if fails:
        with pytest.raises(Exception, match="response without data for request a"):
            raw_candidates_from(responses).collect()
    else:
        assert raw_candidates_from(responses).collect() == []


def test_counting_does_not_skip_the_check(spark):
    for text in (body([row()[:5]]), '{"data": ["x"]}'):
        with pytest.raises((Py4JJavaError, PySparkException), match="request r"):
            raw_candidates_from(frame(spark, [("r", 200, text, 0)])).count()


def test_quarantine_holds_what_is_not_usable(spark, scratch):
    path = f"{scratch}/quarantine"
    found = response_outcomes(spark, landing("odd"), path)
    want = {(r.response_id, r.outcome) for r in found.collect() if r.outcome != "usable"}
    rows = spark.read.parquet(path).collect()
    assert {(r.response_id, r.outcome) for r in rows} == want and len(rows) == len(want)


def test_latest_usable_response_wins_and_failures_are_skipped(spark):
    df = frame(spark, [
        ("r1", 200, body([row(name="OLD")]), 0),
        ("r1", 200, body([row(name="NEW 1"), row(name="NEW 2", position=" 2 ")]), 5),
        ("r1", 500, None, 9), ("r1", 200, body([row(), []]), 10), ("r1", 200, "<html/>", 11),
        ("r2", 200, '{"data": []}', 0),
    ])
    got = sorted(tuple(r) for r in raw_candidates_from(df).collect())
    assert got == [("r1", "Partai A", "ACEH I", 1, "NEW 1", "LAKI - LAKI"),
                   ("r1", "Partai A", "ACEH I", 2, "NEW 2", "LAKI - LAKI")]


def test_ties_on_time_go_to_the_greater_id_and_copies_count_once(spark):
    records = [("r", 200, body([row(name="FIRST")]), 0), ("r", 200, body([row(name="SECOND")]), 0)]
    df = frame(spark, records)
    df = df.unionByName(df.where("response_id = 2"))
    assert [r.name for r in raw_candidates_from(df).collect()] == ["SECOND"]


@pytest.mark.parametrize("bad", [body([row()[:5]]), body([row(position="x")]), body([row(position="2.5")]),
                                 "{}", '{"data": null}'])
def test_extraction_fails_naming_the_request(spark, bad):
    df = frame(spark, [("dcs_dpr/dcs_dpr?kode_dapil=9999", 200, bad, 0)])
    # Spark may report the failure of a shared stage once per consumer,
    # wrapped as a Java exception; the job fails either way.
    with pytest.raises((PySparkException, Py4JJavaError), match="kode_dapil=9999"):
        raw_candidates_from(df).collect()


def test_bodies_are_not_decoded_before_the_chosen_ones_are_picked(spark):
    """An array of decoded rows isn't tested for elements below the join."""
    payloads = spark.range(3).selectExpr("id AS response_id", "'r' AS request_id", "current_timestamp() AS fetched_at",
                                         "from_json(concat('[[', id, ']]'), 'array<array<string>>') AS data")
    chosen = spark.range(1).selectExpr("id AS response_id")
    rows = payload_rows_of(payloads.join(chosen, "response_id"))
    assert "size(" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.response_id, r.row_index, r.cells) for r in rows.collect()] == [(0, 0, ["0"])]


def test_current_responses_of_one_file_are_dealt_out_to_several_tasks(spark, scratch):
    """The newest responses lie in the last file; taking candidates out of them isn't left to one task."""
    df = frame(spark, [(f"r{i}", 200, body([row(name=f"CALON {i}")]), 0) for i in range(40)])
    df.coalesce(1).write.parquet(f"{scratch}/responses")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        payloads = current_payloads(spark.read.parquet(f"{scratch}/responses"))
        tasks = payloads.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(t["count"] for t in tasks) == 40
    assert len(tasks) > 1 and max(t["count"] for t in tasks) < 30
