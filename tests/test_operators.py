"""Generic operators: predecessor links, latest rows, unpivot."""

import random

from quotaflow.operators.latest import latest_keys
from quotaflow.operators.reshape import unpivot_present


def test_latest_keys_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 5), ("a", 2, 7), ("b", 1, 1)], "k string, t int, id int")
    got = {r.k: (r.t, r.id) for r in latest_keys(df, "k", ["t"], "id").collect()}
    assert got == {"a": (2, 7), "b": (1, 1)}


def test_unpivot_present_drops_nulls_and_keeps_zeros(spark):
    df = spark.createDataFrame([("x", "5", None, "0")], "id string, a string, b string, c string")
    got = sorted(tuple(r) for r in unpivot_present(df, ["id"], {"a": 1, "b": 2, "c": 3}, "n", "v").collect())
    assert got == [("x", 1, "5"), ("x", 3, "0")]


def test_latest_keys_on_time_and_id_keeps_exact_values(spark):
    import datetime as dt
    base = dt.datetime(2023, 9, 1, 12, 30, 15, 123456)
    rows = [("a", base, -9223372036854775808), ("a", base, 9223372036854775807),
            ("b", base - dt.timedelta(days=20000), 5), ("b", base - dt.timedelta(days=20000), 4)]
    df = spark.createDataFrame(rows, "k string, t timestamp, id bigint")
    got = {r.k: (r.t, r.id) for r in latest_keys(df, "k", ["t"], "id").collect()}
    assert got == {"a": (base, 9223372036854775807), "b": (base - dt.timedelta(days=20000), 5)}
    assert "SortAggregate" not in latest_keys(df, "k", ["t"], "id")._jdf.queryExecution().executedPlan().toString()


def test_profiles(spark):
    from quotaflow.operators.profiling import describe, preview, row_counts
    a = spark.createDataFrame([(2, "x"), (None, "y"), (1, None)], "n int, s string")
    counts = {r.table_name: r.rows for r in row_counts({"a": a, "b": a.where("n > 1")}).collect()}
    assert counts == {"a": 3, "b": 1}
    assert [tuple(r) for r in describe(spark, {"a": a}).collect()] == [("a", 1, "n", "int"), ("a", 2, "s", "string")]
    assert [tuple(r) for r in preview(a, 2).collect()] == [(None, "y"), (1, None)]


def test_views_answer_sql(spark):
    import os
    from quotaflow.plans.pipeline import register_views
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = register_views(spark, d)
    assert "quota_report" in names and "responses" in names
    total = spark.sql("WITH t AS (SELECT tier, sum(candidates) AS n FROM quota_report WHERE seats IS NULL "
                      "GROUP BY tier) SELECT count(*) FROM t").first()[0]
    assert total >= 0
