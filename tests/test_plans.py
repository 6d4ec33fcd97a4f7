"""Plan shape: no Python where none is needed, pushed-down scans."""

import pytest
from conftest import landing
from quotaflow.operators import latest
from quotaflow.plans.history import candidate_list_changes, quota_status_history
from quotaflow.plans.quota import quota_report_from
from quotaflow.plans.responses import html_text_nodes, payload_rows, raw_candidates, response_index
from quotaflow.sources.landing import Landing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quota_report_runs_without_python(spark):
    cands = spark.createDataFrame([("P", "DPR RI", "KOTA X 1", 1, "n", "PEREMPUAN")],
                                  "party string, tier string, district string, list_position bigint, "
                                  "name string, gender string")
    seats = spark.createDataFrame([("DPR RI", "X 1", 3)], "tier string, district string, seats int")
    text = plan(quota_report_from(cands, seats))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_response_index_reads_only_needed_columns_without_python(spark):
    d = landing("sf0.001")
    df = response_index(Landing(spark, d).responses).select("request_id", "usable")
    text = plan(df)
    assert "ArrowEvalPython" not in text
    assert "error" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("broadcast_ids", [latest.BROADCAST_IDS, 0])
def test_bodies_are_never_shuffled(spark, monkeypatch, broadcast_ids):
    jobs = (payload_rows, html_text_nodes, raw_candidates, candidate_list_changes, quota_status_history)
    rows = [job(spark, landing("sf0.001")).count() for job in jobs]
    monkeypatch.setattr(latest, "BROADCAST_IDS", broadcast_ids)
    for job, want in zip(jobs, rows, strict=True):
        df = job(spark, landing("sf0.001"))
        assert df.count() == want
        details = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        exchanges = [part for part in details.split("\n\n") if ") Exchange" in part]
        assert not [part for part in exchanges if "body#" in part]
