"""Jobs over recorded responses against their reference SQL run in DuckDB."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from conftest import landing
from quotaflow.plans import audits, history, quota, responses
from quotaflow.plans.reference_sql import oracle_queries
from quotaflow.sources.landing import CODE_WORKBOOKS, RESPONSES, SEAT_PAGES, SEAT_WORKBOOKS

JOBS = {
    "raw_candidates": responses.raw_candidates,
    "candidates": responses.candidates,
    "payload_rows": responses.payload_rows,
    "html_text_nodes": responses.html_text_nodes,
    "current_responses": responses.current_responses,
    "response_outcomes": responses.response_outcomes,
    "duplicate_candidates": audits.duplicate_candidates,
    "request_candidate_counts": audits.request_candidate_counts,
    "gender_value_audit": audits.gender_value_audit,
    "women_by_position": audits.women_by_position,
    "list_position_check": audits.list_position_check,
    "lists_headed_by_women": audits.lists_headed_by_women,
    "party_name_variants": audits.party_name_variants,
    "multi_district_candidates": audits.multi_district_candidates,
    "zipper_rule_check": audits.zipper_rule_check,
    "daily_crawl_summary": audits.daily_crawl_summary,
    "late_response_audit": audits.late_response_audit,
    "response_retry_stats": audits.response_retry_stats,
    "empty_latest_responses": audits.empty_latest_responses,
    "party_quota_summary": quota.party_quota_summary,
    "quota_shortfall": quota.quota_shortfall,
    "list_size_distribution": quota.list_size_distribution,
    "quota_share_scenarios": quota.quota_share_scenarios,
    "top_parties_by_quota_rate": quota.top_parties_by_quota_rate,
    "candidate_list_changes": history.candidate_list_changes,
    "quota_status_history": history.quota_status_history,
}


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (RESPONSES, CODE_WORKBOOKS, SEAT_WORKBOOKS, SEAT_PAGES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_every_reference_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    d = landing(folder)
    got = Counter(tuple(normal(v) for v in row) for row in JOBS[name](spark, d).collect())
    want = Counter(tuple(normal(v) for v in row) for row in duck(d, oracle_queries()[name]))
    assert got == want
