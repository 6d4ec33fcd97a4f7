"""The core tables on the landing data, against the plain-Python statement
of the same rules (tests/plain_rules.py), as exact multisets."""

import pytest

import plain_rules as rules
from conftest import landing
from quotaflow.plans import catalog, quota, responses, seats

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def rows(df):
    return rules.multiset(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_district_catalog_and_requests(spark, folder):
    d = landing(folder)
    assert rows(catalog.district_catalog(spark, d)) == rules.multiset(rules.district_catalog(d))
    assert rows(catalog.district_requests(spark, d)) == rules.multiset(rules.district_requests(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_seat_allocations(spark, folder):
    d = landing(folder)
    assert rows(seats.seat_allocations(spark, d)) == rules.multiset(rules.seat_allocations(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_candidates_and_candidates(spark, folder):
    d = landing(folder)
    assert rows(responses.raw_candidates(spark, d)) == rules.multiset(rules.raw_candidates(d))
    assert rows(responses.candidates(spark, d)) == rules.multiset(rules.candidates(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quota_report(spark, folder):
    d = landing(folder)
    assert rows(quota.quota_report(spark, d)) == rules.multiset(rules.quota_report(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_local_seat_key_conflicts_are_the_local_collisions(spark, folder):
    d = landing(folder)
    counts = rules.multiset((t, k) for t, k, _ in rules.seat_allocations(d) if t == "DPRD KABUPATEN/KOTA")
    want = {k: n for (_, k), n in counts.items() if n > 1}
    got = {r.district: r.seat_rows for r in seats.local_seat_key_conflicts(spark, d).collect()}
    assert got == want
