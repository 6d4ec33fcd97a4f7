"""Summaries of lists and seats against plain statements of them."""

from collections import Counter, defaultdict

import pytest
from conftest import landing

from quotaflow.plans import quota, seats
from quotaflow.plans.responses import candidates


@pytest.fixture(scope="module")
def folder():
    return landing("sf0.001")


@pytest.fixture(scope="module")
def lists(spark, folder):
    """Candidates of each party list: (party, tier, seat key) to rows."""
    found = defaultdict(list)
    for r in candidates(spark, folder).collect():
        places = [(r.district.find(m), m) for m in ("KOTA ", "KAB ") if m in r.district]
        found[r.party, r.tier, r.district.replace(min(places)[1], "", 1) if places else r.district].append(r)
    return found


@pytest.fixture(scope="module")
def seat_rows(spark, folder):
    found = defaultdict(list)
    for r in seats.seat_allocations(spark, folder).collect():
        found[r.tier, r.district].append(r.seats)
    return found


def rows(df):
    return Counter(map(str, map(tuple, df.collect())))


def plain(values):
    return Counter(map(str, values))


def women(members):
    return sum(r.gender == "PEREMPUAN" for r in members)


def test_tier_summary(spark, folder, lists, seat_rows):
    want = []
    for tier in {key[1] for key in lists}:
        own = {key: members for key, members in lists.items() if key[1] == tier}
        passing = sum(10 * women(m) >= 3 * len(m) for m in own.values())
        want.append((tier, len(own), passing, len(own) - passing, sum(key[1:] not in seat_rows for key in own),
                     sum(map(len, own.values())), sum(map(women, own.values()))))
    assert rows(quota.tier_quota_summary(spark, folder)) == plain(want)


def test_lists_and_seats_that_do_not_fit(spark, folder, lists, seat_rows):
    over = [(*key, len(m), n, len(m) - n) for key, m in lists.items() for n in seat_rows.get(key[1:], []) if len(m) > n]
    assert rows(quota.overfull_lists(spark, folder)) == plain(over)
    unmatched = [(*key, len(m), sorted({r.district for r in m})) for key, m in lists.items() if key[1:] not in seat_rows]
    assert unmatched and rows(quota.unmatched_lists(spark, folder)) == plain(unmatched)
    taken = {key[1:] for key in lists}
    free = [(*key, n) for key, values in seat_rows.items() for n in values if key not in taken]
    assert rows(quota.districts_without_lists(spark, folder)) == plain(free)


def test_party_coverage(spark, folder, lists, seat_rows):
    districts, contested = Counter(key[0] for key in seat_rows), defaultdict(list)
    for party, tier, district in lists:
        contested[party, tier].append((tier, district) in seat_rows)
    want = {key: (len(m), sum(m), districts[key[1]], pytest.approx(sum(m) / districts[key[1]])) for key, m in contested.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in quota.party_coverage(spark, folder).collect()} == want


def test_seat_totals_and_collisions(spark, folder, seat_rows):
    totals = [(tier, sum(len(v) for k, v in seat_rows.items() if k[0] == tier), sum(k[0] == tier for k in seat_rows),
               sum(sum(v) for k, v in seat_rows.items() if k[0] == tier)) for tier in {k[0] for k in seat_rows}]
    assert rows(seats.seat_totals_by_tier(spark, folder)) == plain(totals)
    shared = [(*key, len(v), sorted(v)) for key, v in seat_rows.items() if len(v) > 1]
    assert rows(seats.seat_key_collisions(spark, folder)) == plain(shared)


def test_seats_by_area_add_up(spark, folder):
    cells = defaultdict(list)
    for r in seats.local_seat_unpivot(spark, folder).collect():
        cells[r.path, r.row_number].append(r.seats)
    for r in seats.seats_by_area(spark, folder).collect():
        own = cells.pop((r.path, r.row_number), [])
        assert (r.districts, r.seats) == (len(own), sum(own)) and r.agrees == (r.listed_total == r.seats)
    assert not cells


def test_a_misspelt_label_gets_its_seat_label(spark):
    known = [("T", "ARUNA 1"), ("T", "ARUNA 2"), ("T", "KOTA BESAR 1"), ("U", "MELATI 1")]
    asked = {"ARUMA 2": ("ARUNA 2", 1), "ARUNNA 1": ("ARUNA 1", 1), "RUNA 1": ("ARUNA 1", 1), "BESAR 1": ("KOTA BESAR 1", 5),
             "ARUNA 3": None, "MELATI 1": None, "AURNA 1": None, "": None}
    found = quota.nearest_labels(spark.createDataFrame([("T", a) for a in asked], "tier string, label string"),
                                 spark.createDataFrame(known, "tier string, label string")).collect()
    assert {r.label: (r.suggestion, r.distance) for r in found} == {k: v for k, v in asked.items() if v}
