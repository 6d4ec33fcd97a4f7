"""Histories, area reports and outputs against plain statements of them."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from conftest import landing
from quotaflow.plans import master, release
from quotaflow.plans.catalog import district_catalog
from quotaflow.plans.quota import quota_report
from quotaflow.plans.responses import (clean_candidates, raw_candidates_from,
                                       )
from quotaflow.plans.seats import local_seat_unpivot, seat_allocations
from quotaflow.sources.landing import Landing
from quotaflow.sources.workbooks import workbook_rows


@pytest.fixture(scope="module")
def responses(spark):
    return Landing(spark, landing("sf0.001")).responses


@pytest.fixture(scope="module")
def current(responses):
    return clean_candidates(raw_candidates_from(responses), keep_request=True).collect()


def test_documents_hold_every_candidate(spark, current):
    documents = release.district_list_documents(spark, landing("sf0.001")).collect()
    members = Counter((d.request_id, p.party, d.tier, *m) for d in documents for p in d.lists for m in p.members)
    assert members == Counter((r.request_id, r.party, r.tier, r.list_position, r.name, r.gender) for r in current)
    for d in documents:
        assert [p.party for p in d.lists] == sorted(p.party for p in d.lists)
        assert all(p.members == sorted(p.members) and p.candidates == len(p.members) for p in d.lists)


def test_column_profile(spark, current):
    rows = {(r.table_name, r.column_name): r for r in release.output_column_profile(spark, landing("sf0.001")).collect()}
    assert len(rows) == 3 + 6 + 11
    names = rows["candidates", "name"]
    assert (names.rows, names.nulls, names.distinct_values) == (len(current), 0, len({r.name for r in current}))
    assert rows["quota_report", "seats"].data_type == "int" and rows["quota_report", "seats"].nulls > 0


def test_district_master(spark, scratch):
    folder = landing("sf0.001")
    land, found = Landing(spark, folder), master.district_master(spark, folder, scratch).collect()
    catalogued = {(r.district_code, r.tier) for r in district_catalog(spark, folder).collect() if r.endpoint and r.district_code}
    assert {(r.district_code, r.tier) for r in found} == catalogued and len(found) == len(catalogued)
    names = defaultdict(set)
    for r in workbook_rows(land.code_workbooks, ["kode dapil", "jenis dapil", "nama dapil"]).collect():
        names[r["kode dapil"], r["jenis dapil"]].add(" ".join((r["nama dapil"] or "").split()))
    entries = {r.district_code: r for r in sorted(land.local_districts.collect(), key=lambda r: r.entry_id)}
    seats, lists = defaultdict(list), defaultdict(list)
    for r in local_seat_unpivot(spark, folder).collect():
        seats[r.area_code, r.district_number].append(r.seats)
    for r in seat_allocations(spark, folder).collect():
        seats[r.tier, r.district].append(r.seats)
    for r in raw_candidates_from(land.responses).collect():
        lists[r.request_id].append(r)
    for r in found:
        assert r.name == min(names[r.district_code, r.tier] - {""}, default=None)
        local = entries.get(r.district_code) if r.tier == "DPRD KABUPATEN/KOTA" else None
        assert (r.area_code, r.district_number) == ((local.area_code, local.district_number) if local else (None, None))
        own = [] if r.tier == "DPRD KABUPATEN/KOTA" and not local else seats[
            (local.area_code, local.district_number) if local else (r.tier, r.name)]
        assert (r.seat_rows, r.seats) == (len(own), own[0] if len(set(own)) == 1 else None)
        mine = lists[r.request_id]
        assert (r.labels, r.lists, r.candidates) == (
            sorted({c.district for c in mine}), len({c.party.upper() for c in mine}), len(mine))
    assert sum(r.seats is not None for r in found) > len(found) / 2 < sum(r.candidates > 0 for r in found) * 2
