"""Audits, seat sheet checks and whole runs against plain statements of them.

The folder under test lacks the responses of every third request, so that
restart lists aren't empty.
"""

import math
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import plain_rules as rules
import pytest
from conftest import landing
from pyspark.sql import functions as F

from quotaflow.outputs import Output, replaced
from quotaflow.plans import audits, pipeline, quota, seats

SEATS = [f"Alokasi Kursi Dapil {n}" for n in range(1, 10)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tmp_path_factory):
    source, target = landing(request.param), str(tmp_path_factory.mktemp("thinned"))
    for name in ("code_workbooks", "seat_workbooks", "seat_pages"):
        os.symlink(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    dropped = sorted(rules.district_requests(source))[::3]
    responses = pq.read_table(f"{source}/responses.parquet")
    ids = pa.array([r[0] for r in dropped], responses.schema.field("request_id").type)
    pq.write_table(responses.filter(pc.invert(pc.is_in(responses["request_id"], value_set=ids))),
                   f"{target}/responses.parquet")
    return target


@pytest.fixture(scope="module")
def responses(folder):
    """(request, microseconds of fetching, whether usable) by response."""
    table = pq.read_table(f"{folder}/responses.parquet")
    times = table["fetched_at"].cast(pa.timestamp("us", table.schema.field("fetched_at").type.tz)).cast("int64")
    return {r["response_id"]: (r["request_id"], at, rules.decode(r["status"], r["body"]) is not None)
            for r, at in zip(table.to_pylist(), times.to_pylist())}


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_requests_to_fetch_again(spark, folder, responses):
    last = {}
    for request, at, usable in responses.values():
        if usable:
            last[request] = max(at, last.get(request, at))
    asked = [r[0] for r in rules.district_requests(folder)]
    missing = Counter((r,) for r in asked if r not in last)
    assert missing and rows(audits.refetch_failed_requests(spark, folder)) == missing
    cutoff = int(audits.DEFAULT_STALE_CUTOFF.timestamp()) * 1_000_000
    stale = Counter((r, last.get(r)) for r in asked if last.get(r, 0) < cutoff)
    assert rows(audits.stale_requests(spark, folder).select("request_id", F.unix_micros("last_usable_at"))) == stale


def test_coverage_of_the_catalog(spark, folder, responses):
    asked = {r[0] for r in rules.district_requests(folder)}
    found = defaultdict(lambda: [0, 0])
    for request, _, usable in responses.values():
        if request not in asked:
            found[request][0] += 1
            found[request][1] += usable
    assert rows(audits.responses_outside_catalog(spark, folder)) == Counter((r, *n) for r, n in found.items())
    labels = len({r[2] for r in rules.raw_candidates(folder)})
    assert rows(audits.coverage_check(spark, folder)) == Counter([(labels, len(asked), labels - len(asked))])


def test_estimates_are_close(spark, folder):
    names = defaultdict(set)
    for _, tier, _, _, name, _ in rules.candidates(folder):
        names[tier].add(" ".join(name.upper().split()))
    found = {r.tier: r.names_estimate for r in audits.approx_distinct_names(spark, folder).collect()}
    assert found == {tier: pytest.approx(len(n), rel=0.02) for tier, n in names.items()}

    ratios = defaultdict(list)
    for row in rules.quota_report(folder):
        if row[7] is not None:
            ratios[row[1]].append(row[7])
    found = {r.tier: r for r in quota.approx_candidates_per_seat_quantiles(spark, folder).collect()}
    assert found.keys() == ratios.keys()
    for tier, values in ratios.items():
        values.sort()
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = (values[max(0, math.ceil(round(p * len(values), 6)) - 1)] for p in (q - 0.01, min(1, q + 0.01)))
            assert low <= found[tier][column] <= high


def test_quota_by_province(spark, folder):
    provinces = defaultdict(set)
    for _, _, r in rules.sheet_records(rules.table(folder, "code_workbooks")):
        if r.get("PROVINSI") is not None:
            provinces[r.get("kode dapil"), r.get("jenis dapil")].add(r["PROVINSI"])
    lists = defaultdict(list)
    for request, party, _, _, _, gender in rules.raw_candidates(folder):
        lists[request, party.upper()].append(gender == "PEREMPUAN")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (request, _), women in lists.items():
        tier = rules.tier_of(request)
        province = min(provinces.get((request.partition("kode_dapil=")[2], tier), [None]))
        passes = 10 * sum(women) >= 3 * len(women)
        for i, n in enumerate((1, passes, len(women), sum(women))):
            want[province, tier][i] += n
    assert rows(quota.province_quota_summary(spark, folder)) == Counter((*k, *v) for k, v in want.items())


def test_seat_sheets_turned_long_and_their_defects(spark, folder):
    cells, defects = [], []
    for path, number, r in rules.sheet_records(rules.table(folder, "seat_workbooks")):
        province, area, total = r.get("PROVINSI"), r.get("KABUPATEN/KOTA"), r.get("JUMLAH KURSI")
        counts = [(n, int(r[c])) for n, c in enumerate(SEATS, 1) if r.get(c) is not None]
        footer = province is not None and bool(rules.FOOTER.fullmatch(province))
        if province is not None and not footer:
            code = r.get("KODE KABUPATEN/ KOTA")
            cells += [(path, number, code and int(code), area and area.strip(rules.ZS), *c) for c in counts]
        held = {"footer": footer, "no_province": province is None, "zero_seats": any(s == 0 for _, s in counts),
                "padded_name": area is not None and area != area.strip(rules.ZS),
                "total_mismatch": total is not None and int(total) != sum(s for _, s in counts)}
        defects += [(path, number, area, name) for name, applies in held.items() if applies]
    assert rows(seats.local_seat_unpivot(spark, folder)) == Counter(cells)
    assert defects and rows(seats.seat_sheet_defects(spark, folder)) == Counter(defects)


def test_defects_of_seat_pages(spark, folder):
    want = []
    for page in rules.table(folder, "seat_pages"):
        names, data = rules.first_table(page["html"]) or (None, [])
        folded = [n.casefold() for n in names or []]
        if names is None:
            want.append((page["page_id"], page["url"], "no_table", 1))
        elif "dapil" not in folded or "jumlah kursi" not in folded:
            want.append((page["page_id"], page["url"], "no_seat_columns", 1))
        elif blank := sum(row[folded.index("jumlah kursi")] is None for row in data):
            want.append((page["page_id"], page["url"], "blank_seats", blank))
    assert rows(seats.seat_page_defects(spark, folder)) == Counter(want)


def test_a_repeated_run_replaces_the_outputs(spark, folder, scratch):
    names, seen, counts = ("seat_allocations", "candidates", "quota_report", "coverage_check", "column_types"), [], []
    output = Output(spark, scratch + "/out")
    for _ in range(2):
        counts.append(pipeline.run_pipeline(spark, folder, scratch + "/out"))
        seen.append((output.current(), [rows(output.table(name)) for name in names]))
    assert counts[0] == counts[1] and counts[0]["quota_report"] == len(rules.quota_report(folder))
    assert seen[0][1] == seen[1][1] and all(seen[0][1])
    assert output.superseded() == [seen[0][0]] != [seen[1][0]]
    assert {r.table_name: r.rows for r in pipeline.full_refresh(spark, folder).collect()} == counts[0]


def test_readers_see_finished_runs_only(spark, scratch):
    output = Output(spark, scratch + "/out")
    with pytest.raises(FileNotFoundError):
        output.current()
    assert replaced(spark.range(3), output.root, "t").count() == 3
    stopped = output.new_run()
    spark.range(5).write.parquet(f"{stopped}/t")
    assert output.table("t").count() == 3
    output.publish(stopped)
    assert output.table("t").count() == 5
    with pytest.raises(ValueError):
        Output(spark, output.root).discard(stopped)  # another object's run
