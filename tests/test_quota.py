"""The quota report on a hand-worked case, and its arithmetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import landing
from quotaflow.operators.quota import required_count
from quotaflow.plans.quota import districts_without_lists, quota_report_from, unmatched_label_suggestions

CANDIDATE_SCHEMA = "party string, tier string, district string, list_position bigint, name string, gender string"


def lists(spec):
    rows = []
    for party, tier, label, men, women, other in spec:
        genders = ["LAKI-LAKI"] * men + ["PEREMPUAN"] * women + ["-"] * other
        rows += [(party, tier, label, i + 1, f"CALON {i + 1}", g) for i, g in enumerate(genders)]
    return rows


def test_golden_report(spark):
    # Made-up lists and seats covering a key collision, a marker mismatch and zero seats.
    cands = spark.createDataFrame(lists([
        ("PARTAI A", "DPR RI", "ACEH I", 5, 2, 0),
        ("PARTAI B", "DPR RI", "ACEH I", 0, 1, 0),
        ("PARTAI A", "DPRD PROVINSI", "ACEH 1", 0, 10, 0),
        ("PARTAI A", "DPRD KABUPATEN/KOTA", "BOGOR 1", 2, 1, 0),
        ("PARTAI A", "DPRD KABUPATEN/KOTA", "KOTA BOGOR 1", 1, 0, 1),
        ("PARTAI A", "DPRD KABUPATEN/KOTA", "LIMA PULUH KOTA 1", 2, 1, 0),
        ("PARTAI C", "DPRD KABUPATEN/KOTA", "NOL 1", 1, 0, 0),
    ]), CANDIDATE_SCHEMA)
    seats = spark.createDataFrame([
        ("DPR RI", "ACEH I", 7), ("DPRD PROVINSI", "ACEH 1", 11), ("DPRD KABUPATEN/KOTA", "BOGOR 1", 10),
        ("DPRD KABUPATEN/KOTA", "BOGOR 1", 8), ("DPRD KABUPATEN/KOTA", "LIMA PULUH KOTA 1", 6),
        ("DPRD KABUPATEN/KOTA", "NOL 1", 0), ("DPRD KABUPATEN/KOTA", "EMPTY 1", 4),
    ], "tier string, district string, seats int")
    got = sorted(quota_report_from(cands, seats).collect(), key=lambda r: (r.tier, r.party, r.district, r.seats or 0))
    want = sorted([
        ("PARTAI A", "DPR RI", "ACEH I", 7, 5, 2, 7, 1.0, 2.1, 3.0, 0.0),
        ("PARTAI B", "DPR RI", "ACEH I", 1, 0, 1, 7, 1 / 7, 0.3, 1.0, 1.0),
        ("PARTAI A", "DPRD PROVINSI", "ACEH 1", 10, 0, 10, 11, 10 / 11, 3.0, 3.0, 3.0),
        ("PARTAI A", "DPRD KABUPATEN/KOTA", "BOGOR 1", 5, 3, 1, 10, 0.5, 1.5, 2.0, 0.0),
        ("PARTAI A", "DPRD KABUPATEN/KOTA", "BOGOR 1", 5, 3, 1, 8, 0.625, 1.5, 2.0, 0.0),
        ("PARTAI A", "DPRD KABUPATEN/KOTA", "LIMA PULUH 1", 3, 2, 1, None, None, 0.9, 1.0, 1.0),
        ("PARTAI C", "DPRD KABUPATEN/KOTA", "NOL 1", 1, 1, 0, 0, None, 0.3, 1.0, 0.0),
    ], key=lambda r: (r[1], r[0], r[2], r[6] or 0))
    assert [tuple(r) for r in got] == want


def test_requirement_is_exact(spark):
    df = spark.range(0, 2001).select(F.col("id").cast("int").alias("n"))
    for share in ["0.3", "0.28", "0.35"]:
        got = {r.n: r.q for r in df.select("n", required_count("n", share).alias("q")).collect()}
        step = Decimal(share)
        for n in range(2001):
            exact = (Decimal(n) * step).to_integral_value(rounding="ROUND_CEILING")
            assert got[n] == float(exact)
    small = {r.n: r.q for r in df.where("n in (1,3,4,7,10)").select("n", required_count("n", "0.3").alias("q")).collect()}
    assert small == {1: 1.0, 3: 1.0, 4: 2.0, 7: 3.0, 10: 3.0}


@pytest.mark.parametrize("job", [districts_without_lists, unmatched_label_suggestions])
def test_candidates_are_taken_out_of_responses_once(spark, job):
    plan = job(spark, landing("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") <= 1
