"""The women-representation quota report and summaries of its groups.

A quota group is a party's list in a district: candidates grouped by party,
tier and key district, where the key district is the candidate's label with
its first ``KOTA `` or ``KAB `` removed. The counts are aggregated before the
join to seats (partial aggregate, one shuffle); the seat table is small and
the join is left to adaptive execution, which broadcasts it when its
measured size allows and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.functions.text import replace_first
from quotaflow.operators.profiling import preview
from quotaflow.operators.quota import representation, required_count, with_capacity, with_requirement
from quotaflow.plans.responses import candidates as candidates_job
from quotaflow.plans.seats import seat_allocations as seat_allocations_job
from quotaflow.session import checkpoint_dir
from quotaflow.sources.landing import Landing

REPORT_COLUMNS = ["party", "tier", "district", "candidates", "men", "women", "seats",
                  "candidates_per_seat", "quota_exact", "quota_required", "quota_multiple"]

GENDER_LABELS = {"men": C.MALE, "women": C.FEMALE}


def key_district(district: str = "district") -> F.Column:
    """The seat key of a candidate label: first ``KOTA ``/``KAB `` removed."""
    return replace_first(F.col(district), C.CANDIDATE_AREA_MARKER)


def quota_groups(candidates: DataFrame, share: Decimal = C.WOMEN_SHARE) -> DataFrame:
    """One row per (party, tier, key district) with candidates, men, women
    and the requirement columns."""
    keyed = candidates.select("party", "tier", key_district().alias("district"), "gender")
    groups = representation(keyed, ["party", "tier", "district"], "gender", GENDER_LABELS)
    return with_requirement(groups, "candidates", "women", share)


def quota_report_from(candidates: DataFrame, seats: DataFrame, share: Decimal = C.WOMEN_SHARE) -> DataFrame:
    """Per quota group and matching seat row: counts, candidates per seat
    and how many whole times the women requirement is met."""
    return report_from_groups(quota_groups(candidates, share), seats)


def report_from_groups(groups: DataFrame, seats: DataFrame) -> DataFrame:
    """The report rows of quota groups that carry their requirement columns."""
    joined = with_capacity(groups, seats.select("tier", "district", "seats"), ["tier", "district"])
    ratio = F.try_divide(F.col("candidates").cast("double"), F.col("seats").cast("double"))
    return joined.withColumn("candidates_per_seat", F.when(F.col("seats") != 0, ratio)).select(*REPORT_COLUMNS)


def quota_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report of every party list in every district."""
    return quota_report_from(candidates_job(spark, data_dir), seat_allocations_job(spark, data_dir))


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_groups(candidates_job(spark, data_dir))


def party_quota_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and tier: lists, passing and failing lists, and totals."""
    groups = _groups(spark, data_dir)
    passing = F.col("quota_multiple") >= 1
    out = groups.groupBy("party", "tier").agg(
        F.count(F.lit(1)).alias("lists"),
        F.count_if(passing).alias("passing"),
        F.sum("candidates").cast("bigint").alias("candidates"),
        F.sum("men").cast("bigint").alias("men"),
        F.sum("women").cast("bigint").alias("women"))
    return out.select("party", "tier", "lists", "passing", (F.col("lists") - F.col("passing")).alias("failing"),
                      "candidates", "men", "women")


def tier_quota_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: lists, passing, failing, lists without a seat row, totals."""
    groups = _groups(spark, data_dir)
    seat_keys = seat_allocations_job(spark, data_dir).select("tier", "district").distinct() \
        .withColumn("_matched", F.lit(True))
    marked = groups.join(seat_keys, ["tier", "district"], "left")
    out = marked.groupBy("tier").agg(
        F.count(F.lit(1)).alias("lists"),
        F.count_if(F.col("quota_multiple") >= 1).alias("passing"),
        F.count_if(F.col("_matched").isNull()).alias("unmatched"),
        F.sum("candidates").cast("bigint").alias("candidates"),
        F.sum("women").cast("bigint").alias("women"))
    return out.select("tier", "lists", "passing", (F.col("lists") - F.col("passing")).alias("failing"),
                      "unmatched", "candidates", "women")


def quota_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and tier: failing lists and the women they lack in total."""
    groups = _groups(spark, data_dir).where(F.col("women") < F.col("quota_required"))
    return groups.groupBy("party", "tier").agg(
        F.count(F.lit(1)).alias("failing"),
        F.sum((F.col("quota_required") - F.col("women")).cast("bigint")).alias("women_missing"))


SCENARIO_SHARES = (Decimal("0.25"), Decimal("0.30"), Decimal("0.35"), Decimal("0.40"), Decimal("0.50"))


def quota_share_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists per tier that would pass at shares of 25 to 50 percent."""
    keyed = candidates_job(spark, data_dir).select("party", "tier", key_district().alias("district"), "gender")
    groups = representation(keyed, ["party", "tier", "district"], "gender", GENDER_LABELS)
    shares = F.explode(F.array(*[F.lit(s).cast("decimal(3,2)") for s in SCENARIO_SHARES])).alias("share")
    scenarios = groups.select("tier", "candidates", "women", shares)
    needed = F.ceil(F.col("candidates").cast("decimal(20,0)") * F.col("share"))
    out = scenarios.groupBy("tier", "share").agg(
        F.count(F.lit(1)).alias("lists"),
        F.count_if(F.col("women") >= needed).alias("passing"))
    return out.select("tier", F.col("share").cast("double").alias("share"), "lists", "passing")


def top_parties_by_quota_rate(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Top parties per tier by the share of their lists that pass."""
    summary = party_quota_summary(spark, data_dir).select(
        "tier", "party", "lists", "passing", (F.col("passing") / F.col("lists")).alias("pass_rate"))
    order = Window.partitionBy("tier").orderBy(F.col("pass_rate").desc(), F.col("lists").desc(),
                                               F.col("party").asc())
    ranked = summary.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("tier", "rank", "party", "lists", "passing", "pass_rate")


def list_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party lists of each length per tier."""
    return _groups(spark, data_dir).groupBy("tier", "candidates").agg(F.count(F.lit(1)).alias("lists"))


def overfull_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose list is longer than the seats of the district."""
    report = quota_report(spark, data_dir).where(F.col("seats").isNotNull() & (F.col("candidates") > F.col("seats")))
    return report.select("party", "tier", "district", "candidates", "seats",
                         (F.col("candidates") - F.col("seats")).alias("excess"))


def unmatched_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists without a seat row, with the original labels behind their key."""
    cands = candidates_job(spark, data_dir)
    keyed = cands.select("party", "tier", key_district().alias("district"), F.col("district").alias("label"))
    labels = keyed.groupBy("party", "tier", "district").agg(
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    seat_keys = seat_allocations_job(spark, data_dir).select("tier", "district").distinct()
    return labels.join(seat_keys, ["tier", "district"], "left_anti") \
        .select("party", "tier", "district", "candidates", "labels")


def districts_without_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat rows of districts that received no party list."""
    keys = candidates_job(spark, data_dir).select("tier", key_district().alias("district")).distinct()
    # An anti join would be made for each source of seats, with the candidates read anew.
    marked = seat_allocations_job(spark, data_dir).join(keys.withColumn("_listed", F.lit(True)), ["tier", "district"], "left")
    return marked.where(F.col("_listed").isNull()).select("tier", "district", "seats")


def party_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and tier: districts contested and matched against all
    districts of the tier with seats."""
    seats = seat_allocations_job(spark, data_dir)
    seat_keys = seats.select("tier", "district").distinct().withColumn("_matched", F.lit(True))
    tier_districts = seats.groupBy("tier").agg(F.count_distinct("district").alias("districts"))
    contested = candidates_job(spark, data_dir).select("party", "tier", key_district().alias("district")).distinct()
    marked = contested.join(seat_keys, ["tier", "district"], "left")
    per_party = marked.groupBy("party", "tier").agg(
        F.count("district").alias("contested"),
        F.count_if(F.col("_matched").isNotNull()).alias("matched"))
    out = per_party.join(tier_districts, "tier", "left").withColumn("districts", F.coalesce("districts", F.lit(0)))
    share = F.when(F.col("districts") > 0, F.col("matched") / F.col("districts"))
    return out.select("party", "tier", "contested", "matched", F.col("districts").cast("bigint"),
                      share.alias("share"))


def approx_candidates_per_seat_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of candidates per seat per tier."""
    report = quota_report(spark, data_dir).where(F.col("candidates_per_seat").isNotNull())
    q = F.percentile_approx("candidates_per_seat", [0.5, 0.9, 0.99], accuracy)
    return report.groupBy("tier").agg(q.alias("q")).select(
        "tier", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def quota_report_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """First rows of the report sorted by all columns, nulls first."""
    return preview(quota_report(spark, data_dir), rows)


def province_quota_summary(spark: SparkSession, data_dir: str, share: Decimal = C.WOMEN_SHARE) -> DataFrame:
    """Lists meeting the requirement per province and tier; a request's
    province comes from the code sheet rows of its code and tier."""
    from quotaflow.plans.catalog import code_sheet_rows
    from quotaflow.plans.responses import raw_candidates as raw_job, tier_of_request, unified_gender

    raw = raw_job(spark, data_dir)
    lists = raw.groupBy("request_id", F.upper("party").alias("party")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unified_gender("gender") == C.FEMALE).alias("women"))
    lists = lists.withColumns({
        "tier": tier_of_request("request_id"),
        "code": F.substring_index("request_id", "kode_dapil=", -1),
        "passing": F.col("women") >= required_count("rows", share)})
    has_code = F.col("request_id").contains("kode_dapil=")
    lists = lists.withColumn("code", F.when(has_code, F.col("code")))
    provinces = code_sheet_rows(Landing(spark, data_dir).code_workbooks) \
        .groupBy("district_code", "tier").agg(F.min("province").alias("province")) \
        .withColumnRenamed("district_code", "code")
    joined = lists.join(provinces, ["code", "tier"], "left")
    return joined.groupBy("province", "tier").agg(
        F.count(F.lit(1)).alias("lists"),
        F.count_if("passing").alias("passing"),
        F.sum("rows").cast("bigint").alias("candidates"),
        F.sum("women").cast("bigint").alias("women"))


# Marker words of regency and city names, dropped to compare labels.
AREA_WORDS = r"(?:^|\s)(?:KAB\.?|KOTA|KABUPATEN)(?=\s|$)"


def normalized_label(c: F.Column) -> F.Column:
    """A label without regency or city marker words, spaces collapsed."""
    from quotaflow.functions.text import collapse_whitespace
    return collapse_whitespace(F.regexp_replace(F.upper(c), AREA_WORDS, " "))


def one_cut_keys(name: F.Column) -> F.Column:
    """A name and every form of it with one character cut out. Names at most
    one edit apart share a key."""
    places = F.sequence(F.lit(0), F.char_length(name))
    return F.array_distinct(F.transform(places, lambda i: F.concat(
        name.substr(F.lit(1), i), name.substr(i + 2, F.char_length(name)))))


def _label_keys(labels: DataFrame) -> DataFrame:
    """Labels with their marker-free form, district number and name keys."""
    plain = labels.withColumn("plain", normalized_label(F.col("label")))
    return plain.withColumns({"number": F.regexp_extract("plain", r"[0-9]*\z", 0),
                              "key": F.explode(one_cut_keys(F.regexp_replace("plain", r" ?[0-9]*\z", "")))})


def nearest_labels(labels: DataFrame, seat_labels: DataFrame) -> DataFrame:
    """For each (tier, label) the nearest seat label of its tier: the same
    district number, and a name at most one edit away once regency and city
    markers are dropped. Ties go to the smaller label; labels without such a
    neighbour give no row."""
    near = _label_keys(labels).join(
        _label_keys(seat_labels).withColumnsRenamed({"label": "suggestion", "plain": "seat_plain"}),
        ["tier", "number", "key"])
    edits, distance = F.levenshtein("plain", "seat_plain"), F.levenshtein("label", "suggestion")
    best = near.withColumns({"edits": edits, "distance": distance}).where("edits <= 1").groupBy("tier", "label").agg(
        F.min(F.struct("edits", "distance", "suggestion")).alias("best"))
    return best.select("tier", "label", "best.suggestion", "best.distance")


def unmatched_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every quota group without a seat row, the most similar seat label
    of the same tier (see ``nearest_labels``); null when none is near."""
    groups = _groups(spark, data_dir).select("party", "tier", "district", "candidates")
    seat_keys = seat_allocations_job(spark, data_dir).select("tier", "district").distinct()
    checkpoint_dir(spark)
    # Few, and used twice.
    unmatched = groups.join(seat_keys, ["tier", "district"], "left_anti").checkpoint()
    near = nearest_labels(unmatched.select("tier", F.col("district").alias("label")).distinct(),
                          seat_keys.withColumnRenamed("district", "label")).withColumnRenamed("label", "district")
    return unmatched.join(near, ["tier", "district"], "left").select(
        "party", "tier", "district", "candidates", "suggestion", "distance")
