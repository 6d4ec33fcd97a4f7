"""Audits of the crawl and of the extracted candidate lists.

Crawl audits work on the narrow response index (ids, times, outcome), so no
body is shuffled. One request id is polled far more often than the others;
every per-request aggregate here is a hash aggregate with map-side
combining, so that request never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.functions.text import collapse_whitespace
from quotaflow.operators.latest import time_id_key
from quotaflow.plans.catalog import district_requests as requests_job
from quotaflow.plans.responses import (candidates as candidates_job, raw_candidates as raw_job,
                                       response_index, tier_of_request, unified_gender)
from quotaflow.sources.landing import Landing

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def distinct_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One narrow row per distinct response_id: request_id, fetched_at,
    recorded_at, outcome, usable."""
    index = response_index(Landing(spark, data_dir).responses)
    return index.select("response_id", "request_id", "fetched_at", "recorded_at", "outcome", "usable").distinct()


def daily_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of fetching: attempts, usable ones, requests tried and
    requests that got a usable response."""
    index = distinct_index(spark, data_dir).withColumn("day", utc_date("fetched_at"))
    return index.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("usable").alias("usable"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct(F.when(F.col("usable"), F.col("request_id"))).alias("requests_ok"))


def late_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late responses land after their fetch, per UTC day of fetching."""
    index = distinct_index(spark, data_dir)
    delay = F.unix_micros("recorded_at") - F.unix_micros("fetched_at")
    staged = index.select(utc_date("fetched_at").alias("day"), delay.alias("delay"))
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("delay") > MICROS_PER_HOUR).alias("late"),
        F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"))


def retry_stats_from(index: DataFrame) -> DataFrame:
    usable_at = F.when(F.col("usable"), F.col("fetched_at"))
    out = index.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("usable").alias("usable"),
        F.min(usable_at).alias("first_usable_at"),
        F.max(usable_at).alias("last_usable_at"),
        F.max("fetched_at").alias("last_attempt_at"))
    return out.select("request_id", "attempts", "usable", (F.col("attempts") - F.col("usable")).alias("failed"),
                      "first_usable_at", "last_usable_at", "last_attempt_at")


def response_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: attempts, usable and failed ones, first and last success."""
    return retry_stats_from(distinct_index(spark, data_dir))


DEFAULT_STALE_CUTOFF = dt.datetime(2023, 9, 25, tzinfo=dt.timezone.utc)


def stale_requests(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_STALE_CUTOFF) -> DataFrame:
    """Requested districts with no usable response since ``cutoff``."""
    index = response_index(Landing(spark, data_dir).responses)
    last = index.where(F.col("usable")).groupBy("request_id").agg(F.max("fetched_at").alias("last_usable_at"))
    joined = requests_job(spark, data_dir).join(last, "request_id", "left")
    return joined.where(F.col("last_usable_at").isNull() | (F.col("last_usable_at") < F.lit(cutoff))) \
        .select("request_id", "last_usable_at")


def refetch_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested districts that still have no usable response."""
    index = response_index(Landing(spark, data_dir).responses)
    ok = index.where(F.col("usable")).select("request_id").distinct()
    return requests_job(spark, data_dir).join(ok, "request_id", "left_anti")


def responses_outside_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched request ids that are not among the catalogued requests."""
    index = distinct_index(spark, data_dir)
    per_request = index.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if("usable").alias("usable"))
    return per_request.join(requests_job(spark, data_dir), "request_id", "left_anti")


def empty_latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose latest usable response has an empty data array."""
    from quotaflow.functions.payload import EMPTY, USABLE
    index = response_index(Landing(spark, data_dir).responses).where(F.col("usable"))
    order = time_id_key(F.col("fetched_at"), F.col("response_id"))
    per_request = index.groupBy("request_id").agg(
        F.max_by(F.col("fetched_at"), order).alias("fetched_at"),
        F.max_by(F.col("outcome") == EMPTY, order).alias("latest_empty"),
        F.bool_or(F.col("outcome") == USABLE).alias("had_rows_before"))
    return per_request.where(F.col("latest_empty")).select("request_id", "fetched_at", "had_rows_before")


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct district labels received against requests made."""
    labels = raw_job(spark, data_dir).agg(F.count_distinct("district").alias("labels_received"),
                                          F.lit(None).cast("bigint").alias("requests"))
    requests = requests_job(spark, data_dir).agg(F.lit(None).cast("bigint").alias("labels_received"),
                                                 F.count(F.lit(1)).alias("requests"))
    both = labels.unionByName(requests).agg(F.max("labels_received").alias("labels_received"),
                                            F.max("requests").alias("requests"))
    return both.select("labels_received", "requests",
                       (F.col("labels_received") - F.col("requests")).alias("difference"))


def request_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: parties, candidates, men, women and district labels."""
    raw = raw_job(spark, data_dir)
    gender = unified_gender("gender")
    return raw.groupBy("request_id").agg(
        F.count_distinct(F.upper("party")).cast("int").alias("parties"),
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(gender == C.MALE).alias("men"),
        F.count_if(gender == C.FEMALE).alias("women"),
        F.count_distinct("district").cast("int").alias("labels"))


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates listed more than once in the same response."""
    raw = raw_job(spark, data_dir)
    cols = ["request_id", "party", "district", "list_position", "name", "gender"]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def name_key(name: Column | str) -> Column:
    """A name upper-cased with white space runs collapsed and ends trimmed."""
    col = F.col(name) if isinstance(name, str) else name
    return collapse_whitespace(F.upper(col))


def multi_district_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names found on at least two party lists."""
    raw = raw_job(spark, data_dir)
    lists = raw.select(name_key("name").alias("name_key"), "request_id", F.upper("party").alias("party")).distinct()
    out = lists.groupBy("name_key").agg(F.count(F.lit(1)).alias("lists"),
                                        F.count_distinct("request_id").alias("requests"))
    return out.where(F.col("lists") >= 2)


def party_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties spelled in more than one way."""
    raw = raw_job(spark, data_dir)
    out = raw.groupBy(F.upper("party").alias("party_key")).agg(
        F.array_sort(F.collect_set("party")).alias("spellings"),
        F.count(F.lit(1)).alias("candidates"))
    out = out.withColumn("variants", F.size("spellings").cast("int"))
    return out.where(F.col("variants") >= 2).select("party_key", "variants", "spellings", "candidates")


def gender_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each gender value per tier, after spelling unification."""
    return candidates_job(spark, data_dir).groupBy("tier", "gender").agg(F.count(F.lit(1)).alias("candidates"))


def list_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party lists whose positions are not exactly 1 to n, each once."""
    raw = raw_job(spark, data_dir)
    out = raw.groupBy("request_id", F.upper("party").alias("party")).agg(
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.count_distinct("list_position").cast("int").alias("distinct_positions"),
        F.min("list_position").alias("min_position"),
        F.max("list_position").alias("max_position"))
    exact = ((F.col("distinct_positions") == F.col("candidates")) & (F.col("min_position") == 1)
             & (F.col("max_position") == F.col("candidates")))
    return out.where(~exact)


def lists_headed_by_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and tier: lists, and lists with a woman in position 1."""
    raw = raw_job(spark, data_dir)
    head = (F.col("list_position") == 1) & (unified_gender("gender") == C.FEMALE)
    lists = raw.groupBy("request_id", F.upper("party").alias("party")).agg(F.bool_or(head).alias("headed"))
    lists = lists.withColumn("tier", tier_of_request("request_id"))
    out = lists.groupBy("party", "tier").agg(F.count(F.lit(1)).alias("lists"),
                                             F.count_if("headed").alias("headed_by_women"))
    return out.withColumn("share", F.col("headed_by_women") / F.col("lists"))


def women_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and women at each list position, per tier."""
    out = candidates_job(spark, data_dir).groupBy("tier", "list_position").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("gender") == C.FEMALE).alias("women"))
    return out.withColumn("women_share", F.col("women") / F.col("candidates"))


def zipper_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list: complete blocks of three positions, and those without a woman."""
    raw = raw_job(spark, data_dir)
    block = F.when(F.col("list_position") >= 1, F.floor((F.col("list_position") - 1) / 3))
    blocks = raw.groupBy("request_id", F.upper("party").alias("party"), block.alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("list_position").alias("positions"),
        F.bool_or(F.col("gender") == C.FEMALE).alias("has_woman"))
    complete = F.col("block").isNotNull() & (F.col("positions") == 3)
    return blocks.groupBy("request_id", "party").agg(
        F.sum("rows").cast("int").alias("candidates"),
        F.count_if(complete).cast("int").alias("blocks"),
        F.count_if(complete & ~F.col("has_woman")).cast("int").alias("blocks_without_woman"))


def approx_distinct_names(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct candidate names per tier (HyperLogLog++)."""
    cands = candidates_job(spark, data_dir)
    return cands.groupBy("tier").agg(
        F.approx_count_distinct(name_key("name"), rsd).cast("double").alias("names_estimate"))
