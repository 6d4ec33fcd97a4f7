"""How candidate lists changed over the crawl.

``candidate_list_changes`` compares each usable response with the one
before it for the same request. Responses are linked within days and then
across them (see ``operators.sequence``), so the request that is polled all
the time spreads over many tasks. Only pairs whose data differ are expanded
to candidates.

``quota_status_history`` replays the quota groups as known at the end of
each day. A request's responses are first reduced to the last usable one
of each day (a map-side combined aggregate); a request then has at most one
row per day, so ordering those rows per request is bounded by the number
of days, not by how often the request was polled.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.operators.latest import latest_keys
from quotaflow.operators.quota import required_count
from quotaflow.operators.sequence import with_previous
from quotaflow.plans.audits import utc_date
from quotaflow.plans.quota import key_district
from quotaflow.functions.payload import basic_outcome, data_text
from quotaflow.plans.responses import (CONTENT, candidate_records, chosen_payloads, is_usable, payload_rows_of,
                                       response_index, tier_of_request, unified_gender)
from quotaflow.session import checkpoint_dir
from quotaflow.sources.landing import Landing

TUPLE_COLUMNS = ["party", "list_position", "name", "gender"]


def list_changes_from(responses: DataFrame) -> DataFrame:
    """Candidates added or removed between consecutive usable responses.

    A digest of ``data`` tells which pairs can differ; only their bodies are
    decoded. Each candidate tuple plays two roles: the new side of the pair
    (previous, itself) and the old side of the pair (itself, next). Grouping
    on (pair, tuple) then tells added tuples (new side only) from removed
    ones (old side only) in a single shuffle; copies of a response fold into
    the same groups.
    """
    checkpoint_dir(responses.sparkSession)
    digests = responses.where(is_usable(basic_outcome("status", "body"))).select(
        "request_id", "fetched_at", "response_id", F.sha2(data_text("body"), 256).alias("digest")).distinct().checkpoint()
    linked = with_previous(digests, "request_id", ["fetched_at"], "response_id", utc_date("fetched_at"))
    before = digests.select(F.col("response_id").alias("previous_id"), F.col("digest").alias("previous_digest"))
    pairs = (linked.join(before, "previous_id").where(F.col("digest") != F.col("previous_digest"))
             .select("request_id", "fetched_at", "response_id", "previous_id").checkpoint())
    roles = pairs.select(F.col("response_id").alias("member"), F.col("response_id").alias("pair"),
                         F.lit(True).alias("new")).unionByName(
        pairs.select(F.col("previous_id").alias("member"), F.col("response_id").alias("pair"),
                     F.lit(False).alias("new")))
    rows = candidate_records(payload_rows_of(chosen_payloads(responses, roles.select(F.col("member").alias("response_id")))))
    tuples = rows.select(F.col("response_id").alias("member"), *TUPLE_COLUMNS)
    sides = tuples.join(roles, "member").groupBy("pair", *TUPLE_COLUMNS).agg(
        F.bool_or("new").alias("in_new"), F.bool_or(~F.col("new")).alias("in_old"))
    changed = sides.where(F.col("in_new") != F.col("in_old")).select(
        F.col("pair").alias("response_id"), F.when(F.col("in_new"), "added").otherwise("removed").alias("change"),
        *TUPLE_COLUMNS)
    return changed.join(pairs.select("response_id", "request_id", "fetched_at"), "response_id") \
        .select("request_id", "response_id", "fetched_at", "change", *TUPLE_COLUMNS)


def candidate_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates added or removed between consecutive usable responses of
    the same request."""
    return list_changes_from(Landing(spark, data_dir).responses)


HISTORY_FIRST_DAY = dt.date(2023, 8, 19)
HISTORY_LAST_DAY = dt.date(2023, 10, 2)


def quota_history_from(responses: DataFrame, first_day: dt.date = HISTORY_FIRST_DAY,
                       last_day: dt.date = HISTORY_LAST_DAY, share: Decimal = C.WOMEN_SHARE) -> DataFrame:
    """Per day and tier: quota groups and passing groups as known at the end
    of the day. Most crawls repeat the lists of the one before, so each distinct
    content of a request is decoded once, for all days on which it held."""
    checkpoint_dir(responses.sparkSession)
    index = response_index(responses, strict=True, contents=True).where(F.col("usable")).withColumn(
        "day", utc_date("fetched_at"))
    daily = latest_keys(index, ["request_id", "day"], ["fetched_at"], "response_id", carry=["place", *CONTENT])
    following = Window.partitionBy("request_id").orderBy("day")
    spans = daily.withColumn("next_day", F.lead("day").over(following))
    first, last = F.lit(first_day), F.lit(last_day)
    start = F.greatest(F.col("day"), first)
    end = F.least(F.coalesce(F.date_sub("next_day", 1), last), last)
    # A request has one response for each day at most, so its days are few.
    valid = spans.where(start <= end).groupBy("request_id", *CONTENT).agg(
        F.min("response_id").alias("response_id"), F.min_by("place", "response_id").alias("place"),
        F.flatten(F.collect_list(F.sequence(start, end))).alias("days")).checkpoint()

    rows = candidate_records(payload_rows_of(chosen_payloads(responses, valid)))
    per_response = rows.groupBy(
        "response_id", F.upper("party").alias("party"), tier_of_request("request_id").alias("tier"),
        key_district().alias("district")).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(unified_gender("gender") == C.FEMALE).alias("women"))
    dated = per_response.join(valid, "response_id").select(
        "party", "tier", "district", "candidates", "women", F.explode("days").alias("day"))
    groups = dated.groupBy("day", "party", "tier", "district").agg(
        F.sum("candidates").alias("candidates"), F.sum("women").alias("women"))
    passing = F.col("women") >= required_count("candidates", share)
    return groups.groupBy("day", "tier").agg(F.count(F.lit(1)).alias("lists"), F.count_if(passing).alias("passing"))


def quota_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and tier, party lists meeting the women requirement by the
    data known at the end of that day."""
    return quota_history_from(Landing(spark, data_dir).responses)
