"""Candidates who probably stand on more than one party list.

Lists spell one person's name in several ways: with or without titles, in
other case, without accents, or with a wrong letter. Entries are compared by the
core of their name, among candidates with the same place of residence.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotaflow.functions._workers import ship_by_value
from quotaflow.functions.text import WHITESPACE_CLASS, collapse_whitespace
from quotaflow.operators.near_text import near_texts
from quotaflow.plans.responses import candidate_records, current_payloads, payload_rows_of
from quotaflow.session import checkpoint_dir
from quotaflow.sources.landing import Landing

_SPACES = WHITESPACE_CLASS[1:-1]
# A word that ends in a full stop, such as an academic title.
ABBREVIATION = rf"[^{_SPACES}]*\.(?=[{_SPACES}]|\z)"
NO_LETTER = rf"[^\p{{L}}{_SPACES}]"


def _decompose(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFD", text), na_action="ignore")


def name_core(name: Column | str) -> Column:
    """A name without what follows its first comma, abbreviated words, accents
    and signs, in upper case with single spaces. It may be empty."""
    plain = F.regexp_replace(F.substring_index(name, ",", 1), ABBREVIATION, "")
    letters = F.regexp_replace(F.pandas_udf(_decompose, StringType())(plain), NO_LETTER, "")
    return collapse_whitespace(F.upper(letters))


def list_entries(responses: DataFrame) -> DataFrame:
    """Distinct entries of the current lists with a known residence and a name
    core: request_id, party, position, name, domicile, core."""
    rows = candidate_records(payload_rows_of(current_payloads(responses)), domicile=True)
    entries = rows.select("request_id", F.upper("party").alias("party"), F.col("list_position").alias("position"),
                          "name", collapse_whitespace("domicile").alias("domicile")).distinct()
    return entries.where("domicile != ''").withColumn("core", name_core("name")).where("core != ''")


def double_entries(entries: DataFrame) -> DataFrame:
    """Pairs of entries on different lists whose cores are equal or near.

    Each distinct core is compared once, however many entries share it."""
    cores = entries.select("domicile", "core").distinct()
    near = near_texts(cores, "domicile", "core")
    pairs = cores.select("domicile", "core", F.col("core").alias("other"), F.lit(0).alias("edits")).unionByName(near) \
        .unionByName(near.select("domicile", F.col("other").alias("core"), F.col("core").alias("other"), "edits"))

    def side(name: str, core: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("request_id", "party", "position", "name")]
        return entries.select("domicile", F.col("core").alias(core), *columns)

    joined = pairs.join(side("first", "core"), ["domicile", "core"]).join(side("second", "other"), ["domicile", "other"])
    in_order = F.struct("first_request_id", "first_party") < F.struct("second_request_id", "second_party")
    return joined.where(in_order).select(
        "domicile", *[c for c in joined.columns if c.startswith(("first_", "second_"))], "edits")


def double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of entries on different party lists that probably are one person."""
    checkpoint_dir(spark)
    return double_entries(list_entries(Landing(spark, data_dir).responses).checkpoint())


ship_by_value(__name__)
