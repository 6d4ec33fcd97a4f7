"""Recorded responses of the candidate-list endpoint: outcomes, the response
each request stands on, payload rows and their text nodes.

Bodies are the bulk of the data. Decisions about responses are made on a
narrow index (ids, times and an outcome computed on the JVM), and bodies
are touched again only for the responses chosen. Copies of a recorded row
share its ``response_id``; jobs that need one copy per response take the one
at a place that the index names. No body is ever shuffled: chosen responses
are decoded where they lie and cut to the cells that are needed, and only
those are dealt out to the tasks that take candidates out of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.functions import payload as P
from quotaflow.functions.html import text_nodes, with_text_nodes
from quotaflow.functions.text import is_integer_text, strip_whitespace
from quotaflow.operators.latest import latest_keys, one_copy_each, picked, with_place
from quotaflow.session import work_dir
from quotaflow.sources.landing import Landing

USABLE_OUTCOMES = (P.EMPTY, P.USABLE)


def is_usable(outcome: Column | str) -> Column:
    """Usable for candidate extraction: status 200, one JSON value whose
    ``data`` is an array without null or empty rows (an empty array too)."""
    col = F.col(outcome) if isinstance(outcome, str) else outcome
    return col.isin(*USABLE_OUTCOMES)


# Two hashes of a response's data, which tell its contents apart.
CONTENT = ["content", "content_2"]


def response_index(responses: DataFrame, strict: bool = False, contents: bool = False) -> DataFrame:
    """One narrow row per recorded row (copies included): response_id,
    request_id, status, fetched_at, recorded_at, outcome, usable, and
    ``place``, which tells copies apart.

    With ``contents`` it also has the columns ``CONTENT``, the same for
    responses with the same data. With ``strict`` a status-200 JSON body without ``data`` (or with a null
    one) fails the job, naming its request.
    """
    outcome = P.basic_outcome("status", "body")
    usable = is_usable(outcome)
    if strict:
        message = F.concat(F.lit("response without data for request "), F.col("request_id"),
                           F.lit(" (response "), F.col("response_id").cast("string"), F.lit(")"))
        # Kept as the one element of an array, so that bodies are judged once.
        usable = F.get(F.transform(F.array(outcome), lambda found: F.when(
            (found == P.NO_DATA) & P.data_text("body").isNull(), F.raise_error(message).cast("boolean"))
            .otherwise(is_usable(found))), 0)
    return with_place(responses)[0].select("response_id", "request_id", "status", "fetched_at", "recorded_at",
                                           outcome.alias("outcome"), usable.alias("usable"), "place", *[
        F.xxhash64(F.lit(i), P.data_text("body")).alias(c) for i, c in enumerate(CONTENT) if contents])


def latest_usable(index: DataFrame) -> DataFrame:
    """Per request_id the usable response it stands on: greatest fetched_at,
    ties to the greater response_id. Columns: request_id, fetched_at,
    response_id, place."""
    return latest_keys(index.where(F.col("usable")), "request_id", ["fetched_at"], "response_id", carry=["place"])


# Cells of a payload row that hold something about the candidate.
CANDIDATE_CELLS = sorted({cell for cell, _ in (*C.FIELD_POSITIONS.values(), C.DOMICILE_POSITION)})


def _payload(data: Column) -> list[Column | str]:
    return ["response_id", "request_id", "fetched_at", data.alias("data")]


def chosen_payloads(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """The candidates' cells of the chosen responses (response_id, and place
    where one copy is wanted): response_id, request_id, fetched_at, data."""
    data = P.payload_data("body")
    return picked(responses, chosen, "response_id", _payload(data), moved=_payload(P.with_cells(data, CANDIDATE_CELLS)))


def usable_payloads(responses: DataFrame) -> DataFrame:
    """One copy of every usable response: response_id, request_id,
    fetched_at, data."""
    usable = responses.where(is_usable(P.basic_outcome("status", "body")))
    return one_copy_each(usable, "response_id", _payload(P.payload_data("body")))


def current_payloads(responses: DataFrame, strict: bool = True) -> DataFrame:
    """The latest usable response of every request, one copy each."""
    return chosen_payloads(responses, latest_usable(response_index(responses, strict=strict)))


def elements(df: DataFrame, keep: list[str], array: str, place: str, element: str) -> DataFrame:
    """One row per element of ``array``, with its place (from 0).

    An inner explode makes Spark test the array for elements as early as it can,
    even before a join that picks few rows, and so compute it several times."""
    return df.select(*keep, F.posexplode_outer(array).alias(place, element)).where(F.col(place).isNotNull())


def payload_rows_of(payloads: DataFrame) -> DataFrame:
    """One row per element of ``data``: response_id, request_id,
    fetched_at, row_index (from 0), cells."""
    return elements(payloads, ["response_id", "request_id", "fetched_at"], "data", "row_index", "cells")


def _any_null(values) -> Column:
    """OR of null tests, kept out of lambdas so it stays in generated code."""
    out = None
    for v in values:
        out = v.isNull() if out is None else out | v.isNull()
    return out


def _field(nodes: Column, slot: int, node: int) -> Column:
    return F.get(F.get(nodes, slot), node)


def candidate_records(rows: DataFrame, domicile: bool = False) -> DataFrame:
    """Candidate fields of payload rows, strictly: a row with fewer than six
    cells, a missing text node or a non-integer list position fails the
    job naming its request.

    Only the cells that carry a field are parsed. The fields come out of a
    generator, which runs even where only rows are counted, so no use of the
    result skips the check.
    Columns: response_id, request_id, fetched_at, row_index, party,
    district, list_position, name, gender; with ``domicile`` also the place of
    residence, null where it is missing.
    """
    slots = sorted({cell for cell, _ in C.FIELD_POSITIONS.values()})
    min_width = max(slots) + 1
    if domicile:
        slots.append(C.DOMICILE_POSITION[0])
    slot_of = {cell: i for i, cell in enumerate(slots)}
    used = [F.get(F.col("cells"), cell) for cell in slots]
    keep = ["response_id", "request_id", "fetched_at", "row_index", "_width"]
    # Counted first, so that the cells aren't carried along once their tags are marked.
    sized = rows.withColumn("_width", F.size("cells"))
    parsed = with_text_nodes(sized, used, "_nodes").select(*keep, "_nodes")
    raw = {name: _field(F.col("_nodes"), slot_of[cell], node) for name, (cell, node) in C.FIELD_POSITIONS.items()}
    problem = (F.when(F.col("_width") < min_width, F.lit("too few cells"))
               .when(_any_null(raw.values()), F.lit("missing text node"))
               .when(~is_integer_text(raw["list_position"]), F.lit("list position is not an integer")))
    message = F.concat(problem, F.lit(" in request "), F.col("request_id"), F.lit(" (response "),
                       F.col("response_id").cast("string"), F.lit(", row "), F.col("row_index").cast("string"),
                       F.lit(")"))
    residence = [_field(F.col("_nodes"), slot_of[C.DOMICILE_POSITION[0]], C.DOMICILE_POSITION[1]).alias("domicile")] \
        if domicile else []
    fields = F.struct(
        strip_whitespace(raw["party"]).alias("party"),
        strip_whitespace(raw["district"]).alias("district"),
        strip_whitespace(raw["list_position"]).cast("bigint").alias("list_position"),
        strip_whitespace(raw["name"]).alias("name"),
        strip_whitespace(raw["gender"]).alias("gender"), *residence)
    checked = F.when(problem.isNotNull(), F.raise_error(message)).otherwise(fields)
    return parsed.select("response_id", "request_id", "fetched_at", "row_index", F.inline(F.array(checked)))


RAW_COLUMNS = ["request_id", "party", "district", "list_position", "name", "gender"]


def raw_candidates_from(responses: DataFrame) -> DataFrame:
    """One row per candidate of the latest usable response of each request."""
    return candidate_records(payload_rows_of(current_payloads(responses))).select(*RAW_COLUMNS)


def tier_of_request(request_id: Column | str) -> Column:
    """Tier recovered from a request id: first matching pattern wins."""
    col = F.col(request_id) if isinstance(request_id, str) else request_id
    expr = None
    for pattern, tier in C.TIER_FROM_REQUEST:
        expr = F.when(col.like(pattern), F.lit(tier)) if expr is None else expr.when(col.like(pattern), F.lit(tier))
    return expr.otherwise(F.lit(C.TIER_FROM_REQUEST_DEFAULT))


def unified_gender(gender: Column | str) -> Column:
    col = F.col(gender) if isinstance(gender, str) else gender
    return F.when(col == C.MALE_SPACED, F.lit(C.MALE)).otherwise(col)


def clean_candidates(raw: DataFrame, keep_request: bool = False) -> DataFrame:
    """Party upper-cased, tier from the request, gender spelling unified."""
    cols = [F.upper("party").alias("party"), tier_of_request("request_id").alias("tier"), "district",
            "list_position", "name", unified_gender("gender").alias("gender")]
    if keep_request:
        cols = ["request_id", *cols]
    return raw.select(*cols)


# Jobs -----------------------------------------------------------------------

def raw_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of the latest usable response of each requested district."""
    return raw_candidates_from(Landing(spark, data_dir).responses)


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned candidate table (no deduplication)."""
    return clean_candidates(raw_candidates(spark, data_dir))


def payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the data array of every usable response."""
    rows = payload_rows_of(usable_payloads(Landing(spark, data_dir).responses))
    return rows.select("response_id", "request_id", F.col("row_index").cast("int"), "cells")


def html_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text nodes of every cell of every usable response, in document order."""
    rows = payload_rows_of(usable_payloads(Landing(spark, data_dir).responses))
    cells = elements(rows, ["response_id", "row_index"], "cells", "cell_index", "cell")
    nodes = elements(cells.withColumn("nodes", text_nodes("cell")), ["response_id", "row_index", "cell_index"],
                     "nodes", "node_index", "node")
    return nodes.select("response_id", *[F.col(c).cast("int") for c in ("row_index", "cell_index", "node_index")], "node")


def current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response each request stands on, with its number of data rows.

    The row count is taken while the index is built, so bodies are read once."""
    responses = Landing(spark, data_dir).responses
    index = responses.select("request_id", "response_id", "fetched_at",
                             is_usable(P.basic_outcome("status", "body")).alias("usable"),
                             F.size(P.payload_data("body")).cast("int").alias("rows"))
    latest = latest_keys(index.where(F.col("usable")), "request_id", ["fetched_at"], "response_id", carry=["rows"])
    return latest.select("request_id", "response_id", "fetched_at", "rows")


def with_well_formed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name``, true when a payload row would extract: at
    least six ``cells``, every field's text node present and an integer list
    position."""
    slots = sorted({cell for cell, _ in C.FIELD_POSITIONS.values()})
    slot_of = {cell: i for i, cell in enumerate(slots)}
    values = {field: _field(F.col("_nodes"), slot_of[cell], node) for field, (cell, node) in C.FIELD_POSITIONS.items()}
    well_formed = ((F.size("cells") >= max(slots) + 1)
                   & ~_any_null(values.values())
                   & F.coalesce(is_integer_text(values["list_position"]), F.lit(False)))
    return with_text_nodes(rows, [F.get("cells", cell) for cell in slots], "_nodes") \
        .withColumn(name, well_formed).drop("_nodes")


def response_outcomes_from(responses: DataFrame) -> DataFrame:
    """Outcome of every distinct response, ``malformed`` included.

    Bodies are read once. Every recorded row is classified where it lies and
    the rows of usable ones are checked one by one, then folded back per
    response; copies fold into the same result, and what is shuffled is
    narrow.
    """
    basic = P.basic_outcome("status", "body")
    staged = responses.select("response_id", "request_id", "fetched_at", "body", basic.alias("basic"))
    rows = staged.select("response_id", "request_id", "fetched_at", "basic", F.explode_outer(
        F.when(F.col("basic") == P.USABLE, P.payload_data("body"))).alias("cells"))
    checked = with_well_formed(rows, "well_formed").select(
        "response_id", "request_id", "fetched_at", "basic", (F.col("cells").isNull() | F.col("well_formed")).alias("ok"))
    folded = checked.groupBy("response_id", "request_id", "fetched_at", "basic").agg(F.bool_and("ok").alias("ok"))
    return folded.select("response_id", "request_id", "fetched_at",
                         F.when(F.col("ok"), F.col("basic")).otherwise(P.MALFORMED).alias("outcome"))


def quarantine(responses: DataFrame, outcomes: DataFrame, path: str) -> None:
    """Write every response that isn't usable, with its outcome, to a new
    table at ``path``.

    What a response's own columns tell is decided where it lies. Only the
    malformed ones, which look usable until their cells are read, are looked
    up by their ids."""
    columns = responses.columns
    outcome = P.basic_outcome("status", "body")
    refused = one_copy_each(responses.where(outcome != P.USABLE), "response_id", [*columns, outcome.alias("outcome")])
    malformed = outcomes.where(F.col("outcome") == P.MALFORMED).select("response_id")
    found = picked(responses.where(outcome == P.USABLE), malformed, "response_id", columns).dropDuplicates(["response_id"])
    refused.unionByName(found.withColumn("outcome", F.lit(P.MALFORMED))).write.parquet(path)


def response_outcomes(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every distinct response classified by what extraction does with it.

    Responses that aren't usable are written to ``quarantine_path``, by
    default a new folder for each run below the checkpoint folder."""
    responses = Landing(spark, data_dir).responses
    path = quarantine_path or work_dir(spark, f"quarantine/{uuid.uuid4().hex}")
    outcomes = response_outcomes_from(responses).checkpoint()
    quarantine(responses, outcomes, path)
    return outcomes
