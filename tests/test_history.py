"""Changes between consecutive responses, against a plain statement of them."""

from collections import defaultdict

import plain_rules as rules
from conftest import landing
from pyspark.sql import functions as F
from quotaflow.plans.history import list_changes_from
from quotaflow.plans.responses import candidate_records, payload_rows_of, response_index, usable_payloads
from quotaflow.sources.landing import Landing


def plain_changes(responses):
    """Sets of candidates of each usable response, compared in order."""
    order = response_index(responses).where("usable").select("request_id", "fetched_at", "response_id").distinct().collect()
    sets = defaultdict(set)
    for r in candidate_records(payload_rows_of(usable_payloads(responses))).collect():
        sets[r.response_id].add((r.party, r.list_position, r.name, r.gender))
    found, before = [], {}
    for request, at, response in sorted(map(tuple, order)):
        if request in before:
            old, new = sets[before[request]], sets[response]
            found += [(request, response, at, "added", *t) for t in new - old]
            found += [(request, response, at, "removed", *t) for t in old - new]
        before[request] = response
    return found


def test_list_changes_also_with_large_ids(spark):
    responses = Landing(spark, landing("sf0.001")).responses
    want = plain_changes(responses)
    assert want and rules.multiset(map(tuple, list_changes_from(responses).collect())) == rules.multiset(want)
    shifted = responses.withColumn("response_id", F.col("response_id") + (1 << 60))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = list_changes_from(shifted).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert rules.multiset((r[0], r[1] - (1 << 60), *r[2:]) for r in got) == rules.multiset(want)
