"""The response archive, double registrations and ballots of areas, each
against a plain statement of what it returns."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import landing

from quotaflow.operators.lookup import with_lookup
from quotaflow.operators.near_text import near_texts
from quotaflow.outputs import Output
from quotaflow.plans import archive, registrations
from quotaflow.plans.responses import candidate_records, current_payloads, payload_rows_of
from quotaflow.sources.landing import RESPONSES_SCHEMA, Landing


def edit_distance(a: str, b: str, limit: int = 1000) -> int:
    """The number of edits, or some number above ``limit`` if there are more."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        if min(row) > limit:
            break
    return row[-1]


def test_lookup_keeps_every_row_and_null_keys(spark):
    rows = spark.createDataFrame([("a", i) for i in range(3000)] + [("b", 1), ("c", 2), (None, 3)], "key string, id int")
    found = with_lookup(rows, spark.createDataFrame([("a", 7), ("b", 8)], "key string, value int"), "key", "id")
    assert Counter((r.key, r.value) for r in found.collect()) == {("a", 7): 3000, ("b", 8): 1, ("c", None): 1, (None, None): 1}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_restores_every_response(spark, scratch, name):
    responses = Landing(spark, landing(name)).responses
    output = Output(spark, scratch)
    index = {r.response_id: r.body_id for r in archive.response_archive(spark, landing(name), scratch).collect()}
    whole = {tuple(r) for r in responses.collect()}
    at = responses.columns.index("body")
    first = {}
    for row in sorted(whole, key=lambda row: row[0]):
        first.setdefault(row[at], row[0])
    assert index == {row[0]: None if row[at] is None else first[row[at]] for row in whole}
    back = archive.archived_responses(output).select(responses.columns).collect()
    assert len(back) == len(whole) and {tuple(r) for r in back} == whole
    assert output.table("bodies").count() == len(first.keys() - {None}) < len(whole)


def test_archive_tells_similar_bodies_apart(spark, scratch):
    bodies = ["", " ", None, "é", "é", "É", "", None, " "]
    rows = [(i, f"r{i % 2}", 200, body, None, None, None) for i, body in enumerate(bodies, 5)]
    output = Output(spark, scratch)
    found = archive.write_archive(spark.createDataFrame(rows + rows[:3], RESPONSES_SCHEMA), output).collect()
    assert {r.response_id: r.body_id for r in found} == {
        5: 5, 6: 6, 7: None, 8: 8, 9: 9, 10: 10, 11: 5, 12: None, 13: 6} and len(found) == 9
    empty = archive.write_archive(spark.createDataFrame([], RESPONSES_SCHEMA), output)
    assert empty.count() == 0 == archive.archived_responses(output).count()


def test_mismatches_name_lost_changed_and_repeated_rows(spark):
    wanted = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "id int, digest string")
    found = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x")], "id int, digest string")
    assert {tuple(r) for r in archive.mismatches(wanted, found).collect()} == {
        (1, "a", 1, 2), (3, "c", 1, 0), (3, "x", 0, 1), (4, "d", 1, 0)}


@pytest.mark.parametrize("tolerance", [3, 8])
def test_near_texts_equal_a_search_through_all_pairs(spark, tolerance):
    chance, texts = random.Random(tolerance), set()
    for size in [1, 2, 6, 7, 8, 9, 15, 16, 17, 24, 31, 40] * 4:
        text = "".join(chance.choices("ABÉ \U00010400", k=size))
        texts.add((chance.choice("xy"), text))
        for edits in range(1, 7):
            for _ in range(edits):
                at = chance.randrange(len(text) + 1)
                text = text[:at] + chance.choice(["", "A", "B"]) + text[at + chance.randrange(2):] or "A"
            texts.add((chance.choice("xy"), text))
    want = {}
    for (group, a), (other_group, b) in combinations(sorted(texts), 2):
        edits = edit_distance(a, b) if group == other_group else len(a + b)
        if edits * tolerance <= max(len(a), len(b)):
            want[group, frozenset((a, b))] = edits
    found = near_texts(spark.createDataFrame(sorted(texts), "place string, name string"), "place", "name", tolerance).collect()
    assert len(found) == len(want) > 30 and max(want.values()) > 2
    assert {(r.place, frozenset((r.name, r.other))): r.edits for r in found} == want


def test_name_cores(spark):
    # Names made up for the test.
    cores = {"H. Tigan": "TIGAN", "Dr. PU'RKE, S.Ag.": "PURKE", "José  Ma.ri  a.": "JOSE MARI", "M.Si.": "", ", S.E.": "",
             "A.B C": "AB C", "": "", None: None, "Ana-Maria Ñ": "ANAMARIA N", "straße 12": "STRASSE"}
    rows = spark.createDataFrame([(n,) for n in cores], "name string").select("name", registrations.name_core("name"))
    assert dict(map(tuple, rows.collect())) == cores


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_double_registrations_equal_a_search_through_all_pairs(spark, name):
    def core(text):
        words = [w for w in text.split(",")[0].split() if not w.endswith(".")]
        letters = unicodedata.normalize("NFD", " ".join(words))
        return " ".join("".join(c for c in letters if c.isalpha() or c.isspace()).upper().split())

    rows = candidate_records(payload_rows_of(current_payloads(Landing(spark, landing(name)).responses)), domicile=True)
    places = defaultdict(set)
    for r in rows.collect():
        if r.domicile and r.domicile.split() and core(r.name):
            places[" ".join(r.domicile.split())].add((r.request_id, r.party.upper(), r.list_position, r.name))
    want = Counter()
    for place, entries in places.items():
        for a, b in combinations(sorted(entries), 2):
            x, y = core(a[3]), core(b[3])
            limit = max(len(x), len(y)) // 8
            if a[:2] != b[:2] and abs(len(x) - len(y)) <= limit and (edits := edit_distance(x, y, limit)) <= limit:
                want[place, *a, *b, edits] += 1
    found = Counter(map(tuple, registrations.double_registrations(spark, landing(name)).collect()))
    assert found == want and (want or name != "odd")
