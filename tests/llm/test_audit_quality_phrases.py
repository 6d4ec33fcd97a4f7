"""Filter audit, quality ranking and collocations against plain statements.

All texts and labels here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from conftest import landing
from quotaflow.llm import collocations, filter_audit, quality_ranking

SCHEMA = "doc_id long, text string, lang string, source string, kept string, part string, total long, phrase string"


def rows_of(texts):
    return [(k, text, lang, "s", "x", "y", 1, "z") for k, text, lang in texts]


def mixed_texts():
    draw = random.Random(3)
    texts = []
    for k in range(240):
        size = draw.choice([0, 3, 60, 100, 140])
        own = [f"{draw.choice('abcdefgh')}{draw.randint(0, draw.choice([3, 400]))}" for _ in range(size)]
        text = " ".join(own)
        if draw.random() < 0.3:
            text = text.upper()
        if draw.random() < 0.3:
            text += " #"
        texts.append((k, text, draw.choice(["en", "de", None, ""])))
    for k in range(240, 300):  # copies, also across languages
        texts.append((k, texts[draw.randint(0, 40)][1], draw.choice(["en", "de", None])))
    return texts + [(300, None, "en"), (301, "", "fr"), (302, "é É A" * 30_000, "fr"), (302, "again", "fr"),
                    (None, "no id", "fr")]


def plain_masks(texts):
    first = {}
    for k, text, _ in texts:
        if k is not None:
            first[text or ""] = min(first.get(text or "", k), k)
    for k, text, lang in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield k, lang or "", {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": k is not None and k > first[text]}


def test_every_order_of_filters_equals_a_replay(spark):
    texts = mixed_texts()
    labels = [(k, k % 3 % 2, int(k % 7 == 0)) for k in range(0, 300, 2)] + [(4, None, None), (None, 1, 1)]
    good, toxic = {k for k, q, _ in labels if k is not None and q}, {k for k, _, t in labels if k is not None and t}
    documents = spark.createDataFrame(rows_of(texts), SCHEMA)
    counts = filter_audit.mask_counts(filter_audit.failure_masks(documents),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(counts, "ABCDE").collect()}

    masks = list(plain_masks(texts))
    parts = {part for _, part, _ in masks}
    assert len(found) == 600 * len(parts)
    for part in parts:
        own = [(k, fails) for k, p, fails in masks if p == part]
        removed, expected = Counter(), {}
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [k for k, fails in left if fails[name]]
                left = [(k, fails) for k, fails in left if not fails[name]]
                removed[name] += len(out)
                expected["".join(order), step] = (
                    len(left), len(out), sum(fails[name] for _, fails in own) - len(out),
                    sum(fails[name] and sum(fails.values()) == 1 for _, fails in own),
                    len(good.intersection(out)), len(toxic.intersection(out)))
        for (order, step), values in expected.items():
            assert found[part, order, step] == (*values, removed[order[step - 1]])


def test_swaps_lead_through_all_orders():
    for size in range(1, 6):
        order, seen = list(range(size)), {tuple(range(size))}
        for place in filter_audit.neighbour_swaps(size):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert seen == set(permutations(range(size)))


def test_without_documents_there_is_nothing_to_audit(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.mask_counts(filter_audit.failure_masks(none), labels), "ABCDE").count() == 0
    assert quality_ranking.fit(none, labels).cut == 0.5
    assert collocations.collocations(none).count() == 0


def test_quality_of_held_out_documents(spark):
    folder = landing("sf0.01")
    found = {r.doc_id: r for r in quality_ranking.document_quality(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    tested = [(found[r.doc_id], r.quality) for r in labels if found[r.doc_id].held_out]
    assert len(tested) > 80
    assert sum(row.predicted == quality for row, quality in tested) >= 0.95 * len(tested)
    good, bad = ([row.score for row, quality in tested if quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.98 * len(good) * len(bad)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())


def test_quality_of_odd_texts(spark):
    texts = [(1, None, None), (2, "", None), (3, "A calm line.\n" * 50_000, None), (4, "!! ** !!", None),
             (4, "!! ** !!", None), (5, "A calm line of words.", None)]
    documents = spark.createDataFrame(rows_of(texts), SCHEMA)
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, 1), (5, 0), (None, 0), (1, None)], "doc_id long, quality int")
    ranking = quality_ranking.fit(documents, labels)
    found = documents.select("doc_id", quality_ranking.score_of(ranking).alias("score")).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == 6 and score[1] == score[2] and score[5] > 0.5 > score[4]
    only_good = quality_ranking.fit(documents, labels.where("quality = 1"))
    assert {r[0] for r in documents.select(quality_ranking.score_of(only_good)).collect()} == {1.0}


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts: those of one kind shout, and only a few of many are bad.
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 100 = 7, 'BUY!! NOW!! ' || id, 'A calm line of words, number ' || id) AS text")
    labels = documents.selectExpr("doc_id", "IF(doc_id % 100 = 7, 0, 1) AS quality")
    rows = documents.selectExpr("doc_id", "doc_id % 100 != 7 AS good", "array(float(doc_id)) AS features")
    blocks = quality_ranking.dealt(rows, "doc_id", 5940, 60).collect()
    assert sorted(f[0] for b in blocks for f, c in zip(b.features, b.counts) if c) == list(range(6000))
    assert all(len(set(b.good)) == 2 for b in blocks)
    ranking = quality_ranking.fit(documents, labels)
    scores = documents.select("doc_id", quality_ranking.score_of(ranking).alias("score"))
    assert scores.where("(score < 0.5) != (doc_id % 100 = 7)").count() == 0


def plain_collocations(texts, longest, least, best):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]],
                                             found[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("shard_words", [150, 1_000_000])
def test_collocations_equal_a_count_of_all_phrases(spark, shard_words):
    draw = random.Random(5)
    stock = "a a a b B c d é ﬁ 𝄞   x<y new york new york city".split(" ")
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "]
    texts = [(k, "".join(draw.choice(stock) + draw.choice(ends) for _ in range(draw.randint(0, 60))),
              draw.choice(["en", "en", "en", "de", None, "und"])) for k in range(200)]
    texts += [(900, None, "en"), (901, "", "en"), (902, " .\n", "fr"), (903, "la la la la la la", "en"), texts[7], texts[7],
              (904, "one and the same " * 2000, "de")]
    documents = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    found = collocations.collocations(documents, least=12, best=40, shard_words=shard_words).collect()
    assert sorted(map(tuple, found)) == plain_collocations(texts, 5, 12, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, first, last, total = 3 * 10 ** 9 + 1, 4 * 10 ** 9 + 7, 5 * 10 ** 9 + 3, 9 * 10 ** 12 + 11
    row = spark.createDataFrame([(a, total, first, last)], "a long, total long, first1 long, last1 long")
    cut = row.select(collocations.lowest_cut(2).alias("cut")).first().cut
    assert tuple(cut) == (1000 * a * total // (first * last), 1, first, last)
