"""The corpus jobs over a folder with nulls, repeated rows and repeated ids,
against plain statements of what they return."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from conftest import landing
from quotaflow.llm import (digest_index, frames, language, main_text, near_duplicates, packing, pieces, secrets,
                           sharding, warc)


@pytest.fixture(scope="module")
def folder():
    return landing("odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def rows(df):
    return Counter(map(tuple, df.collect()))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_scan(spark, folder, documents):
    patterns = {
        "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                  r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 12, "access": 18, "hex": 16}
    want = Counter()
    for doc_id, text in documents:
        found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, text) if len(m[1]) >= least[kind]]
        counts = Counter(i for _, i, _ in found)
        want[doc_id, counts[0], counts[1], counts[2], sha(",".join(s for *_, s in sorted(found)))] += 1
    found = secrets.scan_corpus(spark, folder)
    assert rows(found.select(found.columns[:5])) == want
    for row in found.collect():
        base = [s for s in row.spans.split(",") if s and not s.startswith("random")]
        assert sha(",".join(base)) == row.base_sha256


def test_piece_round_trip(spark, folder, documents):
    model = sentencepiece.SentencePieceProcessor(model_file=frames.tokenizer_file(pieces.MODEL))
    want = Counter()
    for doc_id, text in documents:
        ids = model.encode(text, add_eos=True)
        want[doc_id, len(ids), sha(" ".join(map(str, ids))), sha(model.decode(ids))] += 1
    assert rows(pieces.piece_round_trip(spark, folder)) == want


def test_exact_duplicates(spark, folder, documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    want = Counter((k, min(ids), len(ids), k == min(ids), sha(text)) for text, ids in groups.items() for k in ids)
    assert rows(digest_index.exact_duplicates(spark, folder)) == want


def test_languages(spark, folder, documents):
    found = language.document_languages(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(k for k, _ in documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)


def test_packed_corpus(spark, folder, documents):
    model = tokenizers.Tokenizer.from_file(frames.tokenizer_file("byte_bpe_50k.json"))
    texts, want = defaultdict(list), Counter()
    for doc_id, text in documents:
        texts[doc_id].append([*model.encode(text, add_special_tokens=False).ids, 1])
    sequences = defaultdict(list)
    for r in packing.pack_corpus(spark, folder).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        want[r.doc_id] += r.length
        assert any(len(ids) == r.doc_tokens and r.ids_crc32 == zlib.crc32(b"".join(
            i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length])) for ids in texts[r.doc_id])
    assert want == {k: sum(map(len, ids)) for k, ids in texts.items()}
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    newest = {}
    for page_id, html in pages:
        newest[html] = max(newest.get(html, page_id), page_id)
    want = Counter()
    for page_id, html in pages:
        revisit = len(html) >= 1000 and newest[html] != page_id
        want[page_id, len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response",
             newest[html] if revisit else None] += 1
    found = warc.archive_pages(spark, folder)
    assert rows(found.select(found.columns[:5])) == want


def test_page_texts(spark, folder):
    found = main_text.page_texts(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) and r.text == " ".join(r.text.split()) for r in found)


def test_sharded_documents(spark, folder, documents):
    found = sharding.shard_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (k, len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in documents)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.law for r in found} == {"key"} and all(r.grown_shard in (r.shard, 8) for r in found)
