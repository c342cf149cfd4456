"""Vector codes, repeated bytes and ranked search against brute force.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fulgur.llm import ranked_search, repeated_bytes, tables
from fulgur.llm.ranked_search import rank_documents
from fulgur.llm.repeated_bytes import byte_repeats, maximal_repeats, remove_repeated_bytes
from fulgur.llm.vector_codes import EntryTree, fit_codebooks, vector_codes

VECTORS = "vec_id long, vector array<long>, code int"
DOCS = "doc_id long, text string, start int, terms string"


def docs_of(spark, texts):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, 1, "t") for i, text in enumerate(texts)], DOCS)


@pytest.mark.parametrize("scale", [2, 1000, 2 ** 40])
def test_entry_tree_finds_the_nearest_entry(scale):
    draw = np.random.default_rng(1)
    kind = object if scale > 2 ** 30 else float
    entries = draw.integers(-scale, scale, (256, 6)).astype(kind)
    entries[[30, 200]] = entries[7]
    parts = np.concatenate([draw.integers(-scale, scale, (300, 6)).astype(kind), entries])
    squares = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    number, square = EntryTree(entries).nearest(parts)
    assert (number == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_vector_codes_match_plain_k_means(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-50, 50, (200, 6))
    vectors[20:40] = vectors[:20]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], VECTORS)
    books = fit_codebooks(df, parts=2, entries=30, rounds=3)
    parts = [vectors[:, :3], vectors[:, 3:]]
    expected = [part[:30].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for part, book in zip(parts, expected):
        for _ in range(3):
            at = nearest(part, book).argmin(axis=1)
            for i in np.unique(at):
                book[i] = part[at == i].sum(axis=0) // (at == i).sum()
    assert all((a == b).all() for a, b in zip(books, expected))
    rows = sorted(map(tuple, vector_codes(df, books).collect()))
    squares = [nearest(part, book) for part, book in zip(parts, expected)]
    assert rows == [(i, "".join(f"{s[i].argmin():02x}" for s in squares), sum(int(s[i].min()) for s in squares))
                    for i in range(200)]


def test_codes_of_few_and_huge_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert fit_codebooks(none) == [] and vector_codes(none, []).count() == 0
    huge = spark.createDataFrame([(1, [2 ** 62, 0], 1), (2, [-2 ** 62, 0], 1), (2, [-2 ** 62, 0], 1)], VECTORS)
    books = fit_codebooks(huge, parts=1, entries=1)
    row, *_ = vector_codes(huge, books).orderBy("vec_id").collect()
    assert books[0].tolist() == [[-(2 ** 62 // 3) - 1, 0]] and row.error == 2 ** 63 - 1


def without_repeats(texts, size):
    """(doc_id, bytes, removed, spans, digest) by looking at every string."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        text = (text or "").encode()
        covered = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if text[at:at + size] in seen:
                covered[at:at + size] = b"\1" * size
            seen.add(text[at:at + size])
        left = bytes(c for c, gone in zip(text, covered) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        out.append((i, len(text), sum(covered), spans, hashlib.sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("size,letters,common", [(8, "ab", 10_000), (20, "ab", 3), (21, "abc", 10_000), (9, "a", 3)])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, size, letters, common):
    monkeypatch.setattr(repeated_bytes, "COMMON", common)
    rng = random.Random(size)
    texts = [None, "", "a" * 200, "ab" * 90, "é" * 40, "abcdefg" * 9, "\0" * 30, "\0" * 29 + "a", "unique text of no repeat"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(40)]
    texts += [text[:30] + "xyz" + text[20:] for text in texts[9:30]]
    rng.shuffle(texts)
    found = remove_repeated_bytes(docs_of(spark, texts).repartition(3), size).drop("kept").collect()
    assert sorted(map(tuple, found)) == without_repeats(texts, size)


def test_repeats_name_places_of_equal_bytes(spark):
    rng = random.Random(3)
    word = lambda size: "".join(rng.choice("abcdefgh") for _ in range(size))
    passage = word(70)
    texts = [word(50) + passage + word(50) for _ in range(6)] + [passage[5:60]]
    docs = docs_of(spark, texts).selectExpr("doc_id", "cast(text as binary) text")
    places = byte_repeats(docs, 40).collect()
    assert {row.doc_id for row in places} == set(range(1, 7))
    for row in places:
        own, source = (texts[d][s:s + row.length] for d, s in ((row.doc_id, row.start), (row.source_doc, row.source_start)))
        assert own == source and len(own) == row.length >= 40
        assert (row.source_doc, row.source_start) < (row.doc_id, row.start)


def test_maximal_repeats_form_a_tree():
    texts = [b"xabcdeQ", b"yabcdeR", b"zabcdfS"]
    found = {length: sorted(places) for places, length in maximal_repeats(texts, [4, 4, 4], 4)}
    assert found == {4: [(0, 1), (2, 1)], 5: [(0, 1), (1, 1)]}


def test_hashes_of_strings_are_moved_without_their_places(spark):
    docs = spark.createDataFrame([(0, b"a")], "doc_id long, text binary")
    plan = byte_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    by_hash = re.findall(r"hashpartitioning\(least((?:(?!Exchange).)*)", plan, re.DOTALL)
    assert len(by_hash) == 2 and not any("start#" in part for part in by_hash)


def test_documents_delivered_twice_keep_their_bytes(spark):
    docs = docs_of(spark, ["".join(map(str, range(99))), "short"])
    rows = remove_repeated_bytes(docs.unionByName(docs)).collect()
    assert sorted((row.doc_id, row.n_removed) for row in rows) == [(0, 0), (0, 0), (1, 0), (1, 0)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def best_documents(texts, items, k):
    """(item_id, rank, doc_id, score) from a score for every document."""
    runs = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    small = {capital: capital + 32 for capital in range(65, 91)}
    words = {i: found for i, text in enumerate(texts) if (found := [w.translate(small) for w in runs.findall(text or "")])}
    n, total = len(words), sum(map(len, words.values()))
    counts = {i: Counter(found) for i, found in words.items()}
    holders = Counter(word for found in counts.values() for word in found)
    out = []
    for item, text in items:
        scores = Counter()
        for word in {w.translate(small) for w in runs.findall(text or "")} & set(holders):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[word] + 1)))
            for i, found in counts.items():
                size = 10 + 90 * len(words[i]) * n // total
                scores[i] += weight * (1_000_000_000 * found[word] // (1000 * found[word] + 8 * size))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block,width", [(1 << 14, 512), (7, 2)])
def test_ranking_matches_brute_force(spark, monkeypatch, block, width):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "WIDTH", width)
    rng = random.Random(9)
    vocabulary = ["the", "The", "mill", "État", "état", "İ", "x9", "a-b", "日本", "river", "q_r"]
    text = lambda: " ".join(rng.choice(vocabulary[:rng.randrange(1, 12)]) for _ in range(rng.randrange(30)))
    texts = [None, "", "...", "the " * 5000] + [text() for _ in range(80)]
    texts += texts[20:40]
    items = [(i, text()) for i in range(12)] + [(50, None), (51, "unknown words"), (52, "the")]
    asked = spark.createDataFrame(items + items[:2] + [(None, "the")], "item_id long, text string")
    found = rank_documents(docs_of(spark, texts).repartition(3), asked, 5).collect()
    assert sorted(map(tuple, found)) == best_documents(texts, items, 5)


def test_large_rows_are_read_a_few_at_a_time(spark, scratch_dir):
    rows = spark.range(0, 40, 1, 1).selectExpr("id", "randstr(1 << 20, 1) text")
    [path] = tables.stored(rows, "large-rows", **tables.LARGE_ROWS).inputFiles()
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 20 << 20


def test_search_takes_one_block_at_a_time(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(ranked_search, "stored", lambda df, name, **options: sizes.append(
        (name, spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))) or tables.stored(df, name, **options))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    rank_documents(docs_of(spark, ["a b", "b c"]), spark.createDataFrame([(1, "b")], "item_id long, text string"), 3)
    assert sizes[-1] == ("ranked-documents", "1")
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_ranking_of_empty_tables(spark):
    docs = docs_of(spark, ["x"])
    items = docs.selectExpr("doc_id item_id", "text")
    assert rank_documents(docs.limit(0), items, 3).count() == rank_documents(docs, items.limit(0), 3).count() == 0
