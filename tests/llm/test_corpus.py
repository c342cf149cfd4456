"""Corpus operators on small rows against brute force and exact round trips.

All texts, addresses and numbers below are made up for the tests.
"""

import hashlib
import os
import random
import re
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fulgur.llm import jobs, repeated_passages
from fulgur.llm.decontamination import benchmark_hits, without_benchmark
from fulgur.llm.edited_counts import PRE_TOKEN, Edit, PieceCounts, TokenTree, edited_token_counts
from fulgur.llm.fingerprints import simhash
from fulgur.llm.grammar_files import read_document, read_token_files, write_token_files
from fulgur.llm.near_duplicates import fingerprint_links, near_duplicate_groups, one_of_each_group
from fulgur.llm.packing import pack_documents
from fulgur.llm.quality import fit_quality
from fulgur.llm.repeated_passages import remove_repeated_passages
from fulgur.llm.surrogates import FIRST_NAMES, _replaced, replace_personal_data, surrogate_table
from fulgur.llm.toxicity import fit_toxicity
from fulgur.llm.vector_search import scaled_vectors, top_k_products
from fulgur.operators.components import connected_components

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, score string, mentions string"
PASSAGE = " ".join(f"stone{i} river" for i in range(15))
ODD_TEXTS = [None, "", " ", "one", "  two   spaces\n\n here ", "Ça va? l'été", "<|endoftext|>", "x " * 5000,
             PASSAGE, "before " + PASSAGE + " after", PASSAGE, "the " * 60,
             "İstanbul İ aİb <|ENDOFTEXT|> a<|endoftext|>b"]
ODD_SPACES = [f"foo {space}bar{space} baz" for space in "\u00a0\u2002\u2003\u2009\u2028\u202f"]


def docs_of(spark, texts):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, "s", "m") for i, text in enumerate(texts)], DOCS)


@lru_cache
def tokenizer_of(path):
    return Tokenizer.from_file(path)


def ids_of(path, text):
    return np.array([*tokenizer_of(path).encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def count_of_ordinary(text):
    """Token count where special tokens' strings are ordinary text."""
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    texts = ODD_TEXTS + ODD_SPACES
    write_token_files(docs_of(spark, texts), BYTES, path)
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = ids_of(BYTES, text)
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected
    assert (read_document(spark, path, 7)[0] == ids_of(BYTES, ODD_TEXTS[7])).all()


@pytest.mark.parametrize("group_bytes", [500, 16 << 20])
def test_repeated_passages_match_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        covered = [False] * len(words)
        for at in range(len(words) - 7):
            run = tuple(words[at:at + 8])
            if run in seen:
                covered[at:at + 8] = [True] * 8
            seen.add(run)
        left = " ".join(w for w, c in zip(words, covered) if not c)
        expected[i] = (len(words), sum(covered), hashlib.sha256(left.encode()).hexdigest())
    found = remove_repeated_passages(docs_of(spark, texts), window=8).drop("text").collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected


def test_passages_in_another_order_are_kept(spark):
    words = [f"w{i}" for i in range(20)]
    # The same words with two neighbours exchanged are another passage.
    texts = [" ".join(words)] + [" ".join(words[:i] + [words[i + 1], words[i]] + words[i + 2:]) for i in range(19)]
    # With copies, every passage is looked at.
    texts += [text + " end" for text in texts]
    rows = remove_repeated_passages(docs_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(i, 20 * (i >= 20)) for i in range(40)]


def test_rows_delivered_twice_keep_their_words(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = docs_of(spark, [text, "short", text + " more"])
    rows = remove_repeated_passages(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in rows) == [
        (0, 30, 0), (0, 30, 0), (1, 1, 0), (1, 1, 0), (2, 31, 30), (2, 31, 30)]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_search_matches_brute_force(spark, spread):
    draw = np.random.default_rng(3)
    vectors = draw.normal(1, spread, (300, 8)).round(3)
    vectors[7] = vectors[8] = vectors[40]
    vectors[9] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0] * 7 + [float("nan")])]
    whole = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)
    found = top_k_products(whole, whole.where("vec_id % 20 = 0"), 5).collect()
    scaled = np.floor(vectors * 64).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = scaled @ scaled[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_edited_trees_count_like_a_new_encoding():
    counts, rng = PieceCounts(BYTES), random.Random(2)
    parts = ["a", "Bc", " ", "\n", "'", "s", "12", "!", "é", " the"]
    text_of = lambda most: "".join(rng.choice(parts) for _ in range(rng.randrange(most)))
    for _ in range(300):
        text = text_of(25)
        tree = TokenTree(PRE_TOKEN.findall(text), counts)
        for _ in range(4):
            edit = Edit(rng.randrange(len(text) + 1), rng.randrange(6), text_of(5))
            text = text[:edit.start] + edit.added + text[edit.start + edit.removed:]
            tree.apply(edit)
            assert (tree.text, tree.n_tokens) == (text, len(ids_of(BYTES, text)) - 1)


def test_counts_of_odd_texts(spark):
    rows = edited_token_counts(docs_of(spark, ODD_TEXTS), BYTES).collect()
    assert [row.n_tokens for row in sorted(rows)] == list(map(count_of_ordinary, ODD_TEXTS))


def test_packing_keeps_every_token_once(spark):
    rows = pack_documents(docs_of(spark, ODD_TEXTS), WORDS, length=64, open_sequences=3).collect()
    by_doc, by_sequence = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = ids_of(WORDS, ODD_TEXTS[row.doc_id])[row.start:row.start + row.length]
        assert row.start == by_doc.get(row.doc_id, 0) and zlib.crc32(ids.tobytes()) == row.ids_crc32
        by_doc[row.doc_id] = row.start + row.length
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert by_doc == {i: len(ids_of(WORDS, text)) for i, text in enumerate(ODD_TEXTS)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(5)
    prints = list({rng.getrandbits(64) for _ in range(40)})
    for _ in range(160):
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            near ^= 1 << bit
        prints.append(near)
    prints = list(dict.fromkeys(prints))
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"))
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_near_duplicates_of_odd_texts(spark):
    docs = docs_of(spark, ODD_TEXTS).unionByName(docs_of(spark, [None]).selectExpr("null doc_id", "text", "score", "mentions"))
    rows = {row.doc_id: row for row in near_duplicate_groups(docs).collect()}
    assert rows[0].component_id == rows[1].component_id == rows[None].component_id == 0
    assert rows[10].component_id == 8 and rows[3].fingerprint == f"{simhash('one', 4):016x}"
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {0, 3, 8} <= {row.doc_id for row in kept.collect()} and not kept.where("doc_id in (1, 10)").count()


def test_surrogates_are_distinct_and_consistent(spark):
    texts = ["Mail ann.5@post.example.org or call +1 (212) 555-0100.", "ANN.5@POST.EXAMPLE.ORG!! 10.1.2.3",
             "Frau Anna Berg, card 4000123412341234", "no data, version 2.0", None, ""]
    rows = {r.doc_id: r for r in replace_personal_data(docs_of(spark, texts), "key").collect()}
    assert [rows[i].n_replaced for i in range(6)] == [2, 2, 2, 0, 0, 0]
    assert [rows[i].text for i in (3, 4, 5)] == texts[3:]
    first, second = rows[0].text.split()[1], rows[1].text.split("!!")[0]
    assert first.upper() == second and first != "ann.5@post.example.org" and first.endswith(".org")
    assert "+1 (" in rows[0].text and "555-0100" not in rows[0].text
    assert rows[2].text.startswith("Frau ") and "4000123412341234" not in rows[2].text
    small = spark.createDataFrame([(f"10.0.0.{i}",) for i in range(200)] + [(f"+{i}7 5",) for i in range(1, 9)], "entity string")
    table = surrogate_table(small, "key").collect()
    assert len({r.entity for r in table}) == len({r.surrogate for r in table}) == 208
    assert not {r.entity for r in table} & {r.surrogate for r in table}


def test_names_and_numbers_keep_their_surrogates(spark):
    texts = ["Mr. John Fitzgerald Kennedy spoke. Kennedy's car, Fitzgerald Kennedy and Kennedyesque.",
             "Mr. Kennedy met Mr. McDonald, Mrs. O'Brien, Frau Smith-Jones and Dr. J. F. van der Berg.",
             "+1 (212) 555-0100, +1 212-555-0100, 4000 1234 1234 1234, 4000123412341234, 4000-1234-1234-1234",
             "Kennedy airport"]
    rows = {r.doc_id: r for r in replace_personal_data(docs_of(spark, texts), "key").collect()}
    assert [rows[i].n_replaced for i in range(4)] == [3, 5, 5, 0] and rows[3].text == texts[3]
    full = re.fullmatch(r"Mr\. (\w+) (\w+) (\w+) spoke\. (\w+)'s car, (\w+) (\w+) and Kennedyesque\.", rows[0].text)
    john, middle, surname = full.groups()[:3]
    assert full.groups()[3:] == (surname, middle, surname)
    assert not {john, middle, surname} & {"John", "Fitzgerald", "Kennedy"}
    assert rows[1].text.startswith(f"Mr. {surname} met Mr. ")
    assert not re.search("Donald|Brien|Smith|Jones|Berg|J\\. F", rows[1].text) and " van der " in rows[1].text
    numbers = rows[2].text.split(", ")
    digits = [re.sub(r"\D", "", number) for number in numbers]
    assert digits[0] == digits[1] and digits[2] == digits[3] == digits[4] and len(set(digits)) == 2
    assert [re.sub(r"\d", "0", n) for n in numbers] == [re.sub(r"\d", "0", n) for n in texts[2].split(", ")]
    assert digits[0][0] == "1" and digits[0] != "12125550100" and digits[2] != "4000123412341234"


def test_long_words_names_and_domains(spark):
    texts = ["Mr. " + "Ab" * 10_000, "me@" + "a." * 4000 + "org", "Mr. " + "John " * 5000 + "Smith",
             "Mr. Smith " + "and Smith Smith " * 500]
    rows = {row.doc_id: row for row in replace_personal_data(docs_of(spark, texts), "key").collect()}
    assert all(rows[i].n_replaced and rows[i].text != text for i, text in enumerate(texts))
    assert "Smith" not in "".join(row.text for row in rows.values())


def test_plans_do_not_show_the_key(spark, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (
        plans.append(self._df._jdf.queryExecution().toString()), write(self, path))[1])
    found = replace_personal_data(docs_of(spark, ["Mr. Anna B. Berg, ann@post.example.org, 10.1.2.3"]), "own secret")
    assert found.first().n_replaced == 3
    plans.append(found._jdf.queryExecution().toString())
    assert len(plans) > 2 and not any("own secret" in plan for plan in plans)


def test_surrogates_are_keyed_without_a_setting(monkeypatch):
    monkeypatch.delenv(jobs.SURROGATE_KEY_VARIABLE, raising=False)
    assert len(jobs.surrogate_key()) == 64 and jobs.surrogate_key() == jobs.surrogate_key()
    monkeypatch.setenv(jobs.SURROGATE_KEY_VARIABLE, "own")
    assert jobs.surrogate_key() == "own"


def test_first_name_alone(spark):
    text, = (r.text for r in replace_personal_data(docs_of(spark, ["Miss Anna"]), "key").collect())
    assert text.removeprefix("Miss ") in set(FIRST_NAMES["female"]) - {"Anna"}
    empty = spark.range(1).select(_replaced(F.lit(""), F.lit("seed")).alias("text"))
    assert empty.first().text == ""


def test_surrogates_in_any_script(spark):
    mails = ["用户@例子.中国", "王伟@example.com", "иван@почта.рф", "דנה@דואר.קום", "हिन्दी@डाक.भारत", "łuß@ňő.pl",
             "ლალი@ფოსტა.გე", "ひろ@はな.jp", "𐐨𐐩@𐐪𐐫.com", "%@-.-", "٣٤@٥.com"]
    rows = replace_personal_data(docs_of(spark, [f"to {mail} now" for mail in mails]), "key").collect()
    for row in rows:
        old, new = mails[row.doc_id], row.text.removeprefix("to ").removesuffix(" now")
        assert row.n_replaced == 1 and new != old
        if old != "%@-.-":
            assert new.split("@")[0] != old.split("@")[0]
            script = lambda text: [unicodedata.name(c).split()[0].split("-")[0] for c in text if c.isalnum()]
            assert script(new)[:len(script(old))] == script(old)


def test_surrogates_when_short_ones_run_out(spark):
    # All addresses of one small form: no surrogate of the same length is free.
    vowels = spark.createDataFrame([(f"{a}@{b}.org",) for a in "aeiou" for b in "aeiou"] + [("1@2",)], "entity string")
    table = surrogate_table(vowels, "key").collect()
    assert len({r.surrogate for r in table}) == 26 and not {r.entity for r in table} & {r.surrogate for r in table}


def test_edited_benchmark_items_are_found(spark):
    item = "Which stone turns the old mill wheel when seven grey herons cross the frozen lake before noon today?"
    edited = item.replace("grey", "white").replace("old ", "")
    docs = docs_of(spark, ["a b " * 30 + edited + " and on", item.upper(), "Seven herons cross a lake.", None, ""])
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    assert sorted(map(tuple, benchmark_hits(docs, items).collect())) == [(0, 5, 60, 2), (1, 5, 0, 0)]
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == [2, 3, 4]
    assert without_benchmark(docs, items.limit(0)).count() == 5


def test_classifiers_on_held_out_texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8)))
    plain = lambda: [word() for _ in range(40)]
    rude = lambda: (lambda w: w[:20] + ["grobzag" + word()] + w[20:])(plain())
    rows = [(" ".join(make()), label) for _ in range(150) for label, make in ((0, plain), (1, rude))]
    score = fit_toxicity(rows[:240]).scorer()
    assert all((score(text) >= 0.5) == bool(label) for text, label in rows[240:])
    assert abs(score("the women of " + rows[0][0]) - score("the men of " + rows[0][0])) < 0.02
    assert 0 <= score(None) == score("") < 0.5
    junk = [(" ".join(w + "$$$" for w in plain()), 0) for _ in range(150)]
    mixed = [(text, 1) for text, _ in rows[:150]] + junk
    rng.shuffle(mixed)
    scores = fit_quality(mixed[:240]).score([text for text, _ in mixed[240:]] + [None, ""])
    assert np.mean((scores[:-2] >= 0.5) == [label for _, label in mixed[240:]]) > 0.95


def test_empty_tables(spark, scratch_dir):
    docs = docs_of(spark, ["x"]).limit(0)
    assert near_duplicate_groups(docs).count() == remove_repeated_passages(docs).count() == 0
    assert replace_personal_data(docs, "key").count() == pack_documents(docs, WORDS).count() == 0
    write_token_files(docs, BYTES, os.path.join(scratch_dir, "none"))
    assert read_token_files(spark, os.path.join(scratch_dir, "none")).count() == 0
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k_products(none, none, 3).count() == 0
