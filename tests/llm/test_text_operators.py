"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import io
import itertools
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from millrace.llm import bpe, exact_dedup, licences, near_dedup, packing, simple8b, token_counts, token_files, toxicity, vector_search, warc
from millrace.llm.common import ByteEncoder, WordEncoder, open_vocabulary, tokenizer_path
from millrace.llm.components import smallest_members
from millrace.llm.licence_texts import LICENCES
from millrace.llm.shingles import word_hashes
from tests.conftest import rows_of

ODD_TEXTS = [
    None, "", " ", "  \n ", "a" * 9000, "ab " * 4000, " " * 9000, "x<|endoftext|>y  <|endoftext|>  z", "<|endoftext|>" * 900, "<|endoftext|",
    "ΣΑΣ İstanbul ﬁ Ⅷ ½ é ẞ", "a\x1cb\x1dc d　e\x85f\xa0g", "don't DON'T we'll 123 45.6 !!?? 日本語 текст", "́ x ́", "\x00a\x00 b",
    "\n".join(["  a\t\t b"] * 2000),
]
DOCS = "doc_id long, text string, lang string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], DOCS)


def mixed_texts(n=200, seed=3):
    rng = random.Random(seed)
    signs = ["a", "b", " ", "  ", "\n", "1", "'s", "!", "é", "<|endoftext|>", "<|", "|>", "\t", "Z", "\x1f"]
    return ODD_TEXTS + ["".join(rng.choice(signs) for _ in range(rng.choice([10, 400, 3000]))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_ids():
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("chunk", [64, 300, 8192])
def test_spliced_chunks_count_as_whole_texts(byte_ids, chunk):
    texts = [t or "" for t in mixed_texts()]
    assert token_counts.ChunkCounter(tokenizer_path("byte_bpe_50k.json"), chunk, 8).count(texts) == [len(byte_ids(t)) for t in texts]


def test_token_counts_of_odd_rows(spark, byte_ids):
    rows = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, ODD_TEXTS), tokenizer_path("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(byte_ids(text))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 1024)


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", ByteEncoder), ("word_bpe_49k.json", WordEncoder)])
def test_fast_encoders_equal_the_library(name, kind):
    library, texts = Tokenizer.from_file(tokenizer_path(name)), [t or "" for t in mixed_texts()]
    texts += [" " * 300_000 + "x", "".join(map(chr, range(0x3000))), *(f"x{chr(c)}the 1{chr(c)} {chr(c)}1 {chr(c)}{chr(c)} The{chr(c)}  !{chr(c)}" for c in range(0, 0xD800, 7))]
    encoder = open_vocabulary(tokenizer_path(name))
    assert type(encoder) is kind
    encoder.cache_words = 50
    for start in range(0, len(texts), 500):
        some = texts[start : start + 500]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(some)] == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_bpe_round_trip_equals_the_library(spark, word_library):
    texts = mixed_texts(60)
    coded = bpe.encode_and_decode(documents(spark, texts), tokenizer_path("word_bpe_49k.json"))
    decoded = {r.doc_id: r.text for r in bpe.decode_ids(coded, tokenizer_path("word_bpe_49k.json")).collect()}
    for r in coded.collect():
        ids = word_library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == decoded[r.doc_id] == word_library.decode(ids, skip_special_tokens=False)


def test_exact_groups_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
    assert rows_of(exact_dedup.document_duplicate_groups(spark, odd)) == sorted(con.execute(exact_dedup.DUPLICATE_GROUPS_SQL).fetchall(), key=repr)


def test_exact_dedup_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "A b", "x"), (2, "a B", "y"), (2, "a B", "y"), (None, None, None), (3, "", "z"), (4, "É", "z"), (5, "é", "z")], DOCS)
    docs = docs.selectExpr("*", *(f"lang AS {c}" for c in ("_salt", "n", "_id", "_no_id", "_digest", "_content", "_row")))
    groups = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, salts=3).collect()}
    assert groups == {1: (2, 3, False), 2: (2, 3, True), None: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 5: (5, 1, True)}
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_texts_that_share_a_digest_are_not_merged(spark):
    with pytest.raises(PySparkException, match="share the digest"):
        exact_dedup.duplicate_groups(documents(spark, ["a", "b"]), digest=lambda c: c.substr(2, 1)).collect()


def test_word_hashes_do_not_depend_on_windows():
    data = " ".join(["Word", "wörter", "x" * 70, "\t\n", "y"] * 9).encode()
    whole = word_hashes(data)
    assert len(whole) == 36 and (whole == word_hashes(data.lower())).all()
    for window in (1, 7, 64, 100):
        assert (word_hashes(data, window) == whole).all()


def brute_components(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    label = list(range(len(texts)))
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def near_texts():
    """Two families whose members differ in a few words each, copies, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for size, most in ((60, 12), (8, 4)):
        base = [word() for _ in range(120)]
        for _ in range(size):
            own = list(base)
            for place in rng.sample(range(120), rng.randint(0, most)):
                own[place] = word()
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return [None, "", " \n", "one two", "One TWO", "one", *texts, texts[0], texts[0].upper(), *(" ".join(word() for _ in range(50)) for _ in range(20))]


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    texts = near_texts()
    got = near_dedup.near_duplicates(documents(spark, texts), words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == brute_components(texts, 4, 80)


def test_longer_copies_are_linked_through_what_they_extend(spark):
    """Many of the longer texts are similar only to the one that they extend, and not to the hub of the group."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    copies = [[*base[:place], word(), *base[place + 1 :]] for place in range(4, 116, 2)]
    texts = [" ".join(x) for x in [base, *copies, *([*copy, *(word() for _ in range(12 + i % 17))] for i, copy in enumerate(copies))]]
    got = near_dedup.near_duplicates(documents(spark, texts), words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == brute_components(texts, 4, 80)


def test_near_dedup_keeps_columns_and_clean_documents(spark):
    docs = documents(spark, near_texts()).selectExpr("*", "lang AS hub", "lang AS part")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, k) in brute_components(near_texts(), 5, 80).items() if k}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_without_an_id_go_too(spark):
    base = [f"word{i}" for i in range(60)]
    near, other = " ".join([*base, "more"]), " ".join(reversed(base))
    rows = [(None, near, "a"), (7, " ".join(base), "b"), (None, other, "c"), (None, other + " more", "d"), (None, None, "e"), (8, None, "f")]
    kept = {r.lang for r in near_dedup.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept in ({"b", "c", "e", "f"}, {"b", "d", "e", "f"})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7), (None, 1)], "a long, b long")
    got = {r.id: r.component_id for r in smallest_members(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80}


def test_word_aligned_coding_round_trips():
    rng = np.random.default_rng(1)
    cases = [np.zeros(n, np.uint64) for n in (0, 1, 4096, 4097)] + [np.array([2**64 - 1, 0, 2**60, 2**60 - 1, 2**53 + 1], np.uint64)]
    cases += [rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 64, n).astype(np.uint64) for n in (59, 4096, 30000)]
    for values in cases:
        words, escapes, offsets = simple8b.encode(values)
        assert (simple8b.decode(words, escapes, offsets, len(values)) == values).all()
    assert len(simple8b.encode(np.arange(32768, dtype=np.uint64))[0]) <= 32768 / 4 + 16


def test_token_files_hold_every_document_in_order(spark, word_library):
    rows = [(d, t, "x") for d, t in reversed(list(enumerate(ODD_TEXTS)))] + [(3, "again", "x"), (None, "no id", "x"), (None, None, "x")]
    got = token_files.corpus_token_files(spark.createDataFrame(rows, DOCS), tokenizer_path("word_bpe_49k.json"), end_id=2).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((d for d, _, _ in rows), key=lambda d: -1 if d is None else d)
    at = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids in [word_library.encode(t or "", add_special_tokens=False).ids + [2] for d, t, _ in rows if d == r.doc_id]
        at += len(ids)


def test_damaged_token_file_is_refused():
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.frames(io.BytesIO(b"not a token file")))


def test_packing_places_every_token_once(spark, byte_ids):
    texts = mixed_texts(150) + ["many words here " * n for n in range(0, 900, 30)]
    pieces = packing.pack_documents(documents(spark, texts).repartition(5), tokenizer_path("byte_bpe_50k.json"), end_id=1, length=256, windows=4).collect()
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {d: [i for _, ids in sorted(v) for i in ids] for d, v in docs.items()} == {d: byte_ids(t) + [1] for d, t in enumerate(texts)}
    used = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
        used += at
    assert used > 0.95 * 256 * len(sequences)


def test_vector_search_matches_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{odd}/embeddings.parquet'")
    assert rows_of(vector_search.nearest_embeddings(spark, odd)) == sorted(con.execute(vector_search.NEAREST_EMBEDDINGS_SQL).fetchall(), key=repr)


def test_vector_search_with_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 9)
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-2, 2)) for _ in range(5)]) for i in range(300)] + [(900, None), (901, [None] * 5), (902, [float("nan")] * 5), (None, [1.0] * 5)]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "i long, v array<double>"), "i", "v", scale=1)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(vectors.where("id < 30"), vectors, k=4).collect())
    want = []
    for q, v in rows[:30]:
        best = sorted((-int(sum(a * b for a, b in zip(v, w, strict=True))), i) for i, w in rows[:300] if i != q)[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_archives_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{odd}/pages.parquet'")
    assert rows_of(warc.archived_pages(spark, odd)) == sorted(con.execute(warc.ARCHIVED_PAGES_SQL).fetchall(), key=repr)


def test_archives_round_trip_with_copies_and_any_split(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/ b", long), (3, None, long), (9, "http://c", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (None, "u", "x\r\n\r\ny")]
    records = warc.with_first_copy(spark.createDataFrame(pages, "page_id long, url string, html string"))
    archives = warc.write_archives(records.coalesce(1), f"file://{tmp_path}", archive_bytes=700)
    archives = spark.createDataFrame(archives.collect(), archives.schema)
    assert archives.count() > 1
    for split in (50, 333, 10**6):
        got = {r.page_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(got) == len(pages)
        for page, _, html in pages:
            revisit = page in (5, 9)
            payload = (html or "").encode()
            assert (got[page].record_type, got[page].refers_to, got[page].payload_bytes) == ("revisit" if revisit else "response", 3 if revisit else None, len(payload))
            assert got[page].payload == (None if revisit else payload)


def test_gzip_magic_inside_a_record_is_not_a_start():
    inner = warc.GZIP_MAGIC + b"\x00" * 30
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    data = stored.compress(b"WARC/1.1\r\n\r\n" + inner) + stored.flush()
    assert len(list(warc.members(io.BytesIO(data * 3), 1, 3 * len(data)))) == 2


def test_toxicity_on_held_out_labels(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(duckdb.sql(f"SELECT doc_id, toxic FROM '{path}/labels.parquet'").fetchall())
    rows = [r for r in toxicity.document_toxicity(spark, path).collect() if r.held_out and r.doc_id in labels]
    right = [r.predicted == labels[r.doc_id] for r in rows]
    assert len(rows) > 500 and sum(right) > 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_folding_exceptions_and_odd_texts(spark):
    lexicon = toxicity.Lexicon({toxicity.fold("trash "): 5.0, toxicity.fold("idio"): 4.0}, [toxicity.fold("trash can")], midpoint=1.0)
    texts = ["you tr4sh", "what an іdі0tic idea", "a trash can here", None, "", "fine", "trash " + "word " * 900]
    docs = documents(spark, texts).selectExpr("*", "lang AS toxicity")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs, lexicon).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] == scores[3] == scores[4] == scores[5] == 0 and 0 < scores[6] < 0.5


def test_toxicity_without_labels_keeps_all(spark):
    docs = documents(spark, ["a", None])
    assert toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 2


def test_licences_in_other_typography(spark):
    mit = LICENCES["MIT"]
    texts = [mit, "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(",", ""), mit + " And more.", "RELEASED under the MIT Licence\nbody text", None, "", "x"]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert got == {0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_longer_licences_and_usual_notices(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_data")
    names = sorted(os.listdir(folder))
    whole = [open(os.path.join(folder, name), encoding="utf-8").read() for name in names]
    wrapped = [" ".join(text.split()) for name, text in zip(names, whole, strict=True) if name == "MPL-2.0.txt"]
    terms = whole[names.index("Apache-2.0.txt")].partition("   APPENDIX")[0]
    apache = "# Copyright 2020 Some One\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\nimport os"
    gnu = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */"""
    lines = ["// SPDX-License-Identifier: MIT\nx", "# SPDX-License-Identifier: GPL-2.0+\nx", "# SPDX-License-Identifier: GPL-2.0\nx", "This project is licensed under the MIT License - see the LICENSE file for details\nx"]
    got = {r.doc_id: r for r in licences.scan_licences(documents(spark, [*whole, *wrapped, terms, apache, gnu, *lines])).collect()}
    n = len(whole)
    assert [got[i].licence for i in range(n + 2)] == [*(name.removesuffix(".txt") for name in names), "MPL-2.0", "Apache-2.0"]
    assert [got[i].notices for i in range(n + 2, n + 8)] == [["Apache-2.0"], ["GPL-2.0-or-later"], ["MIT"], ["GPL-2.0-or-later"], ["GPL-2.0-only"], ["MIT"]]
