"""Lexical search, spelling variants and token files against plain Python."""

import io
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from churnlens.llm.lexical_search import rank_documents
from churnlens.llm.queries import WORD_VOCABULARY, vocabulary_path
from churnlens.llm.spelling import count_words, group_variants, near_words, one_edit_apart
from churnlens.llm.token_files import FRAME, TokenFile, TokenFileWriter, WordEncoder, read_token_files, write_token_files

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_ranking(rows, items, top):
    docs = [(i, [t.translate(SMALL) for t in TERM.findall(text or "")]) for i, text in rows]
    total, length = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    holding = {}
    for _, terms in docs:
        for t in set(terms):
            holding[t] = holding.get(t, 0) + 1
    out = []
    for item, text in items:
        found = []
        for i, terms in docs:
            m = 25 + 75 * len(terms) * total // max(length, 1)
            score = 0
            for t in TERM.findall(text):
                tf = terms.count(t.translate(SMALL))
                if tf:
                    w = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t.translate(SMALL)] + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                found.append((-score, i is None, i or 0))
        out += [(item, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_ranking_matches_plain_scores(spark, documents, block_bytes):
    draw = random.Random(4)
    words = ["Alpha", "beta", "Gämma", "δέλτα", "x1", "42", "the", "of", "ÉTÉ", "été"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(300)]
    rows += [(1000 + i, "the of beta") for i in range(30)] + [(None, "the of beta"), (7, "the-of_beta"), (2000, None), (2001, ""), (2002, "…"), (2003, "alpha " * 300_000)]
    items = [(1, "the alpha beta"), (2, "of of of x1!"), (3, "nothing here"), (4, "ÉTÉ 42 gämma"), (5, "")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = rank_documents(documents(rows), table, top=10, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_ranking(rows, items, 10)


def test_ranking_without_documents_or_items(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([]), items).collect() == []
    assert rank_documents(documents([(1, "a")]), items.limit(0)).collect() == []


def distance_one(a, b):
    edits = {a[:k] + a[k + 1:] for k in range(len(a))}
    letters = set(b)
    edits |= {a[:k] + c + a[k:] for k in range(len(a) + 1) for c in letters} | {a[:k] + c + a[k + 1:] for k in range(len(a)) for c in letters}
    return a != b and b in edits


def test_one_edit_apart():
    draw = random.Random(1)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 6))) for _ in range(120)}
    assert all(one_edit_apart(a, b) == distance_one(a, b) for a in words for b in words if a != b)


@pytest.mark.parametrize("block", [20_000, 40])
def test_variants_match_all_pairs(spark, block):
    draw = random.Random(2)
    words = {"".join(draw.choices("eainrtsz", k=draw.randrange(4, 7))) for _ in range(400)} | {"x" * 5000, "x" * 5001}
    counts = {w: draw.choice([2, 3, 30, 400, 4000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {w: [v for v in words if distance_one(w, v)] if len(w) < 9 else [v for v in words if len(v) > 9 and v != w] for w in words}
    found = sorted((r.word, r.near, r.near_n) for r in near_words(table, block).collect())
    assert found == sorted((w, v, counts[v]) for w, vs in near.items() for v in vs)
    if block > 1000:
        form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
        form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

        def root(w):
            return root(form[w]) if w in form else w

        want = {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in words}
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(table).collect()} == want


def test_words_are_counted_over_whole_texts(documents):
    rows = [(1, "Straßen STRAßEN short\nÉcoles-écoles"), (2, None), (3, ""), (4, "straßen " * 200_000), (4, "écolesétrange")]
    assert {r.word: r.n for r in count_words(documents(rows), least_letters=6).collect()} == {"straßen": 200_002}
    assert count_words(documents([])).collect() == []


def encoder():
    return Tokenizer.from_file(vocabulary_path(name=WORD_VOCABULARY))


def test_words_are_encoded_like_whole_texts():
    # invented text in many scripts, with marks and special tokens in odd places
    draw = random.Random(6)
    parts = ["don't", "'S", "x.'s", "Ünïcode", "ét", "ΑΣ", "ΑΣ.", "１２", "<|endoftext|>", "a<|startoftext|>b", "　", "\xa0", "\x1c", "\x85", "\n\n", "\t", "日本語", "🙂🙂", "İ",
             "0x1F", "...", "—", "ﬁn", "×", "́", "\0", "ß", "﻿", "​", "\x7f"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", "", " "]) for _ in range(draw.randrange(1, 12))) for _ in range(3000)]
    plain = encoder()
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert WordEncoder(plain, memory=50).encode([t.encode() for t in texts]) == want


def test_token_files_read_in_part():
    out, draw = io.BytesIO(), np.random.default_rng(0)
    sizes = [1, 5, FRAME // 4, FRAME // 4 + 1, 3, FRAME // 2, FRAME, 0, 70_000, 9, 9]
    docs = [draw.integers(0, 1 << 32, n, dtype="<u4").tobytes() for n in sizes]
    writer = TokenFileWriter(out, pa.int64())
    for k, tokens in enumerate(docs):
        writer.add(k or None, tokens)
    assert writer.close() == sum(sizes)
    file = TokenFile(io.BytesIO(out.getvalue()))
    assert file.ids.to_pylist() == [None, *range(1, len(docs))] and [file.tokens(k) for k in reversed(range(len(docs)))] == docs[::-1]
    stream = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True)
    assert stream.read() == b"".join(docs)
    damaged = bytearray(out.getvalue())
    damaged[int(file.packed[1]) + 40] ^= 1
    damaged = TokenFile(io.BytesIO(bytes(damaged)))
    assert damaged.tokens(0) == docs[0]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        [damaged.tokens(k) for k in range(len(docs))]


def test_documents_come_back_from_token_files(spark, documents, tmp_path):
    rows = [(i, f"Word {i} " * (i % 7)) for i in range(60)] + [(None, "no id"), (70, None), (70, "same id"), (70, "same id"), (71, "long text " * 200_000)]
    folder = f"{tmp_path}/tokens"
    write_token_files(documents(rows).repartition(5), folder, vocabulary_path(name=WORD_VOCABULARY))
    plain = encoder()
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, *range(60), 70, 70, 70, 71]
    start, texts = 0, {}
    for r in found:
        assert r.start == start
        start += len(r.tokens) // 4
        texts.setdefault(r.id, []).append(bytes(r.tokens))
    for i in texts:
        want = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for j, t in rows if i == j]
        assert sorted(texts[i]) == sorted(want)
    some = read_token_files(spark, folder, [3, 71, 999]).collect()
    assert {r.id: bytes(r.tokens) for r in some} == {i: texts[i][0] for i in (3, 71)}
    assert read_token_files(spark, folder, []).collect() == []
    assert os.listdir(folder)
    write_token_files(documents([]), f"{tmp_path}/none", vocabulary_path(name=WORD_VOCABULARY))
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
