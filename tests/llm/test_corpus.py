"""Packing, sharding, mixing, vector search and the text classifiers."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnlens.llm import language_id, mixing, quality, toxicity
from churnlens.llm.packing import closest_fill, pack_documents
from churnlens.llm.queries import vocabulary_path
from churnlens.llm.sharding import Permutation, assign_shards
from churnlens.llm.vector_search import nearest_neighbours


def test_closest_fill_matches_all_subsets():
    draw = random.Random(3)
    for _ in range(200):
        pieces = [draw.randrange(1, 40) for _ in range(draw.randrange(1, 9))]
        counts = {n: pieces.count(n) for n in pieces}
        take = closest_fill(counts, 60)
        sums = {max(pieces)}
        rest = sorted(pieces)[:-1]
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 60}
        assert all(0 < k <= counts[n] for n, k in take.items()) and take[max(pieces)]
        assert sum(n * k for n, k in take.items()) == max(sums)


def test_packed_tokens_rebuild_every_document(documents):
    rows = [(1, "Hello world"), (2, None), (3, ""), (4, "long text é日本 " * 400), (4, "repeated id"), (5, "x <|endoftext|>")] + [(i, "few words " * i) for i in range(10, 60)]
    pieces = pack_documents(documents(rows), vocabulary_path(), capacity=256, pool_tokens=2000).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    whole = {}
    for p in sorted(pieces, key=lambda p: p.start):
        whole.setdefault((p.doc_id, p.doc_tokens), []).extend(p.tokens)
    assert sorted((i, tuple(t)) for (i, _), t in whole.items()) == want
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(p.tokens)
    assert max(sequences.values()) <= 256
    assert pack_documents(documents([]), vocabulary_path()).collect() == []


def test_very_long_white_space_is_packed(documents):
    rows = [(1, "a b" + " " * 2_000_000 + "c"), (2, "d" + "\n" * 150_000), (3, " \t" * 60_000 + "\u3000" * 120_000 + ".")]
    whole = {}
    for p in sorted(pack_documents(documents(rows), vocabulary_path()).collect(), key=lambda p: p.start):
        whole.setdefault(p.doc_id, []).extend(p.tokens)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(whole[i] == plain.encode(t, add_special_tokens=False).ids + [1] for i, t in rows) and len(whole) == 3


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_permutation_is_one_to_one_and_reversible(size):
    order = Permutation(size, seed=9)
    places = order.places(np.arange(size))
    assert sorted(places.tolist()) == list(range(size))
    assert order.numbers(places).tolist() == list(range(size))


def test_shards_are_even_and_repeatable(spark):
    rows = spark.createDataFrame([(i // 2 if i else None, i) for i in range(101)], "doc_id long, shard long")
    first, again = (sorted(map(tuple, assign_shards(r, "doc_id", 7).select("row_number", "doc_id", "shard", "slot").collect()))
                    for r in (rows, rows.repartition(5)))
    assert first == again and [r[0] for r in first] == list(range(101))
    slots = {}
    for _, _, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} <= {14, 15}


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 50 = 0"), block=64).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        scores = (unit @ unit[q]).round(9)
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in want]
    assert not got
    assert nearest_neighbours(table.filter("vec_id > 800"), table).collect() == []


def test_rates_reach_the_target_shares(spark):
    # invented words of two made-up languages
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice(["ba", "bo", "bu"] if i % 4 else ["ki", "ke", "ka"]) for _ in range(50)), "b" if i % 4 else "k") for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None, None), (101, "", None)], "doc_id long, text string, lang string")
    rates = mixing.mixing_rates(docs, docs, {"b": 1, "k": 1, "none": 5}).collect()
    total = {d: sum(r.tokens * r.rate for r in rates if r.domain == d) for d in "bk"}
    assert len(rates) == 82 and total["b"] == pytest.approx(total["k"], rel=0.05) and min(r.rate for r in rates) > 0.95
    mixed = mixing.apply_rates(docs, mixing.mixing_rates(docs, docs, {"b": 1, "k": 1})).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in mixed}["k"] > 45
    assert {r.lang_pred for r in language_id.identify_languages(docs, docs).filter("doc_id >= 100").collect()} == {"und"}


def language_rows(counts, words=50):
    """Documents (doc_id, text, lang) of invented words; ``counts`` says how many each made-up language has."""
    draw, syllables = random.Random(4), {"b": ["ba", "bo", "bu"], "k": ["ki", "ke", "ka"], "z": ["zy", "zu", "zo"]}
    langs = [lang for lang, n in counts.items() for _ in range(n)]
    return [(i, " ".join(draw.choice(syllables[lang]) for _ in range(words)), lang) for i, lang in enumerate(langs)]


def expected_shares(rates):
    totals = {}
    for r in rates:
        for domain, chance in r.posterior.items():
            totals[domain] = totals.get(domain, 0) + r.tokens * r.rate * chance
    return {domain: total / sum(totals.values()) for domain, total in totals.items()}


def test_rates_reach_the_target_shares_beside_a_very_long_document(spark):
    rows = [*language_rows({"b": 60, "k": 60}), (500, "ba bo bu " * 70_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mixing.mixing_rates(docs, docs, {"b": 0.6, "k": 0.4}).collect()
    assert expected_shares(rates) == pytest.approx({"b": 0.6, "k": 0.4}, abs=1e-3)
    with pytest.raises(ValueError, match="target weights"):
        mixing.mixing_rates(docs, docs, {"b": 0.6, "k": 0.4}, iterations=0)


def test_a_language_without_a_weight_leaves_the_others_mixed(spark):
    docs = spark.createDataFrame(language_rows({"b": 90, "k": 40, "z": 8}), "doc_id long, text string, lang string")
    rates = mixing.mixing_rates(docs, docs, {"b": 0.5, "k": 0.5}).collect()
    shares = expected_shares(rates)
    assert shares["b"] == pytest.approx(shares["k"], rel=1e-3) and shares["z"] < 0.02
    assert max(r.rate for r in rates if r.domain == "z") < 0.2 and min(r.rate for r in rates if r.domain != "z") > 0.9


def test_misspelled_stems():
    lexicon = toxicity.FuzzyLexicon({"blarg": 1, "zonk": 0})  # made-up words
    assert [lexicon.edits(w) for w in ("blarg", "blargish", "blrag", "bllarg", "blrg", "xlarg", "zonk", "zonc", "bl", "")] == [0, 0, 2, 1, 1, 1, 0, 2, 2, 2]


def stored(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_classifiers_on_documents_they_have_not_seen(spark):
    docs, labels = stored(spark, "documents"), stored(spark, "labels")
    seen = labels.filter("doc_id % 3 != 0")
    held = labels.filter("doc_id % 3 = 0")
    found = toxicity.score_toxicity(docs, seen).join(held, "doc_id").toPandas()
    assert found[found.toxic == 0].score.lt(0.5).mean() > 0.97 and found[found.toxic == 1].score.ge(0.5).mean() > 0.6
    found = quality.score_quality(docs, quality.fit_quality(docs, seen)).join(held, "doc_id").toPandas()
    assert (found.kept == (found.quality == 1)).mean() > 0.95
    found = language_id.identify_languages(docs, docs.filter("doc_id % 3 != 0")).join(docs.filter("doc_id % 3 = 0").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95


def test_stages_keep_documents_with_missing_or_shared_ids(spark, documents):
    draw = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{draw.randrange(1000)}" for _ in range(40)) for _ in range(5))
    rows = [(1, a), (2, a), (1, b), (None, c), (None, d), (None, d), *[(7, e)] * 5, (3, c + " more"), (None, None), (None, "")]
    once = corpus_pipeline.drop_exact_copies(spark, documents(rows), "")
    found = sorted(((r.doc_id or 0, r.text or "") for r in once.collect()))
    assert found == sorted([(2, a), (1, b), (0, c), (0, d), (7, e), (3, c + " more"), (0, "")])
    apart = corpus_pipeline.drop_near_copies(spark, once, "")
    found = sorted(((r.doc_id or 0, r.text or "") for r in apart.collect()))
    assert found == sorted([(2, a), (1, b), (0, d), (7, e), (3, c + " more"), (0, "")])
    mixed = corpus_pipeline.mix_languages(spark, apart, "")  # one language: every rate is one
    assert sorted(((r.doc_id or 0, r.text or "") for r in mixed.collect())) == found


def test_stages_take_an_empty_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    empty = stored(spark, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, base).collect() == []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, base).columns == empty.columns
