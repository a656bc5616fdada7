"""Unusual input to the classifiers, packing and line removal."""

import random
import time

import numpy as np
import pytest

from churnlens.llm import language_id, quality, toxicity
from churnlens.llm.line_dedup import drop_boilerplate
from churnlens.llm.packing import pack_documents
from churnlens.llm.queries import vocabulary_path


def test_documents_that_fit_no_window_leave_the_pool(documents):
    # " a" is one token, so every document has 150 tokens with its end
    rows = [(i, "a" + " a" * 148) for i in range(400)]
    pieces = pack_documents(documents(rows).coalesce(1), vocabulary_path(), capacity=200, pool_tokens=4000).collect()
    sizes = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + len(p.tokens)
    assert sum(sizes.values()) == 400 * 150 and sum(size < 200 for size in sizes.values()) <= 4000 / 150
    held = {}
    for p in pieces:
        held.setdefault(p.doc_id, []).append((p.start, len(p.tokens)))
    assert all(sum(n for _, n in parts) == 150 and sorted(parts)[0][0] == 0 for parts in held.values())


def test_small_sites_lose_their_menu_but_not_shared_sentences(spark):
    # invented pages
    rows = [(i, f"https://small.example/{i}", f"<p>Menu<p>Own {i}<p>" + ("Shared by chance" if i < 2 else "")) for i in range(4)]
    rows += [(9, "https://single.example", "<p>Menu<p>Text"), (10, "https://pair.example/1", "<p>Menu<p>A"), (10, "https://pair.example/1", "<p>Menu<p>A")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in drop_boilerplate(table).collect())
    assert found == [(0, "Own 0\nShared by chance"), (1, "Own 1\nShared by chance"), (2, "Own 2"), (3, "Own 3"), (9, "Menu\nText"), (10, ""), (10, "")]
    assert drop_boilerplate(table.limit(0)).collect() == []


@pytest.mark.parametrize("part", ["<", "<!--", "<script>", "<div "])
def test_broken_pages_take_time_in_proportion(spark, part):
    table = spark.createDataFrame([(1, "https://a.example", "Text" + part * (1_000_000 // len(part)))], "page_id long, url string, html string")
    begin = time.monotonic()
    row, = drop_boilerplate(table).collect()
    assert row.text.startswith("Text") and time.monotonic() - begin < 60


def test_texts_without_letters_have_no_language(documents):
    rows = [(i, "some plain words here") for i in range(30)] + [(50, "½ ²"), (51, "12 345"), (52, None), (53, ""), (54, "…"), (55, "words " * 300_000), (55, "words")]
    found = sorted((r.doc_id, r.lang_pred) for r in language_id.identify_languages(documents(rows), documents(rows)).collect() if r.doc_id >= 50)
    assert found == [(50, "und"), (51, "und"), (52, "und"), (53, "und"), (54, "und"), (55, "en"), (55, "en")]


@pytest.mark.parametrize("text, quoted", [
    ("he said „blarg“ and then blarg blarg", 1), ("„gut“, aber blarg", 0), ('a 5" screen, blarg', 0), ('"blarg", he said', 1), ("“blarg blarg” blarg", 2),
    ("« blarg » blarg", 1), ("»blarg« blarg", 1), ("“never closed blarg", 0), ("“one paragraph\nblarg”", 0), ('5" or 7" blarg', 0)])
def test_quotations_by_kind_of_mark(text, quoted):
    lexicon = toxicity.FuzzyLexicon({"blarg": 1})  # a made-up word
    assert round(np.expm1(toxicity.context_counts(text, lexicon)[2])) == quoted


def test_fuzzy_stems_match_edit_distance():
    def distance(a, b):
        row = range(len(b) + 1)
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(3)
    stems = {"".join(draw.choices("abc", k=5)): 1 for _ in range(4)}
    lexicon = toxicity.FuzzyLexicon(stems)
    for _ in range(500):
        word = "".join(draw.choices("abcd", k=draw.randrange(9)))
        least = min(distance(stem, word[:n]) for stem in stems for n in range(len(word) + 1))
        assert lexicon.edits(word) == min(least, 2)


def test_toxicity_of_odd_documents(spark, documents):
    # made-up words: "blarg" marks toxic rows
    rows = [(i, f"plain words number {i} " + ("blargish stuff" if i % 2 else "calm stuff")) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(60)], "doc_id long, toxic int, text string")
    odd = [(100, None), (101, ""), (102, "blargish " * 200_000), (103, "calm"), (103, "calm")]
    scores = [(r.doc_id, r.score) for r in toxicity.score_toxicity(documents(rows + odd), labels).collect() if r.doc_id >= 100]
    assert len(scores) == 5 and dict(scores)[102] > 0.5 and max(s for i, s in scores if i != 102) < 0.5
    assert toxicity.score_toxicity(documents([]), labels).collect() == []


def test_quality_learns_from_all_unlabelled_documents(spark, documents):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choice(["river", "stone", "window", "letter", "garden", "evening"]) + draw.choice("abcdefgh") for _ in range(40))
    bad = lambda: "$$ 77 !! " * draw.randrange(5, 30)
    rows = [(i, good() if i % 2 else bad()) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    odd = [(1000, None), (1001, ""), (1002, (good() + " ") * 2000), (1003, rows[1][1]), (1003, rows[1][1])]
    docs = documents(rows + odd)
    model = quality.fit_quality(docs, labels)
    kept = [(r.doc_id, r.kept) for r in quality.score_quality(docs, model).collect()]
    assert len(kept) == 605 and np.mean([k == bool(i % 2) for i, k in kept if i < 600]) > 0.97
    assert quality.fit_quality(docs, labels.limit(0)) is None and quality.fit_quality(documents([]), labels) is None
