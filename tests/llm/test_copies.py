"""Exact and near copies, and site boilerplate, against brute force on small tables."""

import hashlib
import random

import pyarrow as pa
import pytest

from churnlens.llm.components import connected_components
from churnlens.llm.exact_dedup import CuckooIndex, build_index, find_copies, text_digests, update_index
from churnlens.llm.jaccard_join import similar_documents
from churnlens.llm.line_dedup import drop_boilerplate
from churnlens.llm.text_arrays import shingle_sets


def brute_force(rows, words, percent):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets = {}
    for i, text in rows:
        found = (text or "").translate(lower).replace("\t", " ").replace("\n", " ").split(" ")
        found = [w for w in found if w]
        sets[i] = {tuple(found[k:k + words]) for k in range(max(len(found) - words + 1, 1))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [4096, 3])
def test_similar_documents_match_brute_force(spark, documents, block):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "alone")]
    for i in range(6, 46):  # a chain of edits: many copies are similar to a few others only
        text = list(base)
        for _ in range(draw.randrange(4)):
            text[draw.randrange(60)] = f"x{draw.randrange(6)}"
        rows.append((i, " ".join(text)))
    rows += [(50, "far " * 3000), (51, "far " * 2999 + "near")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), words=3, percent=90, block=block).collect()}
    assert got == brute_force(rows, 3, 90)


@pytest.mark.parametrize("words", range(7))
def test_shingles_of_a_single_short_text(words):
    found, = shingle_sets(pa.array([" ".join("abcdefg"[:words])]), 5)
    assert len(found) == (max(words - 4, 1) if words else 0)


def test_similar_documents_of_an_empty_table(documents):
    assert similar_documents(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    assert {r.id: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_exact_copies(documents):
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (6, "b" * 100_000), (7, "a ")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in find_copies(documents(rows)).collect()}
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert find_copies(documents([])).collect() == []


def test_cuckoo_index_like_a_dictionary():
    draw, index, plain = random.Random(1), CuckooIndex(buckets=2), {}
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for _ in range(9000):
        key = draw.choice(keys)
        if draw.random() < 0.3:
            assert index.remove(key) == (plain.pop(key, None) is not None)
        else:
            value = draw.randrange(100)
            index.put(key, value)
            plain[key] = value
    assert dict(index.items()) == plain and index.live == len(plain)
    assert all(index.get(k) == plain.get(k) for k in keys)


def test_index_update_deletes_texts_whose_last_copy_went(documents):
    index = build_index(text_digests(documents([(1, "a"), (2, "a"), (3, "b")])))
    after = update_index(index, text_digests(documents([(4, "c")])), text_digests(documents([(1, "a"), (3, "b")])))
    assert sorted((r.keep, r.copies) for r in after.collect()) == [(2, 1), (4, 1)]


def test_boilerplate_goes_from_its_own_site_only(spark):
    # invented pages
    page = "<html><head><title>t</title></head><body><nav>Menu &amp; more</nav><script>x<p>y</script><p>Text {0}</p></body></html>"
    rows = [(i, f"https://A.example:80/{i}", page.format(i)) for i in range(6)]
    rows += [(10, "http://b.example", "<p>Menu &amp; more"), (11, None, "<p>Menu &amp; more"), (12, "http://a.example/x", None), (13, "none", "")]
    got = {r.page_id: (r.host, r.text, r.n_lines, r.n_dropped)
           for r in drop_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string"), ratio=0.5).collect()}
    want = {i: ("a.example", f"Text {i}", 2, 1) for i in range(6)}
    want |= {10: ("b.example", "Menu & more", 1, 0), 11: (None, "Menu & more", 1, 0), 12: ("a.example", "", 0, 0), 13: (None, "", 0, 0)}
    assert got == want
