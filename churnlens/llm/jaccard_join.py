"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

Two documents link when ``100 * shared >= percent * union`` over their sets of
distinct word shingles.  The join walks an inverted index and skips by position:

1. A first pass counts shingles into a fixed-size table.  It orders all
   shingles from rare to frequent, so that a set's first few ("prefix") are
   mostly its own, and texts that merely quote a common passage rarely meet.
2. Sets that link share a shingle of their prefixes.  The index lists, for each
   prefix shingle, the sets that hold it, by set size and position.  Once a
   position rules a pair out, it rules out the rest of that size too, and the
   walk jumps to the next block; once a size does, the list's rest is skipped.
3. Parity bits bound from below how far two sets differ: 512 of them during the
   walk, and one per shingle afterwards.  They reject nearly every other pair
   before a full set is read.
4. A set takes over the answers of a set it was matched with: pairs already
   joined through others are skipped, so a list of n similar sets yields n - 1
   candidate links, not n * n.  The links are verified on the full sets.  A
   second walk then takes every remaining pair whose ends are still apart, which
   makes the components exact.

Equal sets are folded into one before the index is built.  Lists longer than
``block`` are cut into blocks that are compared pairwise on several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.text_arrays import U64, mix, shingle_sets, slices, total_counts
from churnlens.session import checkpoint_root

TABLE_BITS = 20
MARK_BITS = 22
SIGNATURE_WORDS = 8


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many sets hold a shingle of each hash range (2^20 ranges)."""
    def count(batches):
        counts = np.zeros(1 << TABLE_BITS, np.int64)
        for part in slices(batches, "text"):
            found = [s for s in shingle_sets(part["text"], words) if len(s)]
            if found:
                counts += np.bincount((np.concatenate(found) >> U64(64 - TABLE_BITS)).astype(np.int64), minlength=len(counts))
        return counts

    return total_counts(docs.select("text"), count, 1 << TABLE_BITS)


def _outline(shingles: np.ndarray) -> np.ndarray:
    """Bytes whose bit i tells whether an odd number of shingles fall to it.

    Two sets differ in at least as many shingles as their outlines do in bits.  A
    set of n shingles has at least n bits; XOR of an outline's halves gives that of
    half the length.
    """
    bits = max(64 * SIGNATURE_WORDS, 1 << max(len(shingles) - 1, 0).bit_length())
    places = (mix(shingles, 1) & U64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8))


def _folded(outline: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(outline.reshape(-1, size), axis=0)


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set: size, digest, parity signature and prefix."""
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(_frequencies(docs, words).astype(np.float32))

    def describe(batches):
        for part in slices(batches, "text"):
            sets = shingle_sets(part["text"], words)
            prefixes, digests, signatures, outlines = [], [], [], []
            for s in sets:
                keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                rarity = table.value[(s >> U64(64 - TABLE_BITS)).astype(np.int64)]
                prefixes.append(s[np.lexsort((s, rarity))[:keep]].view(np.int64))
                digests.append(np.array([mix(s, 2).sum(dtype=U64), mix(s, 3).sum(dtype=U64)]).tobytes())
                outline = _outline(s)
                outlines.append(np.int64(len(s)).tobytes() + outline.tobytes())
                signatures.append(_folded(outline, 8 * SIGNATURE_WORDS).tobytes())
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()), pa.array(outlines, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes)))],
                ["id", "n", "digest", "signature", "outline", "prefix"])

    return docs.mapInArrow(describe, "id long, n long, digest binary, signature binary, outline binary, prefix array<long>")


class _Groups:
    """Disjoint groups of row numbers."""

    def __init__(self, labels: np.ndarray):
        self.parent = np.unique(labels, return_index=True)[1][np.unique(labels, return_inverse=True)[1]]

    def of(self, rows: np.ndarray) -> np.ndarray:
        root = self.parent[rows]
        while (root != (up := self.parent[root])).any():
            root = up
        self.parent[rows] = root
        return root

    def join(self, a: int, b: int) -> bool:
        a, b = (int(self.of(np.array([x]))[0]) for x in (a, b))
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _walk(lists: dict[str, np.ndarray], percent: int, take_over: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may link, from whole index lists sorted by (list, n, pos)."""
    key, n, pos, signature = lists["key"], lists["n"], lists["pos"], lists["signature"]
    rows = np.arange(len(key))
    last = np.concatenate([key[1:] != key[:-1], [True]])
    end = np.flatnonzero(last)[np.searchsorted(np.flatnonzero(last), rows)] + 1
    turn = last | np.concatenate([n[1:] != n[:-1], [True]])
    next_size = np.flatnonzero(turn)[np.searchsorted(np.flatnonzero(turn), rows)] + 1
    groups = _Groups(np.arange(len(key)) if take_over else lists["label"])
    left, right = [], []
    i, j = rows, rows + 1
    while len(i):
        on = j < end[i]
        i, j = i[on], j[on]
        on = percent * n[j] <= 100 * n[i]
        i, j = i[on], j[on]
        most = (100 - percent) * (n[i] + n[j]) // (100 + percent)
        far = pos[i] + pos[j] > most
        test = np.flatnonzero(~far)
        test = test[groups.of(i[test]) != groups.of(j[test])]
        differ = np.bitwise_count(signature[i[test]] ^ signature[j[test]]).sum(axis=1, dtype=np.int64)
        test = test[differ <= most[test]]
        if take_over:
            test = np.array([t for t in test.tolist() if groups.join(i[t], j[t])], np.int64)
        left.append(i[test])
        right.append(j[test])
        j = np.where(far, next_size[j], j + 1)
    return (np.concatenate(left), np.concatenate(right)) if left else (rows[:0], rows[:0])


def _candidates(entries: DataFrame, percent: int, take_over: bool, block: int) -> DataFrame:
    """Walk the index lists of ``entries(shingle, id, n, pos, signature, label, held)``; ``held`` is the list's length."""
    pieces = F.ceil(F.col("held") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), pieces).cast("int")
    cells = F.transform(F.sequence(F.lit(0), pieces - 1), lambda other: F.least(own, other) * pieces + F.greatest(own, other))
    dealt = (entries.withColumn("cell", F.explode(cells)).drop("held")
             .repartition("shingle", "cell").sortWithinPartitions("shingle", "cell", "n", "pos", "id"))

    def emit(table: pa.Table):
        column = {c: table[c].to_numpy() for c in ("shingle", "cell", "n", "pos", "id", "label")}
        turn = np.concatenate([[False], (np.diff(column["shingle"]) != 0) | (np.diff(column["cell"]) != 0)])
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), U64).reshape(-1, SIGNATURE_WORDS)
        a, b = _walk(column | {"key": np.cumsum(turn), "signature": signature}, percent, take_over)
        return pa.RecordBatch.from_pydict({"shingle": column["shingle"][a], "a": column["id"][a], "pos_a": column["pos"][a],
                                           "b": column["id"][b], "pos_b": column["pos"][b]})

    def walk(batches):
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            shingle, cell = table["shingle"].to_numpy(), table["cell"].to_numpy()
            whole = np.flatnonzero((shingle != shingle[-1]) | (cell != cell[-1]))
            cut = int(whole[-1]) + 1 if len(whole) else 0
            if cut:
                yield emit(table.slice(0, cut))
            waiting = table.slice(cut)
        if waiting is not None:
            yield emit(waiting)

    return dealt.mapInArrow(walk, "shingle long, a long, pos_a long, b long, pos_b long")


def _mark(ids: pa.Array) -> np.ndarray:
    return (mix(ids.to_numpy().view(U64)) >> U64(64 - MARK_BITS)).astype(np.int64)


def _marked(ids: DataFrame) -> np.ndarray:
    """A fixed-size table of flags in which every id's place is set, so that most other documents can be passed over."""
    def count(batches):
        counts = np.zeros(1 << MARK_BITS, np.int64)
        for batch in batches:
            counts[_mark(batch["id"])] = 1
        return counts

    return total_counts(ids, count, 1 << MARK_BITS) > 0


def _compare(pairs: DataFrame, details: DataFrame, test) -> DataFrame:
    """The ``pairs(a, b)`` for whose ``details(id, value)`` the ``test`` of two byte strings holds."""
    both = (pairs.join(details.select(F.col("id").alias("a"), F.col("value").alias("of_a")), "a")
            .join(details.select(F.col("id").alias("b"), F.col("value").alias("of_b")), "b"))

    def check(batches):
        for batch in batches:
            passed = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch["of_a"], batch["of_b"])]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, distinct: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity.  Whole outlines come first, so that few full sets travel."""
    def may_link(x, y):
        x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
        n, x, y = int(x[:8].view(np.int64)[0]) + int(y[:8].view(np.int64)[0]), x[8:], y[8:]
        size = min(len(x), len(y))
        differ = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()
        return (100 + percent) * int(differ) <= (100 - percent) * n

    def link(x, y):
        x, y = np.frombuffer(x, U64), np.frombuffer(y, U64)
        shared = len(x) + len(y) - len(np.union1d(x, y))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    pairs = _compare(pairs, distinct.select("id", F.col("outline").alias("value")), may_link).checkpoint()
    wanted = docs.sparkSession.sparkContext.broadcast(_marked(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def full_sets(batches):
        for part in slices(batches, "text"):
            part = part.filter(pa.array(wanted.value[_mark(part["id"])]))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([s.tobytes() for s in shingle_sets(part["text"], words)], pa.binary())], ["id", "value"])

    sets = docs.filter("id IS NOT NULL").mapInArrow(full_sets, "id long, value binary").checkpoint()
    return _compare(pairs, sets, link).checkpoint()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80, block: int = 4096) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of non-white-space characters; A-Z count as a-z.  A text of
    fewer than ``words`` words has one shingle; a null text, or one without
    words, has an empty set and links with nothing.  Returns ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id that the document
    reaches by links, itself included: one row per input row.  Ids are whole
    numbers that identify documents.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = _describe(docs, words, percent).checkpoint()
    distinct = (described.filter("n > 0 AND id IS NOT NULL").groupBy("digest")
                .agg(F.min("id").alias("id"), F.min_by(F.struct("n", "signature", "outline", "prefix"), "id").alias("set"))
                .select("digest", "id", "set.*").checkpoint())

    index = distinct.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    by_size = Window.partitionBy("shingle").orderBy("n")
    near = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    index = (index.withColumn("held", F.count("*").over(Window.partitionBy("shingle"))).withColumn("near", near).filter("near").drop("near")
             .join(distinct.select("id", "signature"), "id").withColumn("label", F.col("id")).withColumn("pos", F.col("pos").cast("long")))
    first = _candidates(index, percent, True, block).checkpoint()

    links = _verified(first.select("a", "b").distinct(), docs, distinct, words, percent)
    roots = connected_components(links)

    # What the first walk took over from others counts only where the verified links bear it out.
    entry = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("pos_a").alias("pos")), F.struct(F.col("b").alias("id"), F.col("pos_b").alias("pos"))))
    apart = Window.partitionBy("shingle")
    rest = (first.select("shingle", entry.alias("entry")).select("shingle", "entry.*").distinct()
            .join(roots, "id", "left").select("shingle", "id", "pos", F.coalesce("root", "id").alias("label"))
            .select("*", F.count("*").over(apart).alias("held"), F.min("label").over(apart).alias("least"), F.max("label").over(apart).alias("most"))
            .filter("least != most").drop("least", "most"))
    second = _candidates(rest.join(distinct.select("id", "n", "signature"), "id"), percent, False, block)
    more = _verified(second.select("a", "b").distinct(), docs, distinct, words, percent)
    if not more.isEmpty():
        for end in ("a", "b"):  # links between components
            more = more.join(roots.select(F.col("id").alias(end), "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        joined = connected_components(more).select(F.col("id").alias("root"), F.col("root").alias("joined"))
        known = roots.unionByName(joined.select(F.col("root").alias("id"), "root")).distinct()
        roots = known.join(joined, "root", "left").select("id", F.coalesce("joined", "root").alias("root")).groupBy("id").agg(F.min("root").alias("root"))

    labels = distinct.select("digest", "id").join(roots, "id", "left").select("digest", F.coalesce("root", "id").alias("label"))
    return (described.select("id", "n", "digest").join(labels, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id")))
