"""Exact deduplication through a cuckoo-filter index of text digests.

The index keeps a 16-bit fingerprint for each live digest in one of two buckets.
A lookup that finds no fingerprint proves a text new; one that does is checked
against the full SHA-256 kept for that bucket slot, so false hits never merge
texts.  Removing a digest frees its slot.  When a bucket and all its alternatives
are full, the table doubles and is refilled from the stored digests.

Each task folds its own copies first, so a text with millions of copies reaches
the shuffle as one row per task; a second index per digest range joins those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import checkpoint_root

SLOTS = 4
MOST_MOVES = 200


class CuckooIndex:
    """Live digests with a value each.  Digests are byte strings of 8 bytes or more, evenly distributed."""

    def __init__(self, buckets: int = 1024):
        self.buckets = buckets  # a power of two
        self.marks = bytearray(2 * SLOTS * buckets)
        self.stored: list = [None] * (SLOTS * buckets)
        self.live = 0

    def _places(self, digest: bytes) -> tuple[int, int, bytes]:
        mark = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"  # zero marks a free slot
        first = int.from_bytes(digest[2:8], "little") % self.buckets
        return first, self._other(first, mark), mark

    def _other(self, bucket: int, mark: bytes) -> int:
        return bucket ^ int.from_bytes(mark, "little") * 0x5BD1E995 % self.buckets

    def _slot(self, digest: bytes) -> int:
        """The slot that holds the digest, or -1."""
        first, second, mark = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[2 * slot:2 * slot + 2] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        slot = self._slot(digest)
        return self.stored[slot][1] if slot >= 0 else None

    def put(self, digest: bytes, value) -> None:
        """Insert the digest, or replace its value."""
        slot = self._slot(digest)
        if slot >= 0:
            self.stored[slot] = (digest, value)
            return
        self.live += 1
        self._insert((digest, value))

    def remove(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot >= 0:
            self.marks[2 * slot:2 * slot + 2] = b"\0\0"
            self.stored[slot] = None
            self.live -= 1
        return slot >= 0

    def _insert(self, entry: tuple) -> None:
        bucket, second, mark = self._places(entry[0])
        for move in range(MOST_MOVES):
            for there in (bucket, second):
                for slot in range(there * SLOTS, there * SLOTS + SLOTS):
                    if self.stored[slot] is None:
                        self.marks[2 * slot:2 * slot + 2], self.stored[slot] = mark, entry
                        return
            slot = second * SLOTS + move % SLOTS
            entry, self.stored[slot] = self.stored[slot], entry
            self.marks[2 * slot:2 * slot + 2], mark = mark, bytes(self.marks[2 * slot:2 * slot + 2])
            bucket, second = second, self._other(second, mark)
        entries = [entry, *self.items()]
        self.__init__(2 * self.buckets)
        self.live = len(entries)
        for entry in entries:
            self._insert(entry)

    def items(self) -> Iterator[tuple]:
        return (entry for entry in self.stored if entry is not None)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join rows (digest, keep, copies) of equal digests; rows without copies left are removed."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep, copies in zip(*(batch[c].to_pylist() for c in ("digest", "keep", "copies"))):
            known = index.get(digest)
            if known:
                keep = known[0] if keep is None or known[0] is not None and known[0] > keep else keep
                copies += known[1]
            index.put(digest, (keep, copies))
    found = list(index.items())
    for a in range(0, len(found), 10_000):
        digests, values = zip(*found[a:a + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array([v[0] for v in values], pa.int64()), pa.array([v[1] for v in values], pa.int64())], ["digest", "keep", "copies"])


def build_index(digests: DataFrame) -> DataFrame:
    """One row (digest, keep, copies) per distinct digest of ``digests(id, digest)``; ``keep`` is the largest id."""
    schema = "digest binary, keep long, copies long"
    rows = digests.select("digest", F.col("id").alias("keep"), F.lit(1).cast("long").alias("copies"))
    return rows.mapInArrow(_fold, schema).repartition("digest").mapInArrow(_fold, schema)


def update_index(index: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Bring a stored index up to date with documents that came and went, given as ``(id, digest)``.

    A digest whose last live document went is deleted from the index.  ``keep`` is
    recomputed only by additions: it may name a document that has gone since.
    """
    changes = (index.select("digest", "keep", "copies", F.lit(0).alias("step"))
               .unionByName(build_index(added).withColumn("step", F.lit(1)))
               .unionByName(build_index(removed).withColumn("step", F.lit(2))))

    def apply(batches):
        live = CuckooIndex()
        for batch in batches:
            for digest, keep, copies, step in zip(*(batch[c].to_pylist() for c in ("digest", "keep", "copies", "step"))):
                known = live.get(digest)
                if step == 2:
                    if known and known[1] > copies:
                        live.put(digest, (known[0], known[1] - copies))
                    elif known:
                        live.remove(digest)
                else:
                    live.put(digest, (max((k for k in (keep, known and known[0]) if k is not None), default=None), copies + (known[1] if known else 0)))
        found = list(live.items())
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.binary()), pa.array([v[0] for _, v in found], pa.int64()), pa.array([v[1] for _, v in found], pa.int64())], ["digest", "keep", "copies"])

    return changes.repartition("digest").sortWithinPartitions("step").mapInArrow(apply, "digest binary, keep long, copies long")


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)``: the SHA-256 of each whole text in UTF-8; null counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document, the copy of its text that stays: the one with the largest id.

    Texts are compared as they are.  Returns ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``, one row per input row.  Null and
    empty texts form one group.  If an id is repeated, each of its rows counts as
    a document and all rows with the largest id are marked as kept.
    """
    checkpoint_root(docs.sparkSession)
    digests = text_digests(docs, id_col, text_col).checkpoint()
    index = build_index(digests).checkpoint()  # a plain table: Spark can then split a large group over tasks in the join
    found = digests.join(index, "digest")
    return found.select(F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: one row of each text, with the largest id it has.

    Ids may be null, repeated or shared by different texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marked = docs.withColumn("_sha256", F.sha2(text.cast("binary"), 256))
    copies = (find_copies(docs, id_col, text_col).filter("group_size > 1")
              .groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_text"), "kept").agg(F.count("*").alias("rows")).checkpoint())
    same = (F.col("_sha256") == F.col("_text")) & F.col(id_col).eqNullSafe(F.col("_id"))
    out = marked.join(copies.filter("NOT kept OR rows > 1"), same, "left_anti")
    repeated = copies.filter("kept AND rows > 1")
    if not repeated.isEmpty():
        out = out.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["_sha256"]))
    return out.select(*docs.columns)
