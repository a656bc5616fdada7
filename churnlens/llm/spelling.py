"""Group the spelling variants of words that occur in a corpus.

Letters are divided into groups, and every word becomes the vector of how often it
uses each group.  One inserted, deleted or replaced letter adds at most one to one
count and takes at most one from another.  Words are arranged in a trie by
successive counts; a depth-first search carries all asking words along and drops
those that have spent more than a surplus and a deficit of one.  What arrives at a
leaf is compared letter by letter, if it shares a half of the word that asks.

The first counts of the vector say in which branch of the trie a word belongs.
Branches lie on different tasks, and a word asks in the few branches within its
budget.  Crowded branches are cut into cells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.text_arrays import cut_at_blanks, slices
from churnlens.session import checkpoint_root

# Frequent letters have a level of their own; all others share the last one.
LEVELS = ["e", "a", "i", "n", "r", "t", "s", "o", "l", "u", "dg", "cm", "ph", "bfv"]
LEAF = 32
ASKING = 1 << 16  # words that go through the trie together
_FLUSH = 1 << 18


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)`` for the words of ``docs`` with enough letters that occur often enough.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z change case.
    Null texts have none.
    """
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches):
        counts = Counter()
        for part in slices(batches, "text"):
            joined = b" ".join(t for t in part["text"].to_pylist() if t)
            for piece in cut_at_blanks(joined.lower()):
                counts.update(run.findall(piece.decode()))
            if len(counts) > _FLUSH:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


_LEVEL = np.full(1 << 8, len(LEVELS))
for _level, _letters in enumerate(LEVELS):
    _LEVEL[list(_letters.encode())] = _level


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each level every word has; the last column is of all other letters."""
    codes = np.minimum(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), 255)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    width = len(LEVELS) + 1
    return np.bincount(row * width + _LEVEL[codes], minlength=len(words) * width).reshape(-1, width).astype(np.int32)


def letter_count(word: Column, level: int) -> Column:
    return F.length(word) - F.length(F.translate(word, LEVELS[level], ""))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced code point."""
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def halves(words: list[str]) -> np.ndarray:
    """Hashes of the first and the last half of every word, then those of the same halves if it had a letter less."""
    cuts = [(w, len(w) // 2, (len(w) - 1) // 2) for w in words]
    return np.array([(hash(w[:a]), hash(w[len(w) - a:]), hash(w[:b]), hash(w[len(w) - b:])) for w, a, b in cuts]).reshape(-1, 4)


class CountTrie:
    """A trie over count vectors, kept as their sorted table: a node is a range of rows with a common beginning."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        self.vectors = vectors[self.order]

    def close(self, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asking row, own row) whose vectors differ by one more here and one less there at most, leaf by leaf."""
        def visit(low, high, level, who, surplus, deficit):
            if high - low <= LEAF or level == self.vectors.shape[1]:
                for part in range(0, len(who), 4096):
                    some = slice(part, part + 4096)
                    change = self.vectors[None, low:high, level:] - asking[who[some]][:, None, level:]
                    more = np.maximum(change, 0).sum(axis=2) + surplus[some, None]
                    less = np.maximum(-change, 0).sum(axis=2) + deficit[some, None]
                    left, right = np.nonzero((more < 2) & (less < 2))
                    yield who[some][left], self.order[low + right]
                return
            counts = self.vectors[low:high, level]
            cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), high - low]
            own = asking[who, level]
            for a, b in zip(cuts, cuts[1:]):
                change = counts[a] - own
                more, less = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
                within = (more < 2) & (less < 2)
                if within.any():
                    yield from visit(low + a, low + b, level + 1, who[within], more[within], less[within])

        nothing = np.zeros(len(asking), np.int64)
        yield from visit(0, len(self.order), 0, np.arange(len(asking)), nothing, nothing)


def close_pairs(asking: list[tuple[str, int]], held: list[tuple[str, int]], trie: CountTrie, held_halves: np.ndarray) -> list[tuple]:
    """The pairs of an asking and a held (word, n) that are one edit apart."""
    words = [w for w, _ in asking]
    sizes, held_sizes = (np.array([len(w) for w, _ in rows]) for rows in (asking, held))
    mine, theirs = halves(words).ravel(), held_halves.ravel()
    found, leaves, waiting = [], [], 0

    def compare():
        left, right = map(np.concatenate, zip(*leaves))
        grown = held_sizes[right] - sizes[left]
        # An edit leaves one half of the shorter word as it was.
        own, other = 4 * left + 2 * (grown < 0), 4 * right + 2 * (grown > 0)
        likely = np.flatnonzero((mine[own] == theirs[other]) | (mine[own + 1] == theirs[other + 1]))
        pairs = ((asking[a], held[b]) for a, b in zip(left[likely].tolist(), right[likely].tolist()))
        found.extend((a, b) for a, b in pairs if a[0] != b[0] and one_edit_apart(a[0], b[0]))
        leaves.clear()

    for leaf in trie.close(letter_counts(words)):
        leaves.append(leaf)
        waiting += len(leaf[0])
        if waiting > 1 << 19:  # bounds memory where many words are alike
            compare()
            waiting = 0
    if leaves:
        compare()
    return found


def near_words(words: DataFrame, block: int = 50_000) -> DataFrame:
    """``(word, near, near_n)``: both directions of every pair in ``words(word, n)`` that is one edit apart.

    The depth at which the trie is cut into branches follows from the number of
    words.  A branch of more than ``block`` words is cut into cells, each with a part
    of its words and a part of those that ask.  ``words`` is read several times.
    """
    words = words.select("word", "n")
    depth = min(max(3, ((words.count() // block).bit_length() + 1) // 2), len(LEVELS))
    branch = F.array(*[letter_count(F.col("word"), level) for level in range(depth)])
    steps = np.eye(depth, dtype=int)
    # One of two near words asks the other: the one with less of the first letter in which their branches differ.
    moves = [[0] * depth, *steps.tolist(), *[(steps[i] - steps[j]).tolist() for i in range(depth) for j in range(i + 1, depth)]]
    asked = F.explode(F.transform(F.array(*[F.array(*map(F.lit, move)) for move in moves]), lambda move: F.zip_with("own", move, lambda a, b: a + b)))
    rows = (words.select("*", branch.alias("branch"), F.lit(False).alias("asks"))
            .unionByName(words.withColumn("own", branch).select("word", "n", asked.alias("branch"), F.lit(True).alias("asks")).filter(F.array_min("branch") >= 0)))
    crowded = words.groupBy(branch.alias("branch")).agg(F.ceil(F.count("*") / block).alias("cells")).filter("cells > 1")
    own, all_cells = F.pmod(F.xxhash64("word"), F.col("cells")), F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)
    cells = (rows.join(F.broadcast(crowded), "branch", "left")  # less than one row for every ``block`` words
             .withColumn("cells", F.coalesce("cells", F.lit(1).cast("long")))
             .withColumn("row", F.explode(F.when(F.col("asks"), all_cells).otherwise(F.array(own))))
             .withColumn("column", F.explode(F.when(F.col("asks"), F.array(own)).otherwise(all_cells)))
             .select(F.concat_ws(" ", F.col("branch").cast("array<string>"), "row", "column").alias("cell"), "asks", "word", "n"))

    def search(batches):
        home = None
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (cell, asks), group in groupby(rows, key=lambda row: row[:2]):
            if not asks:
                home, held = cell, [row[2:] for row in group]
                names = [w for w, _ in held]
                trie, held_halves = CountTrie(letter_counts(names)), halves(names)
                continue
            while cell == home and (asking := [row[2:] for row in islice(group, ASKING)]):
                yield answers(close_pairs(asking, held, trie, held_halves))

    def answers(pairs):
        # Words of one branch ask each other; the smaller one's question counts.
        branches = [letter_counts([pair[k][0] for pair in pairs])[:, :depth] for k in (0, 1)]
        once = [(a, b) for (a, b), same in zip(pairs, (branches[0] == branches[1]).all(axis=1).tolist()) if not same or a[0] < b[0]]
        both = [*once, *((b, a) for a, b in once)]
        return pa.RecordBatch.from_arrays([pa.array([a[0] for a, _ in both], pa.string()), pa.array([b[0] for _, b in both], pa.string()),
                                           pa.array([b[1] for _, b in both], pa.int64())], ["word", "near", "near_n"])

    return (cells.repartition("cell").sortWithinPartitions("cell", "asks")
            .mapInArrow(search, "word string, near string, near_n long"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For every row of ``words(word, n)``, the more frequent spelling that it is a variant of.

    ``form`` is the word's most frequent near word (ties: the first in code-point
    order) if that occurs at least ``ratio`` times as often, else null; ``root``
    follows the forms to the last one.  Also returns ``n``, ``n_near`` (number of near
    words) and ``form_n``.  Words must be distinct; other columns are ignored.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    most = F.min(F.struct((-F.col("near_n")).alias("rest"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    often = -F.col("most.rest") >= ratio * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     F.when(often, F.col("most.near")).alias("form"), F.when(often, -F.col("most.rest")).alias("form_n"))
             .checkpoint())
    # Each pass doubles the steps that a root is ahead, and a step multiplies the count by the ratio, so passes are few.
    ahead = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return found.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
