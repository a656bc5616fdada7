"""Pack tokenised documents into fixed-length training sequences.

Minimum bin slack: for every sequence, a bitset subset-sum over the lengths
still to be placed finds the multiset that fills the window closest to its
capacity, seeded with the longest piece; walking the bitsets back gives how many
pieces of each length to take.  Documents longer than a window are cut into full
windows and a rest; others are only cut if too many are waiting that fit no window.

Each task packs the documents it reads, in pools of a bounded number of tokens,
so nothing is shuffled and a repeated task makes the same sequences again.  Only
a pool's last sequences can be left with padding.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.text_arrays import slices

# How the byte-level BPE vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
POOL_TOKENS = 1 << 21
# The pattern's look-ahead fails on runs of white space from some 600,000 characters on; runs this long are cut out first.
LONG_RUN = 100_000
_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest piece included.

    ``counts`` holds the number of pieces by length.  Bit s of ``reach`` says that
    some multiset of the lengths seen so far sums to s.  Lengths are tried from
    long to short, and the search ends as soon as the window can be filled exactly.
    """
    lengths = sorted((n for n in counts if counts[n] and n <= capacity), reverse=True)
    room = capacity - lengths[0]
    window, reach, steps = (1 << room + 1) - 1, 1, []
    for length in lengths:
        spare = min(counts[length] - (length == lengths[0]), room // length)
        copies = 1
        while spare > 0 and not reach >> room & 1:  # copies by powers of two
            copies = min(copies, spare)
            steps.append((length, copies, reach))
            reach |= reach << length * copies & window
            spare, copies = spare - copies, copies * 2
        if reach >> room & 1:
            break
    taken = defaultdict(int, {lengths[0]: 1})
    total = reach.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return dict(taken)


def fill_sequences(pool: dict[int, deque], capacity: int, most: int = 0) -> Iterator[list]:
    """Take pieces (document, start, tokens, total) from ``pool``, where they lie by length, one sequence at a time.

    With ``most`` it stops at the first sequence that can't be filled if that many
    tokens or fewer are left.  If more are, it fills the sequence with the beginning of
    another piece, whose rest goes back.
    """
    counts = {n: len(pieces) for n, pieces in pool.items() if pieces}
    held = sum(n * k for n, k in counts.items())
    while counts:
        take = closest_fill(counts, capacity)
        room = capacity - sum(n * k for n, k in take.items())
        if room and most:
            if held <= most:
                return
            pieces = [pool[n].popleft() for n, k in take.items() for _ in range(k)]
            longest = max(n for n in counts if pool[n])
            doc, start, tokens, total = pool[longest].popleft()
            pool[longest - room].append((doc, start + room, tokens[room:], total))
            yield [*pieces, (doc, start, tokens[:room], total)]
            held -= capacity
            for n in (*take, longest, longest - room):
                counts[n] = len(pool[n])
                if not counts[n]:
                    del counts[n]
            continue
        held -= (capacity - room) * min(counts[n] // k for n, k in take.items())
        for _ in range(min(counts[n] // k for n, k in take.items())):
            yield [pool[n].popleft() for n, k in take.items() for _ in range(k)]
        for n in take:
            counts[n] = len(pool[n])
            if not counts[n]:
                del counts[n]


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from a text to its token ids in the byte-level BPE vocabulary ``ranks``."""
    special = {"<|endoftext|>": len(ranks)}
    plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    white = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in _WHITE.finditer(text) if len(text) >= LONG_RUN else ():
            if run.end() - run.start() >= LONG_RUN:
                end = run.end() - (run.end() < len(text))  # the last character before a word is split off the run
                ids += plain.encode(text[done:run.start()], allowed_special="all") + white.encode_ordinary(text[run.start():end])
                done = end
        return ids + plain.encode(text[done:], allowed_special="all")

    return encode


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Tokenise documents and place every token in one sequence of at most ``capacity`` tokens.

    ``vocabulary`` is a byte-level BPE rank file (base64 token and rank a line)
    whose ``<|endoftext|>`` follows the last rank.  Each document ends with
    ``end_id``; a null or empty text is that token alone.  Returns one row per
    piece: ``id_col``, ``start`` (tokens of its document before it), ``tokens``
    (array<int>), ``doc_tokens`` (the document's total), ``sequence_id`` and
    ``offset`` (place in the sequence; pieces follow without gaps).  Repeated
    ids are packed as separate documents; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    file_name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches):
        with open(SparkFiles.get(file_name), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encode = text_encoder(ranks)
        sequence = TaskContext.get().partitionId() << 33
        pool, held = defaultdict(deque), 0

        def rows(sequences):
            nonlocal sequence
            out, size = defaultdict(list), 0
            for pieces in sequences:
                offset = 0
                for doc, start, tokens, total in pieces:
                    for name, value in zip(("id", "start", "tokens", "doc_tokens", "sequence_id", "offset"), (doc, start, tokens, total, sequence, offset)):
                        out[name].append(value)
                    offset += len(tokens)
                sequence, size = sequence + 1, size + offset
                if size > 1 << 19:
                    yield batch_of(out)
                    out, size = defaultdict(list), 0
            if out:
                yield batch_of(out)

        def batch_of(out):
            ends = np.cumsum([0, *map(len, out["tokens"])]).astype(np.int32)
            out["tokens"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out["tokens"])))
            return pa.RecordBatch.from_arrays([pa.concat_arrays(out["id"]), pa.array(out["start"], pa.int64()), out["tokens"]]
                                              + [pa.array(out[c], pa.int64()) for c in ("doc_tokens", "sequence_id", "offset")],
                                              ["id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])

        for part in slices(batches, "text"):
            for row, text in enumerate(part["text"].to_pylist()):
                tokens = np.array([*encode(text or ""), end_id], np.int32)
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start:start + capacity]
                    pool[len(piece)].append((part["id"].slice(row, 1), start, piece, len(tokens)))
                held += len(tokens)
            if held >= pool_tokens:
                yield from rows(fill_sequences(pool, capacity, most=max(pool_tokens // 2, capacity)))
                held = sum(n * len(pieces) for n, pieces in pool.items())
        yield from rows(fill_sequences(pool, capacity))

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        pack, f"id {id_type}, start long, tokens array<int>, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
