"""NumPy helpers for whole columns of text inside Arrow tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

U64 = np.uint64
BLOCK = 1 << 20
_ODD = U64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20240229)

# One random number per byte value; A-Z share those of a-z, so hashes ignore ASCII case.
_CODES = _rng.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_PLACES = _rng.integers(1, 2**63, 64, dtype=U64) * U64(2) + U64(1)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    h = h + U64(seed * int(_ODD) % 2**64)
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def cut_at_blanks(text: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """Parts of a text of about ``size`` bytes, cut at blanks; a part without any is as long as it takes."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def _hash_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in one block; ``breaks`` marks bytes at which a text begins."""
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]]) | breaks
    after = np.concatenate([space[1:] | breaks[1:], [True]])
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    within = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.multiply.accumulate(np.full(int(within.max(initial=0)) + 1, _ODD))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(_CODES[data] * powers[within], dtype=U64)])
    return starts, mix(sums[ends] - sums[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts, and each text's first word.

    Long texts are hashed in blocks cut at white space, so memory stays near a
    few dozen megabytes beside the text itself.
    """
    data, offsets = text_bytes(texts)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts, hashes, a = [], [], 0
    while a < len(data):
        b = min(a + 2 * BLOCK, len(data))
        while b < len(data) and not _SPACE[data[b]]:
            b += 1
        s, h = _hash_words(data[a:b], breaks[a:b])
        starts.append(s + a)
        hashes.append(h)
        a = b
    if not starts:
        return np.empty(0, U64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct ``k``-word shingles of each text, as 64-bit hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, first = word_hashes(texts)
    count = max(0, len(words) - k + 1)
    runs = sum((words[j:j + count] * _PLACES[j] for j in range(k)), np.zeros(count, U64))
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= k:
            sets.append(np.unique(runs[a:b - k + 1]))
        elif b > a:
            whole = (words[a:b] * _PLACES[:b - a]).sum(dtype=U64, keepdims=True)
            sets.append(mix(whole, b - a))
        else:
            sets.append(np.empty(0, U64))
    return sets


def total_counts(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], width: int) -> np.ndarray:
    """Sum one vector of ``width`` counts per task over all tasks.

    The vectors meet in slices on several tasks; the driver receives one vector.
    """
    piece = 1 << 16

    def partial(batches):
        counts = count(batches).astype(np.int64)
        parts = [zlib.compress(counts[a:a + piece].tobytes(), 1) for a in range(0, width, piece)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def combine(batches):
        sums = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                counts = np.frombuffer(zlib.decompress(counts), np.int64)
                sums[part] = sums[part] + counts if part in sums else counts
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([zlib.compress(v.tobytes(), 1) for v in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros(width, np.int64)
    for part, counts in df.mapInArrow(partial, schema).repartition(-(-width // piece), "part").mapInArrow(combine, schema).collect():
        counts = np.frombuffer(zlib.decompress(counts), np.int64)
        out[part * piece:part * piece + len(counts)] += counts
    return out
