"""Store tokenised documents in compressed files that can be read in part.

A file holds token ids as little-endian unsigned 32-bit integers, in independent
zstandard frames, so any zstandard tool unpacks the whole stream.  Two skippable
frames follow: the index of the documents (an Arrow table of ids and token counts)
and the seek table, in the public layout of seekable zstandard files.  It gives every
frame's two sizes and a checksum.  A reader takes the tables from the end of the file
and then unpacks only the frames that hold the documents asked for.

A table of files stands beside them.  It lists the files of the tasks that finished,
so those of repeated or lost tasks are never read.
"""

from __future__ import annotations

import io
import os
import re
import struct
import uuid
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from churnlens.llm.text_arrays import cut_at_blanks, slices

FRAME = 1 << 18  # bytes of token ids in a frame
# Of the zstandard format: the first skippable frame's mark, that of a seek table, and the seek table's last four bytes.
SKIPPED, SEEK_FRAME, SEEK_MARK = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY, _END = struct.Struct("<III"), struct.Struct("<IBI")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Where a folder lies: a local or mounted path, or an address that Arrow can open (``file``, ``hdfs``, ``s3``, ``gs``)."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path))


class TokenFileWriter:
    """Writes documents to an open binary stream, one after the other."""

    def __init__(self, out, id_type: pa.DataType):
        self.out, self.id_type = out, id_type
        self.packer = zstandard.ZstdCompressor(level=3)
        self.held, self.entries, self.ids, self.counts = bytearray(), [], [], []

    def add(self, doc_id: object, tokens: bytes) -> None:
        """A document longer than a frame fills frames of its own; no other is divided."""
        if len(self.held) + len(tokens) > FRAME:
            self._frame(self.held)
            self.held = bytearray()
        for start in range(0, len(tokens) - FRAME, FRAME):
            self._frame(tokens[start:start + FRAME])
        self.held += tokens[(len(tokens) - 1) // FRAME * FRAME if len(tokens) > FRAME else 0:]
        self.ids.append(doc_id)
        self.counts.append(len(tokens) // 4)

    def _frame(self, data: bytes) -> None:
        if data:
            packed = self.packer.compress(bytes(data))
            self.out.write(packed)
            self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(bytes(data)) & 0xFFFFFFFF))

    def close(self) -> int:
        """Write the tables; returns the number of tokens."""
        self._frame(self.held)
        index = io.BytesIO()
        table = pa.table([pa.array(self.ids, self.id_type), pa.array(self.counts, pa.int64())], ["id", "tokens"])
        with pa.ipc.new_stream(index, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        seek = b"".join(_ENTRY.pack(*e) for e in self.entries) + _END.pack(len(self.entries), 1 << 7, SEEK_MARK)  # bit 7: with checksums
        for mark, data in ((SKIPPED, index.getvalue()), (SEEK_FRAME, seek)):
            self.out.write(struct.pack("<II", mark, len(data)) + data)
        return sum(self.counts)


class TokenFile:
    """Reads an open, seekable token file; ``ids`` and ``counts`` describe its documents in order."""

    def __init__(self, source):
        self.source, size = source, source.seek(0, 2)
        frames, flags, mark = _END.unpack(self._read(size - _END.size, _END.size))
        if mark != SEEK_MARK or flags != 1 << 7:
            raise ValueError("not a token file: it has no seek table with checksums")
        table = size - _END.size - frames * _ENTRY.size
        entries = np.frombuffer(self._read(table, frames * _ENTRY.size), "<u4").reshape(-1, 3).astype(np.int64)
        self.checks = entries[:, 2]
        self.packed, self.plain = (np.concatenate([[0], np.cumsum(entries[:, k])]) for k in (0, 1))
        index = int(self.packed[-1]) + 8
        documents = pa.ipc.open_stream(self._read(index, table - 8 - index)).read_all()
        self.ids, self.counts = documents["id"].combine_chunks(), documents["tokens"].to_numpy()
        self.starts = np.cumsum(self.counts) - self.counts
        self.open_frame, self.data = -1, b""

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _frame(self, k: int) -> bytes:
        if k != self.open_frame:
            packed = self._read(int(self.packed[k]), int(self.packed[k + 1] - self.packed[k]))
            self.data = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(self.data) & 0xFFFFFFFF != self.checks[k]:
                raise ValueError(f"frame {k} of a token file is damaged")
            self.open_frame = k
        return self.data

    def tokens(self, document: int) -> bytes:
        """The token ids of one document, by its place in the file; unpacks only the frames that hold it."""
        start, end = 4 * int(self.starts[document]), 4 * int(self.starts[document] + self.counts[document])
        first, last = np.searchsorted(self.plain, start, "right") - 1, np.searchsorted(self.plain, end, "left")
        return b"".join(self._frame(k)[max(0, start - int(self.plain[k])):end - int(self.plain[k])] for k in range(first, last))


class WordEncoder:
    """Token ids of UTF-8 texts, as bytes, for BPE vocabularies whose words end in ``</w>``.

    No token of such a vocabulary spans white space or two pieces of a word, so every
    piece is encoded once and then remembered.  Texts in plain Latin letters are cut
    as the tokenizer cuts them; words with other characters are left to it whole.  New
    pieces are encoded together, and the word ends tell their ids apart.
    """

    _BLANKS = bytes(32 if c in b"\t\n\r" else c for c in range(256))
    _LATIN = re.compile("[ -~À-ÖØ-öø-ÿ]*")
    _CUT = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ ]+")

    def __init__(self, tokenizer: Tokenizer, memory: int = 1 << 20):
        self.tokenizer, self.memory = tokenizer, memory
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if "<|" not in text and self._LATIN.fullmatch(text):  # that begins the name of a special token
            return self._CUT.findall(text.lower())
        words = text.split(" ")
        return [text] if len(words) == 1 else [piece for word in words if word for piece in self._pieces(word)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        for first in range(0, len(pieces), 1000):
            together = pieces[first:first + 1000]
            ids = self._ids(" ".join(together))
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(together):
                found = [ids[a:b].tobytes() for a, b in zip([0, *ends.tolist()], ends.tolist())]
            else:
                found = [self._ids(piece).tobytes() for piece in together]
            self.known.update(zip(together, found))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > self.memory:
            self.known.clear()
        cut = [[piece for part in cut_at_blanks(text.translate(self._BLANKS)) for piece in self._pieces(part.decode())] for text in texts]
        new = {piece for pieces in cut for piece in pieces if piece not in self.known}
        plain = [piece for piece in new if self._LATIN.fullmatch(piece)]
        self._learn(plain)
        self.known.update((piece, self._ids(piece).tobytes()) for piece in new.difference(plain))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One per worker process: what it remembers serves the following tasks too."""
    return WordEncoder(Tokenizer.from_file(path))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> None:
    """Tokenise whole texts and store them in new files under ``folder``, in the order of ``id_col``.

    ``tokenizer`` is the JSON file of a vocabulary as ``WordEncoder`` takes it.  Every
    document ends with ``end_id``; null and empty texts have that token only.  Null
    ids come first, and documents that share an id follow the hash of their text.
    Other columns are ignored.  ``folder`` must be new and shared by all executors;
    a file holds what one task sorts, so the number of shuffle partitions and the
    advisory partition size set the files' number and size.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    file_name = tokenizer.rstrip("/").rsplit("/", 1)[-1]
    id_type, id_arrow = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)
    system, root = file_system(folder)
    system.create_dir(root)

    def write(batches):
        part = TaskContext.get().partitionId()
        encoder, out = _encoder(SparkFiles.get(file_name)), None
        for rows in slices(batches, "text"):
            if out is None:
                name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
                out = file_system(folder)[0].open_output_stream(f"{root}/{name}", compression=None)
                writer = TokenFileWriter(out, id_arrow)
            for doc_id, tokens in zip(rows["id"].to_pylist(), encoder.encode([t or b"" for t in rows["text"].to_pylist()])):
                writer.add(doc_id, tokens + struct.pack("<I", end_id))
        if out is not None:
            tokens = writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "first": pa.array(writer.ids[:1], id_arrow), "last": pa.array(writer.ids[-1:], id_arrow),
                                              "documents": [len(writer.ids)], "tokens": [tokens]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text")).withColumn("tie", F.xxhash64("text"))
    files = (rows.repartitionByRange(F.col("id").asc_nulls_first(), "tie").sortWithinPartitions(F.col("id").asc_nulls_first(), "tie").drop("tie")
             .mapInArrow(write, f"part long, file string, first {id_type}, last {id_type}, documents long, tokens long"))
    files.write.parquet(f"{folder.rstrip('/')}/files")


def read_token_files(spark: SparkSession, folder: str, wanted: list | None = None) -> DataFrame:
    """The documents stored under ``folder``: ``id``, ``start`` (token ids of all documents before it) and ``tokens``, as stored bytes.

    With ``wanted`` ids, only the files that can hold them are opened, and only
    those documents' frames are unpacked.
    """
    files = spark.read.parquet(f"{folder.rstrip('/')}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))
    if wanted is not None:
        within = (F.lit(i).between(F.coalesce("first", F.lit(i)), F.col("last")) for i in wanted)  # a null id comes first
        files = files.filter(reduce(Column.__or__, within, F.lit(False)))
    chosen = None if wanted is None else set(wanted)

    def read(batches):
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                system, root = file_system(folder)
                with system.open_input_file(f"{root}/{name}") as source:
                    yield from documents(TokenFile(source), start)

    def documents(file, start):
        rows, size = [], 0
        for k, doc_id in enumerate(file.ids.to_pylist()):
            if chosen is None or doc_id in chosen:
                rows.append((k, file.tokens(k)))
                size += len(rows[-1][1])
            if rows and (size > 1 << 22 or k == len(file.ids) - 1):
                places = [k for k, _ in rows]
                yield pa.RecordBatch.from_arrays([file.ids.take(pa.array(places)), pa.array(start + file.starts[places]), pa.array([t for _, t in rows], pa.binary())],
                                                 ["id", "start", "tokens"])
                rows, size = [], 0

    id_type = files.schema["first"].dataType.simpleString()
    return files.select("file", "start").repartition("file").mapInArrow(read, f"id {id_type}, start long, tokens binary")
