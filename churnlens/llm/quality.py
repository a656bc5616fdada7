"""Text quality by co-training two views of a document.

The content view sees the text: which characters it is made of and how much it
repeats itself.  The metadata view sees only the document's source, language and
length.  Both start from labelled rows; in each round, either scores all unlabelled
documents and hands some that it is sure about to the other as training rows.  Rows kept out of
training then calibrate both views and fit how to combine them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.logistic_model import LogisticModel
from churnlens.llm.ngram_model import sample_per_class
from churnlens.llm.text_arrays import U64, mix, slices, text_bytes, total_counts, word_hashes
from churnlens.session import scratch_path

CHANNELS = 64
CONTENT = 133  # features of the content view
VIEWED = ["text", "source", "lang"]
_GROUPS = np.minimum(np.arange(256), 128)  # one feature per ASCII character, one for all others
_GROUPS[97:123], _GROUPS[65:91], _GROUPS[48:58] = 97, 65, 48


def content_view(texts: pa.Array) -> np.ndarray:
    """Shares of characters and of repeated words, one row per text."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(texts)
    rows = []
    for a, b, v, w in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
        shares = np.sqrt(np.bincount(_GROUPS[data[a:b]], minlength=129) / max(b - a, 1))
        own = words[v:w]
        count = max(w - v, 1)
        rows.append(np.append(shares, [(own[1:] == own[:-1]).sum() / count, len(np.unique(own)) / count, np.log1p(w - v), np.log1p((b - a) / count)]))
    return np.array(rows).reshape(-1, CONTENT)


def metadata_codes(batch: pa.RecordBatch) -> np.ndarray:
    """Source and language, both hashed to a channel, and length, one row per document."""
    codes = np.empty((batch.num_rows, 3), np.float32)
    for k, column in enumerate(("source", "lang")):
        hashes = mix(np.array([int.from_bytes((v or "").encode()[:64], "little") % (2**61 - 1) for v in batch[column].to_pylist()], U64), k)
        codes[:, k] = hashes % U64(CHANNELS)
    codes[:, 2] = np.log1p([len(t or "") for t in batch["text"].to_pylist()])
    return codes


def metadata_view(codes: np.ndarray) -> np.ndarray:
    """The codes as a row of numbers: one for every source and language channel, and the length."""
    view = np.zeros((len(codes), 2 * CHANNELS + 1))
    for k in (0, 1):
        view[np.arange(len(codes)), k * CHANNELS + codes[:, k].astype(int)] = 1
    view[:, -1] = codes[:, 2]
    return view


def both_views(rows: np.ndarray) -> list[np.ndarray]:
    """The two views of stored rows, which hold the content view and the metadata codes."""
    return [rows[:, :CONTENT].astype(float), metadata_view(rows[:, CONTENT:])]


class CoTrainedModel:
    """Two calibrated views and their combination.

    ``exchange(views, number)`` returns, for either student, rows and marks that the
    other view is sure about in the current round.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, exchange: Callable, rounds: int = 4, seed: int = 0):
        order = np.random.default_rng(seed).permutation(len(labels))
        held, used = order[:len(order) // 4], order[len(order) // 4:]
        known, marks = [rows[used]] * 2, [labels[used].astype(float)] * 2

        def fitted():
            return [LogisticModel(both_views(r)[k], m) for k, (r, m) in enumerate(zip(known, marks))]

        for number in range(rounds):
            for student, (found, sure) in enumerate(exchange(fitted(), number)):
                known[student], marks[student] = np.vstack([known[student], found]), np.append(marks[student], sure)
        self.views = fitted()
        margins = [v.margins(x)[:, None] for v, x in zip(self.views, both_views(rows[held]))]
        self.calibration = [LogisticModel(m, labels[held]) for m in margins]
        self.combined = LogisticModel(np.hstack([c.margins(m)[:, None] for c, m in zip(self.calibration, margins)]), labels[held])

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of good quality: combined, by content, by metadata."""
        calibrated = [c.margins(v.margins(x)[:, None]) for c, v, x in zip(self.calibration, self.views, views)]
        return [self.combined.probabilities(np.column_stack(calibrated)), *[1 / (1 + np.exp(-np.clip(m, -500, 500))) for m in calibrated]]


def exchange_on_tasks(unlabelled: DataFrame, picks: int, sure: float) -> Callable:
    """Let both views score every row of ``unlabelled(draw, row)`` and pass on rows that they are sure about.

    A view teaches about ``picks`` rows of either mark in a round, drawn from all it
    is sure about.  A first pass counts those, so that the second brings only the
    drawn ones to the driver.
    """
    spark = unlabelled.sparkSession
    groups = [(teacher, mark) for teacher in (0, 1) for mark in (0.0, 1.0)]
    taught = [set(), set()]

    def exchange(views: list[LogisticModel], number: int) -> list[tuple[np.ndarray, np.ndarray]]:
        shared = spark.sparkContext.broadcast(views)

        def certain(batches):
            """Per batch: draws, stored rows, and for every group which rows it holds."""
            for batch in batches:
                rows = _stored(batch["row"])
                chances = [view.probabilities(x) for view, x in zip(shared.value, both_views(rows))]
                draws = mix(batch["draw"].to_numpy().astype(U64), number)
                yield draws, batch, [np.abs(chances[teacher] - mark) <= 1 - sure for teacher, mark in groups]

        def count(batches):
            return sum((np.array([held.sum() for held in found]) for _, _, found in certain(batches)), np.zeros(len(groups), np.int64))

        counts = total_counts(unlabelled, count, len(groups))
        limits = [U64(min(1.0, picks / max(n, 1)) * (2**64 - 2048)) for n in counts.tolist()]

        def draw(batches):
            for draws, batch, found in certain(batches):
                for group, (held, limit) in enumerate(zip(found, limits)):
                    part = batch.filter(pa.array(held & (draws <= limit)))
                    yield pa.RecordBatch.from_arrays([pa.array([group] * part.num_rows, pa.int32()), part["draw"], part["row"]], ["group", "draw", "row"])

        drawn = unlabelled.mapInArrow(draw, "group int, draw long, row binary").toArrow()
        shared.destroy()
        lessons = []
        for student in (0, 1):
            own = [(row, groups[group][1]) for group, draw, row in zip(*(drawn[c].to_pylist() for c in ("group", "draw", "row")))
                   if groups[group][0] != student and not (draw in taught[student] or taught[student].add(draw))]
            lessons.append((_stored([row for row, _ in own]), np.array([mark for _, mark in own])))
        return lessons

    return exchange


def _stored(rows: pa.Array | list[bytes]) -> np.ndarray:
    rows = rows if isinstance(rows, list) else rows.to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, CONTENT + 3)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                rows_per_class: int = 4000, picks: int = 400, sure: float = 0.98) -> CoTrainedModel | None:
    """Learn from at most ``rows_per_class`` labelled documents of either kind and from all unlabelled ones.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad, null: no label); a
    document with both labels counts as good.  The features of all documents are
    stored once in the checkpoint folder.  In every round both views score all
    unlabelled documents on the tasks; the driver receives the ``picks`` drawn for
    each view and mark.  Returns None unless either kind has 20 labelled documents.
    """
    def features(batches):
        for part in slices(batches, "text"):
            rows = np.hstack([content_view(part["text"]), metadata_codes(part)]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([part["id"], part["draw"], pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "draw", "row"])

    marks = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label IN (0, 1)")
             .groupBy("id").agg(F.max("label").alias("label")))
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, "text").alias("draw"), *VIEWED)
    folder = scratch_path(docs.sparkSession, "quality")
    (own.mapInArrow(features, f"id {docs.schema[id_col].dataType.simpleString()}, draw long, row binary")
     .join(marks, "id", "left").write.parquet(folder))
    rows = docs.sparkSession.read.parquet(folder)
    sample = sample_per_class(rows, rows_per_class).select("label", "row").toArrow()
    marked = sample["label"].to_numpy()
    if min((marked == 0).sum(), (marked == 1).sum()) < 20:
        return None
    exchange = exchange_on_tasks(rows.filter("label IS NULL").select("draw", "row"), picks, sure)
    return CoTrainedModel(_stored(sample["row"]), marked, exchange)


def score_quality(docs: DataFrame, model: CoTrainedModel | None, id_col: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """Score every document of ``docs`` (``id_col``, text, source, lang) and say which to keep.

    Returns ``id_col``, ``score`` (probability of good quality), ``content_score``,
    ``metadata_score`` and ``kept`` (score at or above ``threshold``), one row per
    input row.  Null texts count as empty; null sources and languages are values of
    their own.  Without a model every document is kept with score 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in slices(batches, "text"):
            scores = _scores(shared.value, part)
            yield pa.RecordBatch.from_arrays([part["id"], *[pa.array(s) for s in scores], pa.array(scores[0] >= threshold)],
                                             ["id", "score", "content_score", "metadata_score", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), *VIEWED)
            .mapInArrow(score, f"id {id_type}, score double, content_score double, metadata_score double, kept boolean").withColumnRenamed("id", id_col))


def keep_good(docs: DataFrame, model: CoTrainedModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part in slices(batches, "text"):
            yield part.filter(pa.array(_scores(shared.value, part)[0] >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def _scores(model: CoTrainedModel | None, part: pa.RecordBatch) -> list[np.ndarray]:
    return model.scores([content_view(part["text"]), metadata_view(metadata_codes(part))]) if model else [np.ones(part.num_rows)] * 3
