"""Sparse text classifier on TF-IDF character n-grams.

Features are hashed n-grams of one to three characters, weighted by
``(1 + log count) * idf`` and scaled to length one.  A multinomial logistic
model is trained with follow-the-regularised-leader (FTRL-proximal) updates,
whose elastic-net penalty leaves most weights at zero; a temperature fitted on
rows kept out of training then calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.text_arrays import slices, total_counts

BITS = 14
U32 = np.uint32
_PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], U32)


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashed n-grams it holds and how often; letter case is ignored."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    ends = np.cumsum([len(t) + 2 for t in lowered])
    chars = np.frombuffer("".join(t + "\0\0" for t in lowered).encode("utf-32-le", "surrogatepass"), U32)
    hashed = np.zeros(len(chars), U32)
    codes = np.empty((len(_PLACES), len(chars)), np.intp)
    for n, place in enumerate(_PLACES):
        hashed = hashed + np.concatenate([chars[n:], np.zeros(n, U32)]) * place + U32(n)
        h = (hashed ^ hashed >> U32(15)) * U32(0x2C1B3C6D)
        codes[n] = (h ^ h >> U32(12)) * U32(0x297A2D39) >> U32(32 - BITS)
    a = 0
    for end in ends.tolist():
        counts = np.bincount(codes[:, a:end - 2].ravel(), minlength=1 << BITS)
        a = end
        terms = np.flatnonzero(counts)
        yield terms, counts[terms]


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every hashed n-gram, over all rows of ``docs(text)``."""
    def count(batches):
        counts = np.zeros((1 << BITS) + 1, np.int64)
        for part in slices(batches, "text"):
            for terms, _ in term_counts(part["text"]):
                counts[terms] += 1
            counts[-1] += part.num_rows
        return counts

    counts = total_counts(docs.select("text"), count, (1 << BITS) + 1)
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


class NgramClassifier:
    """Class names, one weight per n-gram and class, biases and the temperature."""

    def __init__(self, classes: list[str], idf: np.ndarray):
        self.classes, self.idf, self.temperature = classes, idf, 1.0
        self.weights = np.zeros((1 << BITS, len(classes)))
        self.bias = np.zeros(len(classes))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[terms]
        return values / max(np.sqrt(values @ values), 1e-12)

    def margins(self, texts: pa.Array) -> np.ndarray:
        return np.array([self.vector(t, c) @ self.weights[t] + self.bias for t, c in term_counts(texts)]).reshape(-1, len(self.classes))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.margins(texts) / self.temperature)

    def train(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
              l1: float = 0.02, l2: float = 0.02, seed: int = 0) -> None:
        """FTRL-proximal updates over four fifths of the vectors (terms, values); the rest fits the temperature."""
        order = np.random.default_rng(seed).permutation(len(rows))
        held, used = order[:len(rows) // 5], order[len(rows) // 5:]
        z, n = np.zeros((2, (1 << BITS) + 1, len(self.classes)))

        def current(terms):
            pull = np.sign(z[terms]) * np.maximum(np.abs(z[terms]) - l1, 0)
            return -pull / ((beta + np.sqrt(n[terms])) / alpha + l2)

        for _ in range(epochs):
            for i in used.tolist():
                terms, values = np.append(rows[i][0], 1 << BITS), np.append(rows[i][1], 1.0)  # the last one is the bias
                weights = current(terms)
                error = softmax(values @ weights)
                error[labels[i]] -= 1
                gradient = values[:, None] * error
                squares = n[terms] + gradient**2
                z[terms] += gradient - (np.sqrt(squares) - np.sqrt(n[terms])) * alpha**-1 * weights
                n[terms] = squares
        weights = current(np.arange((1 << BITS) + 1))
        self.weights, self.bias = weights[:-1], weights[-1]
        if len(held):
            margins = np.array([rows[i][1] @ self.weights[rows[i][0]] + self.bias for i in held])
            losses = {t: -np.log(softmax(margins / t)[np.arange(len(held)), labels[held]] + 1e-12).mean() for t in np.geomspace(0.05, 5, 60)}
            self.temperature = float(min(losses, key=losses.get))


def softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sample_per_class(labelled: DataFrame, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` rows of each value of ``label``, chosen by a hash of ``id``; rows without a label are left out.

    Labels are classes, so there are few.  Their counts give a share of hashes that
    surely holds enough rows; only those are shuffled and ranked.
    """
    labelled = labelled.filter("label IS NOT NULL")
    counts = labelled.groupBy("label").count().collect()
    if not counts:
        return labelled
    enough = rows_per_class + 10 * rows_per_class**0.5 + 100
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["label"], min(1.0, enough / r["count"]))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    return labelled.filter(draw <= shares[F.col("label")]).withColumn("_place", place).filter(F.col("_place") <= rows_per_class).drop("_place")


def fit_classifier(labelled: DataFrame, rows_per_class: int = 1500) -> NgramClassifier:
    """Fit on ``labelled(id, text, label)``.

    Inverse document frequencies cover all rows; the weights are fitted on the
    driver from at most ``rows_per_class`` rows of each label.  Without labelled
    rows the model has no classes.
    """
    weights = inverse_frequencies(labelled)
    shared = labelled.sparkSession.sparkContext.broadcast(NgramClassifier([], weights))

    def vectors(batches):
        for part in slices(batches, "text"):
            found = [(t.astype("<u2").tobytes(), shared.value.vector(t, c).astype("<f4").tobytes()) for t, c in term_counts(part["text"])]
            yield pa.RecordBatch.from_arrays([part["label"], *(pa.array(column, pa.binary()) for column in zip(*found))], ["label", "terms", "values"])

    sample = sample_per_class(labelled.filter("text IS NOT NULL"), rows_per_class).select("text", F.col("label").cast("string"))
    sample = sample.mapInArrow(vectors, "label string, terms binary, values binary").toArrow()  # texts stay on the tasks
    shared.destroy()
    labels = sample["label"].to_pylist()
    model = NgramClassifier(sorted(set(labels)), weights)
    if len(model.classes) > 1:
        rows = [(np.frombuffer(t.as_buffer(), "<u2"), np.frombuffer(v.as_buffer(), "<f4")) for t, v in zip(sample["terms"], sample["values"])]
        model.train(rows, np.array([model.classes.index(label) for label in labels]))
    return model
