"""Toxicity scores from a lexicon that tolerates misspellings, read in context.

The lexicon holds word stems that labelled toxic documents use far more often
than clean ones.  It is kept as a trie and intersected with the Levenshtein
automaton of each stem; the product is made deterministic state by state as words
need it, so a word costs one table look-up per letter, and most words leave the
automaton after two or three.

Each hit is then read in its context: hits between quotation marks, or next to
none of their kind, speak less for abuse than several in one window.  A logistic
model weighs these counts.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.logistic_model import LogisticModel
from churnlens.llm.ngram_model import sample_per_class
from churnlens.llm.text_arrays import slices

WORD = re.compile(r"[^\W\d_]+")
# A quotation ends with the mark that belongs to its first one, in the same paragraph; a lone mark quotes nothing.
QUOTATION = re.compile('(?<!\\w)"(?=\\w)[^"\n]{1,600}"|„[^„“”\n]{1,600}[“”]|“[^“”\n]{1,600}”|«[^«»\n]{1,600}»|»[^«»\n]{1,600}«')
WINDOW = 10
MEMORY = 500_000


class FuzzyLexicon:
    """Stems, each with the number of edits (0 or 1) that a word's beginning may be away from it."""

    def __init__(self, stems: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed: dict[int, int] = {}
        for stem, edits in stems.items():
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.allowed[node] = edits
        self.sets: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.found: list[int] = []
        self.known: dict[str, int] = {}
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of places (node, edits used), closed under letters the word lacks."""
        places = places | {(child, 1) for node, used in places if not used for child in self.children[node].values()}
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.found.append(min((used for node, used in key if used <= self.allowed.get(node, -1)), default=2))
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, used in self.sets[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], used))
            if not used:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = following = self._state(after)
        return following

    def edits(self, word: str) -> int:
        """0 if the word begins with a stem, 1 if it is one edit away from that, else 2."""
        best = self.known.get(word)
        if best is None:
            best, state = 2, self.start
            for letter in word:
                following = self.moves[state].get(letter)
                state = self._move(state, letter) if following is None else following
                best = min(best, self.found[state])
                if not best or not self.sets[state]:
                    break
            if len(self.known) > MEMORY:
                self.known.clear()
            self.known[word] = best
        return best


def learn_stems(texts: list[str], toxic: np.ndarray, least_docs: int = 5, least_lift: float = 20.0) -> dict[str, int]:
    """Stems of 4 to 8 letters that toxic texts hold ``least_lift`` times as often as clean ones.

    A stem of 5 letters or more may be misspelled, unless that would hit clean texts.
    """
    counts = (Counter(), Counter())
    words = [set(WORD.findall(t.lower())) for t in texts]
    for found, label in zip(words, toxic.tolist()):
        counts[label].update({w[:n] for w in found for n in range(4, 9) if len(w) >= n})
    sizes = np.bincount(toxic, minlength=2)
    lift = {s: n / sizes[1] / ((counts[0][s] + 0.5) / max(sizes[0], 1)) for s, n in counts[1].items() if n >= least_docs}
    stems: list[str] = []
    for stem in sorted((s for s in lift if lift[s] >= least_lift), key=lambda s: (len(s), s)):
        if not any(stem.startswith(s) for s in stems):
            stems.append(stem)
    clean = Counter(w for found, label in zip(words, toxic.tolist()) if not label for w in found)
    allowed = {}
    for stem in stems:
        own = FuzzyLexicon({stem: 1})
        near = sum(n for w, n in clean.items() if own.edits(w) == 1) if len(stem) >= 5 else sizes[0]
        allowed[stem] = int(near <= 0.001 * sizes[0])
    return allowed


def context_counts(text: str, lexicon: FuzzyLexicon) -> list[float]:
    """Hits spelled right, misspelled, quoted, and close to another; their share of the words; then all logs."""
    text = text.lower()
    words = WORD.findall(text)
    edits = lexicon.edits
    if not any(edits(w) < 2 for w in set(words)):
        return [0.0] * 5
    exact = fuzzy = quoted = close = 0
    last = -WINDOW - 1
    quotations = (m.span() for m in QUOTATION.finditer(text))
    none = len(text) + 1, len(text) + 1
    begin, end = next(quotations, none)
    for place, word in enumerate(WORD.finditer(text), 1):
        found = edits(word[0])
        if found < 2:
            exact, fuzzy = exact + (found == 0), fuzzy + (found == 1)
            while end <= word.start():
                begin, end = next(quotations, none)
            quoted += begin < word.start() < end
            close += place - last <= WINDOW
            last = place
    return np.log1p([exact, fuzzy, quoted, close, 100 * (exact + fuzzy) / place]).tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows_per_class: int = 4000) -> DataFrame:
    """Score the whole text of every document between 0 and 1; higher means likelier toxic.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 clean, null: no label);
    at most ``rows_per_class`` labelled documents of each kind are read to learn
    from, on the driver.  Returns ``id_col``, ``score`` and ``hits``, the number of
    lexicon words.  Null and empty texts get the score of a text without hits.
    Without labels of both kinds all scores are 0.  Only texts decide.
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")]
    chosen = sample_per_class(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label IN (0, 1)"), rows_per_class)
    sample = docs.select(*columns).join(F.broadcast(chosen), "id").collect()  # two classes of bounded size
    texts, toxic = [r.text or "" for r in sample], np.array([r.label for r in sample], int)
    lexicon = model = None
    if 0 < toxic.sum() < len(toxic):
        stems = learn_stems(texts, toxic)
        lexicon = FuzzyLexicon(stems)
        model = LogisticModel(np.array([context_counts(t, lexicon) for t in texts]), toxic)
        lexicon = FuzzyLexicon(stems)  # without what it remembers of the sample
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, model))

    def score(batches):
        lexicon, model = shared.value
        for part in slices(batches, "text"):
            counts = np.array([context_counts(t or "", lexicon) if lexicon else [0.0] * 5 for t in part["text"].to_pylist()])
            scores = model.probabilities(counts) if model else np.zeros(part.num_rows)
            hits = np.rint(np.expm1(counts[:, 0]) + np.expm1(counts[:, 1])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(scores), pa.array(hits)], ["id", "score", "hits"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(*columns).mapInArrow(score, f"id {id_type}, score double, hits long").withColumnRenamed("id", id_col)
