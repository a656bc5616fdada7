"""Sampling rates that bring a corpus to target domain weights.

A classifier learned from labelled documents gives every document a posterior
over domains, so a document can count towards several.  Rates r >= 0 are then
fitted by projected gradient descent on

    |sum_i r_i * tokens_i * posterior_i - goal|^2

over the domains with a weight, from the part of each document that belongs to them.
Lengths are measured by the domains' own curvature, and a change of r_i weighs as
much as the document has tokens.  A step therefore depends on a document's posterior
only, and a few very long documents don't hold up the others.  Every task updates
its own documents' rates; an iteration sends the driver one total per domain and
nothing per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.ngram_model import fit_classifier
from churnlens.llm.text_arrays import slices
from churnlens.session import checkpoint_root


def domain_posteriors(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str, domain_col: str,
                      rows_per_domain: int) -> tuple[DataFrame, list[str]]:
    """``(id, tokens, posterior)`` for every document, and the domains in the posterior's order."""
    columns = [F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")]
    model = fit_classifier(labelled.select(*columns, F.col(domain_col).alias("label")), rows_per_domain)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for part in slices(batches, "text"):
            chances = shared.value.probabilities(part["text"])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([len((t or "").split()) for t in part["text"].to_pylist()], pa.int64()),
                                              pa.array(list(chances), pa.list_(pa.float64()))], ["id", "tokens", "posterior"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(*columns).mapInArrow(predict, f"id {id_type}, tokens long, posterior array<double>"), model.classes


def _rates(shares: np.ndarray, path: list[np.ndarray]) -> np.ndarray:
    """Replay the descent for some documents from the steps taken so far; ``shares`` are of domains with a weight."""
    rates = shares.sum(axis=1)
    for step in path:
        rates = np.maximum(0.0, rates - shares @ step)
    return rates


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text", domain_col: str = "lang", rows_per_domain: int = 1500,
                 iterations: int = 200, tolerance: float = 1e-4) -> DataFrame:
    """Give every document a rate so that expected token totals by domain match ``targets``.

    ``targets`` are weights by domain, scaled to one over the domains that occur in
    ``labelled``; a domain without a weight gets none.  The goal's total is the smallest that takes no tokens from a
    domain with a weight, so that documents are repeated rather than lost.
    Returns ``id_col``, ``tokens`` (white-space separated words), ``domain`` (the
    likeliest), ``posterior`` (map) and ``rate``.  Null and empty texts have no
    tokens and keep rate one.  If no weight is left, all rates are one.  Raises
    ValueError if a total is still off by more than ``tolerance`` of its goal after
    ``iterations`` steps, as when no document is mostly of a domain with a weight.
    """
    checkpoint_root(docs.sparkSession)
    posteriors, domains = domain_posteriors(docs, labelled, id_col, text_col, domain_col, rows_per_domain)
    if sum(targets.get(d, 0.0) for d in domains) <= 0:
        return (docs.select(F.col(id_col), F.lit(0).cast("long").alias("tokens"), F.lit(None).cast("string").alias("domain"),
                            F.lit(None).cast("map<string,double>").alias("posterior"), F.lit(1.0).alias("rate")))
    wanted = [d for d, name in enumerate(domains) if targets.get(name, 0.0) > 0]
    weights = np.array([targets[domains[d]] for d in wanted], float)
    weights /= weights.sum()
    posteriors = posteriors.checkpoint()

    def totals(rows, *expressions):
        return np.nan_to_num(np.array(rows.agg(*[F.sum(e) for e in expressions]).first(), float))

    share = [F.col("posterior")[d] for d in wanted]
    have = totals(posteriors, *[F.col("tokens") * p for p in share])
    goal = weights * (have / weights).max()
    curvature = totals(posteriors, *[F.col("tokens") * p * q for p in share for q in share]).reshape(len(wanted), -1)
    unit = np.sqrt(np.maximum(np.diag(curvature), 1e-300))
    inverse = np.linalg.pinv(curvature / np.outer(unit, unit), rcond=1e-12, hermitian=True) / np.outer(unit, unit)

    def mapped(path, finish):
        def run(batches):
            for batch in batches:
                shares = np.array(batch["posterior"].to_pylist(), float).reshape(-1, len(domains))[:, wanted]
                tokens = batch["tokens"].to_numpy()
                yield finish(batch, tokens[:, None] * shares, np.where(tokens > 0, _rates(shares, path), 1.0))
        return run

    def sums(_, own, rates):
        return pa.RecordBatch.from_arrays([pa.array([rates @ own], pa.list_(pa.float64()))], ["sums"])

    start = [F.when(F.col("tokens") > 0, F.col("tokens") * p * sum(share)) for p in share]
    path, now = [], totals(posteriors, *start)
    while (np.abs(now - goal) > tolerance * goal).any():
        if len(path) == iterations:
            reached = {domains[d]: round(float(x), 4) for d, x in zip(wanted, now / now.sum())}
            raise ValueError(f"no rates found that meet the target weights; shares of tokens reached: {reached}")
        path = [*path, inverse @ (now - goal)]
        now = totals(posteriors.select("tokens", "posterior").mapInArrow(mapped(path, sums), "sums array<double>"),
                     *[F.col("sums")[k] for k in range(len(wanted))])

    def finish(batch, own, rates):
        return pa.RecordBatch.from_arrays([batch["id"], batch["tokens"], batch["posterior"], pa.array(rates)], ["id", "tokens", "posterior", "rate"])

    names = F.array(*[F.lit(d) for d in domains])
    out = posteriors.mapInArrow(mapped(path, finish), f"id {posteriors.schema['id'].dataType.simpleString()}, tokens long, posterior array<double>, rate double")
    return out.select(F.col("id").alias(id_col), "tokens", names[(F.array_position("posterior", F.array_max("posterior")) - 1).cast("int")].alias("domain"),
                      F.map_from_arrays(names, "posterior").alias("posterior"), "rate")


def apply_rates(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repeat every document as its rate says: the whole part always, the rest by a fixed draw from its id.

    Rows that share an id share its largest rate; ``with_row_key`` gives different texts ids of their own.
    """
    draw = F.pmod(F.xxhash64(id_col, F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("_rate") + draw).cast("int")
    rates = rates.groupBy(F.col(id_col).alias("_id")).agg(F.max("rate").alias("_rate"))
    return (docs.join(rates, F.col(id_col).eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)).otherwise(F.array().cast("array<int>"))))
            .select(*docs.columns))
