"""Scoring expressions of a linear churn model.

The model is a handful of literals, so the margin, class and probability
are plain column expressions inside whole-stage generated code: no UDF, no
join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.numbers import all_finite
from churnlens.spec import FeatureSpec


@dataclass(frozen=True)
class LinearModel:
    version: str
    weights: tuple[float, ...]  # one per feature, in feature order
    intercept: float

    def margin(self, cols: list[Column]) -> Column:
        z = F.lit(self.intercept)
        for c, w in zip(cols, self.weights):
            z = z + F.lit(w) * c.cast("double")
        return z

    def margin_of(self, spec: FeatureSpec, names: list[str] | None = None) -> Column:
        return self.margin([F.col(n) for n in (names or spec.names)])


def predict_label(margin: Column) -> Column:
    """Class 1 when the margin is above 0; a margin of exactly 0 is class 0."""
    return F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def predict_probability(margin: Column) -> Column:
    """Probability of class 1, 1 / (1 + exp(-margin)); saturates without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def guarded(cols: list[Column], value: Column) -> Column:
    """``value`` when every input is finite, else null (NaN > 0 is true in Spark)."""
    return F.when(all_finite(cols), value)
