"""Scoring requests as data: deduplicate, parse, classify, explode, answer.

A request body is ``{"instances": [{feature: value, ...}, ...]}``.  Bodies
are parsed as VARIANT values.  Requests are classified and answered within their
own row, from an array of typed instances; only callers that want a row per
instance explode them.  The deduplication of the log is the only shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.json_values import (
    as_object,
    integer_value,
    is_sealed,
    json_type,
    sealed_json,
)
from churnlens.functions.numbers import NUMBER_TEXT_PATTERN, is_finite, number_from_text
from churnlens.operators.scoring import LinearModel, predict_label, predict_probability
from churnlens.spec import FeatureSpec

REQUEST_COLUMNS = ["request_id", "client_id", "received_at", "ingested_at", "content_type", "body"]
# Every text that is the value of a key in a JSON object looks like this.
TEXT_MEMBER = r':[ \t\r\n]*"'


def dedupe_requests(log: DataFrame) -> DataFrame:
    """One row per request_id: its first-ingested copy, with copy counts.

    The kept row is the earliest by ingested_at, then received_at, then body
    (null first).  ``conflicting`` marks ids whose copies are not identical:
    the smallest and largest whole rows differ.  One aggregation with
    map-side combine, so a request logged a billion times costs little.
    """
    row = F.struct(F.col("ingested_at"), F.col("received_at"), F.col("body"),
                   F.col("client_id"), F.col("content_type"))
    agg = (log.groupBy("request_id")
           .agg(F.min(row).alias("_first"), F.max(row).alias("_last"), F.count("*").alias("copies")))
    return agg.select(
        "request_id",
        F.col("_first.client_id").alias("client_id"),
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.ingested_at").alias("ingested_at"),
        F.col("_first.content_type").alias("content_type"),
        F.col("_first.body").alias("body"),
        "copies",
        (~F.col("_first").eqNullSafe(F.col("_last"))).alias("conflicting"))


def parse_requests(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the request-level parse of each body.

    Columns added: json_ok, is_object, has_instances, instances_type,
    instance_count, media_ok and ``_elements`` (the instances as
    ``array<variant>``, null unless 'instances' holds an array) and ``_texts``
    (whether the body may hold a text as the value of a key).  Of a repeated key,
    the last value counts.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    media = F.lower(F.trim(F.split(F.col("content_type"), ";").getItem(0)))
    sealed, elements = F.col("_sealed"), F.col("_elements")
    # The other members of the body are only looked at where 'instances' isn't an array.
    other = F.when(F.col("json_ok"), F.try_variant_get(sealed, "$[0].instances", "variant"))
    return (requests
            .withColumn("_sealed", sealed_json(F.col("body")))
            .withColumn("json_ok", is_sealed(sealed, F.col("body")))
            .withColumn("_elements", F.when(F.col("json_ok"), F.try_variant_get(sealed, "$[0].instances", "array<variant>")))
            .select("*",
                    (F.col("json_ok") & F.try_variant_get(sealed, "$[0]", "map<string,variant>").isNotNull()).alias("is_object"),
                    (elements.isNotNull() | other.isNotNull()).alias("has_instances"),
                    F.when(elements.isNotNull(), "array").otherwise(json_type(other)).alias("instances_type"),
                    F.when(elements.isNotNull(), F.size(elements)).cast("int").alias("instance_count"),
                    F.coalesce(media.rlike(r"^application/([^/;]*\+)?json$"), F.lit(False)).alias("media_ok"),
                    F.coalesce(F.col("body").rlike(TEXT_MEMBER), F.lit(False)).alias("_texts"))
            .drop("_sealed"))


def _elements_of(rows: DataFrame, explode: Callable[[Column], Column], spec: FeatureSpec) -> DataFrame:
    """One row per instance element of parsed requests, with the element's columns in place of ``_elements``.

    The elements are read while they are in their request's array, once each.
    """
    elements, object_ = F.col("_elements"), F.col("_object")
    read = F.arrays_zip(elements.alias("element"), typed_instances(elements, F.col("_texts"), spec).alias("features"))
    rows = rows.select("*", explode(read).alias("position", "_e")).drop("_elements", "_texts")
    rows = rows.withColumn("_object", as_object(F.col("_e.element"))).withColumn("position", F.col("position").cast("int"))

    names, none = F.array(*[F.lit(n) for n in spec.request_names]), F.array().cast("array<string>")
    keys = F.map_keys(object_)
    kinds = F.transform(F.array(*[F.element_at(object_, F.lit(n)) for n in spec.request_names]), json_type)
    return rows.select("*", object_.isNotNull().alias("is_object"),
                       *[F.col("_e.features")[i].alias(name) for i, name in enumerate(spec.names)],
                       integer_value(F.element_at(object_, F.lit(spec.key))).alias(spec.key),
                       F.coalesce(F.sort_array(F.array_except(keys, names)), none).alias("extra_keys"),
                       F.coalesce(F.array_except(names, keys), none).alias("missing"),
                       kinds.alias("kinds")).drop("_e", "_object").withColumn("usable", _usable(spec))


def _usable(spec: FeatureSpec) -> Column:
    usable = F.lit(True)
    for f in spec.features:
        usable = usable & is_finite(F.col(f.name))
    return usable


def explode_instances(parsed: DataFrame, keep: list[str], spec: FeatureSpec) -> DataFrame:
    """One row per element of requests whose instances is an array.

    Per element: position, is_object, the 13 features as doubles (canonical
    names), subscriber_id, extra_keys (sorted), missing (feature order),
    ``kinds`` (JSON type of each feature value) and ``usable`` (every feature
    present, numeric and finite).
    """
    return _elements_of(parsed.select(*keep, "_elements", "_texts"), F.posexplode, spec)


def _answer(status: int, code: str | None) -> Column:
    return F.struct(F.lit(status).alias("s"), F.lit(code).cast("string").alias("c"))


def _status(any_non_object: Column, absent_everywhere: Column, any_bad: Column) -> Column:
    """The service's first matching rule, given the request-level facts.

    An element that isn't an object, or lacks a feature, counts as bad too.  The accepted
    requests are told first, so the costlier facts are only worked out for refused ones.
    """
    t = F.col("instances_type")
    missing_feature = ((F.col("instance_count") == 0) | F.coalesce(any_non_object, F.lit(False))
                       | F.coalesce(absent_everywhere, F.lit(False)))
    return (F.when(~F.col("media_ok"), _answer(500, "unsupported_media_type"))
            .when(~F.col("json_ok"), _answer(500, "malformed_json"))
            .when(~F.col("has_instances"), _answer(400, "invalid_format"))
            .when(t.isin("null", "number", "boolean", "string"), _answer(500, "invalid_value"))
            .when(t == "object", _answer(400, "invalid_format"))
            .when((F.col("instance_count") > 0) & ~F.coalesce(any_bad, F.lit(False)), _answer(200, None))
            .when(missing_feature, _answer(400, "missing_feature"))
            .otherwise(_answer(500, "invalid_value")))


def classified_rows(parsed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Every instance of every request, plus one row for a request without any.

    ``position`` is null on the placeholder row of a request whose instances
    is not a non-empty array.  Request-level facts are window aggregates over
    the request's own rows, partitioned by request_id -- the partitioning the
    deduplication already produced -- so no join and no further shuffle is
    needed.  Every row carries the request's http_status and error_code.
    """
    rows = _elements_of(parsed.drop("is_object"), F.posexplode_outer, spec)
    w = Window.partitionBy("request_id")
    real = F.col("position").isNotNull()
    any_non_object = F.bool_or(real & ~F.col("is_object")).over(w)
    any_bad = F.bool_or(real & ~F.col("usable")).over(w)
    absent_everywhere = F.lit(False)
    for f in spec.features:
        absent_everywhere = absent_everywhere | F.bool_and(
            real & F.array_contains(F.col("missing"), f.request)).over(w)
    return (rows.withColumn("_sc", _status(any_non_object, absent_everywhere, any_bad))
            .withColumn("http_status", F.col("_sc").getField("s").cast("int"))
            .withColumn("error_code", F.col("_sc").getField("c").cast("string"))
            .drop("_sc"))


def instance_rows(rows: DataFrame) -> DataFrame:
    """The instance rows of :func:`classified_rows`."""
    return rows.filter(F.col("position").isNotNull())


def typed_instances(elements: Column, texts: Column, spec: FeatureSpec) -> Column:
    """Each element's features as an array of doubles, in feature order.

    A feature that the service can't read as a number is null, and so is an element
    that isn't an object.  Where ``texts`` is true, an element may hold numbers written as
    text, and is read once as numbers and once as texts: the numbers also accept texts
    such as ``3d``, which the service refuses, and the texts can't tell ``true`` from ``"true"``.
    """
    def read(e: Column, kind: str) -> Column:
        return F.try_variant_get(e, "$", "struct<" + ", ".join(f"`{n}`: {kind}" for n in spec.request_names) + ">")

    def in_order(features: Column) -> Column:
        return F.array(*[features[n] for n in spec.request_names])

    def value(number: Column, text: Column) -> Column:
        plain = text.rlike(NUMBER_TEXT_PATTERN) | text.isin("true", "false")
        return F.when(text.isNull(), F.lit(None)).when(plain, number).otherwise(number_from_text(text))

    both = F.transform(elements, lambda e: F.struct(read(e, "double").alias("numbers"), read(e, "string").alias("texts")))
    # One expression for all features: a copy for each would make plans so large that planning outlasts a small batch.
    careful = F.transform(both, lambda r: F.when(r["texts"].isNotNull(), F.zip_with(
        in_order(r["numbers"]), in_order(r["texts"]), value)))
    plain = F.transform(F.transform(elements, lambda e: read(e, "double")), lambda r: F.when(r.isNotNull(), F.transform(
        in_order(r), lambda x: F.when(F.abs(x) < float("inf"), x))))
    return F.when(texts, careful).otherwise(plain)


def instance_keys(elements: Column, spec: FeatureSpec) -> Column:
    """Each element's subscriber id, null where it has none."""
    return F.transform(F.transform(elements, lambda e: F.try_variant_get(e, f"$.{spec.key}", "variant")), integer_value)


def classify(parsed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Requests with http_status and error_code by the service's first matching rule.

    Each is judged from its own row, without a shuffle, so streams can use it too.
    ``instances`` holds the typed instances.
    """
    instances, elements = F.col("instances"), F.col("_elements")
    usable = F.forall(instances, lambda x: F.coalesce(F.forall(x, is_finite), F.lit(False)))
    none = F.array().cast("array<string>")
    keys = F.flatten(F.transform(elements, lambda e: F.coalesce(F.map_keys(as_object(e)), none)))
    absent_everywhere = F.size(F.array_except(F.array(*[F.lit(n) for n in spec.request_names]), keys)) > 0
    judged = _status(F.exists(instances, lambda x: x.isNull()), absent_everywhere, ~usable)
    return (parsed.withColumn("instances", typed_instances(elements, F.col("_texts"), spec))
            .withColumn("_sc", judged)
            .withColumn("http_status", F.col("_sc").getField("s").cast("int"))
            .withColumn("error_code", F.col("_sc").getField("c").cast("string"))
            .drop("_sc", "_elements", "_texts", "is_object"))


def with_predictions(requests: DataFrame, model: LinearModel, spec: FeatureSpec) -> DataFrame:
    """Add ``predictions`` to classified requests: {prediction, probability_churn} per instance in order.

    Null unless the request is answered with status 200.
    """
    margins = F.transform("instances", lambda x: model.margin([x[i] for i in range(len(spec.features))]))
    answers = F.transform(margins, lambda z: F.struct(predict_label(z).alias("prediction"),
                                                      predict_probability(z).alias("probability_churn")))
    return requests.withColumn("predictions", F.when(F.col("http_status") == 200, answers))


def answered_instances(requests: DataFrame, keep: list[str], spec: FeatureSpec) -> DataFrame:
    """One row per instance of the accepted requests, and one without a position for every other request.

    Columns: ``keep``, position, subscriber_id and the features.  Each request is read within
    its own row, so this needs no shuffle.
    """
    judged = classify(parse_requests(requests, spec).withColumn("_ids", instance_keys(F.col("_elements"), spec)), spec)
    # Picked with when() and not by a filter, which would read the body a second time.
    served = F.when(F.col("http_status") == 200, F.arrays_zip(F.col("instances").alias("x"), F.col("_ids").alias("id")))
    rows = judged.select(*keep, F.posexplode_outer(served).alias("position", "_e"))
    return rows.select(*keep, F.col("position").cast("int").alias("position"), F.col("_e.id").alias(spec.key),
                       *[F.col("_e.x")[i].alias(name) for i, name in enumerate(spec.names)])


def accepted_instances(requests: DataFrame, keep: list[str], spec: FeatureSpec) -> DataFrame:
    """One row per instance of the accepted requests: ``keep``, position, subscriber_id and the features."""
    return answered_instances(requests, keep, spec).filter(F.col("position").isNotNull())


def rejected_requests(requests: DataFrame, keep: list[str], spec: FeatureSpec) -> DataFrame:
    """The requests that the service refuses: ``keep``, http_status and error_code."""
    judged = classify(parse_requests(requests, spec), spec)
    # Picked with when() and not by a filter, which would read the body for each of its conditions.
    refusal = F.when(F.col("http_status") != 200, F.array(F.struct("http_status", "error_code")))
    return judged.select(*keep, F.inline(refusal))


def response_body(predictions: Column, error_code: Column) -> Column:
    """JSON text of the service's answer: predictions, or an error message."""
    ok = F.to_json(F.struct(predictions.alias("predictions")))
    err = F.to_json(F.struct(F.concat(F.lit("request rejected: "), error_code).alias("error")))
    return F.when(predictions.isNotNull(), ok).otherwise(err)
