"""JSON helpers on Spark's VARIANT type: all JVM-side, no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.numbers import number_from_text

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def sealed_json(text: Column) -> Column:
    """``[text, seal]`` as VARIANT, to be read with :func:`is_sealed`, so that a text is parsed once."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]')))


def is_sealed(sealed: Column, text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; it is then the first element of ``sealed``.

    ``try_parse_json`` stops after the first value and ignores what follows, so a text
    could close the array early.  It can't hold its own SHA-256 as the second element, though.
    """
    return F.coalesce(F.try_variant_get(sealed, "$[1]", "string") == F.sha2(text, 256), F.lit(False))


def json_part(text: Column, path: str, kind: str) -> Column:
    """What ``text`` holds at ``path`` (such as ``.a``) when it is exactly one JSON value, else null."""
    # The array gives the parsed text a name, so that it isn't parsed for each use.
    return F.transform(F.array(sealed_json(text)), lambda sealed: F.when(
        is_sealed(sealed, text), F.try_variant_get(sealed, f"$[0]{path}", kind)))[0]


def parse_single_json(text: Column) -> Column:
    """The VARIANT of ``text`` when it is exactly one JSON value, else null."""
    return json_part(text, "", "variant")


def as_object(v: Column) -> Column:
    """``map<string, variant>`` of a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_type(v: Column) -> Column:
    """'array', 'object', 'string', 'number', 'boolean' or 'null' (null for SQL NULL)."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .otherwise("number"))


def is_json_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def numeric_value(v: Column) -> Column:
    """A JSON value read as a number the way the scoring service coerces it.

    Numbers give their value; strings holding a decimal number (trimmed, any
    Unicode digits) give that number; true and false give 1 and 0; anything
    else -- null, objects, arrays, other text -- gives null.
    """
    t = F.schema_of_variant(v)
    return (F.when(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
            .when(t == "STRING", number_from_text(F.try_variant_get(v, "$", "string")))
            .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0))))


def integer_value(v: Column) -> Column:
    """A JSON integer, or a string of ASCII digits, as bigint; else null."""
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.try_variant_get(v, "$", "bigint"))
            .when((t == "STRING") & s.rlike(r"^[0-9]+$"), s.try_cast("bigint")))


def json_number(v: Column) -> Column:
    """A JSON number as double; anything else null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def number_field(v: Column, field: str) -> Column:
    """The member ``field`` of an object when it is a JSON number, else null."""
    return json_number(F.try_variant_get(v, f"$.{field}", "variant"))
