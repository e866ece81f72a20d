"""Strict tests of JSON texts, where Spark's own parser stops at the first complete value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(value: Column) -> Column:
    """Whether a text is one JSON object with nothing after it (null and other texts: false).

    The text is put between two fields of an outer object, and by itself into an array. What follows
    the inner object could at most end one of the two early, never both, and a comma adds an element.
    """
    outer = F.json_object_keys(F.concat(F.lit('{"value":'), value, F.lit(',"end":0}')))
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    whole = (outer == F.array(F.lit("value"), F.lit("end"))) & alone
    return F.coalesce(value.rlike(r'^\s*\{\s*["}]') & whole, F.lit(False))


def json_string(value: Column) -> Column:
    """The text of a VARIANT that holds a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
