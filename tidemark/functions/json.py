"""JSON shape tests that keep the decoders permissive but let callers tell bad input apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_STANDARD = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parse_json(text: Column, data_type: T.DataType) -> Column:
    """The text as one value of ``data_type``; null when it isn't well-formed JSON, or when other text follows it.

    The value is read as the first of a two-element list: text after it then breaks the list
    or its length, where ``from_json`` alone would stop reading and accept it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(data_type), _STANDARD)
    return F.get(F.get(F.filter(F.array(wrapped), lambda values: F.size(values) == 2), 0), 0)


def json_text(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_valid_json(text: Column) -> Column:
    """True when the text is one JSON value of any kind."""
    return (F.trim(text) == "null") | parse_json(text, T.StringType()).isNotNull()


def json_kind(text: Column) -> Column:
    """'object', 'array', 'scalar' or null (unparsable), from the first character of valid JSON."""
    first = F.substring(F.ltrim(text), 1, 1)
    return (F.when(~F.coalesce(is_valid_json(text), F.lit(False)), F.lit(None))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .otherwise(F.lit("scalar")))


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` (a parsed value) as column ``name``, evaluated once per row.

    The value is expanded with ``inline``, which filters on it cannot be pushed
    below, so a later filter never makes Spark parse the text a second time.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))
