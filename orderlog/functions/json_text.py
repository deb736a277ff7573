"""JSON parsing and serialization on the JVM, with stricter rules than Spark's defaults."""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

# Randomly generated per process to avoid collisions with input data.
_NUMBER_TAG = f"x{secrets.token_hex(6)}"
# Spark parses an unquoted number with a fraction or an exponent as a double, which is lossy.
_FLOAT_PATTERN = (
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
_FLOAT_PREFIX_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'


def escape_numbers(text: Column) -> Column:
    """Replace JSON float literals with tagged strings. Invalid JSON stays invalid."""
    return F.regexp_replace(
        text,
        _FLOAT_PREFIX_PATTERN + _FLOAT_PATTERN,
        f'$1"{_NUMBER_TAG}$2{_NUMBER_TAG}"',
    )


def unescape_numbers(text: Column) -> Column:
    """Restore the original number literals in a value parsed from ``escape_numbers`` output."""
    for tag in (f'"{_NUMBER_TAG}', f'{_NUMBER_TAG}"', _NUMBER_TAG):
        text = F.replace(text, F.lit(tag))
    return text


def with_json(df: DataFrame, col_name: str, text: Column, data_type: str) -> DataFrame:
    """Parse ``text`` as ``data_type`` into the column ``col_name``, or null if it is invalid."""
    return df.select(
        "*", F.explode(_parse_as_singleton_array(text, data_type)).alias(col_name)
    )


def with_json_fields(
    df: DataFrame,
    col_name: str,
    text: Column,
    fields: Iterable[str],
    field_type: str = "string",
) -> DataFrame:
    """Add a struct of top-level fields; it is null unless ``text`` is one complete JSON object."""
    return with_json(df, col_name, text, _struct_ddl(fields, field_type))


def with_json_columns(
    df: DataFrame, prefix: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Like ``with_json_fields``, but add one string column ``prefix + field`` per field.

    Numeric fields keep their original string representation.
    """
    key_pattern = rf'("(?:{"|".join(map(re.escape, fields))})"\s*+:\s*+)'
    quoted = F.regexp_replace(
        text, rf'(?="\w++"\s*+:\s*+[\d-]){key_pattern}{_FLOAT_PATTERN}', '$1"$2"'
    )
    parsed = _parse_as_singleton_array(quoted, _struct_ddl(fields, "string"))
    return df.select("*", F.inline(parsed).alias(*(prefix + field for field in fields)))


def _struct_ddl(fields: Iterable[str], field_type: str) -> str:
    fields_ddl = ", ".join(
        f"`{field.replace('`', '``')}`: {field_type}" for field in fields
    )
    return f"struct< {fields_ddl} >"


def _parse_as_singleton_array(text: Column, data_type: str) -> Column:
    """Return the parsed value, or null, in a single-element array for the caller to explode.

    Catalyst does not push filters through an explode, so it cannot duplicate the parse in every
    predicate on the result. ``from_json`` ignores trailing content after the first value, so the
    text is wrapped in an array that must have one element and be followed by a random sentinel.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed[_NUMBER_TAG]
            & parsed["error"].isNull()
            & (F.size(parsed["found"]) == 1)
        )
        return F.when(is_valid, parsed["found"][0])

    schema = f"found array<{data_type}>, {_NUMBER_TAG} boolean, error string"
    wrapped = F.concat(F.lit('{"found":['), text, F.lit(f'],"{_NUMBER_TAG}":true}}'))
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_PARSE_OPTIONS)), unwrap_if_valid
    )


def may_contain_any(text: Column, *strings: str) -> Column:
    """Prefilter cheaply before parsing: false only if the JSON contains none of the strings."""
    literals = [json.dumps(string, ensure_ascii=False) for string in strings]
    return reduce(or_, [text.contains(substring) for substring in (*literals, "\\")])


def json_type(variant: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    spark_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(
        F.when(variant.isNull(), "null"), type_map[spark_type], F.lit("number")
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, preserving nulls and microsecond UTC timestamps."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)
