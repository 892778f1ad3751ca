"""Strict, single-pass JSON parsing."""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from editpulse.schemas import struct_of

# Sentinels are random so that input data cannot spoof them.
_END_SENTINEL = f"end_{uuid.uuid4().hex[-16:]}"
_NUMBER_SENTINEL = uuid.uuid4().hex

# Group 2 is the next unquoted number with a fraction or exponent; group 1 is the text before it.
_UP_TO_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-])*+)(-?\d[\d.eE+-]*+)'
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}

# For jobs that parse variants: without this, a duplicate key in one loses the rest of the record.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add column `name`: `text` parsed with `schema` if it is exactly one JSON object, else null.

    A type mismatch nulls only the affected field. For duplicate keys, a struct takes the last
    value of the correct type. String fields receive non-string values as JSON text.

    Plain `from_json` ignores trailing content and returns the same all-null struct for `{}` as
    for malformed input. The text is therefore parsed as the first item of a two-item array: it is
    a single complete object if and only if the second item is the end sentinel.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    is_struct = isinstance(schema, StructType)
    item_type = (
        StructType([*schema, StructField(_END_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    parsed = F.from_json(
        wrapped, struct_of(items=ArrayType(item_type), problem=StringType()), _OPTIONS
    )

    items = F.col("_parsed.items")
    is_single_object = (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL].isNotNull()
    # The parser reports type and syntax errors the same way, and sometimes recovers from the
    # latter. Reparse the few flagged records without a schema to distinguish the two.
    is_valid = F.col("_parsed.problem").isNull() | F.json_object_keys(text).isNotNull()
    df = df.withColumn("_parsed", parsed)
    value = F.get(items, 0)
    if is_struct:
        df, value = _preserve_number_literals(df, value, text, schema)

    # The optimizer inlines a projected expression into every filter that uses it, which would
    # repeat the parse. Wrapping it in a generator blocks that predicate pushdown.
    pushdown_barrier = F.explode(F.array(F.when(is_single_object & is_valid, value)))
    return df.withColumn(name, pushdown_barrier).drop("_parsed", "_again")


def _may_be_rounded(field: Column) -> Column:
    # The first character alone rules out nearly all values.
    has_json_prefix = (field < ":") | field.startswith("[") | field.startswith("{")
    return has_json_prefix & field.rlike(r"\d\.\d|Infinity")


def _preserve_number_literals(
    df: DataFrame, item: Column, text: Column, schema: StructType
) -> tuple[DataFrame, Column]:
    """Build the `schema` struct, keeping float literals in string fields exactly as in `text`.

    The parser rounds these literals to doubles. The rare records that may be affected are reparsed
    into `_again`, with every float literal quoted and wrapped in sentinels.
    """
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    parsed = item.dropFields(_END_SENTINEL)
    reparsed = F.col("_again")
    if not string_fields:
        return df, parsed
    quoted = F.regexp_replace(
        text, _UP_TO_FRACTION, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    reparse_expr = F.from_json(
        quoted, StructType([schema[name] for name in string_fields])
    )
    needs_reparse = reduce(or_, [_may_be_rounded(item[name]) for name in string_fields])

    sentinel_pattern = f'"?{_NUMBER_SENTINEL}(.*?){_NUMBER_SENTINEL}"?'
    restored = {
        name: F.regexp_replace(reparsed[name], sentinel_pattern, "$1")
        for name in string_fields
    }
    corrected = F.struct(
        *[restored.get(name, item[name]).alias(name) for name in schema.names]
    )
    value = F.when(reparsed.isNull(), parsed).otherwise(corrected)
    return df.withColumn("_again", F.when(needs_reparse, reparse_expr)), value


def variant_string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a non-empty JSON string, otherwise null."""
    text = value.try_cast("string")
    return F.when((F.schema_of_variant(value) == "STRING") & (text != ""), text)
