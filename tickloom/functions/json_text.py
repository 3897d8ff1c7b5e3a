"""Strict JSON object parsing built on Spark's lenient parser."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickloom.functions.columns import ColumnOrName

# Random field names avoid collisions with keys in the input.
_SENTINEL = uuid4().hex[:12]
_CORRUPT_RECORD_COLUMN = uuid4().hex[:12]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_object(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse top-level values into a struct of strings; null unless `text` is exactly one object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel, which is parsed as the second element only if the text
    is one complete value. For duplicate keys, the last value is used.
    """
    element_type = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL)]
    )
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    is_complete = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & F.get(parsed[_SENTINEL], 1)[_SENTINEL].isNotNull()
    )
    return F.when(is_complete, F.get(parsed[_SENTINEL], 0))


def has_keys(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Check whether a JSON object has all of `keys` at its top level, even with null values."""
    return (
        F.array_size(F.array_except(F.lit(list(keys)), F.json_object_keys(text))) == 0
    )


def is_json_string(text: ColumnOrName, key: str) -> Column:
    """Check whether a top-level value of a JSON object is a string. Never returns null."""
    value = F.from_json(text, StructType([StructField(key, VariantType())]))[key]
    return F.schema_of_variant(value).eqNullSafe("STRING")
