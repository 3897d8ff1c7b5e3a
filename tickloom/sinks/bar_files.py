"""Write and read bar files in four formats, each of which round-trips without loss.

"literal" lines are Python dictionaries: {'timestamp': '2024-03-01 17:00:00', 'open': 1.5, ...}.
CSV needs quoting to support arbitrary text. Unquoted CSV is the dialect that the file jobs read.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tickloom.sinks.publish import publishing
from tickloom.sources.lines import read_lines

ENCODINGS = ("json", "csv", "parquet", "literal")

_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches a None outside quotes and captures the text between it and the previous match.
_UNQUOTED_NONE_PATTERN = r"\G((?:[^'N]++|'(?:[^'\\]++|\\.)*+')*+)None"


def check_encoding(encoding: str) -> None:
    if encoding not in ENCODINGS:
        raise ValueError(f"The encoding must be one of {ENCODINGS}: {encoding!r}")


def publish_bars(
    bars: DataFrame, folder: str, encoding: str = "json", quoted: bool = True
) -> DataFrame:
    """Publish bars to a folder, preserving column order, and return the written data.

    Unless `quoted`, CSV output fails on a value that is null or contains a comma or a line feed.
    """
    check_encoding(encoding)
    with publishing(bars.sparkSession, folder) as staging_path:
        if encoding == "json":
            bars.write.json(staging_path, ignoreNullFields=False)
        elif encoding == "csv" and quoted:
            bars.write.options(**_CSV_DIALECT).csv(staging_path)
        elif encoding == "csv":
            bars.select(_unquoted_line(bars.schema)).write.text(staging_path)
        elif encoding == "parquet":
            bars.write.parquet(staging_path)
        else:
            bars.select(_dictionary_literal(bars.schema)).write.text(staging_path)
    return read_published_bars(bars.sparkSession, folder, bars.schema, encoding, quoted)


def read_published_bars(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    encoding: str = "json",
    quoted: bool = True,
) -> DataFrame:
    """Read a folder written by `publish_bars`."""
    check_encoding(encoding)
    if encoding == "csv" and not quoted:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        parts = F.split("line_text", ",")
        values = (
            parts[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(fields)
        )
        return read_lines(spark, folder).select(*values)
    if encoding == "literal":
        json_text = F.regexp_replace("value", _UNQUOTED_NONE_PATTERN, "$1null")
        bar = F.from_json(
            json_text, schema, {"allowSingleQuotes": "true", "mode": "FAILFAST"}
        )
        return spark.read.text(str(folder)).select(F.inline(F.array(bar)))
    reader = spark.read.format(encoding).schema(schema).option("mode", "FAILFAST")
    if encoding == "csv":
        # Null is written as an empty field and an empty string as "". The reader treats both as
        # null unless nullValue is overridden, so use a sentinel that no file contains.
        reader = reader.options(**_CSV_DIALECT, nullValue=uuid4().hex, multiLine=True)
    return reader.load(str(folder))


def _unquoted_line(schema: StructType) -> Column:
    """Join values with commas. A trailing CR is doubled because one is read as the line ending."""
    line = F.concat_ws(",", *map(_cast_to_string, schema))
    values = F.array(*map(_cast_to_string, schema))
    has_invalid_value = F.exists(
        values, lambda value: value.isNull() | value.rlike("[,\n]")
    )
    error = F.raise_error(
        F.format_string("Unquoted CSV cannot hold %s", F.to_json(values))
    )
    suffix = F.when(line.endswith("\r"), "\r").otherwise("")
    return F.when(has_invalid_value, error).otherwise(F.concat(line, suffix))


def _cast_to_string(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`").cast("string")


def _dictionary_literal(schema: StructType) -> Column:
    entries = [
        F.concat_ws(": ", _quote_string(F.lit(field.name)), _literal(field))
        for field in schema
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *entries), F.lit("}"))


def _literal(field: StructField) -> Column:
    text = _cast_to_string(field)
    value = text if isinstance(field.dataType, NumericType) else _quote_string(text)
    return F.when(text.isNull(), "None").otherwise(value)


def _quote_string(text: Column) -> Column:
    """Single-quote a string, escaping it with `to_json` since JSON escapes are valid in Python."""
    escaped = F.regexp_extract(F.to_json(F.array(text)), r'(?s)\A\["(.*)"\]\z', 1)
    return F.concat(
        F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")
    )
