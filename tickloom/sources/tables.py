"""Readers for the tables in a market data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.lines import table_to_lines


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read one table. An explicit schema avoids schema inference from the Parquet footers."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks", schemas.TICKS)


def read_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_corrections", schemas.CORRECTIONS)


def read_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instruments", schemas.INSTRUMENTS)


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that stores raw text files, one row per line."""
    return table_to_lines(read_table(spark, folder, name, schemas.LINES))
