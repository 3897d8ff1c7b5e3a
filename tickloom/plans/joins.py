"""Joins that handle data skew, where one join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickloom.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024

_SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 512
_MAX_SALTS = 2_048


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one or a few rows per join key.

    The size of `lookup_df` is computed first, so checkpoint it if it is expensive to compute. It is
    broadcast if it fits in `broadcast_bytes`. Otherwise both sides are shuffled and hot keys are
    salted: their rows are spread over many tasks, and their lookup rows are replicated to each.

    `how` is "inner", "left", "left_semi" or "left_anti". Hot keys are detected by sampling `df`.
    Pass `probe` to sample a cheaper DataFrame with the same keys instead.
    """
    if df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise TypeError(f"The keys {list(on)} must have the same types on both sides")
    if _size_in_bytes(lookup_df) <= broadcast_bytes:
        return _broadcast_join(df, lookup_df, on, how)
    hot_hashes = _find_hot_keys(df if probe is None else probe, F.xxhash64(*on))
    return _salted_join(df, lookup_df, on, how, hot_hashes)


def skew_join(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys, letting Spark split skewed partitions.

    Adaptive query execution only does so when both sides come directly from a shuffle. Also
    joining on the key hash stops the join from sharing a shuffle with an upstream or downstream
    aggregation. Unlike `lookup_join`, this reads each side only once.
    """
    right_keys = {name: f"_their_{name}" for name in on}
    conditions = [F.col(name) == F.col(key) for name, key in right_keys.items()]
    conditions.append(F.hash(*on) == F.hash(*right_keys.values()))
    return df.join(agg_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _broadcast_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join on the key hash, since Spark probes longs many times faster than strings.

    The keys are then compared exactly, using `between` to keep them out of the hash table key.
    """
    right_keys = {name: f"_their_{name}" for name in on}
    conditions = [F.xxhash64(*on) == F.xxhash64(*right_keys.values())]
    conditions += [
        F.col(name).between(F.col(key), F.col(key)) for name, key in right_keys.items()
    ]
    broadcast_df = F.broadcast(lookup_df.withColumnsRenamed(right_keys))
    return df.join(broadcast_df, conditions, how).drop(*right_keys.values())


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: list[int],
) -> DataFrame:
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    # Salt by partition ID: hot keys span many partitions, and unlike rand() it is stable on retry.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = df.withColumn("_salt", salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", all_salts), [*on, "_salt"], how
    ).drop("_salt")


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`: eight bytes per value, plus string and nested data."""
    return df.agg(F.sum(_value_size_in_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _value_size_in_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StringType() | BinaryType():
            data_size = F.octet_length(value)
        case StructType():
            data_size = sum(
                _value_size_in_bytes(value[field.name], field.dataType)
                for field in dtype
            )
        case ArrayType():
            sizes = F.transform(
                value, lambda item: _value_size_in_bytes(item, dtype.elementType)
            )
            data_size = F.aggregate(
                sizes, F.lit(0).cast("long"), lambda acc, x: acc + x
            )
        case MapType():
            data_size = F.octet_length(F.to_json(value))
        case _:
            data_size = F.lit(0)
    return F.coalesce(data_size, F.lit(0)).cast("long") + 8


def _find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Find the most frequent keys in a sample. Sampling error affects speed, not correctness."""
    counts = (
        df.select(key.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= 10)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys.collect()]
