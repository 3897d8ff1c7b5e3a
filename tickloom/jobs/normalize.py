"""Parse raw tick lines once into a typed table for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.files import HadoopPath
from tickloom.functions.times import utc_date
from tickloom.sinks.publish import publish_table, publishing
from tickloom.sources.parsing import (
    filter_invalid_lines,
    parse_ticks,
    require_valid,
    filter_valid_lines,
)


def normalize_tick_lines(
    lines: DataFrame,
    output: str,
    file_type: str = "json",
    instrument_field: str | None = None,
    optional_fields: Sequence[str] = (),
    quarantine: str | None = None,
) -> DataFrame:
    """Parse `lines` into ticks, then publish and return a Parquet table partitioned by UTC `day`.

    Invalid lines go to the `quarantine` directory, or fail the run if it is not set. The input is
    read once with no shuffle: each source file spans few days, so each task writes few files.
    `line_id` is preserved; apply `number_lines` to file input first to get actual line numbers.
    """
    spark = lines.sparkSession
    day = utc_date("timestamp")
    parsed = parse_ticks(lines, file_type, instrument_field, optional_fields)
    if quarantine is None:
        return publish_table(
            require_valid(parsed).withColumn("day", day), output, ["day"]
        )

    # Write invalid lines in the same pass, to the null `day` partition. That directory is then
    # renamed with a leading underscore so that readers skip it.
    is_valid = F.col("reason").isNull()
    invalid_text = F.when(~is_valid, F.col("line_text"))
    rows = parsed.withColumns({"day": F.when(is_valid, day), "line_text": invalid_text})
    with publishing(spark, output) as staging_path:
        rows.write.partitionBy("day").parquet(staging_path)
        invalid_rows = (
            spark.read.schema(rows.schema)
            .parquet(staging_path)
            .filter(F.col("day").isNull())
        )
        publish_table(filter_invalid_lines(invalid_rows), quarantine)
        if (
            null_partition := HadoopPath(spark, staging_path)
            / "day=__HIVE_DEFAULT_PARTITION__"
        ).exists():
            null_partition.move_to(null_partition.parent / "_invalid")
    return spark.read.schema(filter_valid_lines(rows).schema).parquet(str(output))
