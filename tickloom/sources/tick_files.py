"""Read tick files into a DataFrame of typed ticks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import TICK_TIME_FORMAT, zone_names
from tickloom.operators.ohlcv import TickColumns
from tickloom.sources.lines import check_compression, read_lines
from tickloom.sources.parsing import check_file_type, parse_ticks, require_valid

# Timestamp ties are broken by file order: the earliest line in the first file takes precedence.
FILE_TICKS = TickColumns(
    time="timestamp", tie_break=("file_name", "block"), sequence="line_id"
)


@dataclass(frozen=True)
class TickFiles:
    """A source of headerless tick files. Invalid settings are rejected on construction.

    Attributes:
        pattern: A file, a folder or a glob pattern.
        file_type: "json" for one object per line, or "csv".
        compression: "auto" (by extension), "uncompressed", "gzip", "bzip2" or "deflate".
        source_zone: The IANA time zone of the source timestamps.
        time_pattern: The timestamp format, as a Spark datetime pattern without a time zone.
    """

    pattern: str
    file_type: str = "json"
    compression: str | None = "auto"
    source_zone: str = "UTC"
    time_pattern: str = TICK_TIME_FORMAT

    def __post_init__(self) -> None:
        check_file_type(self.file_type)
        check_compression(self.compression)
        if self.source_zone not in zone_names():
            raise ValueError(f"Unknown time zone: {self.source_zone!r}")

    def parse(
        self, spark: SparkSession, instrument_field: str | None = None
    ) -> DataFrame:
        """Return every line with its typed fields and, if it is invalid, the `reason`."""
        lines = read_lines(spark, self.pattern, self.compression)
        time_options = {
            "source_zone": self.source_zone,
            "time_pattern": self.time_pattern,
        }
        return parse_ticks(lines, self.file_type, instrument_field, **time_options)

    def read(
        self, spark: SparkSession, instrument_field: str | None = None
    ) -> DataFrame:
        """Return ticks with the `FILE_TICKS` columns. Any invalid line fails the consuming job."""
        return require_valid(self.parse(spark, instrument_field))
