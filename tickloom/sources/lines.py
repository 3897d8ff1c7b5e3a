"""Read text files into a DataFrame of lines with columns that record their order.

Lines have the columns `file_name` (relative to the requested folder), `block`, `line_id` and
`line_text`. Sorting by the first three gives file order, and `line_id` is consecutive within
a block. A line ends in LF, CRLF, or the end of the file with or without CR. A leading byte order
mark is stripped.

A line with null text marks its file as not fully readable, even if other lines were read from it.
All data is read through Spark's text source, so this behaviour does not depend on file size.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickloom.files import FileStatus, HadoopPath
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint
from tickloom.sources.archives import CODEC_BY_EXTENSION, decompress_lines

LINE_ORDER = ("file_name", "block", "line_id")
LINE_ORDER_SCHEMA = "file_name string, block bigint, line_id bigint"
COMPRESSIONS = ("auto", "uncompressed", *CODEC_BY_EXTENSION.values())

# Matches the file and folder names that Spark ignores.
HIDDEN_NAME_PATTERN = r"(?:(?:\A|/)[._][^/]*|\._COPYING_)\Z"

# Matches the metadata that Spark, Hadoop and this library write alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_PUBLISHED|_temporary|_spark_metadata|\..*\.crc|_.*\.(draft|replaced)-[0-9a-f]+"
)
# Extensions that Spark's text source decompresses unless it is given a passthrough codec.
_CODEC_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_WILDCARD_PATTERN = re.compile(r"[*?\[{]")


def check_compression(compression: str | None) -> str:
    """Validate and return the compression name, defaulting None to "auto"."""
    if (compression or "auto") not in COMPRESSIONS:
        raise ValueError(
            f"The compression must be one of {COMPRESSIONS}: {compression!r}"
        )
    return compression or "auto"


def read_lines(
    spark: SparkSession, pattern: str, compression: str | None = "auto"
) -> DataFrame:
    """Read lines from a file, a folder (recursively) or a glob pattern.

    With "auto", only files ending in .gz, .bz2 or .deflate are decompressed. Any other compression
    applies to all files regardless of extension. Large uncompressed files are split across tasks.
    A zero-byte archive, or any path matching `HIDDEN_NAME_PATTERN`, yields one null line.
    """
    compression, pattern = check_compression(compression), str(pattern)
    matches = HadoopPath(spark, pattern).matches()
    if not matches:
        raise FileNotFoundError(f"Nothing matches {pattern}")
    root = _glob_root(spark, pattern)
    if _WILDCARD_PATTERN.search(pattern) or not matches[0].is_folder:
        files = list(_walk_files(spark, matches))
        load_options = _listing_options(pattern, matches)
    else:
        files, load_options = list(_walk_files(spark, root.entries())), {
            "path": pattern
        }

    def is_unreadable(file: FileStatus) -> bool:
        is_archive = (
            _resolve_codec(_codec_extension(file.path), compression) != "uncompressed"
        )
        return _is_hidden(file) or (is_archive and not file.size)

    extensions = {
        _codec_extension(file.path) for file in files if not is_unreadable(file)
    }
    unreadable_files = [
        file.path.removeprefix(str(root)).lstrip("/")
        for file in files
        if is_unreadable(file)
    ]
    return _read(spark, load_options, root, extensions, compression, unreadable_files)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that, unlike Spark's default, includes files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each new file under `folder`. Pass batches to `read_micro_batch`.

    Files with hidden names are skipped, since in-progress uploads use such names.
    Zero-byte files are also skipped.
    """
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.load(str(folder), recursiveFileLookup=True)
    return files.select("path", F.lit(str(folder)).alias("folder"))


def read_micro_batch(batch: DataFrame) -> DataFrame:
    """Read the files in one `watch_files` micro-batch the same way as `read_lines`."""
    spark, files = batch.sparkSession, batch.collect()
    if not files:
        return _null_lines(spark, [])
    load_options = {"path": [_escape_glob(file.path) for file in files]}
    extensions = {_codec_extension(file.path) for file in files}
    return _read(
        spark, load_options, _glob_root(spark, files[0].folder), extensions, "auto", []
    )


def collapse_corrupt_files(lines: DataFrame) -> DataFrame:
    """Reduce each file that is not fully readable to a single null line."""
    lines = checkpoint(lines)
    corrupt_files = lines.filter("line_text IS NULL").dropDuplicates(["file_name"])
    readable_lines = lookup_join(
        lines, corrupt_files.select("file_name"), ["file_name"], "left_anti"
    )
    return readable_lines.unionByName(corrupt_files)


def number_lines(lines: DataFrame) -> DataFrame:
    """Set `line_id` to the 1-based line number within each file, at the cost of a checkpoint."""
    lines = checkpoint(lines)
    spans = lines.groupBy("file_name", "block").agg(*line_span())
    offsets = spans.select(
        "file_name", "block", line_number_offset(["file_name"]).alias("shift")
    )
    joined = lookup_join(lines, offsets, ["file_name", "block"])
    return joined.withColumn("line_id", F.col("line_id") + F.col("shift")).select(
        *lines.columns
    )


def line_span() -> list[Column]:
    """Return the aggregate expressions for a group's `first_line` and `last_line`."""
    return [F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line")]


def line_number_offset(file_keys: Sequence[str]) -> Column:
    """Return the offset from `line_id` to line number, given the `line_span` of each block."""
    window = Window.partitionBy(*file_keys).orderBy("block")
    return F.sum(F.col("last_line") - F.col("first_line") + 1).over(window) - F.col(
        "last_line"
    )


def table_to_lines(df: DataFrame) -> DataFrame:
    """Convert a table of `file_name`, `line_id` and `line_text` to the lines schema."""
    return df.withColumn("block", F.lit(0).cast("long")).select(
        *LINE_ORDER, "line_text"
    )


def _read(
    spark: SparkSession,
    load_options: dict,
    root: HadoopPath,
    extensions: set[str],
    compression: str,
    unreadable_files: list[str],
) -> DataFrame:
    """Read lines with one scan per extension, as the passthrough codec handles only one per scan."""
    line_dfs, compressed_dfs = [], []
    for extension in sorted(extensions):
        records = _read_records(spark, load_options, root, extension)
        codec = _resolve_codec(extension, compression)
        if codec == "uncompressed":
            line_dfs.append(records.select(*LINE_ORDER, _line_text(F.col("value"))))
            continue
        if not extension:
            # Spark treats these as uncompressed files and may have split them.
            records = records.repartition("file_name").sortWithinPartitions(*LINE_ORDER)
        record = F.col("value").cast("binary").alias("record")
        compressed_dfs.append(
            records.select("file_name", F.lit(codec).alias("codec"), "size", record)
        )
    if compressed_dfs:
        line_dfs.append(decompress_lines(reduce(DataFrame.union, compressed_dfs)))
    if unreadable_files or not line_dfs:
        line_dfs.append(_null_lines(spark, unreadable_files))
    return reduce(DataFrame.union, line_dfs)


def _read_records(
    spark: SparkSession, load_options: dict, root: HadoopPath, extension: str
) -> DataFrame:
    """Read raw LF-delimited records as `value` from files with the given `_codec_extension`."""
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    if extension:
        # The name of this option differs between Hadoop's unshaded and shaded builds.
        option_key = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
        reader = reader.option("io.compression.codecs", _PASSTHROUGH_CODEC).option(
            option_key, extension.lower()
        )
    file_name = _relative_name(root)
    base_name = F.col("_metadata.file_name")
    suffix = F.substring_index(base_name, ".", -1)
    has_codec_extension = F.lower(suffix).isin(*_CODEC_EXTENSIONS) & base_name.contains(
        "."
    )
    file_filter = (
        base_name.endswith(f".{extension}") if extension else ~has_codec_extension
    )
    if "pathGlobFilter" in load_options:
        file_filter &= ~file_name.contains("/")
    return (
        reader.load(format="text", **load_options)
        .filter(file_filter)
        .select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_size").alias("size"),
            "value",
        )
    )


def _line_text(text: Column) -> Column:
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return F.when(F.is_valid_utf8(text), stripped).alias("line_text")


def _null_lines(spark: SparkSession, file_names: list[str]) -> DataFrame:
    files = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    return table_to_lines(
        files.selectExpr("file_name", "1L AS line_id", "string(NULL) AS line_text")
    )


def _codec_extension(path: str) -> str:
    """Return a file's extension if it identifies a codec, otherwise an empty string."""
    extension = path.rpartition(".")[2]
    return extension if extension.lower() in _CODEC_EXTENSIONS else ""


def _resolve_codec(extension: str, compression: str) -> str:
    return (
        CODEC_BY_EXTENSION.get(extension, "uncompressed")
        if compression == "auto"
        else compression
    )


def _is_hidden(entry: FileStatus) -> bool:
    return bool(re.search(HIDDEN_NAME_PATTERN, entry.path))


def _walk_files(spark: SparkSession, entries: list[FileStatus]) -> Iterator[FileStatus]:
    """Recursively yield the data files in `entries`. Hidden folders are yielded, not traversed."""
    for entry in entries:
        if entry.is_folder and not _is_hidden(entry):
            yield from _walk_files(spark, HadoopPath(spark, entry.path).entries())
        elif not _METADATA_FILE_PATTERN.fullmatch(entry.path.rpartition("/")[2]):
            yield entry


def _listing_options(pattern: str, matches: list[FileStatus]) -> dict:
    """Build load options. A single-folder glob uses `pathGlobFilter` to avoid a listing per match."""
    folder, _, name = pattern.rpartition("/")
    is_single_folder_glob = (
        folder
        and _WILDCARD_PATTERN.search(name)
        and not _WILDCARD_PATTERN.search(folder)
    )
    if is_single_folder_glob and not any(match.is_folder for match in matches):
        return {"path": folder, "pathGlobFilter": name}
    return {
        "path": [_escape_glob(match.path) for match in matches if not _is_hidden(match)]
    }


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _glob_root(spark: SparkSession, pattern: str) -> HadoopPath:
    """Return the deepest folder of `pattern` that has no wildcard."""
    prefix, *glob_suffix = _WILDCARD_PATTERN.split(pattern, maxsplit=1)
    root = HadoopPath(spark, prefix + "_" if glob_suffix else prefix)
    return root.parent if glob_suffix or not root.is_folder() else root


def _relative_name(root: HadoopPath) -> Column:
    prefix = root.escaped_path.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    name = F.substr(path, F.instr(path, prefix) + len(prefix))
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(name)
