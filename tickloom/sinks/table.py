"""A partitioned Parquet table that commits each update atomically with its input progress.

Merging a load into stored bars sums volumes, so it must happen exactly once. Overwriting
partitions in place cannot guarantee that: a run may fail between two partitions, or between writing
the data and marking the load complete. Instead, each update writes its partitions to a new folder,
followed by a small commit file that records the current folders and the progress:

    data/update=<id>-<compaction level>/<column>=<value>/*.parquet
    commits/0000000007.json

Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.files import HadoopPath


class StoredTable:
    """A table under `root`, partitioned by one date or integer column of its `schema`.

    `settings`, such as the window size, must be the same every time the table is opened. Files are
    sorted by the `sorted_by` columns, so that filters on them can skip most of a file.

    Attributes:
        progress: Metadata from the latest commit describing the input processed so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: str = "day",
        settings: dict[str, Any] | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._divided_by = partition_by
        self._sorted_by = sorted_by
        self._schema = StructType.fromDDL(schema)
        self._data = HadoopPath(spark, f"{root}/data")
        self._commits = HadoopPath(spark, f"{root}/commits")
        commits = [name for name in self._commits.children() if name.endswith(".json")]
        latest_commit = (
            json.loads((self._commits / commits[-1]).read_text()) if commits else {}
        )
        self._version: int = latest_commit.get("version", 0)
        self._folders: dict[str, list[str]] = latest_commit.get("folders", {})
        self.progress: dict[str, Any] = latest_commit.get(
            "progress", {"settings": settings}
        )
        if self.progress["settings"] != settings:
            raise ValueError(
                f"{root} was built with {self.progress['settings']}, not {settings}"
            )

    @property
    def partitions(self) -> list[str]:
        """The values of the non-empty partitions, as strings."""
        return sorted(self._folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, sorted."""
        values = F.sort_array(F.collect_set(self._divided_by)).cast("array<string>")
        return df.agg(values).first()[0]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of some or all partitions. Later updates do not affect it."""
        selected = self._folders if partitions is None else partitions
        return self._read(
            [folder for value in selected for folder in self._folders.get(value, [])]
        )

    def replace(
        self, partitions: Iterable[str], df: DataFrame, **progress: Any
    ) -> None:
        """Overwrite `partitions` with `df`, and record `progress` in the same commit."""
        replaced = set(partitions)
        self._update(
            {k: v for k, v in self._folders.items() if k not in replaced}, df, progress
        )

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append `df`, and record `progress` in the same commit."""
        self._update(dict(self._folders), df, progress)

    def compact(
        self,
        most_folders: int,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact a partition's same-level folders with `merge_fn` if they exceed `most_folders`.

        Compaction is tiered: new folders are merged only with each other, to limit row rewrites.
        """
        for level in count():
            to_compact = set()
            for folders in self._folders.values():
                if (
                    len(tier := [name for name in folders if f"-{level}/" in name])
                    > most_folders
                ):
                    to_compact.update(tier)
            if not to_compact:
                return
            retained = {
                k: [name for name in v if name not in to_compact]
                for k, v in self._folders.items()
            }
            compacted = merge_fn(self._read(sorted(to_compact)))
            self._update(
                {k: v for k, v in retained.items() if v}, compacted, {}, level + 1
            )

    def unused_folders(self) -> list[str]:
        """List replaced and orphaned folders, which can be deleted while no job uses the table."""
        referenced = {
            folder for folders in self._folders.values() for folder in folders
        }
        return [
            f"{self._data}/{folder}"
            for update_folder in self._data.children()
            for folder in self._written(update_folder).values()
            if folder not in referenced
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        base_path = str(self._data)
        reader = self._spark.read.schema(self._schema)
        paths = [f"{base_path}/{folder}" for folder in folders]
        df = (
            reader.option("basePath", base_path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.select(*self._schema.names)

    def _update(
        self,
        folders: dict[str, list[str]],
        df: DataFrame,
        progress: dict,
        level: int = 0,
    ) -> None:
        update_folder = f"update=u{uuid4().hex[:12]}-{level}"
        rebalanced = df.select(*self._schema.names).hint("rebalance", self._divided_by)
        ordered = rebalanced.sortWithinPartitions(self._divided_by, *self._sorted_by)
        ordered.write.partitionBy(self._divided_by).parquet(
            str(self._data / update_folder)
        )
        for value, folder in self._written(update_folder).items():
            folders[value] = [*folders.get(value, []), folder]

        version = self._version + 1
        progress = {**self.progress, **progress}
        temp_file = self._commits / f"_{update_folder}"
        temp_file.create(
            json.dumps({"version": version, "folders": folders, "progress": progress})
        )
        temp_file.move_to(self._commits / f"{version:010d}.json")
        self._version, self._folders, self.progress = version, folders, progress

    def _written(self, update_folder: str) -> dict[str, str]:
        prefix = f"{self._divided_by}="
        names = [
            name
            for name in (self._data / update_folder).children()
            if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{update_folder}/{name}" for name in names}
