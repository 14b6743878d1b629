"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite files that it is reading, and retrying a plain append duplicates rows.
So every change is written to a new folder, and becomes visible only once a small commit file lists it::

    <root>/data/batch=<version>-<token>/day=2000-03-13/part-....parquet
    <root>/commits/0000000007.json

A table supports a single writer: a commit fails if the table was modified concurrently. This module
never deletes data; ``obsolete_folders`` lists what an external cleanup can remove.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewatch.sources.files import Files
from rulewatch.sources.schemas import DATE, TEXT, columns
from rulewatch.sources.sinks import read_folders, write_by_date

# Days are identified by their partition value. This is the value Spark uses for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Rewriting partitions without a shuffle adds a file to each. Below this average row count, files are merged instead.
MIN_ROWS_PER_FILE = 25_000


class LoadId(NamedTuple):
    """Idempotency key for an input, so that a redelivery is applied only once. Numbers increase within a name."""

    name: str
    number: int = 0


class Commit(NamedTuple):
    version: int
    folders: list[str]
    loads: dict[str, int]
    schema: dict
    dated_by: str | None
    key: Sequence[str]


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


def _find_fragmented_days(folders: Iterable[str], min_folders: int = 2) -> set[str]:
    return {
        day
        for day, count in Counter(map(_parse_partition_day, folders)).items()
        if count >= min_folders
    }


def _read_latest_commit(files: Files, root: str) -> Commit | None:
    commits = files.names(f"{root}/commits")
    return (
        Commit(**files.read_json(f"{root}/commits/{commits[-1]}")) if commits else None
    )


class VersionedTable:
    """A table partitioned by the date of ``dated_by``, if given, so that a change rewrites only affected partitions.

    With a ``key``, appending is an upsert: a row supersedes rows with the same key from earlier batches.
    A key must stay in one partition, so reads shuffle only the partitions that several batches wrote to.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        dated_by: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.dated_by = dated_by
        self.key = key
        self._files = Files(spark, root)
        self._head = _read_latest_commit(self._files, root) or Commit(
            0, [], {}, schema.jsonValue(), dated_by, key
        )

    def exists(self) -> bool:
        return self._head.version > 0

    def loads(self) -> Mapping[str, int]:
        """Return the latest applied load number for each load name."""
        return self._head.loads

    def has_applied(self, load_id: LoadId) -> bool:
        return self._head.loads.get(load_id.name, -1) >= load_id.number

    def days(self) -> set[str]:
        return set(map(_parse_partition_day, self._head.folders))

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the existing day partitions affected by ``df``."""
        existing_days = self.days()
        if self.dated_by is None or not existing_days:
            return existing_days
        return existing_days & {
            row[0] or NULL_PARTITION
            for row in df.select(self._day().cast("string")).distinct().collect()
        }

    def folders(self, days: Collection[str] | None = None) -> list[str]:
        """Return the table's current data folders, relative to its root. Their contents are immutable."""
        return [
            folder
            for folder in self._head.folders
            if days is None or _parse_partition_day(folder) in days
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the folders of replaced partitions and aborted writes, safe to delete once no query reads them."""
        data_path = f"{self.root}/data"
        batches = [
            name
            for name in self._files.names(data_path)
            if name < f"batch={self._head.version + 1:010d}"
        ]
        all_folders = {
            f"data/{batch}/{name}"
            for batch in batches
            for name in self._files.names(f"{data_path}/{batch}")
        }
        return sorted(
            f"{self.root}/{folder}" for folder in all_folders - set(self._head.folders)
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        return self.read_folders(self.folders(days))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        if not self.key or not (fragmented_days := _find_fragmented_days(folders)):
            return self._scan(folders).select(*self.schema.names)
        single_batch_df = self._scan(
            [
                folder
                for folder in folders
                if _parse_partition_day(folder) not in fragmented_days
            ]
        )
        multi_batch_df = self._scan(
            [
                folder
                for folder in folders
                if _parse_partition_day(folder) in fragmented_days
            ]
        )
        values = F.struct(*[name for name in self.schema.names if name not in self.key])
        latest_df = (
            multi_batch_df.groupBy(*self.key)
            .agg(F.max_by(values, "batch").alias("row"))
            .select(*self.key, "row.*")
        )
        return single_batch_df.select(*self.schema.names).unionByName(latest_df)

    def hides_rows(self) -> bool:
        """Return whether the data files still contain rows superseded by an upsert."""
        if not self.key or not (
            fragmented_days := _find_fragmented_days(self._head.folders)
        ):
            return False
        return (
            self._scan(self.folders(fragmented_days)).count()
            > self.read(fragmented_days).count()
        )

    def append(self, df: DataFrame, *loads: LoadId) -> None:
        self.replace(df, (), *loads)

    def replace(
        self,
        df: DataFrame,
        days: Collection[str],
        *loads: LoadId,
        carried: DataFrame | None = None,
    ) -> None:
        """Atomically drop the given day partitions, add ``df`` and record the loads as applied.

        ``carried`` holds the rows to retain, filtered from ``read(days)``. Already partitioned by day, they need no shuffle.
        """
        batch_path = f"data/batch={self._head.version + 1:010d}-{uuid4().hex[:8]}"
        output_cols = [*self.schema.names, self._day().alias("day")]
        prepartitioned_df = None
        output_df = df.select(*output_cols)
        if carried is not None:
            if self.dated_by and self._has_full_files(days):
                prepartitioned_df = carried.select(*output_cols)
            else:
                output_df = output_df.unionByName(carried.select(*output_cols))
        if self.dated_by:
            write_by_date(
                output_df,
                f"{self.root}/{batch_path}",
                "day",
                "error",
                prepartitioned_df,
            )
        else:
            output_df.write.partitionBy("day").parquet(f"{self.root}/{batch_path}")
        self._commit(
            days,
            [
                f"{batch_path}/{name}"
                for name in self._files.names(f"{self.root}/{batch_path}")
            ],
            loads,
        )

    def drop(self, days: Collection[str]) -> None:
        self._commit(days, [], ())

    def note(self, *loads: LoadId) -> None:
        self._commit((), [], loads)

    def compact(self, min_folders: int = 2) -> None:
        """Rewrite each day partition that spans at least ``min_folders`` folders into a single folder."""
        if fragmented_days := _find_fragmented_days(self._head.folders, min_folders):
            self.replace(self.read(fragmented_days), fragmented_days)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        read_schema = StructType([*self.schema, *columns(batch=TEXT, day=DATE)])
        paths = [f"{self.root}/{folder}" for folder in folders]
        df = read_folders(self.spark, read_schema, *paths, basePath=f"{self.root}/data")
        if self.dated_by and self.schema[self.dated_by].dataType == DATE:
            # Take the date from the partition column so that filters on it get partition pruning.
            df = df.withColumn(self.dated_by, F.col("day"))
        return df

    def _has_full_files(self, days: Collection[str]) -> bool:
        existing_df = self.read(days)
        file_count = len(existing_df.inputFiles())
        return file_count > 0 and existing_df.count() >= file_count * MIN_ROWS_PER_FILE

    def _day(self) -> Column:
        return (F.col(self.dated_by) if self.dated_by else F.lit(None)).cast(DATE)

    def _commit(
        self,
        dropped_days: Collection[str],
        added_folders: list[str],
        loads: Iterable[LoadId],
    ) -> None:
        head = self._head
        retained_folders = [
            folder
            for folder in head.folders
            if _parse_partition_day(folder) not in dropped_days
        ]
        commit = head._replace(
            version=head.version + 1,
            folders=retained_folders + added_folders,
            loads=head.loads | dict(loads),
        )
        self._files.publish_json(
            f"{self.root}/commits/{commit.version:010d}.json", commit._asdict()
        )
        self._head = commit


def is_versioned(spark: SparkSession, root: str) -> bool:
    files = Files(spark, root)
    return files.is_folder(root) and files.exists(f"{root}/commits")


def open_versioned(spark: SparkSession, root: str) -> VersionedTable:
    """Open the existing versioned table at ``root``."""
    commit = _read_latest_commit(Files(spark, root), root)
    if commit is None:
        raise FileNotFoundError(f"{root} holds no versioned table")
    return VersionedTable(
        spark, root, StructType.fromJson(commit.schema), commit.dated_by, commit.key
    )


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    return open_versioned(spark, root).read()
