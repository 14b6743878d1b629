"""Incremental file tracking across runs, so that each input row is processed exactly once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rulewatch.sources.files import Files
from rulewatch.sources.inputs import (
    CATALOG_PREFIX,
    Inputs,
    Source,
    conform_to_schema,
    read_stored,
)
from rulewatch.sources.sinks import create_empty_df, read_folders
from rulewatch.sources.versioned import LoadId, is_versioned, open_versioned


class SourceChangedError(RuntimeError):
    """Raised when previously processed rows were rewritten, so new rows cannot be identified."""

    def __init__(self, location: str) -> None:
        super().__init__(
            f"{location} was rewritten since the last run: add rows as new files, or use a new output"
        )


class Arrivals:
    """Detects new input files by comparing a table's files with a job's ``processed_loads``.

    ``loads`` identifies the new or modified files. A job stores it in the same commit as their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        table: str,
        processed_loads: Mapping[str, int],
    ) -> None:
        self._spark = spark
        self._inputs = Inputs.of(source)
        self._table = table
        self._stored, self._location = read_stored(
            spark, source, table
        ), self._inputs.location(table)
        self._in_catalog = self._location.startswith(CATALOG_PREFIX)
        source_id = (
            self._location
            if self._in_catalog
            else Files(spark, self._location).uri(self._location)
        )
        uris = self._stored.inputFiles()
        files = Files(spark, uris[0]) if uris else None
        fingerprints = dict(files.identify(uri) for uri in uris)
        previous = {
            name.removeprefix(f"{source_id} "): fingerprint
            for name, fingerprint in processed_loads.items()
            if name.startswith(f"{source_id} ")
        }

        self._known = [
            path
            for path, fingerprint in fingerprints.items()
            if previous.get(path) == fingerprint
        ]
        self._new = [
            path
            for path, fingerprint in fingerprints.items()
            if previous.get(path) != fingerprint
        ]
        self.loads = [
            LoadId(f"{source_id} {path}", fingerprints[path]) for path in self._new
        ]
        # Deleting old files is allowed, but files added alongside deletions or changes may duplicate processed rows.
        self._is_rewritten = bool(self._new and previous) and (
            self._in_catalog or len(self._known) < len(previous)
        )

    def require_only_additions(self) -> "Arrivals":
        if self._in_catalog and not (
            self._known or self._new or self._stored.isEmpty()
        ):
            raise ValueError(
                f"{self._location} has no files by which it could be followed from run to run"
            )
        if self._is_rewritten or (self._known and self._new and self._has_upserts()):
            raise SourceChangedError(self._location)
        return self

    def new_rows(self) -> DataFrame:
        return self._read(self._new)

    def known_rows(self) -> DataFrame:
        return self._read(self._known)

    def _has_upserts(self) -> bool:
        return (
            is_versioned(self._spark, self._location)
            and open_versioned(self._spark, self._location).hides_rows()
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            df = create_empty_df(self._spark, self._stored.schema)
        elif self._known and self._new:
            df = read_folders(
                self._spark, self._stored.schema, *paths, basePath=self._location
            )
        else:
            df = self._stored
        return conform_to_schema(df, self._table, self._inputs.coerce)
