"""The output warehouse: named Parquet tables that are appended to or replaced atomically.

::

    tables/<name>/part-<label>/                 append-only, one folder per write
    releases/<group>/version-<number>/<name>/   tables that are replaced together
    checkpoints/<job>/                          streaming job checkpoints

Published data is never modified or deleted, so a failed job leaves the last good state in place
and concurrent readers are unaffected.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.sources.folders import Folder, create_scratch_folder
from tillhouse.sources.tables import read_parquet

# A part with this label suffix is a full snapshot and supersedes all parts that sort before it.
RESTATED_SUFFIX = "-restated"

# Marks metadata columns in a release, which save downstream jobs a join. Readers must opt in.
METADATA_PREFIX = "_note_"

_PART_PREFIX = "part-"
_VERSION_PREFIX = "version-"
_YEAR_COLUMN = "_year"
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"

# Tasks read whole row groups, so small row groups let a large file be split across tasks.
_PARQUET_WRITE_OPTIONS = {"parquet.block.size": 16 * 2**20}


def get_metadata_columns(rows: DataFrame) -> list[str]:
    """Return the names of the metadata columns."""
    return [name for name in rows.columns if name.startswith(METADATA_PREFIX)]


def get_active_parts(labels: list[str]) -> list[str]:
    """Return the labels of parts that have not been superseded by a full snapshot."""
    snapshot_label = max(
        (label for label in labels if label.endswith(RESTATED_SUFFIX)), default=""
    )
    return [label for label in labels if label >= snapshot_label]


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that uses the session's compression codec, defaulting to zstd.

    Every layer and version is retained, so the default favors a high compression ratio.
    """
    return rows.write.options(
        compression=rows.sparkSession.conf.get(_CODEC_CONFIG_KEY, "zstd"),
        **_PARQUET_WRITE_OPTIONS,
    )


class Release:
    """One version of a group of tables."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(
        self, name: str, rows: DataFrame, partition_date_column: str | None = None
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps don't recompute it.

        If ``partition_date_column`` is given, the table is partitioned by that column's year.
        """
        folder = self.folder / name
        if partition_date_column:
            with_year_df = rows.withColumn(_YEAR_COLUMN, F.year(partition_date_column))
            _create_writer(with_year_df).partitionBy(_YEAR_COLUMN).parquet(folder.path)
            if not folder.names(_YEAR_COLUMN):
                # An empty partitioned write creates no data files, so add one to keep the schema.
                rows.limit(0).write.mode("append").parquet(folder.path)
        else:
            _create_writer(rows).parquet(folder.path)
        return self.read(name, rows.schema)

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        year: int | None = None,
        *,
        notes: bool = False,
    ) -> DataFrame:
        """Read a table, pruning to ``year`` if it is given and the table is partitioned by year.

        Metadata columns are dropped unless ``notes`` is true.
        """
        rows = read_parquet(self.folder.spark, [f"{self.folder.path}/{name}"], schema)
        if not notes:
            rows = rows.drop(*get_metadata_columns(rows))
        if _YEAR_COLUMN not in rows.columns:
            return rows
        return (rows if year is None else rows.filter(col(_YEAR_COLUMN) == year)).drop(
            _YEAR_COLUMN
        )

    def names(self) -> list[str]:
        return self.folder.names()


class Warehouse:
    """A catalog of named tables under one root folder. Each table allows one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def with_settings(self, settings: Mapping[str, str | int]) -> "Warehouse":
        """Return this warehouse bound to a cloned session with ``settings`` applied.

        The caller's session is not modified.
        """
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        for name, value in settings.items():
            session.conf.set(name, value)
        return Warehouse(session, self.root.path)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table's current state. If a schema is given, a missing table reads as empty."""
        if labels := self.parts(name):
            return self.read_parts(name, get_active_parts(labels), schema)
        for release in self._current_releases():
            if name in release.names():
                return release.read(name, schema)
        if schema is None:
            raise LookupError(f"No table named {name} in {self.root.path}")
        return read_parquet(self.spark, [], schema)

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        release_tables = [
            name for release in self._current_releases() for name in release.names()
        ]
        return sorted((self.root / "tables").names() + release_tables)

    def register(self) -> None:
        """Register each table's current state as a temp view for ``spark.sql`` and ``spark.table``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def append(self, name: str, rows: DataFrame, label: str, **options: object) -> None:
        """Append rows as the part ``label`` unless it already exists, so retries are idempotent."""
        folder = self.table_folder(name)
        if not (folder / f"{_PART_PREFIX}{label}").exists():
            with folder.creating(f"{_PART_PREFIX}{label}") as staging:
                _create_writer(rows).options(**options).parquet(staging.path)

    def parts(self, name: str) -> list[str]:
        """Return the sorted part labels of an append-only table."""
        return [
            part.removeprefix(_PART_PREFIX)
            for part in self.table_folder(name).names(_PART_PREFIX)
        ]

    def read_parts(
        self, name: str, labels: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        return read_parquet(
            self.spark, [self.part_path(name, label) for label in labels], schema
        )

    def part_path(self, name: str, label: str) -> str:
        return f"{self.root.path}/tables/{name}/{_PART_PREFIX}{label}"

    def ensure_table(self, name: str, schema: StructType | str) -> None:
        """Create an empty append-only table if it does not exist."""
        if not self.parts(name):
            self.append(name, read_parquet(self.spark, [], schema), "empty")

    def read_stream(
        self, name: str, schema: StructType | str, **options: object
    ) -> DataFrame:
        """Read the parts of an append-only table as a stream."""
        self.ensure_table(name, schema)
        reader = self.spark.readStream.schema(schema).options(**options)
        return reader.parquet(f"{self.table_folder(name).path}/{_PART_PREFIX}*")

    @contextmanager
    def release(self, group: str) -> Iterator[Release]:
        """Yield the next version of a group and publish all its tables atomically on success."""
        folder = self.root / f"releases/{group}"
        versions = folder.names(_VERSION_PREFIX)
        next_version = (
            int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
        )
        with folder.creating(f"{_VERSION_PREFIX}{next_version:09d}") as staging:
            yield Release(staging)

    def latest(self, group: str) -> Release:
        """Return a group's latest release. It stays readable after newer ones are published."""
        folder = self.root / f"releases/{group}"
        versions = folder.names(_VERSION_PREFIX)
        if not versions:
            raise LookupError(
                f"Nothing has been published as {group} in {self.root.path}"
            )
        return Release(folder / versions[-1])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a new version of a single table and read it back."""
        with self.release(name) as release:
            release.write(name, rows)
        return self.latest(name).read(name, rows.schema)

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention policy may expire."""
        releases = self.root / "releases"
        return [
            f"{releases.path}/{group}/{version}"
            for group in releases.names()
            for version in (releases / group).names(_VERSION_PREFIX)[:-1]
        ]

    def table_folder(self, name: str) -> Folder:
        return self.root / f"tables/{name}"

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root.path}/checkpoints/{job_name}"

    def _current_releases(self) -> Iterator[Release]:
        releases = self.root / "releases"
        for group in releases.names():
            if (releases / group).names(_VERSION_PREFIX):
                yield self.latest(group)
