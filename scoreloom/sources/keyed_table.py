"""Idempotent, restart-safe upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.errors import InputError
from scoreloom.functions.sql import aliased_columns, quoted, window
from scoreloom.sources import paths
from scoreloom.sources.tables import create_local_table, write_table


class _Version(NamedTuple):
    """The folder written by upsert ``number``, covering upserts ``first`` through ``number``."""

    number: int
    first: int
    name: str

    @property
    def folder_name(self) -> str:
        return f"{self.number:08d}-{self.first:08d}-{self.name}"


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, updated by named upserts.

    Each upsert writes only its own rows to a new version folder and becomes visible once Spark commits it.
    A crash therefore loses no data, and replaying an upsert name is a no-op. When reads would span more
    than ``compact_every`` folders, the upsert compacts the latest versions, including older ones only while
    they are not much larger than the newer ones combined. Small changes thus never rewrite a large table.
    Superseded folders are never read again and can be cleaned up by a retention policy.

    By default, a new row replaces the stored row with the same key. If ``combine`` maps every non-key
    column to an aggregate function such as 'sum' or 'min', the two rows are merged instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        combine: Mapping[str, str] | None = None,
        compact_every: int = 10,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.combine = combine
        self.compact_every = compact_every
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _version int"
        self._versions = []
        for success_marker in paths.find(spark, folder, "[0-9]*-[0-9]*-*/_SUCCESS"):
            number, first, name = success_marker.split("/")[-2].split("-", 2)
            self._versions.append(_Version(int(number), int(first), name))

    def has_applied(self, name: str) -> bool:
        return any(version.name == name for version in self._versions)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding the upsert named ``before``."""
        live_versions = self._live(before)
        df = self._scan(live_versions)
        return (self._one_per_key(df) if len(live_versions) > 1 else df).drop(
            "_version"
        )

    def written_by(self, name: str) -> DataFrame:
        """Return the rows in the named upsert's folder, which include every key it changed."""
        return self._scan(
            [version for version in self._versions if version.name == name]
        ).drop("_version")

    def upsert(self, df: DataFrame, name: str) -> bool:
        """Upsert ``df``, which must have unique keys. Return False if ``name`` was already applied."""
        if not re.fullmatch(r"[\w.-]+", name):
            raise InputError(
                f"An upsert's name may hold letters, digits, '_', '.' and '-', not {name!r}."
            )
        if self.has_applied(name):
            return False
        live_versions = self._live()
        version_no = live_versions[-1].number + 1 if live_versions else 0
        versions_to_compact = (
            self._to_compact(live_versions)
            if len(live_versions) >= self.compact_every
            else []
        )
        version = _Version(
            version_no,
            versions_to_compact[0].first if versions_to_compact else version_no,
            name,
        )
        df = df.to(self.schema).selectExpr("*", f"{version_no} AS _version")
        if versions_to_compact:
            df = self._one_per_key(self._scan(versions_to_compact).unionByName(df))
        write_table(df, f"{self.folder}/{version.folder_name}")
        self._versions.append(version)
        return True

    def _to_compact(self, live_versions: list[_Version]) -> list[_Version]:
        sizes = [
            paths.get_size_bytes(self.spark, f"{self.folder}/{version.folder_name}")
            for version in live_versions
        ]
        start = len(live_versions) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return live_versions[start:]

    def _live(self, before: str | None = None) -> list[_Version]:
        """Return the versions that have not been compacted into a later version."""
        live_versions = []
        for version in self._versions:
            if version.name == before:
                break
            live_versions = [
                *(
                    earlier
                    for earlier in live_versions
                    if earlier.number < version.first
                ),
                version,
            ]
        return live_versions

    def _scan(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            return create_local_table(self.spark, [], self._stored_schema)
        folders = [f"{self.folder}/{version.folder_name}" for version in versions]
        return self.spark.read.schema(self._stored_schema).parquet(*folders)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate or aggregate by key. Each key has at most one row per live version, so there is no skew."""
        if self.combine:
            agg_exprs = {
                column: f"{agg_func}({quoted(column)})"
                for column, agg_func in self.combine.items()
            }
            return df.groupBy(*self.key).agg(
                *aliased_columns(**agg_exprs, _version="max(_version)")
            )
        ranked_df = df.selectExpr(
            "*", f"row_number() {window(self.key, '_version DESC')} AS _age"
        )
        return ranked_df.where("_age = 1").drop("_age")
