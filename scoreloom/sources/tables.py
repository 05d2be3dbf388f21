"""Parquet I/O and helpers for safely moving small tables between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.errors import InputError, TooLargeError
from scoreloom.sources import paths

# Only settings, vocabularies, layouts and models are collected to the driver, and all are far below this limit.
MAX_COLLECTED_ROWS = 200_000
MAX_COLLECTED_ROWS_KEY = "spark.scoreloom.maxCollectedRows"


def collect_small(
    df: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect all rows to the driver. If the limit is exceeded, raise TooLargeError rather than truncate."""
    limit = limit or int(
        df.sparkSession.conf.get(MAX_COLLECTED_ROWS_KEY, str(MAX_COLLECTED_ROWS))
    )
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(
            f"There are more than {limit:,} rows of {description}; see {MAX_COLLECTED_ROWS_KEY}."
        )
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so evaluating it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(struct_type))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(records), struct_type)


def collect_to_local_table(df: DataFrame, description: str) -> DataFrame:
    """Materialize a small result on the driver so later uses do not rescan its sources."""
    return create_local_table(
        df.sparkSession, collect_small(df, description), df.schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise InputError(
            f"{description} has no column {', '.join(map(repr, missing))}."
        )


def get_write_mode(spark: SparkSession, path: str) -> str:
    """Return the save mode for ``path``. Raise InputError if it would overwrite anything other than a table."""
    if not paths.exists(spark, path):
        return "errorifexists"
    names = [
        child_path.rsplit("/", 1)[1] for child_path in paths.find(spark, path, "*")
    ]
    if paths.is_file(spark, path) or not all(
        name.startswith(("part-", "_", ".")) for name in names
    ):
        raise InputError(
            f"{path} holds something other than an earlier table; it is left alone."
        )
    return "overwrite"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, overwriting any existing table."""
    df.write.parquet(path, mode=get_write_mode(df.sparkSession, path))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_small_table(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Collect a small Parquet table, or return an empty list if it does not exist."""
    if not paths.exists(spark, path):
        return []
    return collect_small(spark.read.schema(schema).parquet(path), path)


def write_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Write Python rows, such as a model or a layout, to a single Parquet file."""
    write_table(create_local_table(spark, rows, schema).coalesce(1), path)
