"""Read and write job output as spreadsheet-compatible CSV: doubled quotes, no backslash escapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.functions.numbers import nan_to_null
from scoreloom.functions.sql import quoted
from scoreloom.sources.tables import get_write_mode

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header, one file per partition, overwriting any existing table."""
    mode = get_write_mode(rows.sparkSession, path)
    rows.write.csv(
        path, mode=mode, encoding="UTF-8", lineSep="\n", emptyValue="", **CSV_OPTIONS
    )


def write_report(rows: DataFrame, path: str, *sort_columns: str) -> None:
    """Write a small report (one row per source, column, feature or leaf) as a single sorted CSV file."""
    write_csv(rows.repartition(1).sortWithinPartitions(*sort_columns), path)


def export_csv(rows: DataFrame, path: str) -> None:
    """Export a DataFrame as CSV. Null, NaN and the empty string all become an empty field."""
    columns = [
        f"{nan_to_null(quoted(f.name), f.dataType)} AS {quoted(f.name)}"
        for f in rows.schema
    ]
    write_csv(rows.selectExpr(*columns), path)


def read_written_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a table written by ``write_csv``, failing on malformed records instead of returning nulls."""
    return spark.read.csv(
        path, schema, lineSep="\n", multiLine=True, mode="FAILFAST", **CSV_OPTIONS
    )
