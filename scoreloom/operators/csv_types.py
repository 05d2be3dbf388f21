"""Type inference for uploaded CSV files, using every record rather than a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreloom.functions.fields import classify_field_type, narrowest_type
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.joins import LookupTable
from scoreloom.sources.csv_uploads import FITS_HEADER
from scoreloom.workspace import materialize


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value in each column, per file and across all files."""
    fields_df = (
        records_df.where(f"error IS NULL AND {FITS_HEADER}")
        .selectExpr("file_id", "posexplode(arrays_zip(header, fields))")
        .selectExpr(
            "file_id",
            "pos + 1 AS col_no",
            "col.header AS column_name",
            "nullif(col.fields, '') AS field",
        )
    )
    grouped_fields = fields_df.groupBy("file_id", "col_no", "column_name")
    file_types_df = materialize(
        grouped_fields.agg(
            *aliased_columns(
                n_values="count(field)", forms=f"bit_or({classify_field_type('field')})"
            )
        )
    )
    merged_types_df = file_types_df.groupBy("column_name").agg(
        *aliased_columns(all_forms="bit_or(forms)")
    )
    return (
        LookupTable(merged_types_df, ["column_name"])
        .join(file_types_df, ["file_id"])
        .selectExpr(
            "file_id",
            "col_no",
            "column_name",
            "n_values",
            f"{narrowest_type('forms')} AS file_type",
            f"{narrowest_type('all_forms')} AS merged_type",
        )
    )
