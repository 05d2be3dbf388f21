"""Sources backed by typed transaction tables, and the long-format views that the operators aggregate.

Each view unpivots all requested columns of all sources in one scan, so the number of Spark jobs does
not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from scoreloom.errors import InputError, SensitiveColumnError
from scoreloom.functions.names import column_name, detect_key, sensitive_classes
from scoreloom.functions.numbers import as_number, nan_to_null
from scoreloom.functions.sql import (
    array,
    array_literal,
    literal,
    aliased_columns,
    quoted,
    explode_records,
)
from scoreloom.operators.ordering import quantile_range, running_totals
from scoreloom.operators.source_sets import (
    SourceProfile,
    MeasurePages,
    SourceColumns,
    aggregate_column_counts,
    measure_aggregates,
)
from scoreloom.sources.tables import collect_small, require_columns, union_all
from scoreloom.workspace import materialize

POSITION_KEY = "row_position"
# Matches the row of ``SourceTables.column_counts`` that holds a column's null count.
IS_MISSING = "text IS NULL AND whole IS NULL AND real IS NULL"


@dataclass(frozen=True)
class Source:
    """A table with many rows per customer. ``order`` is an integer column that orders its rows."""

    name: str
    rows: DataFrame
    key: str
    order: str
    dimensions: Sequence[str]
    measures: Sequence[str]

    def __post_init__(self):
        require_columns(self.rows, [self.order, *self.columns], f"Source {self.name!r}")

    @classmethod
    def infer(
        cls,
        name: str,
        df: DataFrame,
        order_col: str,
        key: str | None = None,
        categories: Iterable[str] = (),
        ignore: Iterable[str] = (),
        position_key: bool = False,
    ) -> Source:
        """Infer the key, dimensions and measures from a DataFrame's schema.

        Column names are trimmed and lower-cased. ``key`` defaults to the first column with a key-like
        name, falling back to the zero-based row position if ``position_key`` is set. Strings and
        ``categories`` are dimensions, numbers and booleans are measures, and other columns are ignored.
        """
        df, order_col = df.toDF(*map(column_name, df.columns)), column_name(order_col)
        key = column_name(key) if key else detect_key(df.columns)
        if key is None and not position_key:
            raise InputError(
                f"Source {name!r} has no column named like a customer key; name its key."
            )
        if key is None:
            key, order_expr = POSITION_KEY, quoted(order_col)
            ranked = running_totals(
                df, [], quantile_range(df, order_expr), order_expr, _rank="1"
            )
            df = ranked.selectExpr(*map(quoted, df.columns), f"_rank - 1 AS {key}")

        categorical = set(map(column_name, categories))
        excluded = {key, order_col, *map(column_name, ignore)}
        types = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in excluded
        }
        dimensions = [
            c
            for c, dtype in types.items()
            if c in categorical or isinstance(dtype, StringType)
        ]
        measures = [
            c
            for c, dtype in types.items()
            if c not in categorical and isinstance(dtype, (NumericType, BooleanType))
        ]
        return cls(name, df, key, order_col, dimensions, measures)

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.dimensions, *self.measures]

    def where(self, condition: str) -> Source:
        return replace(self, rows=self.rows.where(condition))

    def keyed_rows(self) -> DataFrame:
        return self.rows.where(f"{self.value(self.key)} IS NOT NULL")

    def data_type(self, column: str) -> DataType:
        return self.rows.schema[column].dataType

    def value(self, column: str) -> str:
        """Return SQL for a column with NaN converted to null."""
        return nan_to_null(quoted(column), self.data_type(column))

    def text(self, column: str) -> str:
        return f"string({self.value(column)})"

    def number(self, column: str) -> str:
        return as_number(quoted(column), self.data_type(column))

    def sensitive_columns(self) -> dict[str, list[str]]:
        """Map columns to the PII classes their names suggest. Checks all non-key columns, even unused ones."""
        pii_classes = {
            column: sensitive_classes(column)
            for column in self.rows.columns
            if column != self.key
        }
        return {column: classes for column, classes in pii_classes.items() if classes}

    def without_sensitive_columns(self) -> Source:
        """Return a copy with the sensitive columns dropped, so that they are never read."""
        sensitive = self.sensitive_columns()
        dimensions, measures = (
            [c for c in cols if c not in sensitive]
            for cols in (self.dimensions, self.measures)
        )
        return replace(
            self,
            rows=self.rows.drop(*sensitive),
            dimensions=dimensions,
            measures=measures,
        )


Field = tuple[Source, str]
FieldExpressions = Callable[[Source, str], Mapping[str, str]]


class SourceTables:
    """An ordered collection of uniquely named sources."""

    def __init__(self, sources: Iterable[Source]):
        self.sources = list(sources)
        self.names = [source.name for source in self.sources]
        if not self.names or len(set(self.names)) < len(self.names):
            raise InputError("Give at least one source, and each a name of its own.")
        self.spark = self.sources[0].rows.sparkSession

    def __getitem__(self, name: str) -> Source:
        if name not in self.names:
            raise InputError(f"There is no source {name!r}; there are {self.names}.")
        return self.sources[self.names.index(name)]

    def where(self, condition: str) -> SourceTables:
        return SourceTables(source.where(condition) for source in self.sources)

    def fields(self, get_columns: Callable[[Source], Sequence[str]]) -> list[Field]:
        return [
            (source, column)
            for source in self.sources
            for column in get_columns(source)
        ]

    def id_of(self, source: Source) -> str:
        """Return SQL that casts a source's key to a common type: bigint if all keys are integers, else string."""
        all_integers = all(
            isinstance(other.data_type(other.key), IntegralType)
            for other in self.sources
        )
        return (
            f"bigint({quoted(source.key)})" if all_integers else source.text(source.key)
        )

    def unpivot(
        self, fields: Sequence[Field], get_exprs: FieldExpressions
    ) -> list[DataFrame]:
        """Unpivot each source to one row per input row and field, with ``field_no`` and the ``get_exprs`` columns."""
        tables = []
        for source in self.sources:
            records = [
                {"field_no": str(i), **get_exprs(*field)}
                for i, field in enumerate(fields)
                if field[0] is source
            ]
            if records:
                tables.append(source.rows.selectExpr(explode_records(records)))
        return tables

    def count_values(
        self,
        fields: Sequence[Field],
        get_exprs: FieldExpressions,
        types: Mapping[str, str],
    ) -> DataFrame:
        """Return ``(source, column_name, *types, n_rows)`` per distinct value; every field has a row for null."""
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS {alias}" for alias, sql_type in types.items()
        ]
        null_rows = self.spark.range(0, len(fields), 1, 1).selectExpr(
            "int(id) AS field_no", *null_exprs, "0 AS weight"
        )
        values = union_all(
            [
                null_rows,
                *self.unpivot(
                    fields, lambda *field: {**get_exprs(*field), "weight": "1"}
                ),
            ]
        )
        return (
            values.groupBy("field_no", *types)
            .agg(*aliased_columns(n_rows="sum(weight)"))
            .selectExpr(
                f"{array_literal((source.name for source, _ in fields), 'string')}[field_no] AS source",
                f"{array_literal((column for _, column in fields), 'string')}[field_no] AS column_name",
                *types,
                "n_rows",
            )
        )

    def summarize(
        self,
        fields: Sequence[Field],
        aggregates: FieldExpressions,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``(source, *by, column_name, *aggregates)`` using one aggregation per source."""
        tables = []
        for source in self.sources:
            structs = []
            for _, column in filter(lambda field: field[0] is source, fields):
                struct_fields = {
                    "column_name": literal(column),
                    **aggregates(source, column),
                }
                structs.append(
                    f"struct({', '.join(f'{sql} AS {name}' for name, sql in struct_fields.items())})"
                )
            if structs:
                summary = source.rows.groupBy(*by).agg(
                    *aliased_columns(_columns=array(structs))
                )
                tables.append(
                    summary.selectExpr(
                        f"{literal(source.name)} AS source", *by, "inline(_columns)"
                    )
                )
        if not tables:
            raise InputError(
                f"The sources {self.names} have no column of the kind to summarise."
            )
        return union_all(tables)

    def refuse_sensitive_columns(self) -> None:
        findings = {
            source.name: sensitive
            for source in self.sources
            if (sensitive := source.sensitive_columns())
        }
        if findings:
            raise SensitiveColumnError(
                f"Drop the columns that suggest personal data: {findings}"
            )

    def shapes(self) -> list[SourceColumns]:
        return [
            SourceColumns(
                source.name,
                source.name,
                dict.fromkeys(source.dimensions, source.measures),
                source.measures,
            )
            for source in self.sources
        ]

    def keys(self) -> DataFrame:
        """Return ``(source_no, id)`` for every row with a non-null key."""
        return union_all(
            source.keyed_rows().selectExpr(
                f"{source_no} AS source_no", f"{self.id_of(source)} AS id"
            )
            for source_no, source in enumerate(self.sources)
        )

    def dimension_counts(self) -> DataFrame:
        fields = self.fields(lambda source: source.dimensions)
        counts = self.count_values(
            fields,
            lambda source, column: {"value": source.text(column)},
            {"value": "string"},
        )
        return counts.withColumnRenamed("column_name", "dimension")

    def column_counts(self, dimensions_as_text: bool = False) -> DataFrame:
        """Return value counts for every key, dimension and measure.

        Each value is stored in ``text``, ``whole`` or ``real``, depending on its type.
        """
        types = {"text": "string", "whole": "bigint", "real": "double"}

        def build_value_exprs(source: Source, column: str) -> dict[str, str]:
            dtype = (
                StringType()
                if dimensions_as_text and column in source.dimensions
                else source.data_type(column)
            )
            target = (
                "whole"
                if isinstance(dtype, IntegralType)
                else "real" if isinstance(dtype, NumericType) else "text"
            )
            return {
                alias: f"CAST({source.value(column) if alias == target else 'NULL'} AS {sql_type})"
                for alias, sql_type in types.items()
            }

        return self.count_values(
            self.fields(lambda source: source.columns), build_value_exprs, types
        )

    def measure_statistics(self) -> DataFrame:
        statistics = self.summarize(
            self.fields(lambda source: source.measures),
            lambda source, column: {
                "n_rows": "count(*)",
                **measure_aggregates(source.number(column)),
            },
        )
        return statistics.withColumnRenamed("column_name", "measure")

    def observations(
        self, dimensions: Sequence[tuple[str, str | None]], measure_pages: MeasurePages
    ) -> DataFrame:
        tables = []
        for source in filter(lambda source: source.name in measure_pages, self.sources):
            dimension_exprs = [
                {
                    "dimension_no": str(i),
                    "is_present": literal(name is None or name in source.dimensions),
                    "value": (
                        source.text(name)
                        if name in source.dimensions
                        else "string(NULL)"
                    ),
                }
                for i, (source_name, name) in enumerate(dimensions)
                if source_name == source.name
            ]
            page_exprs = [
                {"page_no": str(page_no)}
                | {
                    f"m{i}": (
                        source.number(m) if m in source.measures else "double(NULL)"
                    )
                    for i, m in enumerate(page)
                }
                for page_no, page in enumerate(measure_pages[source.name])
            ]
            common_exprs = {"id": self.id_of(source), "position": quoted(source.order)}
            records = [
                dimension | common_exprs | page
                for dimension in dimension_exprs
                for page in page_exprs
            ]
            tables.append(source.keyed_rows().selectExpr(explode_records(records)))
        if not tables:
            raise InputError(
                f"None of the sources {self.names} gives features; known are {list(measure_pages)}."
            )
        return union_all(tables)

    def pair_values(self, pairs: DataFrame) -> DataFrame:
        records = {}
        for pair in collect_small(pairs, "dimension pairs"):
            source = self[pair.source]
            records.setdefault(pair.source, []).append(
                {
                    "source": literal(pair.source),
                    "first_table_no": str(pair.first_table_no),
                    "row_value": source.text(pair.row_field),
                    "col_value": source.text(pair.col_field),
                    "amounts": array(map(source.number, pair.value_fields)),
                }
            )
        empty_df = pairs.limit(0).selectExpr(
            "source",
            "first_table_no",
            "'' AS row_value",
            "'' AS col_value",
            "array(0D) AS amounts",
        )
        return union_all(
            [
                empty_df,
                *(
                    self[name].rows.selectExpr(explode_records(exprs))
                    for name, exprs in records.items()
                ),
            ]
        )

    def census(self) -> SourceProfile:
        """Profile all columns in one scan, keeping value counts for dimensions and only totals for other columns."""
        counts = self.column_counts(dimensions_as_text=True)
        dimensions = array_literal(
            ((s.name, name) for s, name in self.fields(lambda s: s.dimensions)),
            "array<string>",
        )
        is_dimension = f"array_contains({dimensions}, array(source, column_name))"
        keys = (
            "source",
            "column_name",
            *aliased_columns(
                value=f"if({is_dimension}, text, NULL)", missing=IS_MISSING
            ),
        )
        summary = materialize(
            counts.groupBy(*keys).agg(
                *aliased_columns(n_rows="sum(n_rows)", n_values="count(*)")
            )
        )
        return SourceProfile(
            summary.where(is_dimension).selectExpr(
                "source", "column_name AS dimension", "value", "n_rows"
            ),
            {
                "profile": lambda: aggregate_column_counts(
                    summary, "missing", "n_values"
                )
            },
        )
