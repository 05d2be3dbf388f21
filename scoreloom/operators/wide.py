"""Pivot sources with many rows per customer into one wide row per customer.

An input row falls into one bucket per dimension, and most of a customer's features are 0, so the
data stays sparse throughout:

1. ``aggregate_customer_cells`` sums per customer and bucket. Map-side aggregation handles skewed customer keys.
2. A shuffle by customer (now at most one row per bucket and page) finds each dimension's first bucket.
3. In the same stage, ``WideTable.from_cells`` packs each customer's cells into a sparse vector.

All sources share the two shuffles, and no join between sources is needed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, product

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from scoreloom.functions.sql import (
    array_literal,
    aliased_columns,
    quoted,
    explode_records,
)
from scoreloom.operators.features import TOTALS
from scoreloom.operators.layout import UNKNOWN, WideLayout
from scoreloom.operators.packing import pack_cells
from scoreloom.operators.source_sets import WideSources
from scoreloom.operators.vocabulary import OTHER_BUCKET
from scoreloom.sources.tables import create_local_table

NO_FEATURE = -1
# Maximum number of sums per cell. Wider sources use more cells, so the query plan stays the same size.
PAGE_SIZE = 8


class _SlotIndex:
    """Maps a layout's buckets to integer slots, so that shuffles carry one integer instead of three strings.

    With D dimensions, slot d is the 'other' bucket of dimension d, slot D + d holds rows whose sheet lacks
    that dimension, and the remaining vocabulary values follow. A source without dimensions gets a
    placeholder dimension named None. Measures are split into pages, and each page repeats the slot layout.
    """

    def __init__(self, layout: WideLayout):
        features = [
            feature for feature in layout.features if feature.source is not None
        ]
        self.sources = list(layout.source_widths())
        self.dimensions = list(
            dict.fromkeys((feature.source, feature.dimension) for feature in features)
        )
        self._feature_nos = {
            (f.source, f.dimension, f.value, f.measure): f.feature_no for f in features
        }

        measures = {source: [] for source in self.sources}
        for source, measure in dict.fromkeys(
            (f.source, f.measure) for f in features if f.measure is not None
        ):
            measures[source].append(measure)
        page_size = min(PAGE_SIZE, max(map(len, measures.values()), default=0))
        self.amounts = [f"m{i}" for i in range(page_size)]
        self.pages = {
            source: [
                [*page, *[None] * (page_size - len(page))]
                for page in list(batched(names, PAGE_SIZE)) or [()]
            ]
            for source, names in measures.items()
        }

        indices = range(len(self.dimensions))
        vocab = [
            (i, v)
            for i in indices
            for v in layout.vocabulary.values(*self.dimensions[i])
            if v != OTHER_BUCKET
        ]
        self.kept = [
            (i, value, slot) for slot, (i, value) in enumerate(vocab, 2 * len(indices))
        ]
        self._buckets = [
            (i, value) for value in (OTHER_BUCKET, UNKNOWN) for i in indices
        ] + vocab

    def on_page(self, slot_expr: str) -> str:
        """Return SQL that offsets a first-page slot to the row's ``page_no``."""
        return f"{slot_expr} + page_no * {len(self._buckets)}"

    def _by_bucket(self, lookup_values: Iterable[int]) -> str:
        return f"{array_literal(lookup_values, 'int')}[slot % {len(self._buckets)}]"

    def dimension_no(self) -> str:
        """Return SQL for the dimension index of a ``slot``."""
        return self._by_bucket(i for i, _ in self._buckets)

    def source_no(self) -> str:
        """Return SQL for the source index of a ``slot``."""
        source_indices = {source: i for i, source in enumerate(self.sources)}
        return self._by_bucket(
            source_indices[self.dimensions[i][0]] for i, _ in self._buckets
        )

    def flag_no(self) -> str:
        """Return SQL for the index of the flag feature for a ``slot``'s bucket."""
        return self._by_bucket(
            self._feature_no(i, value, None) for i, value in self._buckets
        )

    def sum_no(self, amount_no: int) -> str:
        """Return SQL for the index of the feature that holds a ``slot``'s sum of the given amount."""
        feature_nos = []
        for page_no, (dimension_no, value) in product(
            range(max(map(len, self.pages.values()))), self._buckets
        ):
            pages = self.pages[self.dimensions[dimension_no][0]]
            measure = pages[page_no][amount_no] if page_no < len(pages) else None
            feature_nos.append(
                NO_FEATURE
                if measure is None
                else self._feature_no(dimension_no, value, measure)
            )
        return f"{array_literal(feature_nos, 'int')}[slot]"

    def _feature_no(self, dimension_no: int, value: str, measure: str | None) -> int:
        source, dimension = self.dimensions[dimension_no]
        return self._feature_nos.get(
            (source, dimension, None if dimension is None else value, measure),
            NO_FEATURE,
        )


def cell_aggregates(layout: WideLayout) -> dict[str, str]:
    """Map each cell column other than ``id`` and ``slot`` to the aggregate function that merges it."""
    return {"position": "min", **dict.fromkeys(_SlotIndex(layout).amounts, "sum")}


def aggregate_customer_cells(sources: WideSources, layout: WideLayout) -> DataFrame:
    """Return ``(id, slot, position, m0, m1, ...)``: the earliest position and the sums per customer and slot."""
    slots = _SlotIndex(layout)
    slot_lookup = create_local_table(
        sources.spark, slots.kept, "dimension_no int, value string, slot int"
    )
    slot_expr = f"if(is_present, coalesce(slot, dimension_no), {len(slots.dimensions)} + dimension_no)"
    agg_exprs = {
        name: f"{func}(if(is_present, {name}, NULL))"
        for name, func in cell_aggregates(layout).items()
    }
    return (
        sources.observations(slots.dimensions, slots.pages)
        .join(F.broadcast(slot_lookup), ["dimension_no", "value"], "left")
        .groupBy("id", *aliased_columns(slot=slots.on_page(slot_expr)))
        .agg(*aliased_columns(**agg_exprs))
    )


def _map_cells_to_features(
    cells: DataFrame, slots: _SlotIndex
) -> tuple[DataFrame, list[dict[str, str]]]:
    """Return the cells partitioned by customer, and SQL for each ``(feature_no, value)`` entry of a cell."""
    prev_dimension = "lag(dimension_no) OVER (PARTITION BY id ORDER BY dimension_no, position NULLS LAST, slot)"
    indexed_cells = cells.selectExpr("*", f"{slots.dimension_no()} AS dimension_no")
    entries = [
        {"feature_no": f"if(is_first, {slots.flag_no()}, {NO_FEATURE})", "value": "1D"}
    ]
    for amount_no, amount in enumerate(slots.amounts):
        entries.append(
            {"feature_no": slots.sum_no(amount_no), "value": f"coalesce({amount}, 0D)"}
        )
    return (
        indexed_cells.selectExpr(
            "*", f"NOT {prev_dimension} <=> dimension_no AS is_first"
        ),
        entries,
    )


def _add_feature_names(entries: DataFrame, layout: WideLayout) -> DataFrame:
    names = array_literal(
        (feature.feature_name for feature in layout.features), "string"
    )
    return entries.where("feature_no >= 0 AND value != 0").selectExpr(
        "id", f"{names}[feature_no] AS feature", "value"
    )


def cells_to_long(cells: DataFrame, layout: WideLayout) -> DataFrame:
    """Return ``(id, feature, value)`` for the non-zero sums and flags."""
    indexed_cells, entries = _map_cells_to_features(cells, _SlotIndex(layout))
    return _add_feature_names(
        indexed_cells.selectExpr("id", explode_records(entries)), layout
    )


@dataclass(frozen=True)
class WideTable:
    """A feature table with one row per customer, and the layout that names its features.

    ``rows`` has ``id``, the indices of the ``sources`` that contain the customer, the sums and flags as
    the sparse vector ``features``, and the five row totals. Other columns, such as a label, may be
    added. This is much cheaper to store, join and read than a thousand separate columns.
    """

    rows: DataFrame
    layout: WideLayout

    @classmethod
    def build(cls, sources: WideSources, layout: WideLayout) -> WideTable:
        """Build a table with exactly the layout's features, regardless of the values in the sources."""
        return cls.from_cells(aggregate_customer_cells(sources, layout), layout)

    @classmethod
    def from_cells(cls, cells: DataFrame, layout: WideLayout) -> WideTable:
        slots = _SlotIndex(layout)
        indexed_cells, entries = _map_cells_to_features(cells, slots)
        exprs = [
            f"{sql} AS {alias}{i}"
            for i, entry in enumerate(entries)
            for alias, sql in entry.items()
        ]
        ordered = indexed_cells.sortWithinPartitions("id").selectExpr(
            "id", f"{slots.source_no()} AS source_no", *exprs
        )

        schema = StructType(
            [
                cells.schema["id"],
                StructField("sources", ArrayType(IntegerType())),
                StructField("features", VectorUDT()),
                *(StructField(name, DoubleType()) for name in TOTALS),
            ]
        )
        widths = list(layout.source_widths().values())
        arrow_schema = to_arrow_schema(schema)
        return cls(
            ordered.mapInArrow(
                lambda batches: pack_cells(batches, widths, arrow_schema), schema
            ),
            layout,
        )

    def where(self, condition: str) -> WideTable:
        """Filter rows by a condition on ``id`` or an added column."""
        return WideTable(self.rows.where(condition), self.layout)

    def to_columns(self) -> DataFrame:
        """Return ``id``, any added columns, and one column per feature, null where a source lacks the customer."""
        passthrough_cols = [
            quoted(name)
            for name in self.rows.columns
            if name not in ("sources", "features", *TOTALS)
        ]
        aliases = {
            source: f"_source{i}"
            for i, source in enumerate(self.layout.source_widths())
        }
        source_arrays = [
            f"if(array_contains(sources, {i}), _all, NULL) AS {name}"
            for i, name in enumerate(aliases.values())
        ]
        feature_cols = []
        for feature in self.layout.features:
            value = (
                f"{aliases[feature.source]}[{feature.feature_no}]"
                if feature.source
                else feature.feature_name
            )
            feature_cols.append(f"{value} AS {quoted(feature.column_name)}")
        dense_df = self.rows.withColumn("_all", vector_to_array("features"))
        return dense_df.selectExpr(
            *passthrough_cols, *source_arrays, *TOTALS
        ).selectExpr(*passthrough_cols, *feature_cols)

    def to_long(self) -> DataFrame:
        """Return ``(id, feature, value)`` for every value that is neither null nor 0."""
        totals = [feature for feature in self.layout.features if feature.source is None]
        indices = f"concat(vector.indices, {array_literal((total.feature_no for total in totals), 'int')})"
        values = f"concat(vector.values, array({', '.join(total.feature_name for total in totals)}))"
        unwrapped = self.rows.withColumn("vector", F.unwrap_udt("features"))
        entries = unwrapped.selectExpr(
            "id", f"inline(arrays_zip({indices}, {values})) AS (feature_no, value)"
        )
        return _add_feature_names(entries, self.layout)
