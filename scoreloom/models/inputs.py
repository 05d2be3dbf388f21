"""A model's ordered input features, and the encoding of DataFrames to match them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.errors import InputError, MissingModelError
from scoreloom.functions.names import make_unique
from scoreloom.functions.numbers import as_number, nan_to_null
from scoreloom.functions.sql import array, array_literal, large_array, literal, quoted
from scoreloom.sources.tables import (
    collect_small,
    create_local_table,
    read_small_table,
    require_columns,
    write_small_table,
)

MISSING = -1.0
MISSING_CATEGORY = "-1"
INPUT_SCHEMA = "feature_no bigint, feature_name string, feature_type string, source_column string, category_value string"


@dataclass(frozen=True)
class FeatureList:
    """The columns to train on. ``display_names`` maps column names to the names shown in explanations."""

    continuous: Sequence[str]
    categories: Sequence[str] = ()
    display_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_dictionary(cls, dictionary_df: DataFrame) -> FeatureList:
        """Build the list from the feature dictionary rows marked ``in_model``."""
        rows = sorted(
            collect_small(dictionary_df.where("in_model"), "features"),
            key=lambda row: row.feature_no,
        )
        return cls(
            [row.column_name for row in rows if row.feature_type == "continuous"],
            [row.column_name for row in rows if row.feature_type == "category"],
            {row.column_name: row.feature_name for row in rows},
        )


class ModelInput(NamedTuple):
    feature_no: int
    feature_name: str
    feature_type: str
    source_column: str
    category_value: str

    @property
    def is_flag(self) -> bool:
        return self.feature_type == "category"

    def rule(self, threshold: float, goes_left: bool) -> str:
        """Format a split on this input as a human-readable condition."""
        if self.is_flag:
            return f"{self.source_column} {'!=' if goes_left else '=='} '{self.category_value}'"
        return f"{self.feature_name} {'<=' if goes_left else '>'} {threshold:.4f}"


def category_text(df: DataFrame, column: str) -> str:
    """Build SQL that casts a categorical column to string. Nulls, empty strings and missing columns become '-1'."""
    if column not in df.schema.names:
        return literal(MISSING_CATEGORY)
    string_sql = f"string({nan_to_null(quoted(column), df.schema[column].dataType)})"
    return f"if({string_sql} != '', {string_sql}, '{MISSING_CATEGORY}')"


def number_values(
    df: DataFrame, columns: Iterable[str], unparseable: float | None = None
) -> list[str]:
    """Build SQL that casts each column to a number.

    Nulls, NaNs and missing columns become -1, as do unparseable strings by default.
    """
    dtypes = {column.name: column.dataType for column in df.schema}
    missing_sql = literal(MISSING)
    return [
        (
            f"coalesce({as_number(quoted(name), dtypes[name], unparseable)}, {missing_sql})"
            if name in dtypes
            else missing_sql
        )
        for name in columns
    ]


@dataclass(frozen=True)
class ModelInputs:
    """Ordered model inputs. An input's index (``place``) in this sequence may differ from its ``feature_no``."""

    inputs: Sequence[ModelInput]

    @classmethod
    def learn(cls, df: DataFrame, features: FeatureList) -> ModelInputs:
        """Derive the inputs from ``df``: continuous columns first, then a one-hot flag per distinct category value."""
        require_columns(df, features.categories, "The training table")
        entries = [
            (features.display_names.get(name, name), "continuous", name, "")
            for name in features.continuous
        ]
        if features.categories:
            values_df = df.selectExpr(
                f"posexplode({array(category_text(df, name) for name in features.categories)})"
            )
            for i, value in sorted(
                collect_small(values_df.distinct(), "category values")
            ):
                entries.append(
                    (
                        f"{features.categories[i]}_{value}",
                        "category",
                        features.categories[i],
                        value,
                    )
                )
        names = make_unique(entry[0] for entry in entries)
        return cls(
            [
                ModelInput(i, name, *entry[1:])
                for i, (name, entry) in enumerate(zip(names, entries))
            ]
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ModelInputs:
        rows = read_small_table(
            spark, f"{model_dir}/model_features.parquet", INPUT_SCHEMA
        )
        if not rows:
            raise MissingModelError(
                f"No model is saved in {model_dir}: model_features.parquet is absent or empty."
            )
        return cls(sorted(ModelInput(*row) for row in rows))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_small_table(
            spark, self.inputs, INPUT_SCHEMA, f"{model_dir}/model_features.parquet"
        )

    def __len__(self) -> int:
        return len(self.inputs)

    def __getitem__(self, place: int) -> ModelInput:
        return self.inputs[place]

    def only(self, input_indices: Iterable[int]) -> ModelInputs:
        """Return the subset of inputs at ``input_indices``, reindexed from 0."""
        return ModelInputs([self.inputs[idx] for idx in input_indices])

    def numbers_and_flags(
        self, df: DataFrame, keep_cols: Sequence[str], unparseable: float | None = None
    ) -> DataFrame:
        """Return ``keep_cols``, the continuous inputs as ``_numbers`` and the active one-hot indices as ``_flags``.

        Each categorical column is joined to a broadcast value-to-index lookup table, which is no larger than
        the model. Neither the query plan nor the per-row cost grows with the number of flags.
        """
        if not self.inputs:
            raise InputError("A model needs at least one feature.")
        numeric_cols = [
            entry.source_column for entry in self.inputs if not entry.is_flag
        ]
        numbers_sql = (
            large_array(number_values(df, numeric_cols, unparseable))
            if numeric_cols
            else array_literal([], "double")
        )
        flag_indices = defaultdict(lambda: defaultdict(list))
        for idx, entry in enumerate(self.inputs):
            if entry.is_flag:
                flag_indices[entry.source_column][entry.category_value].append(idx)

        category_exprs = (
            f"{category_text(df, column)} AS _value{i}"
            for i, column in enumerate(flag_indices)
        )
        encoded_df = df.selectExpr(
            *map(quoted, keep_cols), f"{numbers_sql} AS _numbers", *category_exprs
        )
        empty_array = array_literal([], "int")
        for i, indices_by_value in enumerate(flag_indices.values()):
            lookup_df = create_local_table(
                df.sparkSession,
                indices_by_value.items(),
                f"_value{i} string, _places{i} array<int>",
            )
            encoded_df = encoded_df.join(F.broadcast(lookup_df), f"_value{i}", "left")
        active_flags_sql = ", ".join(
            [
                empty_array,
                *(
                    f"coalesce(_places{i}, {empty_array})"
                    for i in range(len(flag_indices))
                ),
            ]
        )
        return encoded_df.selectExpr(
            *map(quoted, keep_cols), "_numbers", f"concat({active_flags_sql}) AS _flags"
        )

    def vectors(
        self, df: DataFrame, keep_cols: Sequence[str], unparseable: float | None = None
    ) -> DataFrame:
        """Return ``keep_cols`` and ``inputs``, a dense array with one value per input."""
        segments, offset, n_numeric = [], 0, 0
        for is_flag, size in (
            (key, len(list(group)))
            for key, group in groupby(entry.is_flag for entry in self.inputs)
        ):
            flags_sql = f"transform(sequence({offset}, {offset + size - 1}), place -> double(array_contains(_flags, place)))"
            segments.append(
                flags_sql if is_flag else f"slice(_numbers, {n_numeric + 1}, {size})"
            )
            offset = offset + size
            n_numeric = n_numeric + (0 if is_flag else size)
        encoded_df = self.numbers_and_flags(df, keep_cols, unparseable)
        return encoded_df.selectExpr(
            *map(quoted, keep_cols), f"concat({', '.join(segments)}) AS inputs"
        )
