"""Joins that handle skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import quoted
from scoreloom.sources import paths
from scoreloom.workspace import create_scratch_folder, get_max_shuffle_tasks

BROADCAST_BYTES = 4 * 2**20
ROWS_PER_SALT = 2**18
# Expected number of sampled rows per salt bucket when detecting hot keys.
_SAMPLES_PER_SALT = 64
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": False}


class LookupTable:
    """A lookup table with few rows per key, for joining to data with arbitrary key skew.

    The table is written to Parquet to measure its size, and broadcast if it is small. Otherwise the
    join is salted, and each lookup row is replicated only for the salts that occur with its key. This
    distributes hot keys across all tasks without needlessly replicating the other keys.

    Set ``repetitive`` if the table has long, repeated values, as Parquet compression would understate its size.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], repetitive: bool = False):
        self.spark = table.sparkSession
        self.keys = list(keys)
        path = f"{create_scratch_folder(self.spark)}/lookup"
        table.write.options(**(_UNCOMPRESSED_OPTIONS if repetitive else {})).parquet(
            path
        )
        self.table = self.spark.read.schema(table.schema).parquet(path)
        self.is_small = paths.get_size_bytes(self.spark, path) <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, salt_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table. ``salt_cols`` should vary within a hot key; leave empty if there is no skew."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        if not salt_cols:
            return rows.join(self.table, self.keys, how)
        salt = f"_salt_{uuid.uuid4().hex}"
        salt_expr = f"pmod(xxhash64({', '.join(map(quoted, salt_cols))}), {4 * get_max_shuffle_tasks(self.spark)})"
        salted_df = rows.withColumn(salt, F.expr(salt_expr))
        replicated_df = (
            salted_df.select(*self.keys, salt).distinct().join(self.table, self.keys)
        )
        return salted_df.join(replicated_df, [*self.keys, salt], how).drop(salt)


def join_salting_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Inner join ``rows`` to a large ``table`` with few rows per key, shuffling each side once.

    This is cheaper than a ``LookupTable`` when most keys are rare. Hot keys are detected by sampling ``rows``
    and get one salt per ``ROWS_PER_SALT`` rows. Sampling affects only the partitioning, not the result.
    """
    n_salts, salt = (f"_{name}_{uuid.uuid4().hex}" for name in ("n_salts", "salt"))
    fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_SALT)
    sample_by_key = (
        rows.select(quoted(key)).sample(fraction, seed=0).groupBy(quoted(key))
    )
    hot_keys = LookupTable(
        sample_by_key.agg(
            F.ceil(F.count("*") / fraction / ROWS_PER_SALT).alias(n_salts)
        ).where(f"{n_salts} > 1"),
        [key],
    )
    row_salt = F.expr(f"pmod(xxhash64({quoted(salt_col)}), coalesce({n_salts}, 1))")
    exploded_salts = F.expr(f"explode(sequence(0L, coalesce({n_salts}, 1) - 1))")
    salted_df = (
        hot_keys.join(rows, [salt_col], "left").withColumn(salt, row_salt).drop(n_salts)
    )
    replicated_df = (
        hot_keys.join(table, [], "left").withColumn(salt, exploded_salts).drop(n_salts)
    )
    return salted_df.join(replicated_df, [key, salt]).drop(salt)
