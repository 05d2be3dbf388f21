import math
import random
from dataclasses import replace

import pytest

from scoreloom.operators.layout import WideLayout
from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.operators.wide import WideTable
from scoreloom.workspace import materialize


@pytest.fixture(scope="package")
def customers(table):
    """Return rows whose label depends on amount and segment, with missing values in both and a constant column."""
    rng, rows = random.Random(11), []
    for customer_id in range(1500):
        amount = rng.lognormvariate(8, 1)
        segment = rng.choice(["a", "b", "", None])
        label = int(
            rng.random()
            < 1 / (1 + math.exp(-2 * (math.log(amount) - 8.5) - 2 * (segment == "a")))
        )
        rows.append(
            (
                customer_id,
                label,
                rng.choice([amount] * 18 + [None, float("nan")]),
                5.0,
                segment,
            )
        )
    return table(
        "id bigint, label int, amount double, constant double, segment string", rows
    )


@pytest.fixture(scope="package")
def wide(spark):
    """Return a labelled wide table built from two sources, one of which covers only a third of the customers."""
    columns = (
        "id AS no",
        "id % 300 AS ci",
        "string(id % 7) AS way",
        "double(id % 300 % 11 - 3) AS amount",
    )
    source_dfs = {"all": spark.range(900), "some": spark.range(900).where("id % 3 = 0")}
    sources = SourceTables(
        Source.infer(name, df.selectExpr(*columns), "no")
        for name, df in source_dfs.items()
    )
    wide_table = WideTable.build(sources, WideLayout.learn(sources))
    extra_columns = "int(id % 3 > 0 AND id % 11 > 4) AS label", "'train' AS split_name"
    return replace(
        wide_table, rows=materialize(wide_table.rows.selectExpr("*", *extra_columns))
    )
