import random

import pytest
from scoreloom.operators.source_tables import Source, SourceTables

PAYMENT_SCHEMA = (
    "row_no bigint, cusno bigint, channel string, way string, amount double"
)


@pytest.fixture(scope="package")
def payments(table):
    """Return a payment source factory. Only customers with IDs divisible by four use the 'App.1' channel."""

    def build(customer_ids):
        rng, rows = random.Random(2), []
        for customer_id in customer_ids:
            for channel in [
                "app.1",
                "two\nlines",
                *(["App.1"] if customer_id % 4 == 0 else []),
            ]:
                rows.append(
                    (
                        len(rows),
                        customer_id,
                        channel,
                        rng.choice(["in", "out"]),
                        rng.uniform(10, 99),
                    )
                )
        return SourceTables(
            [Source.infer("pay", table(PAYMENT_SCHEMA, rows), "row_no")]
        )

    return build
