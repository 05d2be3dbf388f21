from dataclasses import replace

import pytest
from scoreloom.plans.analysis import analyse_sources
from tests.support.compare import assert_same_rows
from tests.support.files import read_csv_folder, create_uploads_df


def test_single_source_analysis(spark, payments, folder):
    sources = payments(range(40))
    assert analyse_sources(sources, folder, "pay").count() == 6
    assert_same_rows(
        spark.read.parquet(f"{folder}/index"),
        [("pay", 1, "amount", "channel", "way", 3, 2)],
    )
    assert [
        row["n_values"] for row in read_csv_folder(f"{folder}/reports/numeric_summary")
    ] == ["90"]
    assert len(read_csv_folder(f"{folder}/reports/top_values")) == 5
    assert analyse_sources(sources, folder, max_tables=0).count() == 0
