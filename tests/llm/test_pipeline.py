from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from scoreloom.llm.piece_sampling import decode_pieces
from scoreloom.workspace import materialize, get_shared_root
from tests.llm.plain import generate_prose
from tests.support.compare import assert_same_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, table, folder, vocabulary):
    texts = {doc_id: generate_prose(doc_id, 100) for doc_id in range(40)} | {
        40: "Too short.",
        41: generate_prose(41, 100).replace(" ", " | "),
        42: f"Home | News | Sport\n{generate_prose(0, 100)}",
        43: generate_prose(1, 102),
    }
    rows = [
        (doc_id, text, "en", "src15" if doc_id < 8 else "src0", len(text))
        for doc_id, text in texts.items()
    ]
    docs = table(DOCUMENT_SCHEMA, rows)
    docs.write.parquet(f"{folder}/documents.parquet")

    stage_doc_ids = [set(texts)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, folder))
        assert (
            docs.dtypes == input_dtypes
            and docs.where(F.length("text") != F.col("n_chars")).isEmpty()
        )
        stage_doc_ids.append({row.doc_id for row in docs.collect()})
    rejected, duplicates, near_duplicates, unsampled = (
        before - after for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    )
    assert (rejected, duplicates, near_duplicates) == ({40, 41}, {0}, {43})
    assert len(unsampled) == 8 and min(unsampled) >= 8

    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder), vocabulary)
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        docs.select("doc_id", "text").collect() * 3,
    )


def test_very_long_text_passes_all_stages_unchanged(spark, table, folder, vocabulary):
    text = generate_prose(0, 200_000)
    table(DOCUMENT_SCHEMA, [(1, text, "en", "a", 0)] * 2).write.parquet(
        f"{folder}/documents.parquet"
    )
    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder), vocabulary)
    assert [row.decoded == text for row in decoded_df.select("decoded").collect()] == [
        True
    ] * 3


def test_retains_at_most_two_stage_tables_and_result_can_be_read_twice(
    spark, table, folder, monkeypatch
):
    table(
        DOCUMENT_SCHEMA,
        [
            (doc_id, generate_prose(doc_id % 9, 80), "en", "a", 0)
            for doc_id in range(12)
        ],
    ).write.parquet(f"{folder}/documents.parquet")
    root = Path(get_shared_root(spark).removeprefix("file:"), "scoreloom")
    table_counts = []
    initial_paths = set(root.glob("*"))

    def track_table_count(stage):
        def wrapper(*args):
            table_counts.append(len(set(root.glob("*")) - initial_paths))
            return stage(*args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, track_table_count(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, folder)
    assert (
        table_counts == [1, 2, 2, 2, 2]
        and len(set(root.glob("*")) - initial_paths) == 1
    )
    assert encoded_df.count() == len(encoded_df.collect()) > 0
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 12
