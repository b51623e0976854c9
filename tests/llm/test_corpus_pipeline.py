"""Test that each pipeline stage processes the previous stage's output. The test credential is fake."""

import corpus_pipeline
from gridcast.scratch import materialize
from tests.llm.odd_documents import EDGE_CASE_ROWS, documents, generate_text

CLEAN_ROWS = [
    (100 + i, generate_text(100 + i), "en", f"src{i % 20}", 0) for i in range(200)
]
ROW_WITH_SECRET = (50, f"{generate_text(50)} password=hunter2hunter2", "en", "src19", 0)
COPY = (400, CLEAN_ROWS[0][1].replace(" ", "\n"), "en", "src3", 0)


def test_stages_filter_deduplicate_mask_mix_and_pack(spark):
    docs_df = documents(
        spark,
        [*CLEAN_ROWS, ROW_WITH_SECRET, COPY, *EDGE_CASE_ROWS],
        "kept",
        "row",
        "epoch",
        "n_tokens",
        "document",
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        outputs.append(docs_df.collect())
    filtered_ids, deduped_ids, masked_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in rows] for rows in outputs
    )

    assert {row[0] for row in [*CLEAN_ROWS, ROW_WITH_SECRET, COPY]} <= set(
        filtered_ids
    ) and not {0, 1, 2, 3, 9, 10} & set(filtered_ids)
    assert set(filtered_ids) - set(deduped_ids) == {12, 400} and (
        filtered_ids.count(2**62),
        deduped_ids.count(2**62),
    ) == (3, 2)
    changed_rows = [row for row in outputs[2] if row not in outputs[1]]
    assert len(masked_ids) == len(deduped_ids) and [
        row.text for row in changed_rows
    ] == [f"{generate_text(50)} [SECRET]"]
    assert 0 < len(mixed_ids) < len(masked_ids) and all(
        row in outputs[2] for row in outputs[3]
    )
    assert set(packed_ids) == set(mixed_ids) and sum(
        row.piece == 0 for row in outputs[4]
    ) == len(mixed_ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
