"""Tests that the final mix reflects the filtering done by each pipeline stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text

FOOTER = generate_text(60, "footer")
ITEM = generate_text(30, "item")


def corpus(spark, data_dir, rows):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        **{name: F.lit(name) for name in ("document", "size", "kept")},
    }
    docs_df = documents(spark, rows).withColumns(extra_columns)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return docs_df


def test_drops_bad_documents_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(80, doc_id) for doc_id in range(100, 160)}
    texts_with_footer = {
        doc_id: f"{generate_text(80, doc_id)}\n{FOOTER}" for doc_id in range(5)
    }
    bad_texts = {
        10: "too short",
        11: "buy it now " * 40,
        200: clean_texts[100],
        201: replace_words(clean_texts[101], 40),
        202: f"{generate_text(60, 202)} {ITEM.title()}",
    }
    docs_df = corpus(
        spark, tmp_path, (clean_texts | texts_with_footer | bad_texts).items()
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.dtypes == [*docs_df.dtypes, ("epoch", "int")]
    rows = mixed_df.collect()
    expected = (
        clean_texts
        | {doc_id: generate_text(80, doc_id) for doc_id in range(4)}
        | {4: texts_with_footer[4]}
    )
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row[3:-1] == (len(row.text), "document", "size", "kept") for row in rows)
    assert abs(len(rows) - 1.5 * len(expected)) <= 2


def test_stages_handle_empty_input_and_preserve_schema_on_edge_cases(
    spark, scratch, tmp_path
):
    docs_df = corpus(spark, tmp_path, EDGE_CASE_ROWS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df.limit(0), str(tmp_path)).collect() == []
        result_df = scratch.hold(stage(spark, docs_df, str(tmp_path)))
        assert (
            result_df.drop("epoch").dtypes == docs_df.dtypes and result_df.count() > 0
        )
