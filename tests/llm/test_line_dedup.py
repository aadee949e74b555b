"""Tests that each common line is kept only in the document with the largest ID that contains it."""

from importlib.resources import files

import duckdb
import pyarrow as pa

from tests.expected import assert_same_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
)
from wardlake.llm.line_dedup import drop_common_lines, index_lines
from wardlake.llm.queries import deduplicated_lines

FOOTER = "Subscribe to our newsletter to read more!"


def run_line_dedup(spark, scratch, rows):
    docs_df = documents(spark, rows)
    return collect_by_doc_id(drop_common_lines(docs_df, index_lines(docs_df, scratch)))


def test_max_doc_id_keeps_all_copies_of_common_line(spark, scratch):
    variants = [FOOTER, FOOTER.upper(), f" \t{FOOTER}\r", f"{FOOTER}\n{FOOTER}"]
    rows = [(doc_id, f"own\n{line}\n") for doc_id, line in enumerate(variants)]
    results = run_line_dedup(
        spark,
        scratch,
        [*rows, (9, f"{FOOTER}\n{FOOTER}"), (None, FOOTER), (10, None), (11, "")],
    )
    assert {
        doc_id: (row["text"], row["n_lines"], row["n_dropped"])
        for doc_id, row in results.items()
    } == {
        **dict.fromkeys([0, 1, 2], ("own\n", 3, 1)),
        3: ("own\n", 4, 2),
        9: (f"{FOOTER}\n{FOOTER}", 2, 0),
        None: ("", 1, 1),
        10: (None, 1, 0),
        11: ("", 1, 0),
    }


def test_thresholds_count_code_points_and_distinct_documents(spark, scratch):
    lines = ["é" * 39, "\U0001f600" * 39, "ü" * 40]
    rows = [
        (doc_id, "\n".join([*lines, "Ö" * 40 if doc_id else "ö" * 40]))
        for doc_id in range(5)
    ]
    results = run_line_dedup(spark, scratch, rows + rows[1:])
    assert results[1]["text"] == "\n".join([*lines[:2], "Ö" * 40])


def test_index_deduplicates_new_documents_without_shuffle(spark, scratch):
    indexed_rows = [
        (doc_id, f"{FOOTER}\n{generate_text(10, doc_id // 5)}")
        for doc_id in range(2000)
    ]
    index = index_lines(documents(spark, indexed_rows), scratch, keys_per_shard=30)
    unseen_text = "\n".join(generate_text(10, f"unseen {i}") for i in range(2000))
    result_df = drop_common_lines(
        documents(spark, [(1, f"{unseen_text}\n{FOOTER}")]), index
    )
    assert result_df.first().text == unseen_text
    assert "Exchange" not in get_physical_plan(result_df)


def test_deduplicates_all_common_lines_with_many_shards(spark, scratch):
    docs_df = documents(
        spark, [(doc_id, generate_text(10, doc_id // 5)) for doc_id in range(2000)]
    )
    results = collect_by_doc_id(
        drop_common_lines(docs_df, index_lines(docs_df, scratch, keys_per_shard=2))
    )
    assert [results[doc_id]["n_dropped"] for doc_id in range(2000)] == [
        1,
        1,
        1,
        1,
        0,
    ] * 400


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(
            connection.sql(
                (files("wardlake.llm") / "sql/deduplicated_lines.sql").read_text()
            )
        )
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(deduplicated_lines(spark, sample_dir).toArrow(), expected)
