"""Tests that every document operator handles edge-case rows, empty input and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from wardlake.llm.byte_cnn import TrainingConfig
from wardlake.llm.decontamination import find_leaks
from wardlake.llm.jaccard_join import cluster_near_duplicates
from wardlake.llm.language_model import score_texts, train_model
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.line_dedup import drop_common_lines, index_lines
from wardlake.llm.mixing import (
    plan_mix,
    assign_round_robin_weights,
    with_repeats,
    with_word_counts,
)
from wardlake.llm.quality_classifier import score_quality, train_classifier
from wardlake.llm.quality_rules import apply_host_rules, apply_page_rules
from wardlake.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    train_randomness,
)

CONFLICTING_COLUMNS = """size target weight repeats taken last_draw leaks contaminated licenses secrets n_lines n_dropped
label SCORE predicted stamp head component_id n_words page_failed kept host_rejected pages document""".split()
PASSTHROUGH_COLUMN = "a.b c"


def mixed(docs_df, scratch):
    sized_df = with_word_counts(docs_df)
    return with_repeats(
        sized_df,
        plan_mix(sized_df, assign_round_robin_weights(sized_df, scratch), scratch),
    )


def decontaminated(docs_df, scratch):
    benchmark_df = documents(
        docs_df.sparkSession, [(1, generate_text(70, "twice"))]
    ).withColumnRenamed("doc_id", "item_id")
    return find_leaks(docs_df, benchmark_df, scratch)


def classified(docs_df, _):
    labels_df = docs_df.select("doc_id", F.pmod("doc_id", F.lit(2)).alias("label"))
    return score_quality(
        docs_df,
        train_classifier(
            docs_df, labels_df, training=TrainingConfig(steps=1, texts_per_step=4)
        ),
    )


# Each entry is (operator, SQL predicate for rows with null text, SQL predicate that must hold for every row).
OPERATORS = {
    "mixing": (mixed, "size = 0 AND taken = 0", "taken <= 2 * size"),
    "decontamination": (
        decontaminated,
        "size(leaks) = 0",
        "contaminated = (doc_id <=> -4)",
    ),
    "licenses": (
        lambda docs_df, _: scan_licenses(docs_df),
        "licenses IS NOT NULL",
        "size(licenses) = 0",
    ),
    "secrets": (
        lambda docs_df, _: find_secrets(
            docs_df, train_randomness(generate_labelled_samples(docs_df))
        ),
        "size(secrets) = 0",
        "forall(secrets, span -> span.kind = 'random')",
    ),
    "lines": (
        lambda docs_df, scratch: drop_common_lines(
            docs_df, index_lines(docs_df, scratch)
        ),
        "n_lines = 1",
        "n_dropped = 0",
    ),
    "classifier": (classified, "predicted IN (0, 1)", "score BETWEEN 0 AND 1"),
    "language model": (
        lambda docs_df, scratch: score_texts(
            docs_df, train_model(docs_df, scratch, passes=1)
        ),
        "n_tokens = 1",
        "n_known = n_tokens AND score < 0",
    ),
    "rules": (
        lambda docs_df, scratch: apply_host_rules(apply_page_rules(docs_df), scratch),
        "n_words = 0 AND NOT kept",
        "kept IS NOT NULL",
    ),
}


def make_edge_case_documents(spark):
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("old") for name in [*CONFLICTING_COLUMNS, PASSTHROUGH_COLUMN]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_result_for_every_edge_case_row(spark, scratch, name):
    operator, null_text_predicate, invariant = OPERATORS[name]
    result_df = operator(make_edge_case_documents(spark), scratch)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    checks_df = result_df.selectExpr(
        f"`{PASSTHROUGH_COLUMN}`",
        f"text IS NOT NULL OR ({null_text_predicate})",
        invariant,
    )
    assert checks_df.collect() == [("old", True, True)] * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, scratch, name):
    assert OPERATORS[name][0](documents(spark, []), scratch).collect() == []


def test_near_duplicate_clustering_handles_edge_cases_and_empty_input(spark, scratch):
    rows = cluster_near_duplicates(make_edge_case_documents(spark), scratch).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.component_id == row.doc_id and row.n_links == 0 for row in rows)
    assert cluster_near_duplicates(documents(spark, []), scratch).collect() == []


def test_models_trained_on_empty_input_return_neutral_scores(spark, scratch):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some words")])
    assert (
        score_texts(docs_df, train_model(empty_df, scratch, passes=1)).first().score
        == 0
    )
    assert (
        score_quality(
            docs_df,
            train_classifier(docs_df, empty_df.selectExpr("doc_id", "1 AS label")),
        )
        .first()
        .score
        == 0.5
    )
