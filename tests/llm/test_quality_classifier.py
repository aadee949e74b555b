"""Tests for the quality classifier: gradients, long inputs, training data sampling and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from wardlake.llm.byte_cnn import STRIDE, ByteCnn, TrainingConfig, fit, init_model
from wardlake.llm.quality_classifier import SampleLimits, sample_training_data
from wardlake.llm.queries import quality_scores, read_table


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteCnn(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in init_model(TrainingConfig(filters=4))
        )
    )
    texts = [rng.bytes(size) for size in (0, 3, 128, 700)]
    labels = np.array([1, 0, 1, 0.25])

    def compute_loss(network):
        probabilities = network.probabilities(texts)
        return -np.mean(
            labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
        )

    for name, gradient in model.gradients(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = model._replace(**{name: getattr(model, name) + step})
        assert compute_loss(perturbed) - compute_loss(model) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_detects_pattern_at_end_of_long_text_and_across_chunk_boundaries():
    clean_texts = [generate_text(20 + 4 * i, i).encode() for i in range(60)]
    marked_texts = [
        text[: 3 * i] + b"#$#$#" + text[3 * i :] for i, text in enumerate(clean_texts)
    ]
    model = fit(
        clean_texts + marked_texts, np.repeat([1.0, 0.0], 60), TrainingConfig(steps=100)
    )
    long_text = generate_text(30_000, "long").encode()
    offsets = [*range(STRIDE - 6, STRIDE + 2), len(long_text)]
    assert model.probabilities([long_text])[0] > 0.5
    assert (
        model.probabilities(
            [long_text[:offset] + b"#$#$#" + long_text[offset:] for offset in offsets]
        ).max()
        < 0.5
    )


def test_training_sample_skips_invalid_labels_and_respects_limits(spark):
    docs_df = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(500)])
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 1), (999, 1), (3, 0)],
        "doc_id long, label int",
    )
    assert sorted(sample_training_data(docs_df, labels_df).collect()) == [
        (1, b"0000000001", 0.5),
        (3, b"0000000003", 0),
    ]
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    assert (
        sample_training_data(docs_df, labels_df, SampleLimits(documents=20)).count()
        == 20
    )
    assert (
        sample_training_data(docs_df, labels_df, SampleLimits(text_bytes=75)).count()
        == 7
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    scores = collect_by_doc_id(quality_scores(spark, sample_dir))
    labels = collect_by_doc_id(read_table(spark, sample_dir, "labels"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_ids = [doc_id for doc_id in labels if scores[doc_id]["held_out"]]
    assert (
        np.mean(
            [
                scores[doc_id]["predicted"] == labels[doc_id]["quality"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.93
    )
