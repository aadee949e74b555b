"""Train a byte-level CNN on document quality labels and use it to score a corpus.

The model is trained on a bounded sample of the labelled documents. Inference covers every byte of every document
and runs map-side, without a shuffle. The text is the model's only input.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import annotate, text_bytes
from wardlake.llm.byte_cnn import ByteCnn, TrainingConfig, fit, init_model
from wardlake.llm.frames import bounded_sample


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the training sample: the number of labelled ``documents`` and their total ``text_bytes``."""

    documents: int = 4000
    text_bytes: int = 32 * 2**20


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> DataFrame:
    """Return a seeded sample of untruncated texts joined to ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    Null labels are ignored, and multiple labels for a document are averaged. Null text is treated as empty.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")),
        sample_key,
        limits.documents,
    )
    texts = docs.select("doc_id", text_bytes()).filter(
        F.length("text") <= limits.text_bytes
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").distinct()
    within_byte_limit = (
        F.sum(F.length("text")).over(Window.orderBy(sample_key, "text"))
        <= limits.text_bytes
    )
    return examples.withColumn("fits", within_byte_limit).filter("fits").drop("fits")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(),
) -> ByteCnn:
    """Train a model on ``sample_training_data`` in a single task. With no labelled documents, it predicts 0.5."""

    def fit_model(sample: pa.Table) -> pa.Table:
        sorted_sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit(
            sorted_sample["text"].to_pylist(),
            sorted_sample["label"].to_numpy(),
            training,
        )
        return pa.table(
            {name: [weights.ravel()] for name, weights in model._asdict().items()}
        )

    schema = ", ".join(f"`{name}` array<float>" for name in ByteCnn._fields)
    rows = (
        sample_training_data(docs, labels, limits, training.seed)
        .groupBy()
        .applyInArrow(fit_model, schema)
        .collect()
    )
    initial_model = init_model(training)
    return (
        ByteCnn(
            *(
                np.float32(flat).reshape(param.shape)
                for flat, param in zip(rows[0], initial_model)
            )
        )
        if rows
        else initial_model
    )


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5). Null text is treated as empty."""
    scored = annotate(
        docs, lambda texts: zip(model.probabilities(texts).tolist()), "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
