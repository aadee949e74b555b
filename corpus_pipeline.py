"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the output of the previous one. All but the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py /data/corpus /data/mix
"""

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.jaccard_join import drop_near_duplicates
from wardlake.llm.line_dedup import drop_common_lines, index_lines
from wardlake.llm.mixing import mix_sources, assign_round_robin_weights
from wardlake.llm.quality_rules import filter_by_quality
from wardlake.llm.queries import read_table
from wardlake.session import build_session
from wardlake.session import limit_arrow_batch_size
from wardlake.sources.scratch import Scratch


def _create_scratch(spark: SparkSession) -> Scratch:
    limit_arrow_batch_size(spark)
    return Scratch(spark).until_exit()


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a page-level quality rule or come from a source where most pages fail."""
    return filter_by_quality(docs, _create_scratch(spark))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in one. No documents are dropped."""
    line_index = index_lines(docs, _create_scratch(spark))
    deduped_df = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document")), line_index
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    updated_doc = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_doc.alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, _create_scratch(spark))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), _create_scratch(spark)
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 3, 1 and 2; ``epoch`` is the repetition index."""
    scratch = _create_scratch(spark)
    return mix_sources(docs, assign_round_robin_weights(docs, scratch), scratch)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage and deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        scratch = _create_scratch(spark)
        with previous_scratch:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
