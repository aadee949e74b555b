"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, the product of A and its transpose holds the intersection size of
every document pair. Identical shingle sets are deduplicated into one row. Rows are partitioned into blocks of bounded
size, with similar rows co-located, and each tile of the product is computed by one task. Prefix and length filtering
select the rows a tile needs, which prunes most tiles entirely. A tile returns per-row link counts and a spanning
forest instead of the matching pairs.

There are no false negatives. The cost of a cluster of distinct but similar texts is quadratic in its size, and is
spread evenly across tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.incidence import build_incidence_matrix
from wardlake.llm.tiles import find_component_roots, count_overlaps
from wardlake.operators.graph import connected_components
from wardlake.sources.scratch import Scratch


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``shingle_words``) and minimum Jaccard similarity (``percent``) for linking two documents."""

    shingle_words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class BlockingConfig:
    """Approximate limits on how much data a task holds in memory. These do not affect the results."""

    entries_per_shard: int = 2_000_000
    entries_per_block: int = 2**20
    rows_per_block: int = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other documents
    directly linked to the row. Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A text shorter
    than one shingle is treated as a single shingle. A text that is null or has no words has no links. Rows with the
    same id form one document, which can be linked through any of its texts. A row with a null id has no links and a
    null component.
    """
    documents, incidence_rows = build_incidence_matrix(
        docs,
        scratch,
        similarity.shingle_words,
        similarity.percent,
        blocking.entries_per_shard,
    )
    grouped_by_set = documents.filter("doc_id IS NOT NULL AND size > 0").groupBy(
        "stamp", "digest", "size"
    )
    unique_sets = scratch.hold(
        grouped_by_set.agg(
            F.min("doc_id").alias("head"), F.count_distinct("doc_id").alias("copies")
        )
    )
    members = scratch.hold(
        documents.join(unique_sets, ["stamp", "digest", "size"], "left").drop("digest")
    )
    matrix = scratch.hold(
        incidence_rows.withColumnRenamed("doc_id", "head").join(
            unique_sets.drop("digest"), ["head", "stamp"]
        )
    )
    tile_links = scratch.hold(
        _multiply_blocks(_assign_blocks(matrix, blocking, scratch), similarity.percent)
    )

    edges = (
        tile_links.select("head", "root")
        .union(members.select("doc_id", "head"))
        .filter("head != root")
    )
    components = connected_components(edges, "head", "root", scratch).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = scratch.hold(
        tile_links.groupBy("head", "stamp").agg(F.sum("links").alias("links"))
    )
    n_links = F.when(
        F.col("doc_id").isNotNull(), F.col("copies") - 1 + F.zeroifnull("links")
    )
    return (
        members.join(link_counts, ["head", "stamp"], "left")
        .join(components, "doc_id", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.zeroifnull(n_links).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per component, chosen by smallest id and then text. Rows with a null id are kept."""
    clusters = cluster_near_duplicates(docs, scratch, similarity).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = clusters.groupBy("doc_id", "component_id").count()
    duplicate_ids = scratch.hold(
        id_counts.filter("doc_id != component_id OR count > 1")
    )
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    tied_rows = rows.join(
        duplicate_ids.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.min_by("document", F.struct("document.text")).alias("document")
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )


def _assign_blocks(
    matrix: DataFrame, blocking: BlockingConfig, scratch: Scratch
) -> DataFrame:
    """Add a ``block`` column. Small anchor groups share blocks, and large ones are salted across dedicated blocks."""
    capacity = blocking.entries_per_block
    weight = F.greatest("size", F.lit(capacity // blocking.rows_per_block))
    anchor_weights = matrix.groupBy("anchor").agg(F.sum(weight).alias("weight"))
    large_anchors = scratch.hold(anchor_weights.filter(F.col("weight") > capacity // 8))
    n_shared_blocks = (matrix.agg(F.sum(weight)).first()[0] or 0) // capacity + 1
    salt = F.pmod(F.xxhash64("head", "stamp"), F.ceil(F.col("weight") / capacity))
    shared_block = F.pmod(F.xxhash64("anchor"), F.lit(n_shared_blocks))
    block = F.when(F.col("weight").isNull(), shared_block).otherwise(
        F.xxhash64("anchor", salt)
    )
    return (
        matrix.join(large_anchors, "anchor", "left")
        .withColumn("block", block)
        .drop("anchor", "weight")
    )


def _find_candidate_blocks(blocked_rows: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the ``other`` blocks that may contain a match for each row, using prefix filtering.

    The overlap of two rows is at most the number of columns from their rarest shared column onward. This bounds the
    size of a matching row and limits the search to a short prefix of each row's columns. A block is a candidate if
    a prefix column also appears in the prefix of one of its rows and the size bounds hold in both directions.
    """
    min_overlap = F.floor((F.col("size") * threshold_pct + 99) / 100)
    prefix = F.slice(
        "columns",
        1,
        F.greatest(F.size("columns") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    entries = blocked_rows.withColumn("shared", F.size("columns")).select(
        "head",
        "stamp",
        "block",
        "size",
        "shared",
        F.posexplode(prefix).alias("rarer", "column"),
    )
    max_combined_size = F.floor(
        (F.col("shared") - F.col("rarer")).cast("long")
        * (100 + threshold_pct)
        / threshold_pct
    )
    entries = entries.withColumn("largest_partner", max_combined_size - F.col("size"))
    block_bounds = entries.groupBy("column", F.col("block").alias("other")).agg(
        F.min("size").alias("smallest_there"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    candidates = entries.join(block_bounds, "column").filter(
        "other != block AND smallest_there <= largest_partner AND size <= largest_wanted"
    )
    return candidates.select("head", "stamp", "other").distinct()


def _multiply_blocks(blocked_rows: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each linked row's link count (``links``) and smallest connected id (``root``) within each tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(
            tile.sort_by("head").combine_chunks().to_batches()[0], threshold_pct
        )

    replicated_rows = blocked_rows.join(
        _find_candidate_blocks(blocked_rows, threshold_pct), ["head", "stamp"]
    )
    tile_rows = blocked_rows.withColumn("other", F.col("block")).unionByName(
        replicated_rows
    )
    tiles = tile_rows.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        link_tile, "head long, stamp long, root long, links long"
    )


def _link_tile(tile: pa.RecordBatch, threshold_pct: int) -> pa.Table:
    head, stamp, size, copies, block, other = (
        tile[name].to_numpy()
        for name in ("head", "stamp", "size", "copies", "block", "other")
    )
    left = np.flatnonzero(block <= other)
    right = np.flatnonzero(block >= other)
    overlaps = count_overlaps(tile["columns"].take(left), tile["columns"].take(right))
    is_linked = (100 + threshold_pct) * overlaps >= threshold_pct * (
        size[left, None] + size[right]
    )
    # Diagonal tiles have the same rows on both sides, so use the upper triangle to count each pair once.
    is_linked &= (left[:, None] < right) | (block[0] != other[0])

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    left_indices, right_indices = np.nonzero(is_linked)
    root = head[
        find_component_roots(len(tile), left[left_indices], right[right_indices])
    ]
    return pa.table(
        {"head": head, "stamp": stamp, "root": root, "links": link_counts}
    ).filter(link_counts > 0)
