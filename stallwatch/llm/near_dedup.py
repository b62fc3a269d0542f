"""Groups of near duplicates, from banded min-max hash signatures with every link confirmed on the full sets.

Documents that agree in a band share a bucket. The result is that of confirming all pairs in each bucket, but the
pairs are never listed:

1. Documents with the same set are one representative.
2. Each member of a bucket is compared with one pivot, and the links are closed into components. That settles every
   bucket whose other members are now in one component, which is what happens to a large group of near copies.
3. Large buckets that remain usually share a template and little else. Members with too many shingles of their own
   to be similar to any other leave, and the rest are compared with the most central member.
4. Whatever is still unsettled is compared exactly, in tiles of bounded size, which report only merged components.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    min_by,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from stallwatch.llm import arrays, minmax_hashing
from stallwatch.llm.components import connected_components
from stallwatch.llm.documents import prepare_texts, corpus_scratch_scope
from stallwatch.sources.scratch import stage

Batches = Iterable[pa.RecordBatch]

# When splitting buckets into blocks, a document's weight is 1 + n_shingles / _SHINGLES_PER_WEIGHT.
_SHINGLES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class NearDuplicateRule:
    shingle_words: int = 5
    similarity_percent: int = 80
    # The LSH false negative rate is about five in a million for pairs at 80% similarity.
    bands: int = 40
    rows_per_band: int = 6
    seed: int = 42
    # Approximate number of documents per block; each tile compares two blocks. Does not affect the result.
    block_documents: int = 256


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and a `kept` flag for each `doc_id`.

    Two documents share an edge if their word shingle sets meet the rule's Jaccard threshold. Each connected
    component is identified by its smallest `doc_id`, and that document is retained.

    Null, empty or blank texts have no shingles and match nothing. Texts are compared without truncation.
    Rows with a null id are dropped, and duplicate ids resolve to the maximum text. Other columns are ignored.
    Empty input returns no rows.
    """
    texts = prepare_texts(docs)
    with corpus_scratch_scope(docs.sparkSession) as stage_output:
        hashed = stage(_compute_lsh_buckets(texts, rule), "signatures")
        aggs = F.min("doc_id").alias("doc_id"), *(
            first(name).alias(name) for name in ("n_shingles", "buckets")
        )
        representatives = stage(hashed.groupBy("set_key").agg(*aggs), "representatives")
        roots = _cluster_representatives(representatives, texts, rule)
        clustered = representatives.join(roots, col("doc_id") == col("node"), "left")
        clustered = clustered.select(
            "set_key", coalesce("root", "doc_id").alias("component_id")
        )
        groups = stage_output(
            hashed.join(clustered, "set_key").select(
                "doc_id", "n_shingles", "component_id"
            ),
            "groups",
        )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def _compute_lsh_buckets(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Compute each document's `n_shingles`, LSH `buckets`, and a `set_key` shared only by identical non-empty sets."""

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, arrays.CHUNK_BYTES // 2):
            shingle_sets = minmax_hashing.build_shingle_sets(
                batch["text"], rule.shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            keys = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_id.tobytes()
                for doc_id, shingles in zip(batch["doc_id"].to_numpy(), shingle_sets)
            ]
            num_permutations = math.ceil(rule.bands * rule.rows_per_band / 2)
            signatures = minmax_hashing.compute_signatures(
                list(filter(len, shingle_sets)), num_permutations, rule.seed
            )
            buckets = minmax_hashing.compute_band_keys(
                signatures, rule.bands, rule.rows_per_band
            ).ravel()
            buckets = arrays.to_list_array(
                arrays.lengths_to_offsets(rule.bands * (sizes > 0)), buckets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "set_key": keys,
                    "buckets": buckets,
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>",
    )


def _cluster_representatives(
    representatives: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Cluster the representatives, returning the same schema as `connected_components`."""
    all_members = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    # When documents are a shared template plus unique text, the shortest is the most similar to all others.
    members = _with_pivots(all_members, col("n_shingles"))
    texts = stage(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
        "candidates",
    )
    roots = connected_components(_find_pivot_edges(members, texts, rule))
    unresolved = _find_unresolved_members(
        members.filter("doc_id != pivot"), roots, rule
    )

    previous_count = math.inf
    while (
        0
        < (member_count := unresolved.filter("blocks > 1").count())
        <= previous_count / 2
    ):
        previous_count = member_count
        members = _with_pivots(
            _prune_candidates(unresolved.filter("blocks > 1"), texts, rule),
            -col("slack"),
        )
        roots = _merge_components(roots, _find_pivot_edges(members, texts, rule))
        non_pivots = members.filter("doc_id != pivot")
        remaining = unresolved.filter("blocks = 1").unionByName(
            non_pivots, allowMissingColumns=True
        )
        unresolved = _find_unresolved_members(remaining, roots, rule)
    return _merge_components(roots, _find_block_pair_edges(unresolved, texts, rule))


def _with_pivots(members: DataFrame, cost: Column) -> DataFrame:
    """Add each bucket's lowest-cost member as `pivot`, and drop singleton buckets.

    Ties are broken by id hash, so buckets with the same members choose the same pivot.
    """
    rank = shiftleft(cost, 24) + pmod(xxhash64("doc_id"), 1 << 24)
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", rank).alias("pivot"), count("*").alias("size")
    )
    return stage(
        members.join(stage(pivots.filter("size > 1").drop("size"), "pivots"), "bucket"),
        "members",
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                minmax_hashing.build_shingle_sets(batch[side], rule.shingle_words)
                for side in ("text", "pivot_text")
            )
            counts = [
                (len(np.intersect1d(left, right, True)), len(left) + len(right))
                for left, right in zip(*sides)
            ]
            is_similar = minmax_hashing.meets_jaccard_threshold(
                *np.array(counts).T, rule.similarity_percent
            )
            yield batch.select(["doc_id", "pivot"]).filter(is_similar)

    pairs = members.filter("doc_id != pivot").select("doc_id", "pivot").distinct()
    text_pairs = pairs.join(texts.toDF("pivot", "pivot_text"), "pivot").join(
        texts, "doc_id"
    )
    return text_pairs.mapInArrow(verify_pairs, "doc_id bigint, pivot bigint")


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    lookup = roots.toDF(node_col, "known_root")
    return (
        df.join(lookup, node_col, "left")
        .withColumn(root_col, coalesce("known_root", node_col))
        .drop("known_root")
    )


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the components with new edges, running `connected_components` only on the edges between their roots."""
    root_edges = _with_root(
        _with_root(edges.toDF("one", "other"), roots, "one", "one"),
        roots,
        "other",
        "other",
    )
    merged = connected_components(root_edges)
    if merged.count() == 0:
        return roots
    return stage(
        merged.unionByName(_with_root(roots, merged, "root", "root")), "components"
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the members of buckets that span multiple components, with their `component` and `block`.

    `blocks` is the bucket's block count. In a large bucket, the largest component is assigned to the blocks after
    the first `mixed_blocks`, because those need not be compared with each other.
    """
    members = _with_root(
        members.select("bucket", "doc_id", "n_shingles"), roots, "doc_id", "component"
    )
    members = stage(members, "members")
    load = F.sum(1 + col("n_shingles") / _SHINGLES_PER_WEIGHT) / rule.block_documents
    buckets = (
        members.groupBy("bucket", "component")
        .agg(load.alias("load"))
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            F.sum("load").alias("load"),
            F.max(struct("load", "component")).alias("top"),
        )
        .filter("components > 1")
        .selectExpr(
            "bucket",
            "if(load > 1, top.component, NULL) AS largest",
            "greatest(1, ceil(load - top.load)) AS mixed_blocks",
            "mixed_blocks + if(load > 1, ceil(top.load), 0) AS blocks",
        )
    )
    block = expr(
        "if(component = largest, mixed_blocks + pmod(xxhash64(doc_id), blocks - mixed_blocks), "
        "pmod(xxhash64(doc_id), mixed_blocks))"
    )
    return stage(
        members.join(stage(buckets, "buckets"), "bucket").withColumn("block", block),
        "unsettled",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Drop members that cannot match any other in their bucket, and return the rest with their `slack`.

    A set of `n` shingles, `p` of them unique to it, has slack `(1 - t) n - (1 + t) p`. The intersection of two sets
    is at most the mean of their `n - p`, so they can reach similarity `t` only if their slacks sum to at least 0.
    """

    def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingle_sets = minmax_hashing.build_shingle_sets(
                batch["text"], rule.shingle_words
            )
            hashes, first_idx, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                [hashes.view(np.int64), counts, doc_ids[first_idx]],
                ["shingle", "holders", "doc_id"],
            )

    unique_counts = (
        texts.join(members, "doc_id", "left_semi")
        .mapInArrow(count_shingles, "shingle bigint, holders bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    threshold_pct = rule.similarity_percent
    slack = expr(
        f"{100 - threshold_pct} * n_shingles - {100 + threshold_pct} * coalesce(count, 0)"
    ).alias("slack")
    members = stage(
        members.join(unique_counts, "doc_id", "left").select(
            "bucket", "doc_id", "n_shingles", slack
        ),
        "slacks",
    )
    max_slacks = stage(
        members.groupBy("bucket").agg(F.max("slack").alias("best")), "best-slacks"
    )
    return members.join(max_slacks, "bucket").filter("slack + best >= 0").drop("best")


def _find_block_pair_edges(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Find edges between components by comparing each mixed block with every block in its bucket."""

    def compare_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(arrays.split_batches(batches), "tile"):
            shingle_sets = minmax_hashing.build_shingle_sets(
                batch["text"], rule.shingle_words
            )
            components = batch["component"].to_numpy()
            tile_bounds = pairwise(
                [*np.flatnonzero(arrays.changes(batch["tile"].to_numpy())), len(batch)]
            )
            merged = [
                minmax_hashing.merge_similar_components(
                    shingle_sets[start:end],
                    components[start:end],
                    rule.similarity_percent,
                )
                for start, end in tile_bounds
            ]
            edges = np.unique([components, np.concatenate(merged)], axis=1)
            yield pa.record_batch(
                list(edges[:, edges[0] != edges[1]]), ["component", "merged"]
            )

    partner_blocks = explode(
        expr("sequence(0, if(block < mixed_blocks, blocks, mixed_blocks) - 1)")
    )
    tile = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    ).alias("tile")
    tiled = (
        members.withColumn("partner", partner_blocks)
        .join(texts, "doc_id")
        .select(tile, "component", "text")
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, "component bigint, merged bigint")
    )
