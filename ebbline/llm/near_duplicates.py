"""Cluster exact and near-duplicate texts using ProbMinHash signatures, LSH banding and exact verification.

Two texts share an edge if their signatures match in a band and their exact similarity meets the threshold. A
duplicate class is a connected component of this graph. Buckets are neither capped nor expanded into all pairs:

1. Deduplicate identical texts into a single node.
2. Verify each bucket member against one pivot. This resolves nearly every bucket.
3. In the remaining buckets, prune texts with so much weight on unique shingles that they provably have no match.
   Verify the rest against the member with the lowest uniqueness (``oddness``), which is usually the original.
4. Compare members still outside the pivot's class with the rest of the bucket, in tiles of bounded size.

Every step is checkpointed to shared storage, and only counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ebbline.llm.batches import (
    map_texts,
    matrix_to_list_array,
    slice_batches,
    get_text_array,
)
from ebbline.llm.components import connected_components
from ebbline.llm.frames import pack_columns, checkpoint_to_storage, unpack_columns
from ebbline.llm.minhash import (
    Shingles,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
)
from ebbline.llm.text import text_or_empty
from ebbline.operators.joins import skew_join

TILE_SIDE = 256
# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9

_EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum probability Jaccard similarity.
        bands, rows: A pair of similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. By
            default that is 6 in 100,000 at the threshold, and 3 in 10 million at 0.85.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def is_reached(self, similarity: float | np.ndarray) -> bool | np.ndarray:
        return similarity >= self.threshold - ROUNDING_TOLERANCE


def duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row of ``docs``.

    The class id is the smallest ``doc_id`` in the class, and all other documents are duplicates. Null text is treated
    as empty, and all texts without words form one class. Repeated rows are counted separately. The class id is null
    only if the class has no non-null id. Only ``doc_id`` and ``text`` are read.
    """
    classes = _cluster_texts(docs, config)
    digests = docs.select("doc_id", _text_digest().alias("digest"))
    non_singletons = classes.filter(col("class_size") > 1).select(
        "digest", "class_id", "class_size"
    )
    joined = skew_join(
        digests, non_singletons, "digest", col("doc_id"), "left", sizes=classes
    )
    class_id = coalesce("class_id", "doc_id")
    return joined.select(
        "doc_id",
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (~class_id.eqNullSafe(col("doc_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`duplicate_classes` class, with ``doc_id`` equal to the class id."""
    canonical_keys = (
        _cluster_texts(docs, config)
        .filter("leads")
        .select(struct("digest", "doc_id").alias("key"))
    )
    packed = pack_columns(docs, key=struct(_text_digest().alias("digest"), "doc_id"))
    return unpack_columns(
        packed.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def _text_digest() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, minimum ``doc_id``, ``size``, class and canonical flag (``leads``)."""
    nodes = _build_text_nodes(docs, config)
    labelled = _with_components(
        nodes.drop("buckets"), _find_components(docs, nodes, config)
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    aggs = (
        F.min(sort_key).alias("leader"),
        F.sum("size").alias("class_size"),
        count("*").alias("size"),
    )
    groups = checkpoint_to_storage(
        labelled.groupBy("component").agg(*aggs).filter(col("size") > 1),
        "duplicate-groups",
    )
    joined = skew_join(
        labelled, groups.drop("size"), "component", col("node"), "left", sizes=groups
    )
    classes = joined.select(
        "digest",
        "doc_id",
        "size",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", "size").alias("class_size"),
        (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
    )
    return checkpoint_to_storage(classes, "duplicate-classes")


def _build_text_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each distinct text a ``node`` id and its LSH ``buckets``, without shuffling the text itself."""

    def compute_buckets(texts: pa.Array) -> list[pa.Array]:
        signatures = compute_signatures(
            Shingles.of(texts, config.width), config.bands * config.rows
        )
        return [matrix_to_list_array(compute_band_keys(signatures, config.bands))]

    bucketed = map_texts(
        docs,
        text_or_empty(),
        compute_buckets,
        "buckets array<long>",
        ["doc_id", _text_digest().alias("digest")],
    )
    aggs = F.min("doc_id").alias("doc_id"), count("*").alias("size")
    nodes = (
        bucketed.groupBy("digest", "buckets")
        .agg(*aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    return checkpoint_to_storage(nodes, "distinct-texts")


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Run steps 2 to 4 and return the ``component`` of every ``node`` except the smallest in each component."""
    members = _find_candidate_buckets(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    texts = _get_node_texts(
        docs, nodes.join(members.select("node").distinct(), "node", "left_semi")
    )
    edges = checkpoint_to_storage(
        _verify_pivot_pairs(members, texts, config), "verified-links"
    )

    # Drop each pivot, as it has been compared with its whole bucket. Members that match the same pivot are connected.
    pivot_components = edges.groupBy("node").agg(F.min("other").alias("component"))
    members = _find_unresolved_buckets(
        members.filter("node != pivot").withColumn("oddness", lit(0.0)),
        pivot_components,
    )
    if members.isEmpty():
        return connected_components(edges)
    texts = checkpoint_to_storage(
        texts.join(members.select("node").distinct(), "node", "left_semi"),
        "unsettled-texts",
    )
    max_uniqueness = 1 / (config.threshold - ROUNDING_TOLERANCE) - 1
    scored = (
        members.drop("oddness")
        .join(_compute_uniqueness(texts, config), "node", "left")
        .fillna(0.0, ["oddness"])
    )
    members = _find_unresolved_buckets(scored.filter(col("oddness") <= max_uniqueness))
    members = members.filter(col("oddness") + col("pivot_oddness") <= max_uniqueness)
    components = connected_components(
        edges.union(_verify_pivot_pairs(members.filter("is_outside"), texts, config))
    )

    members = _find_unresolved_buckets(members.filter("node != pivot"), components)
    if members.isEmpty():
        return components
    edges = checkpoint_to_storage(
        _verify_tile_pairs(members, texts, config), "verified-links"
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, adding each bucket's smallest node as ``pivot``."""
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    buckets = checkpoint_to_storage(buckets.filter(col("size") > 1), "shared-buckets")
    return checkpoint_to_storage(
        skew_join(members, buckets.drop("size"), "bucket", col("node"), sizes=buckets),
        "bucket-members",
    )


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Return the members of buckets that span multiple components, adding the least unique member as ``pivot``.

    If ``components`` is omitted, the existing ``component`` column of ``members`` is used.
    """
    members = (
        members
        if components is None
        else _with_components(members.drop("component"), components)
    )
    members = checkpoint_to_storage(
        members.select("bucket", "node", "oddness", "component"), "bucket-members"
    )
    buckets = members.groupBy("bucket").agg(
        F.min(struct("oddness", "component", "node")).alias("least"),
        count("*").alias("size"),
        (F.min("component") < F.max("component")).alias("is_split"),
    )
    buckets = checkpoint_to_storage(buckets.filter("is_split"), "unsettled-buckets")
    joined = skew_join(members, buckets, "bucket", col("node"), sizes=buckets)
    pivot_columns = col("least.node").alias("pivot"), col("least.oddness").alias(
        "pivot_oddness"
    )
    is_outside = (col("component") != col("least.component")).alias("is_outside")
    return checkpoint_to_storage(
        joined.select(*members.columns, "size", *pivot_columns, is_outside),
        "unsettled-members",
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the ``text`` of each ``node``. The join key includes ``doc_id`` to avoid skew from duplicate texts."""
    keyed_texts = docs.select(
        struct(_text_digest().alias("digest"), "doc_id").alias("key"),
        text_or_empty().alias("text"),
    )
    node_keys = nodes.select(struct("digest", "doc_id").alias("key"), "node")
    return checkpoint_to_storage(
        keyed_texts.join(node_keys, "key").distinct().select("node", "text"),
        "candidate-texts",
    )


def _compute_uniqueness(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each node's uniqueness (``oddness``): the ratio of its unique to its shared shingle weight.

    Merging shingles never lowers the probability Jaccard similarity (Moulton and Jiang, 2018), so two texts with
    uniqueness ``a`` and ``b`` have a similarity of at most ``1 / (1 + a + b)``.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = Shingles.of(get_text_array(batch), config.width)
            hashes, first_indices, counts = np.unique(
                shingles.hashes.view(np.int64), return_index=True, return_counts=True
            )
            nodes = batch["node"].to_numpy()[shingles.owners()[first_indices]]
            yield pa.record_batch(
                {
                    "shingle": hashes,
                    "holders": counts,
                    "node": nodes,
                    "weight": shingles.weights[first_indices],
                }
            )

    partial_counts = texts.mapInArrow(
        count_shingles, "shingle long, holders long, node long, weight double"
    )
    aggs = (
        F.sum("holders").alias("holders"),
        F.max("node").alias("node"),
        F.max("weight").alias("weight"),
    )
    unique_by_node = (
        partial_counts.groupBy("shingle")
        .agg(*aggs)
        .filter(col("holders") == 1)
        .groupBy("node")
    )
    return unique_by_node.agg(
        (
            F.sum("weight") / greatest(1 - F.sum("weight"), lit(ROUNDING_TOLERANCE))
        ).alias("oddness")
    )


def _verify_pivot_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return member-to-pivot edges that meet the threshold. A pair that shares several buckets is verified once."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(slice_batches(batches), column="pivot_text"):
            pivots = get_text_array(batch, "pivot_text").dictionary_encode()
            left, right = (
                Shingles.of(side, config.width)
                for side in (get_text_array(batch), pivots.dictionary)
            )
            similarities = [
                probability_jaccard(left[i], right[j])
                for i, j in enumerate(pivots.indices.to_pylist())
            ]
            edges = pa.record_batch({"node": batch["node"], "other": batch["pivot"]})
            yield edges.filter(config.is_reached(np.array(similarities)))

    pairs = checkpoint_to_storage(
        members.filter("node != pivot").select("node", "pivot").distinct(),
        "candidate-pairs",
    )
    pivot_texts = texts.select(
        col("node").alias("pivot"), col("text").alias("pivot_text")
    )
    sizes = pairs.groupBy("pivot").agg(count("*").alias("size"))
    text_pairs = skew_join(
        pairs.join(texts, "node"), pivot_texts, "pivot", col("node"), sizes=sizes
    )
    return text_pairs.mapInArrow(verify, _EDGE_SCHEMA)


def _verify_tile_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges for members outside the pivot's component.

    Each tile compares one block of these members with one block of all members of the bucket.
    """

    def verify(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile.combine_chunks().to_batches()[0], config)

    outside_count = count_if("is_outside").alias("outsiders")
    buckets = checkpoint_to_storage(
        members.groupBy("bucket", "size").agg(outside_count), "tiled-buckets"
    )
    members = skew_join(
        members, buckets.drop("size"), "bucket", col("node"), sizes=buckets
    )
    num_blocks = {
        axis: ceil(col(count_col) / TILE_SIDE)
        for axis, count_col in (("row", "outsiders"), ("column", "size"))
    }

    def assign_tiles(hashed_axis: str, replicated_axis: str) -> Column:
        def build_tile_key(block: Column) -> Column:
            coords = {
                hashed_axis: pmod(xxhash64("node"), num_blocks[hashed_axis]),
                replicated_axis: block,
            }
            return struct(coords["row"].alias("row"), coords["column"].alias("column"))

        return transform(
            sequence(lit(0).cast("long"), num_blocks[replicated_axis] - 1),
            build_tile_key,
        )

    member_tiles = assign_tiles("column", "row")
    all_tiles = when(
        col("is_outside"), array_union(member_tiles, assign_tiles("row", "column"))
    ).otherwise(member_tiles)
    is_query = col("is_outside") & (
        pmod(xxhash64("node"), num_blocks["row"]) == col("tile.row")
    )
    tiled = members.join(texts, "node").withColumn("tile", explode(all_tiles))
    tiled = tiled.select(
        "bucket", "tile", "node", "component", "text", is_query.alias("asks")
    )
    return tiled.groupBy("bucket", "tile").applyInArrow(verify, _EDGE_SCHEMA)


def _find_tile_edges(tile: pa.RecordBatch, config: SimilarityConfig) -> pa.Table:
    """Return one edge from each query text (``asks``) to each other component in the tile with a near-duplicate."""
    shingles = Shingles.of(get_text_array(tile), config.width)
    unique_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    components = tile["component"].to_numpy().copy()
    starts = shingles.offsets[:-1]
    edges = []
    for query in np.flatnonzero(tile["asks"].to_numpy(zero_copy_only=False)):
        query_weights = np.zeros(len(unique_hashes))
        query_weights[shingle_ids[starts[query] : shingles.offsets[query + 1]]] = (
            shingles[query][1]
        )
        matched = query_weights[shingle_ids]
        query_overlap = np.add.reduceat(matched, starts)
        doc_overlap = np.add.reduceat(shingles.weights * (matched > 0), starts)
        upper_bound = (
            query_overlap
            * doc_overlap
            / np.maximum(
                query_overlap + doc_overlap - query_overlap * doc_overlap,
                ROUNDING_TOLERANCE,
            )
        )
        for candidate in np.flatnonzero(config.is_reached(upper_bound)):
            is_disconnected = components[candidate] != components[query]
            if is_disconnected and config.is_reached(
                probability_jaccard(shingles[query], shingles[candidate])
            ):
                components[components == components[candidate]] = components[query]
                edges.append((query, candidate))
    nodes = tile["node"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"node": nodes[:, 0], "other": nodes[:, 1]})


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
