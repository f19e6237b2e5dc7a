"""Near-duplicate detection with MinHash LSH candidates, an odd sketch prefilter and exact Jaccard verification.

Documents with identical shingle sets are first deduplicated to one representative. Representatives that share a band
key form a bucket, and buckets are searched in two passes, in tiles of bounded size:

1. Each tile emits only a spanning forest of the pairs that pass the prefilter. Once verified, these edges connect
   nearly every duplicate group, at a cost linear in its size.
2. Every pair in a bucket that still spans two components is prefiltered, and verified if it passes. Only pairs that
   are already connected are skipped, so the components are the same as if every candidate had been checked.

Only the texts of candidate pairs are shuffled, once for each tile that needs them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from fangrid.llm.arrays import (
    chunk_by_bytes,
    flatten_lists,
    to_list_array,
    rebatch_by_text_size,
    rebatch_by_key,
)
from fangrid.llm.corpus import sanitize_text
from fangrid.llm.forests import components, spanning_forest
from fangrid.llm.odd_sketches import (
    SKETCH_WORDS,
    compute_band_keys,
    hamming_distance,
    is_similar,
    may_be_similar,
    odd_sketches,
    compute_shingle_sets,
    split_sets,
)
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import first_per_key
from fangrid.parallel import task_slots
from fangrid.settings import TILE_ITEMS
from fangrid.sources.scratch import materialize, materialize_with_count

# A document occupies one tile slot per this many shingles, which bounds the amount of text in a tile.
SHINGLES_PER_SLOT = 8192

# Order rows by id, nulls last. `node` breaks ties between rows that share an id.
RANK_EXPR = "struct(doc_id IS NULL AS unnamed, doc_id, node)"


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their word shingle sets have a Jaccard similarity of at least `percent`.

    A match with similarity J is missed with probability (1 - J ** rows) ** bands: by default 3 in a million at 0.8
    and 7 in a billion at 0.85. A lower `percent` needs more bands or fewer rows.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Text is split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit hash. Text that is
    null or has no words never matches. Rows are compared by text, whether or not they share an id. Null ids sort
    last, and columns other than `doc_id` and `text` are ignored.
    """
    component_id = col("first.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    return _assign_groups(docs, config).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one copy of the row with the smallest id in each duplicate group, preserving all columns."""
    node_counts = (
        _assign_groups(docs, config)
        .groupBy("node", (col("node") == col("first.node")).alias("is_first"))
        .count()
    )
    duplicates = LookupTable(
        node_counts.filter(~col("is_first") | (col("count") > 1)).drop("count"), "node"
    )
    flagged = duplicates.join(docs.select(struct("*").alias("row"), _node_id()), "left")
    deduplicated = flagged.filter(col("is_first").isNull())
    if not duplicates.rows.filter("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            first_per_key(
                flagged.filter("is_first"), ["node"], [xxhash64(to_json("row"))]
            )
        )
    return deduplicated.select("row.*")


def _node_id() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), col("text").cast("string")).alias(
        "node"
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `node` and `n_shingles`, with the sort key of its group's first row as `first`."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        _node_id(),
        sanitize_text("text").alias("text"),
    )
    signatures = materialize(_compute_signatures(texts, config))
    ranked_row = struct(
        expr(RANK_EXPR).alias("first"), "node", "n_shingles", "sketch", "bands"
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    by_digest = by_digest.agg(
        F.min(ranked_row).alias("row"), count("*").alias("copies")
    )
    representatives = materialize(by_digest.select("digest", "copies", "row.*"))

    node_components = _find_components(representatives, texts.drop("doc_id"), config)
    labeled = representatives.join(node_components, "node", "left")
    duplicates = labeled.filter("copies > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.select(
            "digest", "first", coalesce("component", "node").alias("component")
        )
    )
    first_per_component = duplicates.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups = lookup(duplicates.drop("first"), first_per_component, "component").drop(
        "component"
    )
    assignments = lookup(
        signatures.select("doc_id", "node", "n_shingles", "digest"),
        groups,
        "digest",
        "left",
    )
    return assignments.withColumn("first", coalesce("first", expr(RANK_EXPR)))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = compute_shingle_sets(
                batch["text"], config.shingle_words
            )
            band_keys = compute_band_keys(shingles, offsets, config.bands, config.rows)
            signature = {
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in split_sets(shingles, offsets)
                ],
                "sketch": [
                    sketch.tobytes() for sketch in odd_sketches(shingles, offsets)
                ],
                "bands": to_list_array(
                    band_keys.ravel(), np.arange(len(offsets)) * config.bands
                ),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "node": batch["node"], **signature}
            )

    schema = "doc_id bigint, node bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"
    return texts.mapInArrow(hash_batches, schema)


def _find_components(
    representatives: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each representative `node` that has at least one match."""
    sketches = representatives.select("node", "n_shingles", "sketch")

    def find_verified_edges(
        tiled: DataFrame, forest_only: bool
    ) -> tuple[DataFrame, int]:
        members = (
            tiled.join(sketches, "node")
            .withColumn("tile", explode("tiles"))
            .drop("tiles")
        )
        return materialize_with_count(
            _verify_candidate_pairs(
                _find_candidate_pairs(members, config.percent, forest_only),
                texts,
                config,
            )
        )

    tile_load = ceil(col("n_shingles") / SHINGLES_PER_SLOT) / TILE_ITEMS.get(
        texts.sparkSession
    )
    node_buckets = representatives.select(
        "node", tile_load.alias("load"), explode("bands").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        count("*").alias("size"), ceil(F.sum("load")).alias("parts")
    )
    members = materialize(
        lookup(node_buckets, buckets.filter("size > 1").drop("size"), "bucket")
    )

    edges, edge_count = find_verified_edges(
        _build_intra_part_tiles(members), forest_only=True
    )
    node_components = components(edges, edge_count)
    extra_edges, extra_count = find_verified_edges(
        _build_cross_component_tiles(members.drop("parts"), node_components),
        forest_only=False,
    )
    return (
        components(edges.unionByName(extra_edges), edge_count + extra_count)
        if extra_count
        else node_components
    )


def _bucket_salt(num_parts_col: str) -> Column:
    return pmod(xxhash64("bucket", "node"), col(num_parts_col))


def _build_intra_part_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per salted part of a bucket. Each band splits a large group differently, so the forests overlap."""
    tile = struct(
        xxhash64("bucket", _bucket_salt("parts")).alias("id"), col("node").alias("side")
    )
    return members.select(
        "node", col("node").alias("component"), array(tile).alias("tiles")
    )


def _build_cross_component_tiles(
    members: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Build tiles that cover each pair in a bucket once, except pairs within its largest component."""
    members = members.join(node_components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        count("*").alias("components"),
        max_by("component", "load").alias("main"),
        F.max("load").alias("main_load"),
        F.sum("load").alias("total"),
    )
    needs_split = col("total") > 1
    layout = buckets.filter("components > 1").select(
        "bucket",
        when(needs_split, col("main")).alias("main"),
        when(needs_split, ceil("main_load")).otherwise(0).alias("main_parts"),
        when(needs_split, ceil(col("total") - col("main_load")))
        .otherwise(1)
        .alias("other_parts"),
    )

    in_main = col("component").eqNullSafe(col("main"))
    other_parts = col("other_parts")
    part = when(in_main, other_parts + _bucket_salt("main_parts")).otherwise(
        _bucket_salt("other_parts")
    )
    paired_parts = sequence(
        lit(0),
        when(in_main, other_parts).otherwise(other_parts + col("main_parts")) - 1,
    )

    def build_tile(paired_part: Column) -> Column:
        own_part = col("part")
        side = when(own_part == paired_part, col("node")).otherwise(own_part)
        tile_id = xxhash64(
            "bucket", least(own_part, paired_part), greatest(own_part, paired_part)
        )
        return struct(tile_id.alias("id"), side.alias("side"))

    salted = lookup(members, layout, "bucket").withColumn("part", part)
    return salted.select(
        "node", "component", transform(paired_parts, build_tile).alias("tiles")
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(task_slots(df.sparkSession), "tile").sortWithinPartitions(
        "tile"
    )


def _find_candidate_pairs(
    members: DataFrame, threshold_pct: int, forest_only: bool
) -> DataFrame:
    """Return the pairs `a` < `b` in each `tile` that differ in both side and component and pass the sketch prefilter."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            nodes = table["node"].to_numpy()
            left, right = _filter_pairs_by_sketch(table, threshold_pct)
            selected = (
                spanning_forest(nodes[left], nodes[right])[0]
                if forest_only
                else slice(None)
            )
            a, b = np.sort([nodes[left[selected]], nodes[right[selected]]], axis=0)
            yield pa.record_batch(
                {"tile": table["tile"].to_numpy()[left[selected]], "a": a, "b": b}
            )

    tile_members = members.select(
        col("tile.id").alias("tile"),
        "tile.side",
        "node",
        "component",
        "n_shingles",
        "sketch",
    )
    return _repartition_by_tile(tile_members).mapInArrow(
        prefilter_batches, "tile bigint, a bigint, b bigint"
    )


def _filter_pairs_by_sketch(table: pa.Table, threshold_pct: int) -> np.ndarray:
    """Return the row indices of the pairs that pass the prefilter, by ascending Hamming distance.

    Vectorized across tiles: each iteration compares all rows that are `gap` positions apart.
    """
    tile, side, component, size = (
        table[name].to_numpy() for name in ("tile", "side", "component", "n_shingles")
    )
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(
        -1, SKETCH_WORDS
    )
    tile_ends = np.searchsorted(tile, tile, side="right")
    rows = np.arange(len(table))
    gap = 1
    pair_chunks = [np.empty((3, 0), np.int64)]
    while len(rows := rows[rows + gap < tile_ends[rows]]):
        a = rows[
            (side[rows] != side[rows + gap])
            & (component[rows] != component[rows + gap])
        ]
        distances = hamming_distance(sketches[a], sketches[a + gap])
        pair_chunks.append(
            np.stack([a, a + gap, distances])[
                :, may_be_similar(distances, size[a], size[a + gap], threshold_pct)
            ]
        )
        gap += 1
    pairs = np.concatenate(pair_chunks, axis=1)
    return pairs[:2, np.argsort(pairs[2], kind="stable")]


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs `a`, `b` whose exact Jaccard similarity meets the threshold. Each is checked in only one tile."""
    shingle_words = config.shingle_words
    threshold_pct = config.percent

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(rebatch_by_text_size(batches), "tile"):
            nodes = table["node"].to_numpy()
            batch_texts = table["text"].combine_chunks()
            shingle_sets = {}
            for chunk in chunk_by_bytes(batch_texts):
                shingle_sets.update(
                    zip(
                        nodes[chunk].tolist(),
                        split_sets(
                            *compute_shingle_sets(batch_texts[chunk], shingle_words)
                        ),
                    )
                )
            b, offsets = flatten_lists(table["partners"])
            a = np.repeat(nodes, np.diff(offsets))
            is_match = np.array(
                [
                    is_similar(shingle_sets[x], shingle_sets[y], threshold_pct)
                    for x, y in zip(a.tolist(), b.tolist())
                ],
                bool,
            )
            yield pa.record_batch({"a": a[is_match], "b": b[is_match]})

    pairs = candidates.groupBy("a", "b").agg(F.min("tile").alias("tile"))
    endpoints = pairs.select("tile", "b", explode(array("a", "b")).alias("node"))
    adjacency = endpoints.groupBy("tile", "node").agg(
        collect_list(nullif("b", "node")).alias("partners")
    )
    return _repartition_by_tile(lookup(texts, adjacency, "node")).mapInArrow(
        verify_batches, "a bigint, b bigint"
    )
