"""Near-duplicate clustering using LSH over BagMinHash signatures, verified by exact multiset overlap.

1. Documents with identical shingle bags are linked to the one with the smallest id, and only that
   representative is compared with other documents.
2. Documents are hashed into one bucket per band. Buckets with the same minimum id form a *cell*.
3. Cells are split into *tiles* of bounded size, each including the cell's minimum-id document, and
   every tile is clustered exactly. This resolves small cells and connects large near-duplicate groups.
4. If a split cell still contains several clusters, documents with too little overlap with all other
   clusters combined are pruned, which removes those that only share boilerplate. The rest are
   compared with every cluster but their own, again in tiles.

As a result, no bucket is truncated, no task holds more than one tile in memory, and tasks return
spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosluice.llm.arrays import (
    GOLDEN,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from geosluice.llm.bag_minhash import ShingleBags
from geosluice.llm.shared_shingles import cross_cluster_overlap
from geosluice.llm.texts import to_binary_array, select_id_and_text, map_texts
from geosluice.operators.graphs import connected_components
from geosluice.operators.relational import (
    prefilter_by_bitmap,
    skew_aware_join,
    summarize,
)
from geosluice.storage import StagingArea

_BLOCKS_PER_BATCH = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, LSH and block size settings for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** rows) ** bands``: by
    default 6 in 100,000 at the threshold, and 3 in 10 million at 0.85. Each block of a tile holds
    about ``block_texts`` documents or ``block_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_texts: int = 128
    block_bytes: int = 2 << 20

    def reached(self, overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        """Return whether pairs of bags with this overlap and combined size meet the Jaccard threshold."""
        return overlap >= self.threshold * (combined_sizes - overlap) - 1e-9


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for each id, where ``class_id`` is the smallest id in its cluster.

    Documents are linked when the weighted Jaccard similarity of their word shingles meets the
    threshold, and clusters are the connected components. Case and spacing are ignored. A text with
    fewer words than a shingle only matches exact duplicates, and null, empty and blank texts are
    duplicates of one another. Rows that share an id count as one document, rows with a null id are
    skipped, other columns are ignored, and empty input returns no rows.
    """
    doc_ids = select_id_and_text(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(_find_duplicates(docs, config), "doc_id", "left").selectExpr(
        "doc_id", "coalesce(class_id, doc_id) AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row with the smallest id per cluster, with all its columns. Rows with a null id are all kept."""
    representatives = docs.filter("doc_id IS NOT NULL").join(
        _find_duplicates(docs, config), "doc_id", "left_anti"
    )
    return docs.filter("doc_id IS NULL").unionByName(
        representatives.dropDuplicates(["doc_id"])
    )


def _find_duplicates(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``(doc_id, class_id)`` for every document that is not its cluster's representative."""
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    with StagingArea(docs.sparkSession) as staging:
        sketches = staging.stage(_compute_sketches(texts, config))
        representatives = summarize(
            sketches, ["bag"], "min(doc_id) AS a", "max(doc_id) AS last"
        ).filter("a < last")
        exact_dupes = skew_aware_join(
            sketches.select("bag", "doc_id"), representatives, ["bag"], "inner"
        ).filter("a < doc_id")
        exact_dupes = staging.stage(exact_dupes.select("a", "doc_id", "bag"))
        members = _assign_cells(sketches, staging).join(
            exact_dupes, ["doc_id", "bag"], "left_anti"
        )
        members = staging.stage(members.drop("bag"))
        cell_sizes = summarize(members, ["cell"], "int(ceil(sum(room))) AS blocks")
        sized_members = staging.stage(
            skew_aware_join(members, cell_sizes, ["cell"], "inner")
        )
        edges = _find_similarity_edges(
            _initial_tiles(sized_members), texts, config
        ).unionByName(exact_dupes.selectExpr("a", "doc_id AS b"))
        clusters = connected_components(edges, [], staging)

        unresolved = staging.stage(
            _unresolved_members(sized_members.filter("blocks > 1"), clusters)
        )
        if not unresolved.isEmpty():
            unresolved = staging.stage(
                _filter_by_shingle_overlap(unresolved, texts, config, staging)
            )
        if not unresolved.filter("known != cell").isEmpty():
            edges = staging.stage(
                _find_similarity_edges(_remaining_tiles(unresolved), texts, config)
            )
            if not edges.isEmpty():
                existing_edges = clusters.selectExpr("component AS a", "vertex AS b")
                clusters = connected_components(
                    existing_edges.unionByName(edges), [], staging
                )
        duplicates = clusters.filter("vertex != component").selectExpr(
            "vertex AS doc_id", "component AS class_id"
        )
        return staging.keep(duplicates)


def _compute_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compute each document's size as a fraction of a block, its 128-bit bag hash and its band hashes."""

    def sketch_block(block: pa.Array) -> pa.Array:
        bags = ShingleBags.of(block, config.shingle_words)
        row_offsets = np.arange(len(block) + 1)
        entry_hashes = mix64(bags.shingles + bags.counts.astype(np.uint64) * GOLDEN)
        bag_hashes = np.column_stack(
            [
                list_sums(half, bags.offsets)
                for half in (entry_hashes, mix64(entry_hashes))
            ]
        )
        signatures = bags.signatures(config.bands * config.rows).view(np.uint64)
        signatures = mix64(
            signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN
        )
        band_hashes = signatures.reshape(-1, config.rows).sum(axis=1).view(np.int64)
        columns = [
            to_binary_array(bag_hashes.ravel(), 2 * row_offsets),
            pa.ListArray.from_arrays(config.bands * row_offsets, band_hashes),
        ]
        return pa.StructArray.from_arrays(columns, ["bag", "bands"])

    block_fraction = f"least(0.5, greatest(octet_length(text) / {config.block_bytes}, 1 / {config.block_texts}))"
    sketch_col = map_texts(
        "text", sketch_block, "bag binary, bands array<bigint>"
    ).alias("sketch")
    return texts.select(
        "doc_id", F.expr(block_fraction).alias("room"), sketch_col
    ).select("doc_id", "room", "sketch.*")


def _assign_cells(sketches: DataFrame, staging: StagingArea) -> DataFrame:
    """Return one row per document and cell, skipping buckets that contain only one distinct bag."""
    entries = sketches.selectExpr("doc_id", "bag", "room", "explode(bands) AS bucket")
    buckets = summarize(
        entries,
        ["bucket"],
        "min(doc_id) AS cell",
        "min(xxhash64(bag)) < max(xxhash64(bag)) AS mixed",
    )
    buckets = staging.stage(buckets.filter("mixed").drop("mixed"))
    candidates = skew_aware_join(
        prefilter_by_bitmap(entries, buckets, "bucket"), buckets, ["bucket"], "inner"
    )
    return candidates.select("cell", "doc_id", "bag", "room").distinct()


def _initial_tiles(sized_members: DataFrame) -> DataFrame:
    tiles_expr = "if(doc_id = cell, sequence(0L, blocks - 1), array(pmod(xxhash64(cell, doc_id), blocks)))"
    return sized_members.selectExpr(
        "doc_id", "doc_id AS known", "cell", f"explode({tiles_expr}) AS tile"
    )


def _unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of cells with several clusters, with their current cluster id in ``known``.

    Each cell is rekeyed by its largest cluster, which merges cells dominated by the same cluster.
    """
    labelled = skew_aware_join(
        members, clusters.withColumnRenamed("vertex", "doc_id"), ["doc_id"]
    ).selectExpr("cell", "doc_id", "room", "coalesce(component, doc_id) AS known")
    cluster_sizes = summarize(labelled, ["cell", "known"], "count(*) AS size")
    cell_stats = summarize(
        cluster_sizes,
        ["cell"],
        "max(struct(size, known)).known AS largest",
        "count(*) AS classes",
    )
    unresolved = skew_aware_join(
        labelled, cell_stats.filter("classes > 1"), ["cell"], "inner"
    )
    return unresolved.selectExpr(
        "largest AS cell", "doc_id", "room", "known"
    ).distinct()


def _filter_by_shingle_overlap(
    members: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    staging: StagingArea,
) -> DataFrame:
    """Prune documents that cannot match another cluster because too few of their shingles occur outside their own."""
    docs = members.select("doc_id", "known", "room").distinct()
    (num_batches,) = docs.selectExpr(f"ceil(sum(room) / {_BLOCKS_PER_BATCH})").first()
    overlaps = cross_cluster_overlap(
        staging.stage(_join_texts(docs, texts)), config.shingle_words, num_batches
    )
    return members.join(
        overlaps.filter(F.col("share") >= config.threshold - 1e-9),
        "doc_id",
        "left_semi",
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each block outside a cell's largest cluster with every block in the cell, including that cluster's."""
    block_counts = summarize(
        members,
        ["cell"],
        "ceil(sum(if(known != cell, room, 0))) AS outside",
        "ceil(sum(if(known = cell, room, 0))) AS inside",
    )
    block_expr = "if(known = cell, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside))"
    block_pairs = skew_aware_join(
        members, block_counts.filter("outside > 0"), ["cell"], "inner"
    ).selectExpr(
        "*",
        f"{block_expr} AS block",
        "explode(sequence(0L, outside + if(known = cell, 0, inside) - 1)) AS partner",
    )
    tile_expr = "least(block, partner) * (outside + inside) + greatest(block, partner)"
    return block_pairs.selectExpr("doc_id", "known", "cell", f"{tile_expr} AS tile")


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return df.join(prefilter_by_bitmap(texts, df, "doc_id"), "doc_id")


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        units = ShingleBags.of(
            tile["text"].combine_chunks(), config.shingle_words
        ).units()
        return pa.table(
            list(
                _find_spanning_edges(*units, tile["known"].to_numpy().copy(), config).T
            ),
            ["a", "b"],
        )

    return (
        _join_texts(tiles, texts)
        .groupBy("cell", "tile")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _find_spanning_edges(
    units: np.ndarray,
    offsets: np.ndarray,
    cluster_ids: np.ndarray,
    config: NearDuplicateConfig,
) -> np.ndarray:
    """Return cluster id pairs that form a spanning forest over the clusters linked by similar bags."""
    sizes = np.diff(offsets)
    _, units, doc_freqs = np.unique(units, return_inverse=True, return_counts=True)
    shared_counts = list_sums(doc_freqs[units] > 1, offsets, np.int64)
    units = units[doc_freqs[units] > 1]
    offsets = lengths_to_offsets(shared_counts)
    candidates = np.flatnonzero(config.reached(shared_counts, sizes + shared_counts))
    in_bag = np.zeros(len(doc_freqs), bool)
    edges = []
    for i, bag in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        can_match = config.reached(
            np.minimum(shared_counts[bag], shared_counts[others]),
            sizes[bag] + sizes[others],
        )
        if not len(
            others := others[can_match & (cluster_ids[others] != cluster_ids[bag])]
        ):
            continue
        bag_units = units[offsets[bag] : offsets[bag + 1]]
        in_bag[bag_units] = True
        overlap = list_sums(
            in_bag[units[concat_ranges(offsets[others], shared_counts[others])]],
            lengths_to_offsets(shared_counts[others]),
            np.int64,
        )
        in_bag[bag_units] = False
        matched_ids = np.unique(
            cluster_ids[others[config.reached(overlap, sizes[bag] + sizes[others])]]
        )
        edges += [(cluster_ids[bag], matched_id) for matched_id in matched_ids]
        cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_ids[bag]
    return np.array(edges, np.int64).reshape(-1, 2)
