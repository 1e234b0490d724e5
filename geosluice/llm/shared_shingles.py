"""Measure each document's shingle overlap with other clusters, without shuffling one row per shingle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geosluice.llm.arrays import list_sums, lengths_to_offsets, run_offsets
from geosluice.llm.bag_minhash import ShingleBags

_SHINGLE_RANGES_SCHEMA = "shard bigint, asker bigint, units array<bigint>, lowest array<bigint>, highest array<bigint>"


def cross_cluster_overlap(
    docs: DataFrame, shingle_words: int, batches: int
) -> DataFrame:
    """Return ``(doc_id, share)``, the fraction of each document's shingles that occur in another cluster.

    ``docs`` has columns ``doc_id``, ``text`` and ``known`` (the current cluster id), and is split
    into ``batches`` groups. Each batch deduplicates its shingles, records the min and max cluster id
    of each, and hash-partitions them into ``batches`` shards. A shingle present in every document
    therefore costs only one entry per batch. Each shard returns the shingles that span several clusters.
    """

    def hash_shingles(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = ShingleBags.of(
            batch["text"].combine_chunks(), shingle_words
        ).units()
        return shingles.view(np.int64), offsets

    def partition_shingles(batch: pa.Table) -> pa.Table:
        shingles, offsets = hash_shingles(batch)
        cluster_ids = batch["known"].to_numpy().repeat(np.diff(offsets))
        entries = _cluster_ranges(shingles, cluster_ids, cluster_ids)
        entries = entries[:, np.argsort(entries[0] % batches)]
        shard_offsets = run_offsets(entries[0] % batches)
        list_columns = [
            pa.ListArray.from_arrays(shard_offsets, values) for values in entries
        ]
        key_columns = [
            entries[0, shard_offsets[:-1]] % batches,
            pa.repeat(batch["batch"][0], len(shard_offsets) - 1),
        ]
        return pa.table(
            [*key_columns, *list_columns],
            ["shard", "asker", "units", "lowest", "highest"],
        )

    def find_shared_shingles(shard: pa.Table) -> pa.Table:
        candidates, batch_min, batch_max = (
            shard[name].combine_chunks() for name in ("units", "lowest", "highest")
        )
        shingles, min_ids, max_ids = _cluster_ranges(
            *(col.flatten().to_numpy() for col in (candidates, batch_min, batch_max))
        )
        is_shared = np.isin(candidates.flatten(), shingles[min_ids < max_ids])
        offsets = lengths_to_offsets(is_shared)[
            lengths_to_offsets(candidates.value_lengths().to_numpy())
        ]
        return pa.table(
            {
                "asker": shard["asker"],
                "units": pa.ListArray.from_arrays(
                    offsets, candidates.flatten().filter(is_shared)
                ),
            }
        )

    def compute_overlap(batch: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles, offsets = hash_shingles(batch)
        is_shared = np.isin(
            shingles, shared_shingles["units"].combine_chunks().flatten()
        )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "share": list_sums(is_shared, offsets, np.int64) / np.diff(offsets),
            }
        )

    by_batch = docs.selectExpr(
        "doc_id", "text", "known", f"pmod(xxhash64(doc_id), {batches}) AS batch"
    ).groupBy("batch")
    shared_shingles = (
        by_batch.applyInArrow(partition_shingles, _SHINGLE_RANGES_SCHEMA)
        .groupBy("shard")
        .applyInArrow(find_shared_shingles, "asker bigint, units array<bigint>")
    )
    return by_batch.cogroup(shared_shingles.groupBy("asker")).applyInArrow(
        compute_overlap, "doc_id bigint, share double"
    )


def _cluster_ranges(
    shingles: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> np.ndarray:
    """Return a three-row array of the distinct shingles and their min and max cluster ids."""
    order = np.argsort(shingles)
    run_starts = run_offsets(shingles[order])[:-1]
    id_ranges = np.minimum.reduceat(min_ids[order], run_starts), np.maximum.reduceat(
        max_ids[order], run_starts
    )
    return np.array([shingles[order[run_starts]], *id_ranges])
