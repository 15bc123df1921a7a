"""Build each document's set of word shingles, ordered by ascending corpus frequency.

A corpus has about as many shingles as words, so they are not exploded into rows for counting. Instead, documents are
hash-partitioned into blocks, each block sends one packed array of partial counts to each bucket, and the buckets
return frequencies only for shingles that occur more than once. This pre-aggregation limits even the most frequent
shingle to one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.llm.frames import document_key, alias_columns
from itemrank.llm.text import (
    Characters,
    hash_ngrams,
    lookup_sorted,
    offsets,
    concat_ranges,
    run_starts,
    mix64,
    iter_text_slices,
)
from itemrank.runtime import cores

BLOCK_BYTES = 8 * 2**20

# Each element packs a shingle's frequency level above 53 hash bits, so a numeric sort puts the rarest shingles first.
_HASH_BITS = 53
_LEVELS_PER_DOUBLING = 24


def build_ordered_sets(
    docs: DataFrame, shingle_size: int, percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, fingerprint, elements)`` for every row.

    Identical sets have the same ``fingerprint``. It is null if less than ``percent`` percent of the set occurs in other
    rows, since no match could then reach that similarity. ``elements`` holds the shingles that also occur elsewhere,
    rarest first, and is populated for only one row per distinct set in each block.
    """
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    n_blocks = max(total_bytes // block_bytes + 1, 2 * cores(docs.sparkSession))
    texts = docs.select(*alias_columns(document_key()), F.col("text").cast("string"))
    block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_blocks))
    # Both passes over the texts reuse this shuffle.
    by_block = texts.withColumn("block", block_id).repartition("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, shingle_size, n_blocks)

    def build_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_block_sets(block, frequencies, shingle_size, n_blocks, percent)

    counts = by_block.groupBy("block").applyInArrow(
        count_shingles, "sender long, bucket long, keys binary, counts binary"
    )
    levels = counts.groupBy("bucket").applyInArrow(
        _compute_frequency_levels,
        "sender long, bucket long, keys binary, levels binary",
    )
    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, elements array<long>"
    return (
        by_block.groupBy("block")
        .cogroup(levels.groupBy("sender"))
        .applyInArrow(build_sets, schema)
    )


def _shingle_sets(
    column: pa.ChunkedArray, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice, yield the sorted, distinct shingle hashes of every text along with the per-text offsets."""
    for texts in iter_text_slices(column):
        words = Characters(texts).spaced_words(lower_ascii=True)
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        padded = np.insert(
            words.hashes, np.repeat(words.bounds[1:], shingle_size - 1), 0
        )
        word_counts = np.diff(words.bounds)
        text_ids = np.arange(len(texts))
        shingle_counts = np.maximum(
            word_counts - shingle_size + 1, np.minimum(word_counts, 1)
        )
        hashes = mix64(
            hash_ngrams(padded, shingle_size)[
                concat_ranges(
                    words.bounds[:-1] + text_ids * (shingle_size - 1), shingle_counts
                )
            ]
        )
        bounds = offsets(shingle_counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        distinct_indices = run_starts(hashes, np.repeat(text_ids, shingle_counts))
        yield hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def _counter_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Pack a bucket id above a 32-bit key. Collisions overestimate frequencies but do not affect correctness."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _serialize_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in zip(bounds, bounds[1:])],
        pa.binary(),
    )


def _deserialize_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    buffers = column.to_pylist()
    lengths = (
        np.array([len(buffer) for buffer in buffers], np.int64)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), lengths


def _count_block_shingles(block: pa.Table, shingle_size: int, buckets: int) -> pa.Table:
    keys = np.concatenate(
        [
            _counter_keys(hashes, buckets)
            for hashes, _ in _shingle_sets(block["text"], shingle_size)
        ]
    )
    keys.sort()
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    bounds = np.append(run_starts(keys >> 32), len(keys))
    return pa.table(
        {
            "sender": np.full(len(bounds) - 1, block["block"][0].as_py(), np.int64),
            "bucket": (keys[bounds[:-1]] >> 32).astype(np.int64),
            "keys": _serialize_arrays(keys.astype(np.uint32), bounds),
            "counts": _serialize_arrays(counts.astype(np.uint32), bounds),
        }
    )


def _compute_frequency_levels(reports: pa.Table) -> pa.Table:
    """Return, per block, the log-scale frequency levels of its keys that occur more than once in the corpus."""
    keys, lengths = _deserialize_arrays(reports["keys"], np.uint32)
    counts, _ = _deserialize_arrays(reports["counts"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    starts = run_starts(indexed_keys >> 32)
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    levels = np.zeros(len(keys), np.uint16)
    levels[order] = np.repeat(
        _LEVELS_PER_DOUBLING * np.log2(totals), np.diff(starts, append=len(keys))
    )
    shared_indices = np.flatnonzero(levels)
    bounds = np.searchsorted(shared_indices, offsets(lengths))
    frequencies = reports.select(["sender", "bucket"]).append_column(
        "keys", _serialize_arrays(keys[shared_indices], bounds)
    )
    return frequencies.append_column(
        "levels", _serialize_arrays(levels[shared_indices], bounds)
    ).filter(np.diff(bounds) > 0)


def _build_block_sets(
    block: pa.Table,
    frequencies: pa.Table,
    shingle_size: int,
    buckets: int,
    percent: int,
) -> pa.Table:
    frequencies = frequencies.sort_by("bucket")
    keys, lengths = _deserialize_arrays(frequencies["keys"], np.uint32)
    levels, _ = _deserialize_arrays(frequencies["levels"], np.uint16)
    shared_keys = (
        np.repeat(frequencies["bucket"].to_numpy().astype(np.uint64), lengths) << 32
        | keys
    )
    set_sizes = []
    fingerprints = []
    element_lists = []
    seen = {None}
    for hashes, bounds in _shingle_sets(block["text"], shingle_size):
        matched_indices, key_indices = lookup_sorted(
            shared_keys, _counter_keys(hashes, buckets)
        )
        elements = (
            levels[key_indices].astype(np.uint64) << _HASH_BITS
            | hashes[matched_indices] >> 64 - _HASH_BITS
        ).view(np.int64)
        shared_bounds = np.searchsorted(matched_indices, bounds).tolist()
        for start, end, shared_start, shared_end in zip(
            bounds.tolist(), bounds[1:].tolist(), shared_bounds, shared_bounds[1:]
        ):
            is_candidate = (
                100 * (shared_end - shared_start) >= percent * (end - start) > 0
            )
            fingerprint = (
                xxhash.xxh3_128_digest(hashes[start:end].tobytes())
                if is_candidate
                else None
            )
            set_sizes.append(end - start)
            fingerprints.append(fingerprint)
            element_lists.append(
                None
                if fingerprint in seen
                else np.sort(elements[shared_start:shared_end])
            )
            seen.add(fingerprint)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": pa.array(set_sizes, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "elements": pa.array(element_lists, pa.list_(pa.int64())),
        }
    )
