"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

Identical sets are deduplicated before the join. Prefix filtering (Xiao et al., WWW 2008) guarantees that similar
sets share one of their rarest elements, so sets are grouped into bounded blocks by those elements and only blocks
that share one are compared. Each comparison is a prefix-tree join in a single task, which returns link counts and a
spanning forest instead of the matching pairs.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemrank.llm import components, prefix_tree
from itemrank.llm.frames import document_key, join_decisions
from itemrank.llm.shingles import build_ordered_sets
from itemrank.operators.joins import lookup_join
from itemrank.runtime import materialize, release, repartition_for_compute

BLOCK_ELEMENTS = 2**19

# Minimum weight of a set, however small. This also bounds the number of sets per block.
_LEAST_WEIGHT = 256
# Sentinel probe batch id (the "lot" column) for a block's self-join.
_ALONE = -1


def find_similarity_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row.

    Each document is a set of shingles of ``words`` whitespace-separated words, with A-Z lowercased; a shorter text
    is a single shingle. Two rows are linked if their Jaccard similarity is at least ``percent``. ``component_id``
    is the smallest id in the connected component, and ``n_links`` counts directly linked rows, including duplicates.

    Null texts and texts without words have an empty set and no links. Duplicate rows link to each other. Rows with
    a null id can be linked but are ignored when choosing the component id. Texts are never truncated, and empty
    input returns an empty result.
    """
    doc_sets, set_components = _compute_components(
        docs, words, percent, block_elements, all_links=True
    )
    singletons = doc_sets.filter(F.col("fingerprint").isNull())
    joined = doc_sets.join(set_components, "fingerprint").select(
        "doc_id", "n_shingles", "first.doc_id", "n_links"
    )
    rows = joined.union(
        singletons.select("doc_id", "n_shingles", "doc_id", F.lit(0).cast("long"))
    )
    return rows.toDF("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component of ``find_similarity_components``.

    Rows without words match nothing and are all kept. Link counts are not needed here, so members of a large
    near-duplicate cluster are not compared again once they are known to be connected.
    """
    doc_sets, set_components = _compute_components(
        docs, words, percent, block_elements, all_links=False
    )
    decisions = doc_sets.join(set_components, "fingerprint").select(
        *document_key(), (_document_sort_key() == F.col("first")).alias("stays")
    )
    decision_counts = decisions.groupBy(*decisions.columns).count()
    duplicates = materialize(
        decision_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    release(doc_sets, set_components)
    unique_docs = join_decisions(docs, duplicates, "left_anti", document_key())
    keys_to_dedup = duplicates.filter("stays")
    if keys_to_dedup.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_decisions(docs, keys_to_dedup, "left_semi", document_key()).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")


def _compute_components(
    docs: DataFrame, words: int, percent: int, block_elements: int, all_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set fingerprints, and ``(fingerprint, first, n_links)`` for each candidate set."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent."
        )
    doc_sets = materialize(build_ordered_sets(docs, words, percent))
    by_fingerprint = doc_sets.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint", "n_shingles"
    )
    distinct_sets = by_fingerprint.agg(
        F.count("*").alias("copies"),
        F.min(_document_sort_key()).alias("first"),
        F.first("elements", True).alias("elements"),
    )
    sets = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    prefixes = materialize(_shared_prefixes(sets, percent))
    blocks = materialize(_split_into_blocks(_assign_buckets(prefixes), block_elements))
    join_blocks = partial(
        _join_blocks, sets, percent=percent, block_elements=block_elements
    )
    known_roots = []
    if (
        not all_links
        and not (
            overflow_blocks := blocks.filter(F.col("block.part") > 0).select("block")
        ).isEmpty()
    ):
        # The first block of a skewed bucket is a random sample of it, so most other sets link to one of its sets.
        first_block = F.col("block").withField("part", F.lit(0).cast("long"))
        known_roots = [
            components.find_component_roots(
                join_blocks(
                    blocks, overflow_blocks.select(first_block, "block")
                ).select("node", "root")
            )
        ]
        blocks = materialize(
            _split_into_blocks(
                _rebucket_by_component(blocks, *known_roots), block_elements
            )
        )
    forests = materialize(join_blocks(blocks, _candidate_block_pairs(prefixes, blocks)))
    roots = components.find_component_roots(
        reduce(DataFrame.union, known_roots, forests.select("node", "root"))
    )

    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    sets_with_roots = (
        sets.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    representatives = sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    set_components = lookup_join(
        sets_with_roots.select("root", "fingerprint", n_links.alias("n_links")),
        representatives,
        ["root"],
    )
    set_components = materialize(set_components.drop("root"))
    release(sets, prefixes, blocks, forests, roots, *known_roots)
    return doc_sets, set_components


def _shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix elements that can yield a match, with their frequency and minimum node id.

    A set must share ``percent`` of its elements with any match, so the first shared element falls in its prefix.
    A match of equal or greater size requires more overlap, so that element falls in the shorter ``leading`` prefix.
    """
    set_size = F.col("n_shingles")
    n_shared = F.size("elements")
    probe_prefix_len = (n_shared + 1 - F.ceil(percent * set_size / 100)).cast("int")
    leading_prefix_len = n_shared + 1 - F.ceil(2 * percent * set_size / (100 + percent))
    prefixes = sets.select(
        "node",
        F.greatest(n_shared, F.lit(_LEAST_WEIGHT)).alias("weight"),
        leading_prefix_len.alias("leading"),
        F.slice("elements", 1, probe_prefix_len).alias("prefix"),
    )
    postings = prefixes.select(
        "node", "weight", "leading", F.posexplode("prefix").alias("place", "element")
    )
    postings = postings.select(
        "node",
        "weight",
        "element",
        (F.col("place") < F.col("leading")).alias("leading"),
    )
    element_stats = postings.groupBy("element").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("least"),
        F.max("leading").alias("leads"),
    )
    return lookup_join(
        postings,
        element_stats.filter((F.col("holders") > 1) & F.col("leads")).drop("leads"),
        ["element"],
    )


def _assign_buckets(prefixes: DataFrame) -> DataFrame:
    """Bucket each set by the minimum node id of its most frequent prefix element, co-locating most of its matches."""
    bucket_id = F.max(F.struct("holders", "element", "least"))["least"]
    return prefixes.groupBy("node", "weight").agg(bucket_id.alias("home"))


def _rebucket_by_component(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Move each known connected component into its own bucket, identified by a negative id."""
    connected = roots.union(roots.select("root", "root").distinct())
    bucket_id = F.coalesce(-1 - F.col("root"), "block.home")
    return blocks.join(connected, "node", "left").select(
        "node", "weight", bucket_id.alias("home")
    )


def _split_into_blocks(buckets: DataFrame, block_elements: int) -> DataFrame:
    """Return ``(node, weight, block)``, hash-splitting oversized buckets into several blocks. Blocks sort by load."""
    bucket_weights = buckets.groupBy("home").agg(F.sum("weight").alias("total"))
    n_parts = F.ceil(F.col("total") / block_elements)
    load = F.ceil(F.col("total") / n_parts)
    part = F.pmod(F.xxhash64("node"), n_parts)
    block = F.struct(load.alias("load"), "home", part.alias("part"))
    return lookup_join(buckets, bucket_weights, ["home"]).select(
        "node", "weight", block.alias("block")
    )


def _candidate_block_pairs(prefixes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return block pairs that share a prefix element marked ``leading`` in either block, larger block first."""
    postings = (
        prefixes.join(blocks, "node")
        .groupBy("element", "block")
        .agg(F.max("leading").alias("leading"))
    )
    pairs = lookup_join(
        postings,
        postings.filter("leading").select("element", F.col("block").alias("other")),
        ["element"],
    )
    unresolved_pairs = pairs.filter(
        (F.col("block.home") >= 0) | (F.col("block.home") != F.col("other.home"))
    )
    return unresolved_pairs.select(
        F.greatest("block", "other"), F.least("block", "other")
    )


def _join_blocks(
    sets: DataFrame,
    blocks: DataFrame,
    pairs: DataFrame,
    percent: int,
    block_elements: int,
) -> DataFrame:
    """Join the block pairs and return ``(node, root, links)`` for each linked set in each join group.

    The first block of a pair is the build side, indexed as a prefix tree. Its probe blocks are batched to roughly
    one block's load, so a large block is not replicated for each of many small ones.
    """
    is_cross_block = F.col("probing") != F.col("stored")
    cumulative_load = F.sum(F.when(is_cross_block, F.col("probing.load"))).over(
        Window.partitionBy("stored").orderBy("probing")
    )
    batch_id = F.when(
        is_cross_block, F.floor(cumulative_load / block_elements)
    ).otherwise(_ALONE)
    batched_pairs = (
        pairs.toDF("stored", "probing").distinct().withColumn("lot", batch_id)
    )
    group_blocks = batched_pairs.select(
        "stored", "lot", F.explode(F.array("stored", "probing")).alias("block")
    ).distinct()
    group_sets = sets.join(lookup_join(blocks, group_blocks, ["block"]), "node")
    is_probe = (F.col("block") != F.col("stored")).alias("probes")
    rows = group_sets.select(
        "stored", "lot", is_probe, "node", "n_shingles", "copies", "elements"
    )

    def join_group(group: pa.Table) -> pa.Table:
        return _spanning_forest(group, percent)

    return (
        repartition_for_compute(rows, "stored", "lot")
        .groupBy("stored", "lot")
        .applyInArrow(join_group, "node long, root long, links long")
    )


def _spanning_forest(group: pa.Table, percent: int) -> pa.Table:
    if group["lot"][0].as_py() == _ALONE:
        probe_offset = 0
        build_sets = _as_sets(group)
        probe_sets = None
    else:
        group = group.sort_by("probes")
        probe_offset = len(group) - pc.sum(group["probes"]).as_py()
        build_sets = _as_sets(group[:probe_offset])
        probe_sets = _as_sets(group[probe_offset:])
    nodes = group["node"].to_numpy()
    copies = group["copies"].to_numpy()
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for set_idx, matches in prefix_tree.find_similar_sets(
        build_sets, probe_sets, percent
    ):
        matches = matches + probe_offset
        link_counts[set_idx] += copies[matches].sum()
        link_counts[matches] += copies[set_idx]
        roots_to_merge = np.append(roots[matches], roots[set_idx])
        if (min_root := roots_to_merge.min()) != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge[roots_to_merge != min_root])] = min_root
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "links": link_counts[is_linked],
        }
    )


def _as_sets(rows: pa.Table) -> prefix_tree.Sets:
    element_lists = rows["elements"].combine_chunks()
    set_indices = np.repeat(
        np.arange(len(rows)), np.diff(element_lists.offsets.to_numpy())
    )
    return prefix_tree.Sets(
        element_lists.flatten().to_numpy(), set_indices, rows["n_shingles"].to_numpy()
    )
