"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated and
assigned to bounded shards such that any two within the Hamming radius share a shard. Each shard is
indexed as a BK-tree and probed with its own members, and the resulting edges are grouped into
connected components. The search is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bk_trees
from tillroll.llm.batches import (
    sizes_to_offsets,
    batch_to_columns,
    expand_ranges,
    from_list_array,
    map_batches,
    map_texts,
    offsets_to_row_indices,
    to_list_array,
)
from tillroll.llm.bounded import broadcast_if_small
from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    semi_join_docs,
    anti_join_docs,
)
from tillroll.llm.words import EncodedWords, hash_words
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import spread, union_all
from tillroll.session import checkpoint, checkpoint_measuring, release, scratch_tables

_SHARD_KEYS = ["mask", "bits"]
_SHINGLES_PER_STEP = 2**16
_PROBES_PER_BLOCK = 256
_VISITS_PER_BATCH = 1_000_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document key and SimHash ``fingerprint``, a signed 64-bit integer.

    Shingles are ASCII-lowercased, space-joined word n-grams, including repeats. A bit is set if
    it is set in more than half of their XXH64 hashes, so ties give 0. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = EncodedWords(pc.ascii_lower(batch["text"]))
        doc_starts = words.bounds[:-1]
        doc_ends = words.bounds[1:]
        shingle_counts = np.maximum(
            doc_ends - doc_starts - shingle_words + 1, doc_ends > doc_starts
        )
        rows, starts = expand_ranges(doc_starts, doc_starts + shingle_counts)
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for offset in range(0, len(rows), _SHINGLES_PER_STEP):
            chunk_rows, chunk_starts = (
                array[offset : offset + _SHINGLES_PER_STEP] for array in (rows, starts)
            )
            chunk_ends = np.minimum(chunk_starts + shingle_words, doc_ends[chunk_rows])
            tokens = words.spellings.take(
                words.codes[expand_ranges(chunk_starts, chunk_ends)[1]]
            )
            space = pa.scalar(" ", tokens.type)
            hashes = hash_words(
                pc.binary_join(
                    to_list_array(tokens, sizes_to_offsets(chunk_ends - chunk_starts)),
                    space,
                )
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            unique_rows, first_indices = np.unique(chunk_rows, return_index=True)
            for row, row_bits in zip(unique_rows, np.split(bits, first_indices[1:])):
                bit_counts[row] += row_bits.sum(axis=0, dtype=np.int32)
        majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None])
        return batch_to_columns(batch) | {"fingerprint": majority_bits.view(np.int64)}

    return map_texts(
        select_with_doc_key(docs),
        fingerprint_batch,
        f"{DOC_KEY_SCHEMA}, fingerprint bigint",
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended by each of ``radius + 1`` blocks of its unset bits, as signed ints.

    Two fingerprints within the radius differ in at most ``radius`` blocks, so at least one matches.
    """
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask | sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def shards(distinct: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Return one row per shard, with 2 to ``max_size`` ``members`` sharing ``bits`` under ``mask``.

    Every pair of fingerprints within the radius shares at least one shard. Oversized shards, such
    as those of a large near-duplicate cluster, are split on their remaining bits until they fit.
    """
    if max_size < 2**radius:
        raise ValueError("Shards must have room for 2 ** radius fingerprints.")
    pending, masks = distinct.withColumn("mask", F.lit(0).cast("bigint")), [0]
    completed, checkpoints = [], []
    while masks:
        mask_pairs = [
            (mask, refined) for mask in masks for refined in _refine_mask(mask, radius)
        ]
        refinements = F.expr(
            f"array({', '.join(f'struct({old}L, {new}L)' for old, new in mask_pairs)})"
        )
        refined_masks = F.filter(
            refinements, lambda pair: pair["col1"] == F.col("mask")
        )["col2"]
        assignments = pending.select(
            "fingerprint", F.explode(refined_masks).alias("mask")
        ).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized, metrics = checkpoint_measuring(
            assignments.groupBy(*_SHARD_KEYS).count().filter(F.col("count") > max_size),
            masks=F.collect_set("mask"),
        )
        completed.append(assignments.join(oversized, _SHARD_KEYS, "left_anti"))
        checkpoints.append(oversized)
        if masks := metrics["masks"]:
            pending = checkpoint(assignments.join(oversized, _SHARD_KEYS, "left_semi"))
            checkpoints.append(pending)

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    result = checkpoint(
        union_all(completed)
        .groupBy(*_SHARD_KEYS)
        .agg(members)
        .filter("size(members) > 1")
    )
    release(*checkpoints)
    return result


def find_similarity_edges(
    distinct: DataFrame,
    radius: int,
    max_shard: int = 4_096,
    broadcast_nodes: int = 2**16,
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``radius``.

    BK-trees are built on the executors. They are broadcast if they total at most
    ``broadcast_nodes`` nodes; otherwise each tree is shuffled to the tasks that probe it. Probes
    are split into blocks to parallelize the search of a dense tree, and each task emits fewer
    edges than it has nodes.
    """
    shard_members = shards(distinct, radius, max_shard)
    trees = map_batches(
        shard_members,
        _build_trees,
        "mask bigint, bits bigint, members array<bigint>, parents array<int>, edges array<tinyint>",
        lambda batch: batch["members"].value_lengths().to_numpy(),
        _VISITS_PER_BATCH,
    )
    block_starts = F.sequence(F.lit(1), F.size("members"), F.lit(_PROBES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("members", start, _PROBES_PER_BLOCK)
    )
    probes = shard_members.select(*_SHARD_KEYS, F.explode(blocks).alias("probes"))
    searches = probes.join(
        broadcast_if_small(trees, F.size("members"), broadcast_nodes), _SHARD_KEYS
    )

    def estimate_max_visits(batch: pa.RecordBatch) -> np.ndarray:
        node_counts, probe_counts = (
            batch[name].value_lengths().to_numpy() for name in ("members", "probes")
        )
        return node_counts.astype(np.int64) * probe_counts

    def search_batch(batch: pa.RecordBatch) -> dict:
        values, offsets = from_list_array(batch["members"])
        probe_values, probe_offsets = from_list_array(batch["probes"])
        parents = (
            from_list_array(batch["parents"])[0]
            + offsets[offsets_to_row_indices(offsets)]
        )
        edges = from_list_array(batch["edges"])[0]
        roots = offsets[offsets_to_row_indices(probe_offsets)]
        return _reduce_to_spanning_edges(
            bk_trees.search_trees(values, parents, edges, probe_values, roots, radius)
        )

    repartitioned = spread(searches, "mask", "probes")
    matches = map_batches(
        repartitioned,
        search_batch,
        "node bigint, lowest bigint",
        estimate_max_visits,
        _VISITS_PER_BATCH,
    )
    result = checkpoint(matches)
    release(shard_members)
    return result


def _build_trees(batch: pa.RecordBatch) -> dict:
    values, offsets = from_list_array(batch["members"])
    parents, edges = bk_trees.build_trees(values, offsets)
    return batch_to_columns(batch) | {
        "parents": to_list_array(
            parents - offsets[offsets_to_row_indices(offsets)], offsets
        ),
        "edges": to_list_array(edges, offsets),
    }


def _reduce_to_spanning_edges(pairs: np.ndarray) -> dict:
    """Reduce pairs to one edge from each non-minimum value to its connected component's minimum."""
    values, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(values))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(values))
    return {"node": values[is_non_root], "lowest": values[roots[is_non_root]]}


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **search_options
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` flag.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null,
    empty and blank texts have fingerprint 0 and are matched like any other. A component's lowest
    ``doc_id`` is its ID and identifies the document to keep; it is null only if every ``doc_id``
    in the component is null. Duplicate rows are counted separately and get the same ``kept`` flag.
    ``search_options`` are passed to :func:`find_similarity_edges`.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    fingerprint_groups = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    with scratch_tables() as keep:
        edges = find_similarity_edges(
            fingerprint_groups.select("fingerprint"), max_distance, **search_options
        )
        roots = keep(
            checkpoint(connected_components(edges).toDF("fingerprint", "parent"))
        )

    with_roots = fingerprint_groups.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("parent", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("component_size")
    )
    component_lookup = join_lookup(
        with_roots.select("fingerprint", "root"), components, ["root"]
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"]).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
        (sort_key == F.col("keeper")).alias("kept"),
    )


def deduplicate(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, even if that row is duplicated."""
    duplicates = find_near_duplicates(docs, **options).filter("component_size > 1")
    duplicate_keys, metrics = checkpoint_measuring(
        duplicates.groupBy(*DOC_KEY_COLUMNS, "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        repeated_keepers=F.count_if("kept"),
    )
    deduplicated = anti_join_docs(docs, duplicate_keys)
    if metrics["repeated_keepers"]:
        deduplicated = deduplicated.union(
            semi_join_docs(docs, duplicate_keys.filter("kept")).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    release(duplicate_keys)
    return deduplicated
