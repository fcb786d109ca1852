"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint, checkpoint_measuring, release

_HOPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum id as ``parent``, omitting the minimum itself.

    ``edges`` has two columns of non-null ids. Each node points to its lowest neighbour, the
    resulting trees are flattened by pointer jumping and contracted to their roots, and the process
    repeats on the remaining edges. Both loops converge in a number of iterations logarithmic in
    component size, even for a chain. Converged components are excluded from later iterations.
    """
    remaining_edges = _drop_self_loops(edges)
    contractions = []
    while True:
        trees = remaining_edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = _compress_paths(trees)
        contractions.append(roots)
        previous_edges = remaining_edges
        contracted = _replace_with_parent(
            _replace_with_parent(previous_edges, "low", roots), "high", roots
        )
        remaining_edges, metrics = checkpoint_measuring(
            _drop_self_loops(contracted).distinct(), edges=F.count("*")
        )
        release(previous_edges)
        if not metrics["edges"]:
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        previous_labels = labels
        labels = checkpoint(
            _replace_with_parent(contraction, "parent", previous_labels).unionByName(
                previous_labels
            )
        )
        release(contraction, previous_labels)
    release(remaining_edges)
    return labels.select("node", "parent")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias("high")
    )
    return canonical_edges.filter(F.col("low") != F.col("high"))


def _replace_with_parent(
    rows: DataFrame, column: str, pointers: DataFrame
) -> DataFrame:
    """Replace the node in ``column`` with its parent, if it has one."""
    parents = pointers.select(
        F.col("node").alias(column), F.col("parent").alias("_next")
    )
    updated = rows.join(parents, column, "left").withColumn(
        column, F.coalesce("_next", column)
    )
    return updated.select(*rows.columns)


def _compress_paths(trees: DataFrame) -> DataFrame:
    """Point every node directly to the root of its tree."""
    pointers = checkpoint(trees)
    while True:
        updated = pointers
        for _ in range(_HOPS_PER_PASS):
            updated = _replace_with_parent(
                updated.withColumn("before", F.col("parent")), "parent", pointers
            )
        changed_on_last_hop = F.col("parent") != F.col("before")
        previous_pointers = pointers
        pointers, metrics = checkpoint_measuring(
            updated, moved=F.count_if(changed_on_last_hop)
        )
        release(previous_pointers)
        if not metrics["moved"]:
            return pointers
