"""Mix sources to target weights with weighted fair queueing, using only Spark expressions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count, including that document, divided by the source's weight. Ordering by
finish time keeps every prefix of the mix at the target proportions, and an exhausted source's share
is redistributed to the others. Both running totals are computed over ranges of the sort key, so
neither a large source nor the full mix is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    doc_join_condition,
)
from tillroll.llm.words import split_words
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.session import checkpoint, checkpoint_measuring

_DOCUMENT_COLUMNS = (*DOC_KEY_COLUMNS, "source")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix. Contains no document text.

    ``sizes`` has each document's ``size`` in words. ``sources`` has each source's ``source_size``,
    ``weight`` and ``target`` word count. ``queue`` has one row per sampled copy of a document, with
    its ``finish_time`` and its 1-based ``epoch`` and ``position``.
    """

    sizes: DataFrame
    sources: DataFrame
    queue: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source statistics, ``copies`` and words ``taken``."""
        copy_counts = self.queue.groupBy(*_DOCUMENT_COLUMNS).agg(
            F.count("*").alias("copies")
        )
        with_copies = join_lookup(
            self.sizes, copy_counts, _DOCUMENT_COLUMNS, "left"
        ).fillna(0, ["copies"])
        doc_usage = with_copies.withColumn("taken", F.col("copies") * F.col("size"))
        return join_lookup(doc_usage, self.sources, ["source"])

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows in order, adding or overwriting ``epoch`` and ``position``."""
        docs = docs.drop("epoch", "position")
        queue = checkpoint(self.queue.select(*_DOCUMENT_COLUMNS, "epoch", "position"))
        join_condition = doc_join_condition(queue, docs) & docs["source"].eqNullSafe(
            queue["source"]
        )
        sampled = docs.join(queue, join_condition).select(
            docs["*"], "epoch", "position"
        )
        deduplicated = sampled.repartitionByRange("position").dropDuplicates(
            ["position"]
        )
        return deduplicated.sortWithinPartitions("position")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    sources = checkpoint(sources.withColumn("unnamed", F.col("source").isNull()))
    ranked = SkewAwareWindow(sources, ["unnamed", "source"]).row_number(sources, "rank")
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents with at most ``budget`` words (default: the corpus size).

    ``weights`` has ``source`` and ``weight`` columns; positive weights are summed per source. A
    null source is treated as its own source. Sources without a positive weight and documents
    without words are excluded, and no document is sampled more than ``max_epochs`` times. Rows are
    deduplicated by id, text and source. Ties in finish time are broken by source, so the mix is
    deterministic for a given ``seed`` and input.
    """
    size = F.size(split_words("text")).cast("bigint").alias("size")
    sizes, metrics = checkpoint_measuring(
        select_with_doc_key(docs, "source").select(*_DOCUMENT_COLUMNS, size).distinct(),
        words=F.sum("size"),
    )
    budget = (metrics["words"] or 0) if budget is None else budget
    positive_weights = weights.filter(F.col("weight") > 0).groupBy("source")
    source_weights = positive_weights.agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(
        join_lookup(source_sizes, source_weights, ["source"], "left").fillna(
            0, ["weight"]
        )
    )

    finish_times = checkpoint(_with_finish_times(sizes, sources, max_epochs, seed))
    queue = SkewAwareWindow(finish_times, ["finish_time", "source"]).running_totals(
        finish_times, position=F.lit(1), words_so_far=F.col("size")
    )
    within_budget = queue.filter(F.col("words_so_far") <= budget)
    return MixPlan(sizes, _with_targets(sources, budget, max_epochs), within_budget)


def _with_finish_times(
    sizes: DataFrame, sources: DataFrame, epochs: int, seed: int
) -> DataFrame:
    copies = (
        sizes.filter(F.col("size") > 0)
        .withColumn("epoch", F.explode(F.lit(list(range(1, epochs + 1)))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOC_KEY_COLUMNS))
    )
    queued = SkewAwareWindow(copies, ["epoch", "draw"], ["source"]).running_totals(
        copies, ties=DOC_KEY_COLUMNS, source_words=F.col("size")
    )
    weighted = join_lookup(queued, sources.filter(F.col("weight") > 0), ["source"])
    finish_time = (F.col("source_words") / F.col("weight")).alias("finish_time")
    return weighted.select(*_DOCUMENT_COLUMNS, "size", "epoch", finish_time)


def _with_targets(sources: DataFrame, budget: int, epochs: int) -> DataFrame:
    """Add each source's ideal ``target`` word count, ignoring document boundaries.

    The target is the source's weight times the virtual time at which the budget is reached, capped
    at its total words across all epochs. The time is advanced until no more sources are exhausted.
    """
    capacity = F.col("source_size") * epochs
    weight = F.col("weight")
    virtual_time, prev_num_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * virtual_time
        num_exhausted, exhausted_words, active_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if num_exhausted <= prev_num_exhausted or not active_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * virtual_time)
            )
        virtual_time = (budget - (exhausted_words or 0)) / active_weight
        prev_num_exhausted = num_exhausted
