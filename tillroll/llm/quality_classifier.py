"""Filter out documents with unusually high perplexity under a model trained on trusted text.

Perplexity varies by language, so each language has its own threshold, calibrated on held-out
trusted documents. Unlike a corpus-wide quantile, this rejects almost nothing from a clean corpus
and a large share of a noisy one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import kneser_ney, quantiles
from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    semi_join_docs,
    anti_join_docs,
)
from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint, freeing_shuffles, release, scratch_tables


def classify(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.9,
    tolerance: float = 1.25,
    token_spread: float = 3.0,
    min_held_out: int = 10,
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``kept`` for each row.

    ``trusted_ids`` lists the ``doc_id`` of known good documents. All of them are used, split into
    two folds by text hash. The model is trained on every n-gram of every distinct text in the first
    fold, with no sampling or truncation. The second is held out: a language's threshold is
    ``tolerance`` times the ``quantile`` of its held-out perplexities. A mean over few tokens has
    high variance, so for n tokens the log10 threshold is raised by ``token_spread / sqrt(n)``,
    about two standard errors. A document exactly at the threshold is kept.

    A null language is treated as its own language. A language with fewer than ``min_held_out``
    held-out documents is calibrated on all its documents instead. Without any trusted text, nothing
    is rejected for perplexity. Null and empty texts have nothing to score and are always rejected.
    A null id is never trusted, and duplicate rows get the same result.
    """
    doc_keys = select_with_doc_key(docs).select(
        *DOC_KEY_COLUMNS, (F.col("text") != "").alias("has_text")
    )
    trusted_keys = checkpoint(
        doc_keys.join(trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Split by text hash so duplicates of a training text cannot leak into the held-out fold.
    is_train = (F.xxhash64("text_hash") % 2 == 0) & F.col("has_text")
    train_keys = (
        trusted_keys.filter(is_train)
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    held_out = (
        trusted_keys.filter(~is_train)
        .select(*DOC_KEY_COLUMNS, F.lit(True).alias("held_out"))
        .distinct()
    )
    with scratch_tables() as keep, freeing_shuffles(docs.sparkSession):
        model = kneser_ney.train(
            semi_join_docs(docs, train_keys).select("text").distinct(), order
        )
        scores = kneser_ney.compute_perplexities(docs, model)
        scored = keep(checkpoint(scores.join(held_out, list(DOC_KEY_COLUMNS), "left")))
    release(trusted_keys)

    has_words = F.col("n_tokens") > 1
    lang_quantiles = checkpoint(
        _compute_language_quantiles(scored.filter(has_words), quantile, min_held_out)
    )
    threshold = (
        tolerance * F.col("quantile") * F.pow(10.0, token_spread / F.sqrt("n_tokens"))
    )
    return join_lookup(scored, lang_quantiles, ["lang"], "left").select(
        *DOC_KEY_COLUMNS,
        "lang",
        "n_tokens",
        "perplexity",
        threshold.alias("max_perplexity"),
        (has_words & (F.col("perplexity") <= threshold)).alias("kept"),
    )


def _compute_language_quantiles(
    scored: DataFrame, quantile: float, min_held_out: int
) -> DataFrame:
    """Compute each language's ``quantile`` on held-out documents, or on all if there are too few."""
    sketches = quantiles.build_sketch(scored, ["lang", "held_out"], "perplexity")
    overall = quantiles.compute_quantiles(sketches, ["lang"], of_all=quantile).drop(
        "count"
    )
    held_out = quantiles.compute_quantiles(
        sketches.filter("held_out"), ["lang"], of_held_out=quantile
    )
    joined = join_lookup(
        overall, held_out.filter(F.col("count") >= min_held_out), ["lang"], "left"
    )
    return joined.select("lang", F.coalesce("of_held_out", "of_all").alias("quantile"))


def filter_by_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, **kwargs
) -> DataFrame:
    """Return the documents that :func:`classify` marks as ``kept``."""
    return anti_join_docs(
        docs, classify(docs, trusted_ids, **kwargs).filter(~F.col("kept"))
    )
