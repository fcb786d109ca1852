"""Find all pairs of emails within edit distance 2 without an all-pairs comparison.

Two such emails become equal once at most two characters are deleted from each, so they can be
matched by an equi-join on their deletion variants. An address has about 600 variants, almost none
shared with another address. Each email is therefore first assigned to about a dozen *blocks* by
prefix and suffix. Variants are generated per block, and only the shared ones are shuffled.

A skewed block can be too large for one task, e.g. when many addresses share a prefix. Its emails
are joined on their variants directly. A pair's first edit is where its common prefix ends, and its
last is where its common suffix begins. So only *branch positions* need checking: positions where
another address with the same prefix, or suffix, diverges. A shared prefix or domain contributes
almost none. Neither strategy misses any pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_missing, normalised
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import spread
from tillroll.session import checkpoint, checkpoint_measuring
from tillroll.sources.shop import Shop

MAX_PREFIX_CHARS = 16
MAX_VARIANTS_PER_BLOCK = 2**23
VARIANTS_PER_BATCH = 2**21

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def similar_customer_emails(shop: Shop) -> DataFrame:
    """Pair normalised emails at Levenshtein distance 1 or 2, each with its lowest customer ID."""
    emails, metrics = checkpoint_measuring(
        shop.customers.filter(~is_missing("email") & F.isnotnull("customer_id"))
        .groupBy(normalised("email").alias("email"))
        .agg(F.min("customer_id").alias("customer"))
        .transform(spread, "customer"),
        count=F.count("*"),
        variants=F.sum(_variant_count(F.length("email"), F.lit(2))),
        name_chars=F.avg(F.length(F.substring_index("email", "@", 1))),
    )
    # Domains have low selectivity, so the prefix and suffix each get half of the local part.
    prefix_len = min(int(metrics["name_chars"] or 0) // 2 + 1, MAX_PREFIX_CHARS)
    num_batches = (metrics["variants"] or 0) // VARIANTS_PER_BATCH + 1
    # Force a sort-merge join: Spark underestimates the variants per email and would broadcast them.
    variants = _build_join_variants(
        emails, metrics["count"], prefix_len, num_batches
    ).hint("merge")
    candidates = (
        variants.toDF("one", "variant")
        .join(variants.toDF("other", "variant"), "variant")
        .filter(F.col("one") < F.col("other"))
        .select("one", "other")
        .distinct()
    )

    email_lookup = emails.select("customer", F.struct("email", "customer"))
    a = F.least("one_holder", "other_holder")
    b = F.greatest("one_holder", "other_holder")
    return (
        candidates.join(email_lookup.toDF("one", "one_holder"), "one")
        .join(email_lookup.toDF("other", "other_holder"), "other")
        .select(
            a.email.alias("email_a"),
            b.email.alias("email_b"),
            F.levenshtein(a.email, b.email, threshold=2).alias("distance"),
            a.customer.alias("customer_a"),
            b.customer.alias("customer_b"),
        )
        .filter(F.col("distance") > 0)
    )


def _variant_count(length: Column, deletions: Column) -> Column:
    """Count the ways to delete up to ``deletions`` characters (at most 2) from a string."""
    length = length.cast("bigint")
    pairs = F.shiftright(length * (length - 1), 1)
    return 1 + F.when(deletions == 0, 0).when(deletions == 1, length).otherwise(
        length + pairs
    )


def _build_join_variants(
    emails: DataFrame, count: int, prefix_len: int, num_batches: int
) -> DataFrame:
    """Build ``(customer, variant)`` rows such that every similar pair shares a variant."""
    blocks = _assign_blocks(emails, prefix_len)
    variant_count = F.sum(_variant_count(F.length("rest"), F.col("deletions"))).alias(
        "load"
    )
    skewed_blocks, metrics = checkpoint_measuring(
        blocks.groupBy("block")
        .agg(variant_count)
        .filter(F.col("load") > MAX_VARIANTS_PER_BLOCK),
        blocks=F.count("*"),
    )
    small_blocks = (
        blocks.join(skewed_blocks, "block", "left_anti")
        if metrics["blocks"]
        else blocks
    )
    batched = small_blocks.withColumn("batch", F.pmod("block", F.lit(num_batches)))
    shared_variants = (
        spread(batched, "batch", row_count=count * (prefix_len + 4))
        .groupBy("batch")
        .applyInArrow(_find_shared_variants, "customer bigint, variant bigint")
    )
    if not metrics["blocks"]:
        return shared_variants
    skewed_customers = blocks.join(skewed_blocks, "block", "left_semi").select(
        "customer"
    )
    skewed_emails = checkpoint(emails.join(skewed_customers, "customer", "left_semi"))
    return shared_variants.unionByName(_generate_deletion_variants(skewed_emails))


def _assign_blocks(emails: DataFrame, prefix_len: int) -> DataFrame:
    """Emit a row per email and ``block``, with the remaining text (``rest``) and ``deletions``.

    If at most one edit is in the first ``prefix_len`` characters, a pair shares a prefix after at
    most one deletion each. If both are, it shares a suffix that starts up to two positions later.
    """

    def build_entry(
        side: int, blocking_key: Column, remainder: Column, deletions: int
    ) -> Column:
        block = F.xxhash64(F.lit(side), blocking_key).alias("block")
        return F.struct(
            block, remainder.alias("rest"), F.lit(deletions).alias("deletions")
        )

    def slice_text(start: int, end: int | None = None) -> Column:
        return F.substr(
            "text", F.lit(start + 1), None if end is None else F.lit(end - start)
        )

    prefix_variants = (
        F.concat(slice_text(0, i), slice_text(i + 1, prefix_len + 1))
        for i in range(prefix_len)
    )
    entries = F.array(
        build_entry(0, slice_text(0, prefix_len), slice_text(prefix_len), 2),
        *(
            build_entry(0, prefix, slice_text(prefix_len + 1), 1)
            for prefix in prefix_variants
        ),
        *(
            build_entry(
                1,
                slice_text(prefix_len + shift),
                slice_text(0, prefix_len + shift),
                shift,
            )
            for shift in range(3)
        ),
    )
    sanitized = emails.withColumn("text", F.make_valid_utf8("email"))
    return sanitized.select("customer", F.inline(entries))


def _find_shared_variants(blocks: pa.Table) -> pa.Table:
    """Find variants shared by multiple customers within a block. Input blocks must be complete."""
    customers, customer_indices = np.unique(
        blocks["customer"].to_numpy(), return_inverse=True
    )
    seeds = blocks["block"].to_numpy()
    deletions = blocks["deletions"].to_numpy()
    remainders = blocks["rest"].to_numpy()
    shape_ids = (
        3 * np.fromiter(map(len, remainders), np.int64, len(remainders)) + deletions
    )

    # Pack the customer index into the hash's low bits so that a single sort orders by both.
    bits, keys = len(customers).bit_length(), []
    for shape_id in np.unique(shape_ids):
        rows = np.flatnonzero(shape_ids == shape_id)
        code_points = np.frombuffer(
            "".join(remainders[rows]).encode("utf-32-le"), np.int32
        )
        hashes = _hash_deletion_variants(
            code_points.reshape(len(rows), shape_id // 3), shape_id % 3
        )
        keys.append(
            (
                (hashes + seeds[rows, None]) >> bits << bits
                | customer_indices[rows, None]
            ).ravel()
        )
    keys = np.concatenate(keys)
    keys.sort()

    differences = keys[1:] ^ keys[:-1]
    matches = np.flatnonzero((differences > 0) & (differences < 1 << bits))
    variants, matched_indices = np.divmod(
        np.union1d(keys[matches], keys[matches + 1]), 1 << bits
    )
    return pa.table(
        {"customer": customers[matched_indices].astype(np.int64), "variant": variants}
    )


def _hash_deletion_variants(code_points: np.ndarray, deletions: int) -> np.ndarray:
    """Hash every variant of each row with up to ``deletions`` code points removed.

    A hash is a position-weighted sum of the characters, so all hashes can be derived from prefix
    sums of the characters shifted left by zero, one and two positions.
    """
    length = code_points.shape[1]
    weights = np.random.PCG64(0).random_raw(length + 3).view(np.int64)
    padded = np.pad(code_points + 1, ((0, 0), (1, 0)))
    shift0, shift1, shift2 = (
        np.cumsum(padded * weights[i : i + length + 1], 1) for i in (2, 1, 0)
    )
    prefix_terms = shift0[:, :-1] - shift1[:, 1:]
    hashes = [shift0[:, -1:], prefix_terms + shift1[:, -1:]]
    if deletions == 2:
        first, second = np.triu_indices(length, 1)
        suffix_terms = shift1[:, :-1] - shift2[:, 1:] + shift2[:, -1:]
        hashes.append(prefix_terms[:, first] + suffix_terms[:, second])
    return np.hstack(hashes[: deletions + 1])


def _find_branch_positions(emails: DataFrame) -> DataFrame:
    """Find each email's 1-based branch positions, for both prefixes and suffixes."""
    depth = F.col("depth")
    is_suffix = F.col("side") == 1
    affixes = (
        emails.select(
            "customer",
            F.posexplode(F.array("email", F.reverse("email"))).alias("side", "text"),
        )
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .select(
            "customer",
            "side",
            F.when(is_suffix, F.length("text") - depth)
            .otherwise(depth + 1)
            .alias("position"),
            F.xxhash64("side", F.left("text", depth)).alias("stem"),
            F.xxhash64(F.substr("text", depth + 1, F.lit(1))).alias("sequel"),
        )
    )
    branching_affixes = (
        affixes.groupBy("stem")
        .agg((F.min("sequel") != F.max("sequel")).alias("forks"))
        .filter("forks")
    )
    return (
        join_lookup(affixes, branching_affixes, ["stem"], "left_semi")
        .groupBy("customer")
        .agg(
            F.collect_list(F.when(~is_suffix, F.col("position"))).alias("from_front"),
            F.collect_list(F.when(is_suffix, F.col("position"))).alias("from_back"),
        )
    )


def _generate_deletion_variants(emails: DataFrame) -> DataFrame:
    """Hash email variants with up to one deletion at a prefix branch and one at a suffix branch.

    Positions 0 and length + 1 are sentinels for no deletion. Two adjacent insertions may not
    create a suffix branch, so the character after a prefix branch is tried as well.
    """
    first = F.col("first")
    second = F.col("second")
    past_end = F.length("email") + 1
    variant = F.concat(
        F.left("email", first - 1),
        F.substr("email", first + 1, second - first - 1),
        F.substr("email", second + 1),
    )
    return (
        spread(emails.join(_find_branch_positions(emails), "customer"), "customer")
        .withColumn("first", F.explode(F.array_append("from_front", 0)))
        .withColumn(
            "second",
            F.explode(F.array_union("from_back", F.array(first + 1, past_end))),
        )
        .filter((first < second) & (second <= past_end))
        .select("customer", F.xxhash64(variant).alias("variant"))
    )
