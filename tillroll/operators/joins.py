"""Skew-aware joins for cases where adaptive query execution (AQE) cannot split a hot key.

Spark splits a skewed join if no aggregate on the same key shares its stage and the skewed side is
not the nullable side of an outer join. Parent lookups against stored tables meet these conditions,
so the library uses regular joins for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 256
_SAMPLED_PER_HOT_KEY = 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with one row per key, using null-safe equality.

    A regular join shares its stage with an adjacent aggregate on the same key, which sends all
    rows of a hot key to one task. Adding the key's hash to the join condition forces separate
    shuffles for the join. Spark then knows the lookup table's actual size, and either broadcasts
    it or splits the hot key across tasks.
    """
    lookup = lookup.withColumnsRenamed({key: f"_their_{key}" for key in keys})
    lookup_keys = [f"_their_{key}" for key in keys]
    key_conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in zip(keys, lookup_keys)
    ]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*lookup_keys)
    return rows.join(lookup, [hash_condition, *key_conditions], how).drop(*lookup_keys)


def with_group_size(
    rows: DataFrame, group_key: str, name: str, unique: str
) -> DataFrame:
    """Add the row count for each non-null ``group_key``. ``unique`` names a unique id column.

    Spark detects skew by compressed size, so it misses large groups of narrow rows. Each group is
    salted into up to ``NUM_SALT_BUCKETS`` buckets, whose counts are summed and joined back by
    group and salt.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(unique), F.lit(NUM_SALT_BUCKETS))
    )
    size = F.sum(F.count("*")).over(Window.partitionBy(group_key)).alias(name)
    return salted.join(
        salted.groupBy(group_key, "_salt").agg(size), [group_key, "_salt"]
    ).drop("_salt")


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find the most frequent keys with roughly ``HOT_KEY_ROWS`` rows or more by sampling.

    The list only affects partitioning, never query results. A key excluded by the
    ``MAX_HOT_KEYS`` limit accounts for at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    sample = rows.select(key).sample(
        min(1.0, _SAMPLED_PER_HOT_KEY / HOT_KEY_ROWS), seed=0
    )
    counts = (
        sample.dropna()
        .groupBy(key)
        .count()
        .filter(F.col("count") >= _SAMPLED_PER_HOT_KEY)
    )
    return [row[key] for row in counts.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)]


def salted_left_join(
    parents: DataFrame, children: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Left join parents to their children, salting ``hot_keys``.

    Parents with a hot key are replicated ``NUM_SALT_BUCKETS`` times. Children are salted by a hash
    of all their columns, so these should include an id. Every hot key must occur in ``children``.
    """
    if not hot_keys:
        return parents.join(children, key, "left")
    is_hot = F.coalesce(F.col(key).isin(list(hot_keys)), F.lit(False))
    max_salt = F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0)
    salted_parents = parents.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    salted_children = children.withColumns(
        {
            "_salt": F.pmod(F.hash(*children.columns), max_salt + 1),
            "_matched": F.lit(True),
        }
    )
    joined = salted_parents.join(salted_children, [key, "_salt"], "left")
    return joined.filter(F.col("_matched") | ~is_hot).drop("_salt", "_matched")
