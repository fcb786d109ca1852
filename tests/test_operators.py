"""Tests that parallel operators match Spark's single-task equivalents and distribute the work."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    to_multiset,
    get_executed_plan,
    list_intermediate_tables,
    collect_rows,
)
from tillroll.catalog import QUERIES
from tillroll.operators import joins, ordering, rows
from tillroll.operators.components import connected_components

ROW_COUNT = 3_001


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows with many tied values: a third in group 7, a sixth in the null group."""
    return spark.range(ROW_COUNT).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS grp",
        "CASE WHEN id % 5 < 2 THEN 1 WHEN id % 50 != 2 THEN id % 97 - 40 END AS value",
    )


def assert_same_rows(actual_df, expected_df):
    assert to_multiset(
        collect_rows(actual_df.select(*expected_df.columns))
    ) == to_multiset(collect_rows(expected_df))


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("groups", [[], ["grp"]])
@pytest.mark.parametrize("sampled", ["true", "value > 30", "false"])
def test_skew_aware_window_matches_native_window_for_any_sample(
    skewed, groups, sampled
):
    skew_window = ordering.SkewAwareWindow(
        skewed.filter(sampled), ["value", "id"], groups
    )
    native_window = Window.partitionBy(*groups).orderBy("value", "id")
    amount = F.col("id") % 1_000

    actual_df = skew_window.running_totals(skewed, number=F.lit(1), so_far=amount)
    actual_df = skew_window.lead(
        skew_window.lag(actual_df, "before", amount), "after", amount
    )
    native_exprs = {
        "number": F.row_number(),
        "so_far": F.sum(amount),
        "before": F.lag(amount),
        "after": F.lead(amount),
    }
    assert skew_window.is_split == (sampled != "false")
    assert_same_rows(
        actual_df,
        skewed.withColumns(
            {name: f.over(native_window) for name, f in native_exprs.items()}
        ),
    )


def test_row_number_distributes_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.SkewAwareWindow(skewed, ["value", "id"], ["grp"]).row_number(
        skewed, "number"
    )
    assert (
        get_largest_partition_share(numbered_df.filter("grp = 7 AND number > 0")) < 0.5
    )


@pytest.mark.parametrize("row_count", [0, 3, 4, 10, ROW_COUNT])
def test_with_ntiles_matches_native_ntile(skewed, row_count):
    subset_df = skewed.orderBy("id").limit(row_count)
    measures = {"by_value": F.col("value"), "by_group": -F.col("grp")}
    native_exprs = {
        name: F.ntile(4).over(Window.orderBy(m, "id")) for name, m in measures.items()
    }
    assert_same_rows(
        ordering.with_ntiles(subset_df, 4, "id", **measures),
        subset_df.withColumns(native_exprs),
    )


def test_with_dense_rank_matches_native_dense_rank(skewed):
    native_rank = F.dense_rank().over(Window.partitionBy("grp").orderBy("value"))
    ranked_df = ordering.with_dense_rank(skewed, "rank", F.col("value"), "id", ["grp"])
    assert_same_rows(ranked_df, skewed.withColumn("rank", native_rank))


def test_keys_at_positions(skewed):
    sorted_keys = collect_rows(skewed.select("value", "id").orderBy("value", "id"))
    actual = ordering.keys_at(
        skewed, ["value", "id"], lambda n: [n + 1, n, 1_500, 2, 1, 0]
    )
    assert actual == [
        sorted_keys[0],
        sorted_keys[1],
        sorted_keys[1_499],
        sorted_keys[-1],
    ]


def test_explode_sequence_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(rows, "NUMBERS_PER_BLOCK", 4)
    limits = [-1, 0, 1, 4, 5, 11]
    exploded_df = rows.explode_sequence(
        spark.createDataFrame([(n, n) for n in limits], "id int, n int"), "n"
    )
    assert sorted(collect_rows(exploded_df)) == [
        (n, k) for n in limits for k in range(1, n + 1)
    ]


def test_join_lookup_allows_aqe_skew_join_against_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, NULL, id) AS key"
    )
    lookup_df = facts_df.groupBy("key").agg(F.min("id").alias("first_id"))
    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.count() == 60_000


def test_with_group_size_distributes_hot_key_across_partitions(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    non_null_df = skewed.dropna(subset="grp")
    actual_df = joins.with_group_size(non_null_df, "grp", "size", "id")
    assert_same_rows(
        actual_df,
        non_null_df.withColumn("size", F.count("*").over(Window.partitionBy("grp"))),
    )
    assert get_largest_partition_share(actual_df) < 0.2


def test_salted_join_distributes_hot_key_and_matches_left_join(
    spark, skewed, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    parents_df = spark.range(3, 600).toDF("grp")
    assert joins.find_hot_keys(skewed, "grp") == [7]

    # Group 8 has fewer child rows than there are salt buckets.
    joined_df = joins.salted_left_join(parents_df, skewed, "grp", [7, 8])
    assert_same_rows(joined_df, parents_df.join(skewed, "grp", "left"))
    assert get_largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "name", ["manual_review_orders", "order_customer_sequence", "sales_fact_table"]
)
def test_queries_with_salted_orders(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(joins, "_SAMPLED_PER_HOT_KEY", 4)
    assert_matches_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(1_000, 1_400), 400)
    chains = [list(range(300)), shuffled_nodes]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(9_999, leaf) for leaf in range(5_000, 5_200)] + [(7_000, 7_000), (1, 0)]
    components = [*chains, [9_999, *range(5_000, 5_200)]]

    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert sorted(collect_rows(actual_df)) == sorted(expected)


def test_key_range_filter_covers_sparse_and_extreme_keys(spark, skewed, monkeypatch):
    monkeypatch.setattr(rows, "MAX_KEY_CELLS", 300)
    extreme_keys_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id bigint")
    keys_df = skewed.select("id").union(extreme_keys_df)
    assert keys_df.filter(rows.key_range_filter(keys_df, "id")).count() == ROW_COUNT + 2
    assert keys_df.filter(rows.key_range_filter(keys_df.limit(0), "id")).isEmpty()


def get_final_plan(spark, query_name: str, data_dir: str) -> str:
    return get_executed_plan(QUERIES[query_name](spark, data_dir)).split(
        "== Initial Plan =="
    )[0]


@pytest.mark.parametrize("name", ["return_reasons", "top_products_by_share"])
def test_simple_reports_create_no_intermediate_tables(spark, sample_dir, name):
    tables_before = list_intermediate_tables(spark)
    get_final_plan(spark, name, sample_dir)
    assert list_intermediate_tables(spark) == tables_before


def test_foreign_key_check_uses_one_scan_per_table_and_one_shuffle(spark, sample_dir):
    plan = get_final_plan(spark, "foreign_key_violations", sample_dir)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (10, 1)


def test_order_sequence_with_hot_customer_joins_shipments_once(spark, awkward_dir):
    plan = get_final_plan(spark, "order_customer_sequence", awkward_dir)
    scans = [scan.partition("]")[0] for scan in plan.split("FileScan parquet [")[1:]]
    assert "_carry" in plan and sum("shipment_id" in scan for scan in scans) == 1
    assert len(scans) == 7
