"""Tests for model accuracy on holdout data, data leakage, and edge-case handling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_result_schema,
    make_df,
    make_shop,
    collect_simplified_rows,
    make_records,
    collect_rows,
    select,
)
from tillroll import Shop
from tillroll.catalog import discover_queries
from tillroll.models.delivery import delivery_time_model
from tillroll.models.demand import category_demand_forecast
from tillroll.models.fraud import order_fraud_scores
from tillroll.models.rating_delay import rating_delay_regression
from tillroll.models.recommendations import (
    HALF_LIFE_DAYS,
    PRIOR_PURCHASES,
    product_recommendations,
)
from tillroll.models.repeat_purchase import repeat_purchase_model
from tillroll.models.return_risk import return_risk_model
from tillroll.models.review_ratings import review_rating_model
from tillroll.models.value_clusters import customer_value_clusters

SINCE_JULY_SQL = "JOIN shop_orders USING (order_id) WHERE order_date >= '2025-07-01'"

# Per model: reference SQL for all output columns except the last, and that column's valid range.
DETERMINISTIC_COLUMN_CHECKS = {
    repeat_purchase_model: (
        """SELECT customer_id, count(*) FILTER (order_date < '2025-10-01') AS prior,
        bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-31')
        FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING prior > 0""",
        (0, 1),
    ),
    return_risk_model: (
        f"""SELECT order_item_id,
        (order_item_id IN (SELECT order_item_id FROM order_returns)) IS TRUE
        FROM order_items {SINCE_JULY_SQL}""",
        (0, 1),
    ),
    delivery_time_model: (
        f"""SELECT shipment_id, if(delivered_date >= order_date, delivered_date - order_date, NULL)
        FROM shipments {SINCE_JULY_SQL}""",
        (0, 10_000),
    ),
    review_rating_model: (
        """SELECT review_id, if(rating BETWEEN 1 AND 5, rating, NULL) AS usable
        FROM reviews WHERE usable IS NULL OR (review_date < '2025-07-01') IS NOT TRUE""",
        (1, 5),
    ),
    customer_value_clusters: (
        """SELECT customer_id, DATE '2025-12-31' - max(order_date), count(*),
        coalesce(sum(order_total_gbp), 0)
        FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1""",
        (1, 4),
    ),
    category_demand_forecast: (
        """SELECT category_id, order_date, coalesce(sum(quantity) FILTER (quantity > 0), 0)
        FROM (SELECT *, DATE '2025-10-01' + unnest(range(28))::INT AS order_date FROM categories)
        LEFT JOIN (order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id))
        USING (category_id, order_date) GROUP BY 1, 2""",
        (0, 1e9),
    ),
}

# Per model: a change to data on or after its cutoff, as (table, predicate, column, new value).
FUTURE_DATA_PERTURBATIONS = {
    repeat_purchase_model: (
        "shop_orders",
        "order_date >= '2025-10-01'",
        "customer_id",
        "1",
    ),
    product_recommendations: (
        "shop_orders",
        "order_date >= '2025-10-01'",
        "customer_id",
        "1",
    ),
    category_demand_forecast: (
        "shop_orders",
        "order_date >= '2025-10-01'",
        "order_date",
        "NULL",
    ),
    return_risk_model: (
        "order_returns",
        "return_date >= '2025-07-01'",
        "order_item_id",
        "NULL",
    ),
    review_rating_model: ("reviews", "review_date >= '2025-07-01'", "rating", "1"),
    delivery_time_model: (
        "shipments",
        "delivered_date >= '2025-07-01'",
        "delivered_date",
        "delivered_date + 40",
    ),
}
LABEL_COLUMNS = (
    "ordered_again",
    "was_returned",
    "actual_days",
    "actual_rating",
    "actual_units",
)


@pytest.fixture(scope="module")
def shop(spark, sample_dir):
    return Shop.from_parquet(spark, sample_dir)


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def compute_rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


@pytest.mark.parametrize("model", DETERMINISTIC_COLUMN_CHECKS)
def test_all_edge_case_rows_get_predictions(spark, awkward_dir, model):
    query, (lower_bound, upper_bound) = DETERMINISTIC_COLUMN_CHECKS[model]
    rows = collect_rows(model(Shop.from_parquet(spark, awkward_dir)))
    assert Counter(row[:-1] for row in rows) == Counter(select(awkward_dir, query))
    assert all(lower_bound <= row[-1] <= upper_bound for row in rows)


@pytest.mark.parametrize("name", discover_queries("models"))
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    result_df = discover_queries("models")[name](spark, empty_dir)
    assert_result_schema(result_df, name)
    assert len(collect_rows(result_df)) == (
        3 if name == "rating_delay_regression" else 0
    )


@pytest.mark.parametrize("model", DETERMINISTIC_COLUMN_CHECKS)
def test_cold_start_returns_predictions(spark, model):
    cold_start_shop = make_shop(
        spark,
        categories=[{"category_id": 1}],
        shop_orders=make_records(
            "order_id customer_id order_date", (1, 1, "2025-09-30")
        ),
        order_items=[{"order_item_id": 1, "order_id": 1}],
        shipments=[{"shipment_id": 1, "order_id": 1}],
        reviews=make_records(
            "review_id rating review_date",
            (1, 1, "2024-01-01"),
            (2, 4, "2024-01-01"),
            (3, 0, None),
        ),
    )
    lower_bound, upper_bound = DETERMINISTIC_COLUMN_CHECKS[model][1]
    rows = collect_rows(model(cold_start_shop))
    assert rows and all(lower_bound <= row[-1] <= upper_bound for row in rows)


@pytest.mark.parametrize("model", FUTURE_DATA_PERTURBATIONS)
def test_future_data_does_not_leak_into_predictions(shop, model):
    table, predicate, column, value = FUTURE_DATA_PERTURBATIONS[model]
    perturbed_df = shop.table(table).withColumn(
        column, F.expr(f"if({predicate}, {value}, {column})")
    )
    expected = sorted(collect_rows(shop.derived(model).drop(*LABEL_COLUMNS)))
    actual = sorted(
        collect_rows(model(shop.replacing({table: perturbed_df})).drop(*LABEL_COLUMNS))
    )
    assert [row[:-1] for row in expected] == [row[:-1] for row in actual]
    assert [row[-1] for row in expected] == pytest.approx(
        [row[-1] for row in actual], rel=0, abs=1e-6
    )


@pytest.mark.parametrize(
    "model, outcome, least_area, most_bias",
    [
        (repeat_purchase_model, "ordered_again", 0.8, 0.1),
        (return_risk_model, "was_returned", 0.68, 0.03),
    ],
)
def test_classifiers_meet_auc_and_calibration_targets(
    shop, model, outcome, least_area, most_bias
):
    scored = to_pandas_df(shop.derived(model))
    assert compute_roc_auc(scored[outcome], scored.probability) >= least_area
    assert scored.probability.mean() == pytest.approx(
        scored[outcome].mean(), abs=most_bias
    )


@pytest.mark.parametrize(
    "model, at_most", [(delivery_time_model, 0.9), (review_rating_model, 0.8)]
)
def test_regressors_outperform_mean_baseline(shop, model, at_most):
    scored = to_pandas_df(
        shop.derived(model).toDF("id", "actual", "predicted")
    ).dropna()
    baseline_rmse = compute_rmse(scored.actual - scored.actual.mean())
    assert compute_rmse(scored.actual - scored.predicted) <= at_most * baseline_rmse


def test_predicted_rating_is_case_insensitive(shop):
    uppercase_df = shop.reviews.withColumns(
        {c: F.upper(c) for c in ("review_title", "review_text")}
    )
    predictions_df = review_rating_model(shop.replacing({"reviews": uppercase_df}))
    assert dict(collect_rows(predictions_df.drop("actual_rating"))) == pytest.approx(
        dict(collect_rows(shop.derived(review_rating_model).drop("actual_rating")))
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample_dir):
    trailing_means = select(
        large_sample_dir,
        """SELECT category_id, sum(quantity) / 28
        FROM order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id)
        WHERE quantity > 0 AND order_date BETWEEN '2025-09-03' AND '2025-09-30' GROUP BY 1""",
    )
    forecast = to_pandas_df(
        category_demand_forecast(Shop.from_parquet(spark, large_sample_dir))
    )
    baseline = forecast.category_id.map(defaultdict(float, trailing_means))
    actual = forecast.actual_units
    assert (actual - forecast.forecast_units).abs().sum() < (
        actual - baseline
    ).abs().sum()


def test_clusters_are_compact_and_ordered_by_spend(shop):
    customers = to_pandas_df(customer_value_clusters(shop))
    log_spend = np.log1p(customers.gross_gbp.astype(float).clip(lower=0))
    features = np.column_stack(
        [customers.recency_days, np.log(customers.frequency), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.cluster_no.to_numpy() - 1
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )

    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


def get_purchases_by_customer(data_dir: str, date_operator: str) -> dict[int, set[int]]:
    query = f"""SELECT customer_id, list(product_id)
        FROM order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id)
        WHERE customer_id IS NOT NULL AND order_date {date_operator} '2025-10-01' GROUP BY 1"""
    return {customer: set(products) for customer, products in select(data_dir, query)}


def test_recommendations_outperform_popularity_baseline(shop, sample_dir):
    history = get_purchases_by_customer(sample_dir, "<")
    holdout = get_purchases_by_customer(sample_dir, ">=")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout.get(customer, ())
        for customer, purchased in history.items()
        for product in islice((p for p in best_sellers if p not in purchased), 10)
    )
    recommendations = collect_rows(shop.derived(product_recommendations))
    assert (
        sum(
            product in holdout.get(customer, ())
            for customer, _, product in recommendations
        )
        > baseline_hits
    )


@pytest.mark.parametrize("n", [3, 25])
def test_recommendations_match_brute_force_scoring(spark, awkward_dir, n):
    history = select(
        awkward_dir,
        """SELECT customer_id, product_id, category_id, DATE '2025-10-01' - max(order_date)
        FROM order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id)
        WHERE customer_id IS NOT NULL AND order_date < '2025-10-01' GROUP BY ALL""",
    )
    popularity = Counter()
    category_popularity = Counter()
    categories = {}
    purchases = defaultdict(set)
    for customer, product, category_id, age_days in history:
        recency_weight = math.ceil(1000 * 0.5 ** (age_days / HALF_LIFE_DAYS))
        popularity[product] += recency_weight
        category_popularity[category_id] += recency_weight
        categories[product] = category_id
        purchases[customer].add(product)

    def compute_score(customer: int, product: int) -> float:
        category_purchases = sum(
            categories[p] == categories[product] for p in purchases[customer]
        )
        category_share = category_popularity[categories[product]] / popularity.total()
        return (PRIOR_PURCHASES + category_purchases / category_share) * popularity[
            product
        ]

    expected = []
    for customer, products in purchases.items():
        ranked = sorted(
            (-compute_score(customer, product), product)
            for product in popularity.keys() - products
        )
        expected += [
            (customer, rank, product) for rank, (_, product) in enumerate(ranked[:n], 1)
        ]
    recommendations_df = product_recommendations(
        Shop.from_parquet(spark, awkward_dir), n=n
    )
    assert sorted(collect_rows(recommendations_df)) == sorted(expected)


@pytest.mark.parametrize("fixture", ["sample_dir", "awkward_dir"])
def test_delay_regression_matches_least_squares(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    query = """
        SELECT 1, shipped_date - order_date AS x, delivered_date - shipped_date AS z, rating
        FROM reviews JOIN shipments USING (order_id) JOIN shop_orders USING (order_id)
        WHERE x >= 0 AND z >= 0 AND rating BETWEEN 1 AND 5"""
    samples = np.array(select(data_dir, query), dtype=float)
    design = samples[:, :3]
    ratings = samples[:, 3]
    num_samples = len(samples)
    coefficients, (rss,), *_ = np.linalg.lstsq(design, ratings)
    std_errors = np.sqrt(
        rss / (num_samples - 3) * np.diag(np.linalg.inv(design.T @ design))
    )
    r_squared = 1 - rss / num_samples / ratings.var()

    fit = to_pandas_df(
        rating_delay_regression(Shop.from_parquet(spark, data_dir))
    ).set_index("term")
    assert list(fit.index) == ["intercept", "ship_lag_days", "transit_days"]
    expected = np.column_stack(
        [coefficients, std_errors, [num_samples] * 3, [r_squared] * 3]
    )
    assert fit.to_numpy() == pytest.approx(expected, rel=1e-8)


def test_delay_regression_returns_nulls_for_collinear_features(spark):
    days = range(1, 7)
    collinear_shop = make_shop(
        spark,
        shop_orders=make_records(
            "order_id order_date", *((n, "2024-01-01") for n in days)
        ),
        shipments=make_records(
            "shipment_id order_id shipped_date delivered_date",
            *((n, n, f"2024-01-{n:02}", f"2024-01-{4 * n:02}") for n in days),
        ),
        reviews=make_records(
            "review_id order_id rating", *((n, n, n % 5 + 1) for n in days)
        ),
    )
    fit = collect_rows(rating_delay_regression(collinear_shop))
    assert {row[1:] for row in fit} == {(None, None, 6, None)}


def test_injected_fraudulent_order_ranks_in_top_three(spark, shop):
    # Synthetic high-value order, paid on the ninth attempt and refunded for twice its total.
    fraud_order = make_records(
        "order_id order_date order_total_gbp", (-1, "2025-05-05", 4_000)
    )
    payment_attempts = make_records(
        "payment_id order_id payment_status amount_paid_gbp refund_amount_gbp",
        *((-n, -1, "Failed", 0, 0) for n in range(1, 9)),
        (-9, -1, "Refunded", 4_000, 8_000),
    )
    shop_with_fraud = shop.replacing(
        {
            "shop_orders": shop.orders.union(
                make_df(spark, "shop_orders", fraud_order)
            ),
            "payments": shop.payments.union(
                make_df(spark, "payments", payment_attempts)
            ),
        }
    )
    ranked_df = order_fraud_scores(shop_with_fraud).orderBy("suspicion_rank")
    order_ids, scores, ranks = zip(
        *collect_simplified_rows(ranked_df, "order_id", "fraud_score", "suspicion_rank")
    )
    assert -1 in order_ids[:3]
    assert list(ranks) == list(range(1, shop_with_fraud.orders.count() + 1))
    assert list(scores) == sorted(scores, reverse=True)


def test_forecast_preserves_steady_bulk_demand_and_ignores_outlier(spark):
    days = list(enumerate(pd.date_range("2023-06-01", "2025-09-30").date))
    shop = make_shop(
        spark,
        categories=make_records("category_id", (1,)),
        products=make_records("product_id category_id", (1, 1)),
        shop_orders=make_records("order_id order_date", *days),
        order_items=make_records(
            "order_item_id order_id product_id quantity",
            *((order_id, order_id, 1, 100) for order_id, _ in days),
            (-1, len(days) - 3, 1, 50_000),
        ),
    )
    forecast = to_pandas_df(category_demand_forecast(shop))
    assert list(forecast.forecast_units) == pytest.approx([100] * 28)


def test_single_occurrence_token_affects_predicted_rating(spark):
    columns = "review_id rating review_text review_date"
    train_rows = [(1, 5, "splendid", "2024-01-01"), (2, 1, "dreadful", "2024-01-01")]
    reviews = make_records(
        columns, *train_rows, (3, None, "splendid", None), (4, None, "dreadful", None)
    )
    predictions_df = review_rating_model(make_shop(spark, reviews=reviews))
    predicted = dict(
        collect_simplified_rows(predictions_df, "review_id", "predicted_rating")
    )
    assert predicted[3] > 4 and predicted[4] < 2


def test_fraud_scores_rank_confirmed_fraud_above_other_orders(spark, shop, sample_dir):
    confirmed_fraud_df = spark.read.parquet(f"{sample_dir}/chargebacks.parquet").where(
        "lower(chargeback_reason) = 'fraud' AND lower(chargeback_status) = 'confirmed'"
    )
    orders = to_pandas_df(order_fraud_scores(shop))
    is_fraud = orders.order_id.isin(to_pandas_df(confirmed_fraud_df).order_id)
    assert compute_roc_auc(is_fraud, orders.fraud_score) > 0.75
