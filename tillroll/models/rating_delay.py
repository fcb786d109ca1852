"""Linear regression of review ratings on shipping delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.numbers import coalesce_zero
from tillroll.reports.fulfilment import join_shipments_to_reviews
from tillroll.sources.shop import Shop

# Dispatch lag and transit time are treated as collinear when 1 - correlation^2 is below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def rating_delay_regression(shop: Shop) -> DataFrame:
    """Fit an OLS regression of rating on dispatch lag and transit days over review-shipment pairs.

    Exact sums of squares and cross products are aggregated in one pass, and the fit is solved in
    closed form. Estimates are null with fewer than four pairs, constant ratings or no unique
    solution.
    """
    moments = _compute_moments(shop)
    n, mean_x, mean_z, mean_y, xx, xz, zz, xy, zy, yy = map(F.col, moments.columns)
    determinant, coef_x, coef_z, r_squared = map(
        F.col, ("determinant", "a", "b", "r_squared")
    )
    is_solvable = (
        (n >= 4) & (yy > 0) & (xx * zz - xz * xz > _COLLINEARITY_TOLERANCE * xx * zz)
    )

    def build_term(name: str, coefficient: Column, variance_factor: Column) -> Column:
        return F.struct(
            F.lit(name).alias("term"),
            coefficient.alias("coefficient"),
            F.sqrt(yy * (1 - r_squared) * F.try_divide(variance_factor, n - 3)).alias(
                "std_error"
            ),
        )

    means_quadratic_form = (
        mean_x * mean_x * zz - 2 * mean_x * mean_z * xz + mean_z * mean_z * xx
    )
    terms = F.array(
        build_term(
            "intercept",
            mean_y - coef_x * mean_x - coef_z * mean_z,
            1 + means_quadratic_form / determinant,
        ),
        build_term("ship_lag_days", coef_x, zz / determinant),
        build_term("transit_days", coef_z, xx / determinant),
    )
    return (
        moments.withColumn("determinant", F.when(is_solvable, xx * zz - xz * xz))
        .withColumn("a", (zz * xy - xz * zy) / determinant)
        .withColumn("b", (xx * zy - xz * xy) / determinant)
        .withColumn(
            "r_squared",
            F.when(is_solvable, F.least((coef_x * xy + coef_z * zy) / yy, F.lit(1.0))),
        )
        .select(F.inline(terms), "observations", "r_squared")
    )


def _compute_moments(shop: Shop) -> DataFrame:
    """Return one row with the means and covariances of dispatch lag x, transit days z and rating y."""
    decimal_type = "decimal(38,0)"
    x = rules.dispatch_days().cast(decimal_type)
    z = rules.transit_days().cast(decimal_type)
    # Weight each shipment by the number of ratings on its order.
    weight = F.col("ratings")
    x_sum = weight * x
    z_sum = weight * z
    y_sum = F.col("rating_sum").cast(decimal_type)
    count = F.sum(weight)

    def mean(sums: Column) -> Column:
        return F.sum(sums).cast("double") / count

    def covariance(products: Column, left: Column, right: Column) -> Column:
        return (
            (count * F.sum(products) - F.sum(left) * F.sum(right)).cast("double")
            / count
            / count
        )

    return (
        join_shipments_to_reviews(
            shop, shop.reviews.filter(rules.valid_rating().isNotNull())
        )
        .filter((x >= 0) & (z >= 0))
        .agg(
            coalesce_zero(count).alias("observations"),
            mean(x_sum).alias("mean_x"),
            mean(z_sum).alias("mean_z"),
            mean(y_sum).alias("mean_y"),
            covariance(x * x_sum, x_sum, x_sum).alias("xx"),
            covariance(x * z_sum, x_sum, z_sum).alias("xz"),
            covariance(z * z_sum, z_sum, z_sum).alias("zz"),
            covariance(x * y_sum, x_sum, y_sum).alias("xy"),
            covariance(z * y_sum, z_sum, y_sum).alias("zy"),
            covariance(
                F.col("rating_square_sum").cast(decimal_type), y_sum, y_sum
            ).alias("yy"),
        )
    )
