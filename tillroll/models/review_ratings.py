"""Rating prediction from review text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.text import fold
from tillroll.models.fitting import fit_ridge_on_terms
from tillroll.sources.shop import Shop

# Matches a sequence of letters and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def review_rating_model(shop: Shop, cutoff: date = date(2025, 7, 1)) -> DataFrame:
    """Predict ratings for reviews dated on or after the cutoff, undated or without a valid rating.

    The model is a ridge regression on the unigrams and bigrams of the full title and text.
    """
    reviews = shop.reviews.withColumn("actual_rating", rules.valid_rating())
    is_before_cutoff = F.coalesce(F.col("review_date") < cutoff, F.lit(False))
    is_training = is_before_cutoff & F.isnotnull("actual_rating")
    training = _with_terms(reviews.filter(is_training)).withColumns(
        {"label": F.col("actual_rating").cast("double"), "weight": F.lit(1.0)}
    )
    predict = fit_ridge_on_terms(training, default=3.0, penalty=0.1)
    clipped_rating = F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0))
    return predict(_with_terms(reviews.filter(~is_training))).select(
        "review_id", "actual_rating", clipped_rating.alias("predicted_rating")
    )


def _with_terms(reviews: DataFrame) -> DataFrame:
    text = fold(F.concat_ws(" ", "review_title", "review_text"))
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", F.get("words", i - 1), word)
    )
    return reviews.withColumn(
        "words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    ).withColumn("terms", F.concat("words", bigrams))
