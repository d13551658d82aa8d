"""A log-linear model of asking prices, fitted by ordinary least squares."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, covar_pop, exp, expr, lit

# Listings saved on or after this date are held out as the test set.
TEST_START_DATE = datetime.date(2024, 2, 1)

INTERCEPT = "intercept"
TERMS = {"ln_area": "ln(area)", "rooms": "rooms", "ln_distance": "ln(1 + distance_m)"}

# Terms count as collinear if their correlation matrix has a singular value below this.
_RANK_TOLERANCE = 1e-11


def with_split(
    listings: DataFrame, test_start_date: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Filter to listings that can be scored and label them ``train``, ``test`` or ``unpriced``."""
    return listings.filter(
        "area > 0 AND rooms IS NOT NULL AND distance_m IS NOT NULL"
    ).selectExpr(
        "*",
        f"""CASE WHEN (price > 0) IS NOT TRUE THEN 'unpriced'
                 WHEN saved_at < timestamp_ntz'{test_start_date}' THEN 'train'
                 ELSE 'test' END AS split""",
    )


def fit(train_df: DataFrame) -> dict[str, float | None]:
    """Return the fitted intercept and coefficients, all ``None`` if there is no unique solution.

    A single aggregation computes the means and covariances, regardless of the number of listings.
    """
    variables = [expr(variable) for variable in (*TERMS.values(), "ln(price)")]
    all_terms_vary, means, covariances = train_df.select(
        # Compare min and max, because rounding error can give a constant term a nonzero variance.
        array_min(array([F.min(term) < F.max(term) for term in variables[:-1]])),
        array([avg(variable) for variable in variables]),
        array(
            [
                covar_pop(term, variable)
                for term in variables[:-1]
                for variable in variables
            ]
        ),
    ).first()
    augmented_matrix = np.array(covariances, float).reshape(len(TERMS), -1)
    term_cov = augmented_matrix[:, :-1]
    target_cov = augmented_matrix[:, -1]
    if not (
        all_terms_vary
        and np.isfinite(augmented_matrix).all()
        and _is_full_rank(term_cov)
    ):
        return dict.fromkeys([INTERCEPT, *TERMS])
    slopes = np.linalg.solve(term_cov, target_cov)
    return {
        INTERCEPT: float(means[-1] - slopes @ means[:-1]),
        **dict(zip(TERMS, slopes.tolist())),
    }


def _is_full_rank(covariances: np.ndarray) -> bool:
    std_devs = np.sqrt(covariances.diagonal())
    if not std_devs.all():
        return False
    correlations = covariances / np.outer(std_devs, std_devs)
    return np.linalg.matrix_rank(correlations, _RANK_TOLERANCE) == len(std_devs)


def predict(listings: DataFrame, coefficients: Mapping[str, float | None]) -> DataFrame:
    """Add ``predicted_price``, computed from ``area``, ``rooms`` and ``distance_m``."""
    terms = {INTERCEPT: "1d", **TERMS}
    log_price = sum(
        expr(term) * lit(coefficients[name]) for name, term in terms.items()
    )
    return listings.withColumn("predicted_price", exp(log_price))


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of ln(price) and the mean relative error for each split with prices."""
    return (
        predictions.filter("split != 'unpriced'")
        .groupBy("split")
        .agg(
            expr("count(*) AS n_listings"),
            expr("sqrt(avg(pow(ln(predicted_price / price), 2))) AS rmse_ln_price"),
            expr("avg(abs(predicted_price / price - 1)) AS mean_relative_error"),
        )
    )
