"""Estimate a county's expected provider count from its population, income and home values."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, exp, lit, log, log1p

from provider_atlas import scratch

PREDICTORS = ["population", "median_income", "median_home_value"]
_VARIANCE_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-12


def build_observations(supply: DataFrame, measures: DataFrame) -> DataFrame:
    """Return provider counts and predictors for counties where all predictors are positive."""
    joined = supply.join(measures.drop("population"), "county_fips")
    valid_counties = joined.filter(" AND ".join(f"{name} > 0" for name in PREDICTORS))
    return scratch.checkpoint(
        valid_counties.select("county_fips", "provider_count", *PREDICTORS)
    )


def fit(counties: DataFrame) -> dict[str, float]:
    """Regress log(1 + providers) on the log predictors by least squares, with an `intercept`.

    Spark aggregates the counties into means and covariances. The normal equations are then
    solved with a pseudo-inverse, which handles constant and collinear predictors.
    """
    terms = [*map(log, PREDICTORS), log1p("provider_count")]
    covariances = [covar_pop(x, y) for x in terms for y in terms]
    moments = counties.agg(array(*map(avg, terms)), array(covariances)).first()
    means, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = covariance.reshape(len(terms), len(terms))
    has_variance = covariance.diagonal() > _VARIANCE_TOLERANCE
    covariance *= np.outer(has_variance, has_variance)
    slopes = (
        np.linalg.pinv(covariance[:-1, :-1], _COLLINEARITY_TOLERANCE, hermitian=True)
        @ covariance[:-1, -1]
    )
    intercept = means[-1] - slopes @ means[:-1]
    return {"intercept": float(intercept), **dict(zip(PREDICTORS, slopes.tolist()))}


def compare_with_expected(
    counties: DataFrame, coefficients: dict[str, float]
) -> DataFrame:
    """Compute each county's expected supply and `supply_ratio`; below 1 means fewer than expected."""
    effects = (log(name) * coefficients[name] for name in PREDICTORS)
    expected = exp(sum(effects, lit(coefficients["intercept"])))
    return counties.select(
        "county_fips",
        "provider_count",
        expected.alias("expected_plus_one"),
        ((col("provider_count") + 1) / expected).alias("supply_ratio"),
    )
