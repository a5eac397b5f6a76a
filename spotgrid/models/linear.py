"""Weighted ridge regression in a single aggregation."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

_RIDGE_PENALTY = 1e-4


def fit_linear(
    training: DataFrame, features: list[Column], target: Column, weight: Column
) -> Column:
    """Regress ``target`` on ``features`` without an intercept and return the prediction column.

    Only the small cross-product matrix is collected to the driver. The result is a plain column expression,
    so prediction is just a projection. Null features are treated as 0, and the prediction is 0 if there
    are no training rows.
    """
    features = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    terms = [term.alias(f"x{index}") for index, term in enumerate([*features, target])]
    samples = training.select(*terms, weight.alias("weight")).dropna()
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = samples.selectExpr(
        *(f"coalesce(sum(weight * x{i} * x{j}), 0)" for i, j in index_pairs)
    ).first()

    cross_products = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        cross_products[i, j] = cross_products[j, i] = total
    gram = cross_products[:-1, :-1]
    moments = cross_products[:-1, -1]
    coefficients = np.linalg.lstsq(
        gram + _RIDGE_PENALTY * np.diag(gram.diagonal()), moments
    )[0]
    # Rounding removes floating-point noise from the summation order, so the same data gives the same model.
    return sum(
        feature * float(coefficient)
        for feature, coefficient in zip(features, coefficients.round(6))
    )
