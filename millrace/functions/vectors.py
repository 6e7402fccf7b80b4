"""Checks on fixed-length feature vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_DIMENSIONS = 12


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def invalid_reason(features: Column, label: Column, dims: int = FEATURE_DIMENSIONS) -> Column:
    """First failed check of a sample, or null when it is valid."""
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != dims, F.lit("wrong_length"))
        .when(~F.forall(features, _finite), F.lit("bad_value"))
        .when(label.isNotNull() & ~label.isin(0, 1), F.lit("bad_label"))
    )


def valid_features(features: Column, dims: int = FEATURE_DIMENSIONS) -> Column:
    """Vector present, of the right length, every element finite."""
    return features.isNotNull() & (F.size(features) == dims) & F.forall(features, _finite)
