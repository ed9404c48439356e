"""Product-vector helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def l1_norm(vec="vector") -> Column:
    """Sum of absolute values of an array of numbers, as a double (never negative).

    This is the per-event interaction energy before weighting. It is the L1
    norm, not the Euclidean one.
    """
    return F.aggregate(_c(vec), F.lit(0.0).cast("double"), lambda acc, x: acc + F.abs(x.cast("double")))


def vector_as_array(vec="vector") -> Column:
    """An MLlib vector column as array<double>; arrays pass through unchanged."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_c(vec), "float64")
