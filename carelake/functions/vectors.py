"""Column expressions for embeddings stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.numbers import is_finite

DIMENSIONS = 32


def is_valid_embedding(vector: Column | str) -> Column:
    """Check that an embedding is a non-zero vector with exactly DIMENSIONS finite elements."""
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    is_complete = (F.array_size(vector) == DIMENSIONS) & (
        F.array_size(F.array_compact(vector)) == DIMENSIONS
    )
    return is_complete & is_finite(max_abs) & (max_abs > 0)


def l2_normalize(vector: Column) -> Column:
    """Scale a valid embedding to unit length, in double precision."""
    doubles = vector.cast("array<double>")
    return F.aggregate(
        doubles,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform(
            doubles, lambda x: F.try_divide(x, F.sqrt(squared_norm))
        ),
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a - b),
        F.lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )
