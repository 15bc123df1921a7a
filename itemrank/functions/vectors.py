"""Column expressions for feature vectors stored as arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimensionality of the vectors supplied by the site's external model.
SUPPLIED_DIMENSIONS = 32


def is_valid_vector(
    features: Column | str = "features", dimensions: int = SUPPLIED_DIMENSIONS
) -> Column:
    """Return true for a non-zero vector of ``dimensions`` finite elements, and false or null otherwise."""
    # Without a match, array_contains returns null if any element is null, so this rejects both NaNs and nulls.
    no_nan_or_null = ~F.array_contains(features, math.nan)
    max_abs = F.greatest(F.array_max(features), -F.array_min(features))
    return (
        (F.size(features) == dimensions) & no_nan_or_null & ~max_abs.isin(0.0, math.inf)
    )


def length(features: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def dot(left: str, right: str, dim_slice: slice) -> Column:
    """Compute the dot product of two columns over ``dim_slice`` in double precision, unrolled for Spark codegen."""
    return F.expr(
        " + ".join(
            f"double({left}[{i}]) * {right}[{i}]"
            for i in range(dim_slice.start, dim_slice.stop)
        )
    )
