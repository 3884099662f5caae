"""Pearson similarity computed from additive moments.

Two rating vectors, ``a`` and ``b``, are compared over their co-ratings. Each is centred on its
overall mean rather than the mean of the co-ratings, so Spark's ``corr`` cannot be used. The
expressions read these columns:

* ``count_a``, ``total_a``, ``count_b``, ``total_b``: count and sum of all ratings in each vector;
* ``MOMENTS``: the co-ratings' count, sums, sums of squares and sum of products.

The moments are independent of the means, so they can be merged in any order and remain valid when
new ratings change a mean.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

_MOMENT_TERMS = {
    "common": "1L",
    "sum_a": "{a}",
    "sum_b": "{b}",
    "sum_aa": "{a} * {a}",
    "sum_bb": "{b} * {b}",
    "sum_ab": "{a} * {b}",
}
MOMENTS = tuple(_MOMENT_TERMS)

# Decimal scales for exact arithmetic; sums of stars use the default scale of 3.
_DECIMAL_SCALES = {"count_a": 0, "count_b": 0, "common": 0, "sum_ab": 6}


def moment_terms(stars_a: str, stars_b: str) -> dict[str, Column]:
    """Return a single co-rating's contribution to each moment."""
    return {
        name: expr(term.format(a=stars_a, b=stars_b))
        for name, term in _MOMENT_TERMS.items()
    }


def moments(stars_a: str = "stars_a", stars_b: str = "stars_b") -> list[Column]:
    """Return aggregates that compute the moments from co-ratings."""
    return [
        F.sum(term).alias(name) for name, term in moment_terms(stars_a, stars_b).items()
    ]


def merge_moments() -> list[Column]:
    """Return aggregates that sum partial moments."""
    return [F.sum(name).alias(name) for name in MOMENTS]


def centred_sums() -> dict[str, Column]:
    """Return ``sxy``, ``sxx`` and ``syy``: sums of products of deviations from the overall means.

    Neighbour selection depends on whether these are zero or positive, so floating-point error must
    not affect their sign. This holds for whole- and half-star ratings: a zero-variance vector
    subtracts equal products, which round identically, and ``sxy`` is recomputed with decimal
    arithmetic when there is a risk of catastrophic cancellation.
    """
    approx = _scaled_centred_sum_sql("a", "b")
    exact = _scaled_centred_sum_sql("a", "b", _as_decimal)
    magnitude = "abs(count_a * sum_ab * count_b)"
    sxy = f"if(abs({approx}) > 1e-9 * {magnitude} OR {magnitude} > 1e31, {approx}, coalesce({exact}, 0D))"
    return {
        "sxy": expr(f"{sxy} / count_a / count_b"),
        "sxx": expr(f"{_scaled_centred_sum_sql('a', 'a')} / count_a / count_a"),
        "syy": expr(f"{_scaled_centred_sum_sql('b', 'b')} / count_b / count_b"),
    }


def _scaled_centred_sum_sql(x: str, y: str, cast: Callable[[str], str] = str) -> str:
    """Build SQL for sum((x - mean_x) * (y - mean_y)), scaled by both counts to avoid division."""
    count_x, total_x, sum_x = (
        cast(f"{name}_{x}") for name in ("count", "total", "sum")
    )
    count_y, total_y, sum_y = (
        cast(f"{name}_{y}") for name in ("count", "total", "sum")
    )
    common = cast("common")
    sum_xy = cast(f"sum_{x}{y}")
    return f"""({count_x} * ({count_y} * {sum_xy} - {total_y} * {sum_x})
                - {total_x} * ({count_y} * {sum_y} - {total_y} * {common}))"""


def _as_decimal(column: str) -> str:
    scale = _DECIMAL_SCALES.get(column, 3)
    return f"try_cast({column} AS DECIMAL({15 + scale}, {scale}))"


def has_zero_variance() -> Column:
    """Check whether either vector's co-ratings all equal its mean, making correlation undefined."""
    return expr("sxx <= 0 OR syy <= 0")


def pearson() -> Column:
    """Compute Pearson correlation from the centred sums, or 1 if either variance is zero."""
    correlation = expr("greatest(-1D, least(1D, sxy / sqrt(sxx * syy)))")
    return when(has_zero_variance(), 1.0).otherwise(correlation)


def neighbour_weight(similarity: Column) -> Column:
    """Map similarity to a weight in (0, 1], using the reciprocal above 1 and null if <= 0."""
    return when(similarity > 1, 1 / similarity).when(similarity > 0, similarity)


def desc_rounded(column: str, decimals: int = 9) -> Column:
    """Return a descending sort key, rounded so that floating-point noise does not break ties."""
    return F.round(column, decimals).desc()
