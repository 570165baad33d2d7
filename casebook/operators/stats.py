"""Sketches and fits that scale with the data.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog++), which combine partially on every
task, so a key holding a third of the rows costs no more memory than any
other.  Least squares uses Spark's streaming moment aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1/accuracy; 1/10000 is well
# inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch; 2% keeps nearly
# every group within 5%.
DISTINCT_RSD = 0.02


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group: exact count of non-NULL ``value`` and approximate quantiles.

    Every reported quantile is one of the group's values.  Quantiles are
    NULL when the group has no value.
    """
    probs = list(quantiles.values())
    stats = df.groupBy(*group).agg(
        F.count(value).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    value_type = df.schema[value].dataType
    return stats.select(
        *group,
        count_name,
        *[F.col("_q")[i].cast(value_type).alias(name) for i, name in enumerate(quantiles)],
    )


def least_squares(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group, the ordinary least-squares line ``y ~ intercept + slope * x``.

    Uses rows where both are non-NULL; ``n`` counts them and a group without
    any still gets a row.  ``slope`` and ``intercept`` are NULL when fewer
    than two rows remain or ``x`` does not vary; ``r2`` is NULL then and
    also when ``y`` does not vary.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    moments = df.groupBy(*group).agg(
        F.count(xs).alias("n"),
        F.var_pop(xs).alias("_vx"),
        F.var_pop(ys).alias("_vy"),
        F.covar_pop(xs, ys).alias("_cxy"),
        F.avg(xs).alias("_mx"),
        F.avg(ys).alias("_my"),
    )
    fits = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fits, F.col("_cxy") / F.col("_vx"))
    return moments.select(
        *group,
        "n",
        slope.alias("slope"),
        F.when(fits, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fits & (F.col("_vy") > 0),
               F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )
