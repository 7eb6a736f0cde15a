"""Minimum covariance determinant (MCD) estimation per cohort, implemented in pure Spark SQL.

Runs the concentration step (C-step) of Rousseeuw and Van Driessen (1999) from a deterministic initial
estimate, with ridge regularization as in Boudt et al. (2020). Input points have a ``doc_id``, a
``cohort`` and features ``x0, x1, ...``. An estimate consists of a location ``m0, m1, ...`` and the
Cholesky factor ``l0_0, l1_0, ...`` of its covariance matrix. Only sums are shuffled and estimates stay
in a DataFrame, so neither cohort size nor the number of cohorts is limited.
"""

from collections.abc import Sequence
from functools import reduce
from math import exp, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.corpus import join_group_lookup, checkpoint_to_scratch

# Bins per unit of log1p(squared distance). Points in the same bin enter the support subset together.
DISTANCE_BINS_PER_UNIT = 64
# A cohort has converged once an iteration reduces its log-determinant by less than this.
TOLERANCE = 0.01
# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom using its power series."""
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def fit_cohorts(
    points: DataFrame, ridges: Sequence[float], support_fraction: float
) -> DataFrame:
    """Fit each cohort's location and covariance on the most concentrated ``support_fraction`` of its points.

    Each feature's squared ridge is added to its variance. This gives the determinant a lower bound,
    which guarantees termination and handles duplicate points and constant features.
    """
    active = checkpoint_to_scratch(_initial_estimate(points, ridges), "estimates")
    converged = []
    while n_active := active.count():
        joined = join_group_lookup(points, active, "cohort", n_groups=n_active)
        updated = checkpoint_to_scratch(
            _concentration_step(joined, ridges, support_fraction), "estimates"
        )
        converged.append(updated.filter("NOT improved"))
        active = updated.filter("improved")
    return reduce(DataFrame.unionByName, converged, active).drop("improved")


def with_squared_distance(df: DataFrame, n_features: int) -> DataFrame:
    """Add the squared Mahalanobis distance of each row's point from the estimate in the same row."""
    for i in range(n_features):
        solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        df = df.selectExpr("*", f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}")
    return df.selectExpr(
        "*",
        " + ".join(f"z{i} * z{i}" for i in range(n_features)) + " AS squared_distance",
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _initial_estimate(points: DataFrame, ridges: Sequence[float]) -> DataFrame:
    """Initialize from medians and IQRs. Rounding limits the distinct values that exact percentiles must buffer."""
    axes = range(len(ridges))
    quartiles = [
        F.expr(f"percentile(rint(x{i} * 256) / 256, array(0.25, 0.5, 0.75)) AS q{i}")
        for i in axes
    ]
    scales = [f"hypot((q{i}[2] - q{i}[0]) / {NORMAL_IQR}D, {ridges[i]}D)" for i in axes]
    cholesky = [
        f"{scales[i] if i == j else '0D'} AS l{i}_{j}"
        for i, j in _lower_triangle_indices(len(ridges))
    ]
    columns = [
        *(f"q{i}[1] AS m{i}" for i in axes),
        *cholesky,
        "double('inf') AS log_determinant",
        "true AS improved",
    ]
    return points.groupBy("cohort").agg(*quartiles).selectExpr("cohort", *columns)


def _concentration_step(
    df: DataFrame, ridges: Sequence[float], support_fraction: float
) -> DataFrame:
    """Run one C-step: bin points by distance from the current estimate and refit on the nearest bins."""
    n_features = len(ridges)
    moments = {"n": "1"} | {f"s{i}": f"x{i}" for i in range(n_features)}
    moments |= {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(n_features)
    }
    bin_id = F.floor(F.log1p("squared_distance") * DISTANCE_BINS_PER_UNIT).alias(
        "shell"
    )
    bins = with_squared_distance(df, n_features).groupBy(
        "cohort", F.col("log_determinant").alias("previous"), bin_id
    )
    bins = bins.agg(
        *[F.expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    )
    preceding_fraction = "(sum(n) OVER (PARTITION BY cohort ORDER BY shell) - n) / sum(n) OVER (PARTITION BY cohort)"
    subset = bins.withColumn("nearer", F.expr(preceding_fraction)).filter(
        F.col("nearer") < support_fraction
    )
    sums = subset.groupBy("cohort", "previous").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in moments]
    )

    # Consistency correction: a truncated normal distribution has lower variance than the full one.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )

    def build_residual_sql(i: int, j: int) -> str:
        covariance = f"{consistency_factor}D * (s{i}_{j} / n - s{i} / n * s{j} / n)"
        return covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

    for j in range(n_features):
        pivot = f"sqrt({build_residual_sql(j, j)} + {ridges[j] ** 2}D)"
        below_diagonal = [
            f"({build_residual_sql(i, j)}) / {pivot} AS l{i}_{j}"
            for i in range(j + 1, n_features)
        ]
        sums = sums.selectExpr("*", f"{pivot} AS l{j}_{j}", *below_diagonal)
    log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in range(n_features))
    return sums.selectExpr(
        "cohort",
        *[f"s{i} / n AS m{i}" for i in range(n_features)],
        *[f"l{i}_{j}" for i, j in _lower_triangle_indices(n_features)],
        f"{log_determinant} AS log_determinant",
        f"{log_determinant} < previous - {TOLERANCE}D AS improved",
    )
