"""P-values of the two-sample Kolmogorov-Smirnov test.

The exact p-value takes the statistic as an integer, the *gap*: the statistic multiplied by both
sample sizes. The p-value is discontinuous at these integers, so it must not be computed from a rounded fraction.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.numbers import array_sum, transform_with_scalar

# The asymptotic series needs _N_TERMS terms at z = 0.2; below that the p-value is 1 to twelve decimals.
_MIN_Z = 0.2
_N_TERMS = 24
# Above this z the exact p-value is below 1e-13, negligible at the nine decimals that are reported.
_MAX_Z = 4.0
# Number of tests per vectorised block.
_BLOCK_SIZE = 256
# Path counts at most double with each step, so they can't overflow within this many steps.
_STEPS_PER_RESCALE = 512


def limit_pvalue(statistic: Column, n_first: Column, n_second: Column) -> Column:
    """Compute Kolmogorov's asymptotic p-value for large samples: 2 * sum of (-1)^(k-1) * exp(-2 k^2 z^2)."""
    z = statistic * F.sqrt(n_first.cast("double") * n_second / (n_first + n_second))
    terms = transform_with_scalar(
        F.sequence(F.lit(1), F.lit(_N_TERMS)),
        z,
        lambda k, z: F.pow(-1.0, k - 1) * F.exp(-2.0 * k * k * z * z),
    )
    return F.when(z < _MIN_Z, 1.0).otherwise(2.0 * array_sum(terms))


def exact_pvalue(gap: Column, n_first: Column, n_second: Column) -> Column:
    """Compute the fraction of interleavings of the two samples with at least this gap; null if either is empty."""
    return F.arrow_udf(_exact_pvalue_batch, "double")(
        gap, F.least(n_first, n_second), F.greatest(n_first, n_second)
    )


def _exact_pvalue_batch(
    gaps: pa.Array, smaller: pa.Array, larger: pa.Array
) -> pa.Array:
    tests = np.column_stack([array.to_numpy() for array in (gaps, smaller, larger)])
    unique_tests, inverse_indices = np.unique(tests, axis=0, return_inverse=True)
    gap, n, m = unique_tests.T
    pvalues = np.zeros(len(unique_tests))
    # The tests remain sorted by gap, so those in a block have bands of similar width.
    rows_to_compute = np.flatnonzero(gap < _MAX_Z * np.sqrt(n * m * (n + m)))
    for start in range(0, len(rows_to_compute), _BLOCK_SIZE):
        block = rows_to_compute[start : start + _BLOCK_SIZE]
        pvalues[block] = 1.0 - _lattice_path_fraction(
            gap[block].clip(1), n[block], m[block]
        )
    return pa.array(pvalues.clip(0, 1)[inverse_indices.ravel()], mask=tests[:, 1] == 0)


def _lattice_path_fraction(gap: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Return the fraction of lattice paths from (0, 0) to (n, m) with |i*m - j*n| < gap throughout (Hodges 1958).

    After k steps, ``path_counts[i + 1]`` counts the paths that have reached (i, k - i). This is Pascal's
    triangle, with the two cells just outside the band zeroed at every step.
    """
    test_indices = np.arange(len(gap))
    path_length = n + m
    steps = np.arange(1, path_length.max() + 1)
    centre = np.minimum(steps[:, None], path_length) * n
    lower_bounds = ((centre - gap) // path_length + 1).clip(0)
    upper_bounds = (centre + gap - 1) // path_length + 2
    path_counts = np.zeros((upper_bounds.max() + 1, len(test_indices)))
    path_counts[1] = 1.0
    final_counts, log_scale = np.zeros((2, len(test_indices)))
    for step, lower, upper in zip(steps, lower_bounds, upper_bounds):
        start, stop = lower.min(), upper.max()
        path_counts[start + 1 : stop] += path_counts[start : stop - 1]
        path_counts[lower, test_indices] = path_counts[upper, test_indices] = 0.0
        if step % _STEPS_PER_RESCALE == 0:
            scale = path_counts.max(axis=0).clip(1e-300)
            path_counts /= scale
            log_scale += np.log(scale) * (step <= path_length)
        final_counts = np.where(
            step == path_length, path_counts[n + 1, test_indices], final_counts
        )
    log_total_paths = np.array(
        [math.log(math.comb(total, k)) for total, k in zip(path_length, n)]
    )
    return final_counts * np.exp(log_scale - log_total_paths)
