"""Reject texts whose statistics are outliers for their language and source. No Python runs on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.corpus import (
    WORD,
    join_group_lookup,
    checkpoint_to_scratch,
    select_texts,
)
from wattloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_cohorts,
    with_squared_distance,
)

# Character classes to count in each text.
CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *CHARACTER_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Feature expressions, made roughly normal by a log or arcsine square root transform. Each maps to a
# deviation that is tolerated even when a cohort has almost no variance, e.g. when most texts have no symbols.
OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.09,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    confidence: float = 0.999,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Compute text metrics, apply two fixed rules, and run robust multivariate outlier detection on the rest.

    ``base_failed`` flags texts with fewer than ``min_words`` words, including null and empty texts, and
    texts with more than ``max_repeat_percent`` of their words in trigrams repeated within the text. The
    rest are grouped into cohorts by ``group_by``, with null as a distinct value. A text is ``kept`` if its
    squared Mahalanobis ``distance`` from its cohort's minimum covariance determinant estimate is within the
    chi-square quantile at ``confidence``. A cohort smaller than ``min_cohort_size`` falls back to the next
    coarser level (language, then corpus); if the corpus is also too small, the distance is null and the text is kept.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance``.
    See :mod:`wattloom.llm` for input edge cases.
    """
    if min_words < 1 or not 0.5 <= support < 1 or not 0 < confidence < 1:
        raise ValueError(
            "min_words must be positive, support from 0.5 to below 1, and confidence between 0 and 1"
        )
    cohort_cols = [f"cohort{depth}" for depth in range(len(group_by), -1, -1)]
    texts = select_texts(
        docs,
        **{
            f"cohort{depth}": _cohort_key(group_by[:depth])
            for depth in range(len(cohort_cols))
        },
    )
    base_failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    metrics = checkpoint_to_scratch(
        _compute_text_metrics(texts, cohort_cols), "text-statistics"
    ).withColumn("base_failed", F.expr(base_failed_sql))
    metrics = metrics.selectExpr(
        "*",
        *[
            f"if(base_failed, NULL, {expression}) AS x{i}"
            for i, expression in enumerate(OUTLIER_FEATURES)
        ],
    )

    valid_docs = metrics.filter("NOT base_failed")
    cohort_assignments = checkpoint_to_scratch(
        _choose_cohorts(valid_docs, cohort_cols, min_cohort_size), "cohorts"
    )
    required_cohorts = checkpoint_to_scratch(
        cohort_assignments.select("cohort").distinct(), "needed-cohorts"
    )
    cohort_features = join_group_lookup(
        valid_docs.withColumn("cohort", F.explode(F.array(*cohort_cols))),
        required_cohorts,
        "cohort",
    )
    estimates = fit_cohorts(cohort_features, list(OUTLIER_FEATURES.values()), support)

    group_estimates = checkpoint_to_scratch(
        cohort_assignments.join(estimates, "cohort"), "estimates"
    )
    scored_docs = with_squared_distance(
        join_group_lookup(metrics, group_estimates, cohort_cols[0], "left"),
        len(OUTLIER_FEATURES),
    )
    is_inlier = F.coalesce(
        F.col("squared_distance")
        <= chi_square_quantile(confidence, len(OUTLIER_FEATURES)),
        F.lit(True),
    )
    is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
    return scored_docs.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept,
        F.sqrt("squared_distance").alias("distance"),
    )


def _cohort_key(columns: Sequence[str]) -> Column:
    return F.xxhash64(
        F.lit(len(columns)),
        *[part for name in columns for part in (F.isnull(name), F.col(name))],
    )


def _choose_cohorts(
    df: DataFrame, cohort_cols: list[str], min_cohort_size: int
) -> DataFrame:
    """Map each finest-grained group to its most specific ``cohort`` with at least ``min_cohort_size`` rows."""
    group_counts = df.groupBy(*cohort_cols).count()
    group_counts = group_counts.select(
        cohort_cols[0],
        "count",
        F.posexplode(F.array(*cohort_cols)).alias("width", "cohort"),
    )
    eligible_cohorts = (
        group_counts.groupBy("cohort")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_cohort_size)
    )
    return (
        group_counts.join(eligible_cohorts, "cohort")
        .groupBy(cohort_cols[0])
        .agg(F.min_by("cohort", "width").alias("cohort"))
    )


def _compute_text_metrics(texts: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` within each row to avoid shuffling words.

    Repeated trigrams are found by sorting integers that pack a trigram's hash in the high bits and its
    position in the low bits. Only trigrams with a duplicate hash are then sorted and compared as text,
    which makes the count exact.
    """
    tokenised = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    trigram_exprs = {
        "tags": """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(bigint(hash(word, words[i + 1], words[i + 2])), 32) | i))""",
        "suspects": """transform(
            filter(tags, (tag, i) ->
                shiftright(tag ^ get(tags, i - 1), 32) = 0 OR shiftright(tag ^ get(tags, i + 1), 32) = 0),
            tag -> int(tag & 4294967295))""",
        "windows": """sort_array(transform(suspects,
            i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS start)))""",
        "starts": """sort_array(filter(windows, (own, i) ->
            own.phrase = get(windows, i - 1).phrase OR own.phrase = get(windows, i + 1).phrase).start)""",
    }
    for name, expression in trigram_exprs.items():
        tokenised = tokenised.withColumn(name, F.expr(expression))
    coverage_sql = (
        "transform(starts, (start, i) -> least(3, get(starts, i + 1) - start))"
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        **{
            name: F.length(
                F.array_join(F.regexp_extract_all("text", F.lit(f"{pattern}+"), 0), "")
            )
            for name, pattern in CHARACTER_PATTERNS.items()
        },
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            f"aggregate({coverage_sql}, 0, (total, more) -> total + more)"
        ),
    }
    return tokenised.select(
        "doc_id",
        *passthrough_cols,
        *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS],
    )
