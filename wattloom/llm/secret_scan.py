"""Detect credentials and classify them as examples or live by owner count. No Python runs on executors.

A value shared by many unrelated owners was copied from documentation. A random-looking value with a
single owner is probably a live credential, however many of their repositories contain it. Candidates
are hashed during the scan, so no plaintext secret is shuffled or written.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.corpus import checkpoint_to_scratch, select_texts
from wattloom.operators.skew import salted_join


class SecretRule(NamedTuple):
    """A detection regex whose capture ``group`` holds the secret and must end where the match ends.

    High-confidence (``certain``) matches are always reported; others only when classified as live.
    """

    pattern: str
    group: int
    min_length: int
    certain: bool


RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        True,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{16,}", 0, 20, True),
    "hex": SecretRule("[0-9a-f]{24,}", 0, 24, True),
    "login": SecretRule(r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 6, False),
    "opaque": SecretRule("[A-Za-z0-9+_-]{20,}", 0, 20, False),
}
# Substrings that identify placeholder values.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|redacted|password|your[_-]|xxxx|123456|[$<{]"
MIN_DISTINCT_CHARACTERS = 6
# Minimum digit/letter transitions in an opaque token, to exclude long words and identifiers.
MIN_ALTERNATIONS = 3


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return every candidate matching ``RULES``, with corpus-wide owner and repository counts for its value.

    Returns ``doc_id``, ``kind``, ``start``, ``end``, ``secret_hash``, ``match_start``,
    ``n_repositories``, ``n_owners``, ``verdict`` and ``reported``. The verdict is 'example' for at least
    ``min_example_owners`` owners, else 'placeholder' if the value doesn't look random, else 'live' for
    one owner and 'shared' for several. High-confidence (``certain``) matches are always reported;
    others only if they are live and don't overlap a high-confidence match.

    ``start`` and ``end`` are the value's zero-based code point offsets (end exclusive). The full match
    spans ``match_start`` to ``end``, so it includes any prefix, such as ``token=``.

    Matches of each kind are leftmost and non-overlapping. Null and empty texts have no matches. Null
    owners count as one owner, and null repositories as one repository. See :mod:`wattloom.llm` for
    input edge cases.
    """
    texts = select_texts(
        docs, owner=F.xxhash64(owner), repository=F.xxhash64(repository)
    )
    candidates = checkpoint_to_scratch(_extract_candidates(texts), "secret-candidates")
    by_owner = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
    )
    counts = by_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )

    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = salted_join(
        candidates, counts, ["secret_hash"], "doc_id", "inner"
    ).withColumn("verdict", verdict)
    reported = F.expr("certain OR (verdict = 'live' AND NOT overlaps_certain)").alias(
        "reported"
    )
    match_columns = "doc_id", "kind", "start", "end", "secret_hash", "match_start"
    return classified.select(
        *match_columns, "n_repositories", "n_owners", "verdict", reported
    )


def _matches(kind: str, rule: SecretRule) -> Column:
    """Build an array of a rule's matches, each with its value, length and end offset relative to the previous end."""
    matches = F.col(f"{kind}_matches")

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(F.concat(match, F.lit("@")), rule.pattern, rule.group)
            if rule.group
            else match
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(rule.certain).alias("certain"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.when(F.length(value) >= rule.min_length, value).alias("value"),
        )

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
    ).otherwise(F.array())


def _extract_candidates(texts: DataFrame) -> DataFrame:
    match_columns = {
        f"{kind}_matches": F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        for kind, rule in RULES.items()
    }
    matches = F.concat(*[_matches(kind, rule) for kind, rule in RULES.items()])
    exploded = texts.withColumns(match_columns).select(
        "doc_id", "owner", "repository", F.posexplode(matches).alias("turn", "match")
    )

    value = F.col("match.value")
    has_diverse_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    has_alternations = (
        F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) >= MIN_ALTERNATIONS
    )
    hashed = exploded.select(
        "*",
        "match.*",
        F.length(value).alias("length"),
        F.sha2(value, 256).alias("secret_hash"),
        (
            has_diverse_chars
            & ~value.rlike(PLACEHOLDER_PATTERN)
            & ((F.col("match.kind") != "opaque") | has_alternations)
        ).alias("looks_random"),
    ).drop("match", "value")

    match_window = Window.partitionBy("doc_id", "kind").orderBy("turn")
    spans = (
        hashed.repartition("doc_id")
        .withColumn("end", F.sum("advance").over(match_window))
        .dropna(subset="secret_hash")
    )
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    spans = spans.withColumn("match_start", F.col("end") - F.col("match_length"))
    doc_window = Window.partitionBy("doc_id")
    max_prev_end = F.max(F.when(F.col("certain"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(F.col("certain"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_prev_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return spans.withColumn("overlaps_certain", overlaps).drop(
        "turn", "advance", "length", "match_length"
    )
