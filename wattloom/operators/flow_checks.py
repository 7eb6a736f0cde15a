"""Validate the flow definitions deployed at each site.

``parse_definitions`` parses the file bodies, and every check runs on its output. Cross-file checks
scan that output more than once, so materialize it first.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.definitions import (
    NAME_PATTERNS,
    TEMPLATE_OPENING,
    parse_definition,
    extract_referenced_names,
    find_plaintext_secrets,
    redact_secrets,
)
from wattloom.functions.numbers import column
from wattloom.operators.skew import broadcast_if_small, salted_join, with_neighbours
from wattloom.operators.table_checks import ERROR, WARNING

EXPECTED_NAMESPACE = "metering"
CONVENTIONS = ("id_is_not_file_name", "nothing_to_run", "never_started")

# Every check propagates these columns to avoid joining findings back to their files.
_FILE_COLUMNS = ("file_id", "site_id", "file_path")


def parse_definitions(files: DataFrame, syntax: str = "json") -> DataFrame:
    """Parse each file body into the fields the checks need. Secrets are recorded by line number, not by value."""
    return files.withColumn("reading", parse_definition("body", syntax)).select(
        *_FILE_COLUMNS,
        "reading.*",
        *[extract_referenced_names("body", kind).alias(kind) for kind in NAME_PATTERNS],
        find_plaintext_secrets("body").alias("secrets"),
    )


def _if_parsed(value: Column | str) -> Column:
    return F.when(F.isnotnull("outline"), column(value))


def find_structure_errors(
    definitions: DataFrame, namespace: str = EXPECTED_NAMESPACE
) -> DataFrame:
    """Find files that fail to parse, lack a required field or declare the wrong namespace."""
    conditions = {
        "unparsable": F.isnull("outline"),
        "missing_id": ~F.col("outline.has_id"),
        "missing_namespace": ~F.col("outline.has_namespace"),
        "missing_tasks": ~F.col("outline.has_tasks") & ~F.col("outline.has_inputs"),
        "wrong_namespace": F.col("outline.namespace") != namespace,
    }
    detail = F.when(
        F.col("check_name") == "wrong_namespace", F.col("outline.namespace")
    )
    return _explode_violations(definitions, conditions).select(
        *_FILE_COLUMNS, "check_name", detail.alias("detail")
    )


def find_convention_violations(
    definitions: DataFrame, conventions: Collection[str] = CONVENTIONS
) -> DataFrame:
    """Find parsed files that violate the selected conventions for file names, tasks and triggers.

    A file must be named after its flow id, like ``load.json`` or, with an ordering prefix, ``010_load.json``.
    A flow with inputs needs no trigger, because its callers start it.
    """
    if unknown := set(conventions) - set(CONVENTIONS):
        raise ValueError(f"unknown conventions: {', '.join(sorted(unknown))}")
    file_stem = F.regexp_replace(
        F.substring_index("file_path", "/", -1), r"\A[0-9]++_|\.[^.]*+\z", ""
    )
    conditions = {
        "id_is_not_file_name": F.col("outline.flow_id") != file_stem,
        "nothing_to_run": F.col("outline.n_tasks") == 0,
        "never_started": ~F.col("outline.has_triggers") & ~F.col("outline.has_inputs"),
    }
    enabled_conditions = {
        check: condition & F.lit(check in conventions)
        for check, condition in conditions.items()
    }
    return _explode_violations(definitions, enabled_conditions).select(
        *_FILE_COLUMNS, "check_name"
    )


def _explode_violations(
    definitions: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    failed_checks = F.array(
        *[F.when(condition, check) for check, condition in conditions.items()]
    )
    return definitions.withColumn("check_name", F.explode(failed_checks)).filter(
        F.isnotnull("check_name")
    )


def find_duplicate_ids(definitions: DataFrame) -> DataFrame:
    """Find files that duplicate the flow id of an earlier file (in path order) at the same site."""
    flow_files = definitions.select(
        "site_id", "outline.flow_id", "file_path", "file_id"
    ).dropna(subset="flow_id")
    ordered = with_neighbours(
        flow_files, ["site_id", "flow_id"], ["file_path", "file_id"]
    )
    return ordered.filter(F.isnotnull("previous.file_id")).select(
        *_FILE_COLUMNS,
        "flow_id",
        F.col("previous.file_id").alias("previous_file_id"),
        F.col("first.file_id").alias("first_file_id"),
    )


def find_undefined_subflows(definitions: DataFrame) -> DataFrame:
    """Find calls to subflows that the site doesn't define. Templated targets can't be checked."""
    calls = definitions.select(
        *_FILE_COLUMNS, F.explode("outline.subflows").alias("flow_id")
    )
    static_calls = calls.filter(~F.col("flow_id").contains(TEMPLATE_OPENING))
    defined_flows = definitions.select("site_id", "outline.flow_id").dropna().distinct()
    unmatched_calls = salted_join(
        static_calls, defined_flows, ["site_id", "flow_id"], "file_id", "left_anti"
    )
    return unmatched_calls.select(*_FILE_COLUMNS, F.col("flow_id").alias("target_id"))


def _find_id_errors(definitions: DataFrame) -> DataFrame:
    """Combine ``find_duplicate_ids`` and ``find_undefined_subflows`` in one join to each id's first definition."""
    flow_files = definitions.select(
        "site_id", "outline.flow_id", F.struct("file_path", "file_id").alias("holder")
    )
    first_files = (
        flow_files.dropna(subset="flow_id")
        .groupBy("site_id", "flow_id")
        .agg(F.min("holder").alias("first"))
    )
    flow_ids = F.concat(F.array("outline.flow_id"), "outline.subflows")
    references = definitions.select(
        *_FILE_COLUMNS, F.posexplode(flow_ids).alias("turn", "flow_id")
    ).dropna(subset="flow_id")
    is_declaration = F.col("turn") == 0
    static_references = references.filter(
        is_declaration | ~F.col("flow_id").contains(TEMPLATE_OPENING)
    )
    joined = salted_join(
        static_references, first_files, ["site_id", "flow_id"], "file_id", "left"
    )
    duplicate_message = F.format_string(
        "%s is also the id of %s", "flow_id", "first.file_path"
    )
    return joined.filter(
        F.isnull("first")
        | (is_declaration & (F.col("first.file_id") != F.col("file_id")))
    ).select(
        *_FILE_COLUMNS,
        F.when(is_declaration, "duplicate_id")
        .otherwise("unknown_subflow")
        .alias("check_name"),
        F.when(is_declaration, duplicate_message)
        .otherwise(F.col("flow_id"))
        .alias("detail"),
    )


def validate_template_references(
    definitions: DataFrame, known_names: DataFrame
) -> DataFrame:
    """Classify each reference: 'ok' if known, an error for an unknown file, a warning for an unknown key."""
    kinds = [
        F.struct(F.lit(kind).alias("name_kind"), F.col(kind).alias("names"))
        for kind in NAME_PATTERNS
    ]
    references = definitions.select(
        *_FILE_COLUMNS, F.inline(_if_parsed(F.array(*kinds)))
    )
    references = references.withColumn("referenced_name", F.explode("names"))
    lookup = known_names.select(
        "name_kind",
        F.col("known_name").alias("referenced_name"),
        F.lit("ok").alias("ok"),
    )
    severity = F.coalesce(
        "ok", F.when(F.col("name_kind") == "sql_file", ERROR).otherwise(WARNING)
    )
    return references.join(
        broadcast_if_small(lookup), ["name_kind", "referenced_name"], "left"
    ).select(*_FILE_COLUMNS, "name_kind", "referenced_name", severity.alias("severity"))


def plain_secrets(definitions: DataFrame) -> DataFrame:
    """Find lines that contain a plaintext password or secret."""
    return definitions.select(*_FILE_COLUMNS, F.inline(_if_parsed("secrets")))


def diff_deployments(definitions: DataFrame, known_names: DataFrame) -> DataFrame:
    """Compare expected and deployed flows per site, returning the missing and unexpected ones."""
    flows = known_names.filter(F.col("name_kind") == "flow_id").withColumnRenamed(
        "known_name", "flow_id"
    )
    # A site with no flows is missing every expected one, so the result can be as large as this cross join.
    expected = (
        definitions.select("site_id").distinct().crossJoin(broadcast_if_small(flows))
    )
    deployed = definitions.select(
        "site_id", "outline.flow_id", F.lit(True).alias("is_deployed")
    ).dropna()
    flow_status = (
        expected.unionByName(deployed, allowMissingColumns=True)
        .groupBy("site_id", "flow_id")
        .agg(
            F.max("is_required").alias("is_required"),
            F.max("is_deployed").alias("is_deployed"),
        )
    )
    return flow_status.filter(F.isnull("is_required") | F.isnull("is_deployed")).select(
        "site_id",
        "flow_id",
        F.when(F.col("is_deployed"), "unexpected")
        .otherwise("missing")
        .alias("difference"),
        F.when(~F.col("is_required"), WARNING).otherwise(ERROR).alias("severity"),
    )


def run_all_checks(
    definitions: DataFrame,
    known_names: DataFrame,
    namespace: str = EXPECTED_NAMESPACE,
    conventions: Collection[str] = (),
) -> DataFrame:
    """Union the findings of all per-file checks in a common schema. Violations of ``conventions`` are errors."""

    def to_findings(
        df: DataFrame, check: Column, severity: Column, detail: Column
    ) -> DataFrame:
        return df.select(
            *_FILE_COLUMNS,
            check.alias("check_name"),
            severity.alias("severity"),
            detail.alias("detail"),
        )

    error = F.lit(ERROR)
    check = F.col("check_name")
    is_parsed = F.isnotnull("outline")
    unknown_names = validate_template_references(definitions, known_names).filter(
        F.col("severity") != "ok"
    )
    secret_message = F.format_string("%s on line %d", "secret_word", "line_no")
    findings = (
        to_findings(
            definitions.filter(~is_parsed), F.lit("unparsable"), error, F.col("problem")
        )
        .union(
            to_findings(
                find_structure_errors(definitions.filter(is_parsed), namespace),
                check,
                error,
                F.col("detail"),
            )
        )
        .union(to_findings(_find_id_errors(definitions), check, error, F.col("detail")))
        .union(
            to_findings(
                unknown_names,
                F.expr("'unknown_' || name_kind"),
                F.col("severity"),
                F.col("referenced_name"),
            )
        )
        .union(
            to_findings(
                plain_secrets(definitions),
                F.lit("plain_secret"),
                F.lit(WARNING),
                secret_message,
            )
        )
    )
    if conventions:
        findings = findings.union(
            to_findings(
                find_convention_violations(definitions, conventions),
                check,
                error,
                F.lit(None),
            )
        )
    # A reference with an unclosed quote captures the following lines, which may contain secrets.
    return findings.withColumn("detail", redact_secrets("detail"))


def summarize_by_file(definitions: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each file's parse status and its error and warning counts."""
    files = definitions.select("file_id", "site_id", "parse_status", "error_line")
    combined = files.unionByName(
        findings.select("file_id", "site_id", "severity"), allowMissingColumns=True
    )
    return combined.groupBy("file_id", "site_id").agg(
        F.max("parse_status").alias("parse_status"),
        F.max("error_line").alias("error_line"),
        F.count_if(F.col("severity") == ERROR).alias("n_errors"),
        F.count_if(F.col("severity") == WARNING).alias("n_warnings"),
    )


def summarize_by_site(file_summaries: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_by_file`` per site. A site passes if it has no errors."""
    return file_summaries.groupBy("site_id").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("n_errors") > 0).alias("n_bad_files"),
        F.sum("n_errors").alias("n_errors"),
        F.sum("n_warnings").alias("n_warnings"),
        (F.sum("n_errors") == 0).alias("passed"),
    )
