"""Queries that validate the flow definitions deployed at each site."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.definitions import NAME_PATTERNS, SECRET_PATTERN
from wattloom.jobs import validation
from wattloom.operators import flow_checks
from wattloom.sources.catalog import FLOW_FILES, KNOWN_NAMES
from wattloom.sources.folders import materialize
from wattloom.sources.snapshot import read_snapshot
from wattloom.sources.warehouse import Warehouse


def _load_definitions(
    spark: SparkSession, data_dir: str, matching: str | None = None
) -> DataFrame:
    """Load and parse the flow files, optionally only those whose body matches the ``matching`` regex."""
    files = read_snapshot(spark, data_dir, FLOW_FILES)
    return flow_checks.parse_definitions(
        files.filter(files["body"].rlike(matching)) if matching else files
    )


def _materialize_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_definitions(spark, data_dir).select(
            "file_id", "site_id", "file_path", "outline"
        ),
        "outlines",
    )


def validate_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all per-file checks, store their findings, and return counts and pass/fail status per site."""
    return validation.validate_flows(
        Warehouse.scratch(spark, data_dir, FLOW_FILES, KNOWN_NAMES)
    ).sites


def check_flow_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find definitions that are not JSON objects, lack a required field or use the wrong namespace."""
    return flow_checks.find_structure_errors(_load_definitions(spark, data_dir)).drop(
        "file_path"
    )


def check_flow_conventions(
    spark: SparkSession,
    data_dir: str,
    conventions: Collection[str] = ("id_is_not_file_name", "nothing_to_run"),
) -> DataFrame:
    """Find definitions that have no tasks or whose ID does not match the file name.

    Add 'never_started' to ``conventions`` if flows define their own triggers instead of being triggered externally.
    """
    return flow_checks.find_convention_violations(
        _load_definitions(spark, data_dir), conventions
    )


def check_flow_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flow IDs within each site, along with the earlier files that use them."""
    return flow_checks.find_duplicate_ids(_materialize_outlines(spark, data_dir)).drop(
        "file_path"
    )


def check_subflow_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references, at any nesting depth, to subflows that are not defined at the site."""
    return flow_checks.find_undefined_subflows(
        _materialize_outlines(spark, data_dir)
    ).drop("file_path")


def check_template_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every SQL file and key-value store key that a definition references, and whether it is known."""
    definitions = _load_definitions(spark, data_dir, "|".join(NAME_PATTERNS.values()))
    return flow_checks.validate_template_references(
        definitions, read_snapshot(spark, data_dir, KNOWN_NAMES)
    ).drop("file_path")


def check_plain_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines containing a plaintext password or secret, without exposing its value."""
    return flow_checks.plain_secrets(
        _load_definitions(spark, data_dir, SECRET_PATTERN)
    ).drop("file_path")


def expected_flows_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and unexpected flows for each site."""
    known_names = read_snapshot(spark, data_dir, KNOWN_NAMES)
    return flow_checks.diff_deployments(_load_definitions(spark, data_dir), known_names)
