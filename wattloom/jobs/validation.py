"""Validation jobs that save findings and report pass or fail. Only error-level findings fail validation."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattloom.operators import flow_checks, table_checks
from wattloom.operators.skew import broadcast_if_small
from wattloom.sources import definition_files
from wattloom.sources.catalog import (
    FLOW_FILES,
    FLOW_FINDINGS,
    GOLD,
    GOLD_FINDINGS,
    KNOWN_NAMES,
    TIERS,
)
from wattloom.sources.folders import materialize
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldValidationResult:
    findings: DataFrame
    n_rows_by_check: dict[str, int]

    @property
    def passed(self) -> bool:
        severities = table_checks.GOLD_CHECKS
        return not any(
            n
            for check, n in self.n_rows_by_check.items()
            if severities[check] == table_checks.ERROR
        )


@dataclass(frozen=True)
class FlowVerdict:
    findings: DataFrame
    files: DataFrame

    @property
    def sites(self) -> DataFrame:
        return flow_checks.summarize_by_site(self.files)

    def by_file(self) -> DataFrame:
        """Return each file's validation result and whether its site passed."""
        sites = materialize(
            self.sites.selectExpr("site_id", "passed AS site_passed"), "sites"
        )
        return self.files.join(broadcast_if_small(sites), "site_id").select(
            *self.files.columns, "site_passed"
        )

    @property
    def passed(self) -> bool:
        """Whether every site passed. Empty input counts as a failure."""
        return bool(self.sites.selectExpr("bool_and(passed)").first()[0])


def check_gold(warehouse: Warehouse) -> GoldValidationResult:
    """Validate the gold table's values, keys and tiers, and count the failing rows per check."""
    table = warehouse.table(GOLD_FINDINGS)
    table.overwrite(
        table_checks.gold_findings(
            warehouse.table(GOLD).read(), warehouse.table(TIERS).read()
        )
    )
    findings = table.read()
    totals = dict(findings.groupBy("check_name").sum("n_rows").collect())
    result = GoldValidationResult(
        findings, {check: totals.get(check, 0) for check in table_checks.GOLD_CHECKS}
    )
    log.info(
        "gold check %s: %s",
        "passed" if result.passed else "failed",
        result.n_rows_by_check,
    )
    return result


def validate_flows(
    warehouse: Warehouse,
    files: DataFrame | None = None,
    syntax: str = "json",
    namespace: str = flow_checks.EXPECTED_NAMESPACE,
    conventions: Collection[str] = (),
    known_names: DataFrame | None = None,
) -> FlowVerdict:
    """Run all checks on job definitions. ``files`` and ``known_names`` default to the warehouse tables.

    Each file body is parsed once. Only the selected ``conventions`` affect the result.
    """
    files = warehouse.table(FLOW_FILES).read() if files is None else files
    known_names = (
        warehouse.table(KNOWN_NAMES).read() if known_names is None else known_names
    )
    definitions = materialize(
        flow_checks.parse_definitions(files, syntax), "definitions"
    )
    table = warehouse.table(FLOW_FINDINGS)
    table.overwrite(
        flow_checks.run_all_checks(definitions, known_names, namespace, conventions)
    )
    findings = table.read()
    return FlowVerdict(findings, flow_checks.summarize_by_file(definitions, findings))


def gate_release(
    warehouse: Warehouse,
    folder: str,
    sql_folder: str,
    key_file: str,
    syntax: str = "json",
    namespace: str = flow_checks.EXPECTED_NAMESPACE,
    conventions: Collection[str] = (),
    layout: definition_files.Layout = definition_files.folder_per_site,
) -> FlowVerdict:
    """Validate every definition under ``folder`` against the release's SQL files and key list.

    Raises an error if a path is missing, the key file is invalid or no definitions are found.
    """
    spark = warehouse.spark
    files = definition_files.read_definition_files(spark, folder, syntax, layout)
    known_names = materialize(
        definition_files.read_known_names(spark, sql_folder, key_file), "names"
    )
    result = validate_flows(
        warehouse, files, syntax, namespace, conventions, known_names
    )
    if result.files.isEmpty():
        raise definition_files.ReleaseError(f"{folder} holds no {syntax} definitions")
    return result
