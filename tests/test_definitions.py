"""Validating job definitions. All passwords and broken files here are made up for the tests."""

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from wattloom.cli import main
from wattloom.jobs.validation import gate_release, validate_flows
from wattloom.operators import flow_checks
from wattloom.plans import flows, flows_sql
from wattloom.sources.catalog import FLOW_FILES
from wattloom.sources.definition_files import ReleaseError, read_definition_files


def test_warnings_pass_validation_without_leaking_secrets(spark, stocked):
    body = '{"id": "load", "namespace": "metering", "tasks": ["kv(\'NEW\')"],\n"password": "madeup42"}'
    files_df = create_df(spark, FLOW_FILES, [(1, 1, "load.json", body)])
    result = validate_flows(stocked, files_df)
    assert result.passed
    assert collect_sorted_tuples(
        result.findings, "file_path", "check_name", "severity", "detail"
    ) == [
        ("load.json", "plain_secret", "warning", "password on line 2"),
        ("load.json", "unknown_kv_key", "warning", "NEW"),
    ]
    assert "madeup42" not in str(
        collect_rows(flow_checks.parse_definitions(files_df))
        + collect_rows(result.findings)
    )


def test_reference_spanning_secret_does_not_leak_it(spark, stocked):
    body = """{"sql": "read('a.sql", "password": "madeup42", "more": "')"}"""
    findings = collect_rows(
        validate_flows(
            stocked, create_df(spark, FLOW_FILES, [(1, 1, "load.json", body)])
        ).findings
    )
    assert "a.sql" in str(findings) and "madeup42" not in str(findings)


def test_validation_fails_without_definitions(spark, stocked):
    assert not validate_flows(stocked, create_df(spark, FLOW_FILES, [])).passed


def test_all_conventions_can_be_enabled(spark, awkward_dir):
    actual_df = flows.check_flow_conventions(
        spark, awkward_dir, flow_checks.CONVENTIONS
    )
    assert_same_rows(
        actual_df, run_sql(awkward_dir, flows_sql.ALL_CONVENTION_VIOLATIONS)
    )


def test_finds_deeply_nested_subflow_calls(spark):
    body = (
        '{"then": [' * 20_000
        + '{"type": "jobs.Subflow", "flowId": "deep"}'
        + "]}" * 20_000
    )
    definitions_df = flow_checks.parse_definitions(
        create_df(spark, FLOW_FILES, [(1, 1, "deep.json", body)])
    )
    assert definitions_df.select("outline.subflows").first()[0] == ["deep"]


def test_yaml_directory_is_validated_per_site(spark, stocked, tmp_path):
    pytest.importorskip("yaml")
    parent_flow_yaml = (
        "id: load\nnamespace: home\ntasks:\n  - type: jobs.Subflow\n    flowId: fit\n"
    )
    file_contents = {
        "site=1/prod/load.yaml": parent_flow_yaml,
        "site=1/fit.yml": "id: fit\nnamespace: home\ninputs: &again [*again]\npassword: madeup42\n",
        "site=1/notes.txt": "not a definition",
        "site=2/load.yaml": parent_flow_yaml,
        "broken.yaml": "tasks: [never closed",
    }
    for name, text in file_contents.items():
        path = tmp_path / "jobs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    result = validate_flows(
        stocked, read_definition_files(spark, tmp_path / "jobs", "yaml"), "yaml", "home"
    )
    assert collect_sorted_tuples(result.sites, "site_id", "n_files", "passed") == [
        (0, 1, False),
        (1, 2, True),
        (2, 1, False),
    ]
    assert collect_sorted_tuples(result.findings, "site_id", "check_name") == [
        (0, "unparsable"),
        (1, "plain_secret"),
        (2, "unknown_subflow"),
    ]


def test_syntax_error_is_reported_on_last_line_of_valid_prefix(spark):
    expected = {
        None: ("empty", None),
        " \t\r\n": ("empty", None),
        "\n[1]\n": ("not_object", None),
        '{"NaN": "Infinity"}\n\n': ("ok", None),
        "\n\x0c": ("syntax", 2),
        '{"a": 1,\n\n}': ("syntax", 3),
        '{"a": [1,\n]\n}': ("syntax", 2),
        '{"NaN":\n-Infinity,\n"b": NaN}': ("syntax", 2),
        '{\n"a": "b\nc"}': ("syntax", 2),
        '{\n"a": tru\ne}': ("syntax", 2),
        '{\n"a": 1.\n}': ("syntax", 2),
        '{\n"a": [\n\n': ("syntax", 4),
        "{}\n\n{}\n": ("syntax", 3),
    }
    files_df = create_df(
        spark,
        FLOW_FILES,
        [(file_id, 1, "any", body) for file_id, body in enumerate(expected)],
    )
    actual = collect_sorted_tuples(
        flow_checks.parse_definitions(files_df), "file_id", "parse_status", "error_line"
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.fixture
def release(tmp_path):
    """Return a factory that writes a release with one valid definition plus any given files.

    The factory returns the paths of the jobs folder, SQL folder and key file.
    """

    def create_release(overrides: dict[str, str]) -> list[str]:
        body = """{"id": "load", "namespace": "metering", "inputs": ["read('_a/b.sql') kv('URL')"]}"""
        default_files = {
            "my jobs/load.json": body,
            "sql/_a/b.sql": "",
            "keys.json": '{"kv_keys": ["URL", "URL"]}',
        }
        for name, text in (default_files | overrides).items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_text(text)
        return [str(tmp_path / name) for name in ("my jobs", "sql", "keys.json")]

    return create_release


def test_release_gate_reports_empty_and_hidden_files_without_leaking_contents(
    warehouse, release
):
    file_contents = {
        "empty.json": "",
        "_x.json": '{\n"password": madeup42}',
        ".x.json": "[]",
        "_shared/site=2/x.json": "{",
    }
    result = gate_release(
        warehouse,
        *release({f"my jobs/{name}": text for name, text in file_contents.items()}),
    )
    assert collect_sorted_tuples(
        result.findings, "file_path", "check_name", "detail"
    ) == [
        (
            ".x.json",
            "unparsable",
            "the file holds a list or a single value, not an object",
        ),
        (
            "_shared/site=2/x.json",
            "unparsable",
            "Expecting property name enclosed in double quotes on line 1",
        ),
        ("_x.json", "unparsable", "Expecting value on line 2"),
        ("empty.json", "unparsable", "the file is empty"),
    ]
    by_file = collect_sorted_tuples(
        result.by_file(), "site_id", "n_errors", "site_passed"
    )
    assert by_file == [(0, 0, False), *[(0, 1, False)] * 3, (2, 1, False)]


def test_release_gate_enforces_only_enabled_conventions(spark, warehouse, release):
    path_options = zip(("--folder", "--sql-folder", "--key-file"), release({}))
    argv = [
        "gate-release",
        "--warehouse",
        warehouse.root,
        *(arg for option in path_options for arg in option),
    ]
    assert (main(argv), main([*argv, "--convention", "nothing_to_run"])) == (0, 1)


@pytest.mark.parametrize(
    "keys", ["", "{", "[]", "{}", '{"kv_keys": "URL"}', '{"kv_keys": ["URL", 1]}']
)
def test_rejects_invalid_key_file(warehouse, release, keys):
    with pytest.raises(ReleaseError, match="key file"):
        gate_release(warehouse, *release({"keys.json": keys}))


def test_rejects_missing_paths_and_folder_without_definitions(warehouse, release):
    paths = release({})
    for missing_path in paths:
        with pytest.raises(FileNotFoundError):
            gate_release(
                warehouse,
                *(f"{path}-absent" if path == missing_path else path for path in paths),
            )
    with pytest.raises(ReleaseError, match="holds no json definitions"):
        gate_release(warehouse, paths[1], *paths[1:])
