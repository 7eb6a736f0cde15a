"""Parse job definitions and extract the metadata that the validation checks need."""

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

try:
    import yaml
except ImportError:
    yaml = None

# Syntax for subflow calls, template expressions, and references to SQL files or key-value store keys.
SUBFLOW_SUFFIX = ".Subflow"
TEMPLATE_OPENING = "{{"
NAME_PATTERNS = {"sql_file": r"read\('([^']+)'\)", "kv_key": r"kv\('([^']+)'\)"}

# Patterns for a hardcoded password or secret, and for the markers that identify a line as templated.
SECRET_PATTERN = r"""(?i)(password|secret)(?="?:[ \t]*+["']?[A-Za-z0-9])"""
TEMPLATE_PATTERN = r"(?i:\{\{|kv\()"

_TOP_LEVEL_KEYS = ("id", "namespace", "tasks", "inputs", "triggers")
_OUTLINE_TYPE = pa.struct(
    [
        *[(f"has_{key}", pa.bool_()) for key in _TOP_LEVEL_KEYS],
        ("n_tasks", pa.int32()),
        ("flow_id", pa.string()),
        ("namespace", pa.string()),
        ("subflows", pa.list_(pa.string())),
    ]
)
_PARSE_RESULT_TYPE = pa.struct(
    {
        "parse_status": pa.string(),
        "error_line": pa.int32(),
        "problem": pa.string(),
        "outline": _OUTLINE_TYPE,
    }
)
_WHITESPACE = " \t\r\n"


class DefinitionSyntaxError(ValueError):
    """A syntax error with its reason and line number. Never quotes the source text, which may contain a secret."""

    def __init__(self, reason: str, line: int | None):
        super().__init__(f"{reason} on line {line}" if line else reason)
        self.line = line


def extract_referenced_names(body: str, reference_type: str) -> Column:
    """Extract all referenced names of the given type from the raw text, including duplicates."""
    return F.regexp_extract_all(body, F.lit(NAME_PATTERNS[reference_type]), 1)


def find_plaintext_secrets(body: str) -> Column:
    """Return the ``line_no`` and ``secret_word`` of each plaintext secret. The value is never extracted."""

    def find_line_matches(line: Column, line_index: Column) -> Column:
        # A match followed by a template marker on the same line is exempt, so only search after the last marker.
        literal_part = F.regexp_replace(line, rf"(?s)\A.*{TEMPLATE_PATTERN}", "")
        return F.transform(
            F.regexp_extract_all(literal_part, F.lit(SECRET_PATTERN), 1),
            lambda keyword: F.struct(
                (line_index + 1).alias("line_no"), F.lower(keyword).alias("secret_word")
            ),
        )

    return F.when(
        F.col(body).rlike(SECRET_PATTERN),
        F.flatten(F.transform(F.split(body, "\n"), find_line_matches)),
    )


def redact_secrets(text_col: str) -> Column:
    """Redact everything after the colon that follows a password or secret key."""
    return F.regexp_replace(text_col, r'(?is)((?:password|secret)"?:).*', "$1 [hidden]")


def get_decoder(syntax: str) -> Callable[[str], object]:
    """Return a strict 'json' or 'yaml' decoder that raises ``DefinitionSyntaxError`` on invalid input."""
    if syntax == "yaml" and yaml is None:
        raise ImportError("reading YAML needs the PyYAML package")
    return {"json": _decode_json, "yaml": _decode_yaml}[syntax]


def parse_definition(body: str, syntax: str = "json") -> Column:
    """Parse a body strictly as one JSON or YAML object, returning its ``outline`` or an error in ``problem``.

    ``parse_status`` is 'ok', 'not_object', 'empty' or 'syntax'. For 'syntax', ``error_line`` is the line
    where the text stops being a valid document prefix. Parsing runs in a Python UDF because Spark's
    JSON functions ignore trailing text and can't search to arbitrary depth.
    """
    decode = get_decoder(syntax)

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_body(body or "", decode) for body in bodies.to_pylist()],
            _PARSE_RESULT_TYPE,
        )

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(
        parse_batch, from_arrow_type(_PARSE_RESULT_TYPE)
    ).asNondeterministic()(body)


def _parse_body(body: str, decode: Callable[[str], object]) -> tuple:
    if not body.strip(_WHITESPACE):
        return "empty", None, "the file is empty", None
    try:
        document = decode(body)
    except DefinitionSyntaxError as error:
        return "syntax", error.line, str(error), None
    if not isinstance(document, dict):
        return (
            "not_object",
            None,
            "the file holds a list or a single value, not an object",
            None,
        )
    tasks = document.get("tasks")
    outline = (
        *[key in document for key in _TOP_LEVEL_KEYS],
        len(tasks) if isinstance(tasks, list) else 0,
        _sanitise_string(document.get("id")) or None,
        _sanitise_string(document.get("namespace")) or None,
        list(_find_subflow_targets(document)),
    )
    return "ok", None, None, outline


def _decode_yaml(body: str):
    try:
        return yaml.safe_load(body)
    except (yaml.YAMLError, RecursionError, ValueError) as error:
        mark = getattr(error, "problem_mark", None)
        raise DefinitionSyntaxError("invalid YAML", mark and mark.line + 1) from None


def _decode_json(body: str):
    try:
        return _scan_json(body)
    except json.JSONDecodeError as error:
        error_pos = error.pos
        if "trailing comma" in error.msg:
            # The comma could still be followed by a value, so report the error at the closing bracket.
            error_pos = len(body) - len(body[error_pos + 1 :].lstrip(_WHITESPACE))
        raise DefinitionSyntaxError(
            re.sub("( starting)? at$", "", error.msg),
            body.count("\n", 0, error_pos) + 1,
        ) from None
    except ValueError:
        # Rejecting NaN and Infinity gives no error position. Reparse with an invalid token in their place to get one.
        return _decode_json(body.replace("NaN", "?").replace("Infinity", "?"))


def _scan_json(body: str):
    # Numeric values are unused, so parse integers as floats to allow any length; int() rejects NaN and Infinity.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
    try:
        return decoder.decode(body)
    except RecursionError:
        # The C scanner's recursion limit is fixed; fall back to the pure Python scanner, whose limit can be raised.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + 2 * len(body))
        try:
            return decoder.decode(body)
        finally:
            sys.setrecursionlimit(original_limit)


def _find_subflow_targets(document: dict) -> Iterator[str]:
    stack, visited = [document], set()
    while stack:
        node = stack.pop()
        # YAML aliases can create cycles.
        if id(node) in visited:
            continue
        visited.add(id(node))
        if isinstance(node, dict):
            target = _sanitise_string(node.get("flowId"))
            if target is not None and (
                _sanitise_string(node.get("type")) or ""
            ).endswith(SUBFLOW_SUFFIX):
                yield target
            node = node.values()
        stack += [child for child in node if isinstance(child, (dict, list))]


def _sanitise_string(value) -> str | None:
    """Escape unpaired surrogates so the string can be stored as UTF-8. Return None for non-strings."""
    return (
        value.encode(errors="backslashreplace").decode()
        if isinstance(value, str)
        else None
    )
