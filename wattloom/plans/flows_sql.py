"""DuckDB reference SQL for the flow definition checks."""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them explicitly outside string literals.
_PARSED = r"""
parsed AS MATERIALIZED (
    SELECT * FROM flow_files
    WHERE json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{')
      AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
),
members AS (
    SELECT file_id, site_id, file_path, node.parent AS holder, node.path = '$' AS is_top, node.key,
           CASE WHEN node.type = 'VARCHAR' THEN node.value ->> '$' END AS text,
           json_array_length(node.value) AS n_items
    FROM parsed, json_tree(body) node
    QUALIFY row_number() OVER (PARTITION BY file_id, node.parent, node.key ORDER BY node.id DESC) = 1
),
ids AS (SELECT file_id, site_id, file_path, text AS flow_id FROM members WHERE is_top AND key = 'id' AND text <> '')
"""

CHECK_FLOW_STRUCTURE = f"""
WITH {_PARSED}
SELECT file_id, site_id, 'unparsable' AS check_name, NULL::VARCHAR AS detail
FROM flow_files ANTI JOIN parsed USING (file_id)
UNION ALL (
    SELECT file_id, site_id, unnest(['missing_id', 'missing_namespace', 'missing_tasks']), NULL FROM parsed
    EXCEPT
    SELECT file_id, site_id, 'missing_' || if(key = 'inputs', 'tasks', key), NULL FROM members WHERE is_top
)
UNION ALL
SELECT file_id, site_id, 'wrong_namespace', text
FROM members WHERE is_top AND key = 'namespace' AND text NOT IN ('', 'metering')
"""

ALL_CONVENTION_VIOLATIONS = f"""
WITH {_PARSED},
tops AS (SELECT * FROM members WHERE is_top)
SELECT file_id, site_id, file_path, 'id_is_not_file_name' AS check_name
FROM ids WHERE flow_id <> regexp_replace(parse_filename(file_path, true, 'forward_slash'), '^[0-9]+_', '')
UNION ALL
SELECT file_id, site_id, file_path, 'nothing_to_run'
FROM parsed ANTI JOIN (FROM tops WHERE key = 'tasks' AND n_items > 0) USING (file_id)
UNION ALL
SELECT file_id, site_id, file_path, 'never_started'
FROM parsed ANTI JOIN (FROM tops WHERE key IN ('triggers', 'inputs')) USING (file_id)
"""

CHECK_FLOW_CONVENTIONS = (
    f"SELECT * FROM ({ALL_CONVENTION_VIOLATIONS}) WHERE check_name <> 'never_started'"
)

CHECK_FLOW_DUPLICATE_IDS = f"""
WITH {_PARSED}
SELECT file_id, site_id, flow_id, lag(file_id) OVER w AS previous_file_id, first(file_id) OVER w AS first_file_id
FROM ids WINDOW w AS (PARTITION BY site_id, flow_id ORDER BY file_path, file_id) QUALIFY previous_file_id IS NOT NULL
"""

CHECK_SUBFLOW_REFERENCES = f"""
WITH {_PARSED},
calls AS (
    SELECT file_id, site_id, max(text) FILTER (key = 'flowId') AS target_id FROM members
    GROUP BY file_id, site_id, holder HAVING bool_or(key = 'type' AND ends_with(text, '.Subflow'))
)
SELECT * FROM calls c ANTI JOIN ids ON ids.site_id = c.site_id AND flow_id = target_id
WHERE NOT contains(target_id, '{{{{')
"""

CHECK_TEMPLATE_REFERENCES = rf"""
WITH {_PARSED},
found AS (
    SELECT file_id, site_id, 'sql_file' AS name_kind,
           unnest(regexp_extract_all(body, 'read\(''([^'']+)''\)', 1)) AS known_name, 'error' AS if_unknown
    FROM parsed
    UNION ALL
    SELECT file_id, site_id, 'kv_key', unnest(regexp_extract_all(body, 'kv\(''([^'']+)''\)', 1)), 'warning' FROM parsed
)
SELECT file_id, site_id, name_kind, known_name AS referenced_name, if(is_required IS NULL, if_unknown, 'ok') AS severity
FROM found LEFT JOIN known_names USING (name_kind, known_name)
"""

# Treat every colon in a line as a possible key-value separator and check the text on both sides.
CHECK_PLAIN_SECRETS = rf"""
WITH {_PARSED},
lines AS (
    SELECT file_id, site_id, generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
           string_split(unnest(string_split(body, chr(10))), ':') AS pieces
    FROM parsed
),
colons AS (
    SELECT *, lower(regexp_extract(pieces[place], '(?i)(password|secret)"?$', 1)) AS secret_word,
           array_to_string(pieces[place + 1:], ':') AS rest
    FROM (SELECT *, unnest(range(1, len(pieces))) AS place FROM lines)
)
SELECT file_id, site_id, line_no, secret_word FROM colons
WHERE secret_word IN ('password', 'secret') AND regexp_matches(rest, '^[ \t]*["'']?[A-Za-z0-9]')
  AND NOT regexp_matches(rest, '\{{\{{|[kK][vV]\(')
"""

EXPECTED_FLOWS_DIFFERENCE = f"""
WITH {_PARSED},
expected AS (
    SELECT site_id, unnest((SELECT list(known_name) FROM known_names WHERE name_kind = 'flow_id')) AS flow_id
    FROM flow_files GROUP BY site_id
),
optional AS (SELECT known_name FROM known_names WHERE name_kind = 'flow_id' AND NOT is_required)
SELECT *, 'missing' AS difference, if(flow_id IN (FROM optional), 'warning', 'error') AS severity
FROM (FROM expected EXCEPT SELECT site_id, flow_id FROM ids)
UNION ALL
SELECT *, 'unexpected', 'error' FROM (SELECT site_id, flow_id FROM ids EXCEPT FROM expected)
"""

VALIDATE_FLOW_FILES = f"""
WITH findings AS (
    SELECT file_id, severity FROM ({CHECK_TEMPLATE_REFERENCES})
    UNION ALL SELECT file_id, 'error' FROM ({CHECK_FLOW_STRUCTURE})
    UNION ALL SELECT file_id, 'error' FROM ({CHECK_FLOW_DUPLICATE_IDS})
    UNION ALL SELECT file_id, 'error' FROM ({CHECK_SUBFLOW_REFERENCES})
    UNION ALL SELECT file_id, 'warning' FROM ({CHECK_PLAIN_SECRETS})
)
SELECT site_id, count(DISTINCT file_id) AS n_files, count(DISTINCT file_id) FILTER (severity = 'error') AS n_bad_files,
       count(*) FILTER (severity = 'error') AS n_errors, count(*) FILTER (severity = 'warning') AS n_warnings,
       n_errors = 0 AS passed
FROM flow_files LEFT JOIN findings USING (file_id) GROUP BY site_id
"""
