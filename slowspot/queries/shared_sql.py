"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

CURRENT_NOTEBOOKS = """
current_notebooks AS (
    SELECT * FROM notebooks_inventory
    QUALIFY row_number() OVER (
        PARTITION BY notebook_path ORDER BY extracted_at DESC, notebook_id DESC) = 1)
"""

CURRENT_RESULTS = """
current_results AS (
    SELECT * FROM analysis_results
    QUALIFY row_number() OVER (
        PARTITION BY notebook_path ORDER BY analyzed_at DESC, notebook_id DESC) = 1)
"""

FAILED = (
    "coalesce(estimated_impact = 'unknown' AND reasoning = 'Analysis failed', false)"
)

WORKSPACE_NOTEBOOKS = """
workspace_notebooks AS (
    SELECT path AS notebook_path, string_split(path, '/')[-1] AS notebook_name,
           coalesce(nullif(lower(language), ''), 'python') AS language
    FROM workspace_objects WHERE object_type = 'NOTEBOOK')
"""

# Each object has one parent, so a traversal can only hit a cycle that passes through its own root.
REACHABLE_OBJECTS = """
listed(root_id, root_path, folder, depth) AS (
    SELECT root_id, root_path, root_path, 1 FROM scan_roots
    WHERE root_path NOT IN (SELECT path FROM workspace_objects WHERE list_error IS NOT NULL)
    UNION ALL
    SELECT root_id, root_path, path, depth + 1
    FROM listed JOIN workspace_objects ON parent_path = folder
    WHERE object_type = 'DIRECTORY' AND list_error IS NULL AND path <> root_path),
reached AS (SELECT * FROM listed JOIN workspace_objects ON parent_path = folder)
"""

DECODED = """
digits AS (
    SELECT DISTINCT *, regexp_replace(content_b64, '[^A-Za-z0-9+/=]', '', 'g') AS digits
    FROM notebook_exports),
texts AS (SELECT *, try(decode(from_base64(digits))) AS text FROM digits),
decoded AS (
    SELECT export_id, notebook_path, exported_at, error,
           CASE WHEN error IS NOT NULL THEN 'export_error'
                WHEN content_b64 IS NULL THEN 'no_content'
                WHEN length(digits) % 4 <> 0 OR NOT regexp_full_match(digits, '[^=]*={0,2}')
                    THEN 'invalid_base64'
                WHEN text IS NULL THEN 'invalid_utf8'
                WHEN text = '' THEN 'empty'
                ELSE 'ok' END AS status,
           if(status = 'ok', text, NULL) AS code_content,
           coalesce(length(code_content), 0) AS size_bytes
    FROM texts)
"""

FETCHED = f"""
{REACHABLE_OBJECTS}, {DECODED}, {WORKSPACE_NOTEBOOKS},
latest_exports AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (
        PARTITION BY notebook_path ORDER BY exported_at DESC, export_id DESC) = 1),
fetched AS (
    SELECT root_id, n.*, coalesce(status, 'no_export') AS status, error, code_content, size_bytes
    FROM reached JOIN workspace_notebooks n ON n.notebook_path = path
    LEFT JOIN latest_exports USING (notebook_path)),
fresh AS (SELECT DISTINCT * EXCLUDE (root_id) FROM fetched WHERE status = 'ok')
"""


def json_member(json_object: str, name: str) -> str:
    """Build SQL for the last value of key ``name`` in a JSON object, or NULL if it is missing."""
    pairs = f"list_zip(json_keys({json_object}), json_extract({json_object}, '$.*'))"
    return f"list_filter({pairs}, lambda pair: pair[1] = '{name}')[-1][2]"


def _json_member_text(json_object: str, name: str, default: str) -> str:
    value = json_member(json_object, name)
    return f"if({value} IS NULL, {default}, json_extract_string({value}, '$'))"


# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them separately.
PAYLOADS = rf"""
spans AS (
    SELECT DISTINCT *, nullif(regexp_extract(reply, '(?s)\{{.*\}}'), '') AS span,
           regexp_replace(span, '(?s)"(?:[^"\\]|\\.)*"', '""', 'g') AS skeleton
    FROM model_replies),
objects AS (
    SELECT *, if(error IS NULL AND json_valid(span)
                 AND NOT regexp_matches(skeleton, '(?i),\s*[\]}}]|nan|inf'), span, NULL) AS payload
    FROM spans),
payloads AS (SELECT *, {json_member("payload", "issues")} AS issues FROM objects),
raw_issues AS (
    SELECT call_id, unnest(json_extract(issues, '$[*]')) AS issue,
           generate_subscripts(json_extract(issues, '$[*]'), 1) AS issue_no
    FROM payloads WHERE json_type(issues) = 'ARRAY')
"""

ISSUES = rf"""
{PAYLOADS},
rated_issues AS (
    SELECT *, {json_member("issue", "severity")} AS rating,
           json_extract_string(rating, '$') AS rating_text
    FROM raw_issues),
issues AS (
    SELECT call_id, issue_no::INT AS issue_no,
           {_json_member_text("issue", "category", "'OTHER'")} AS category,
           {_json_member_text("issue", "description", "NULL")} AS description,
           CASE WHEN json_type(issue) <> 'OBJECT' THEN NULL
                WHEN rating IS NULL THEN 0
                WHEN json_type(rating) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(rating_text, ' *[+-]?\d+ *')
                    THEN try_cast(trunc(try_cast(rating_text AS DOUBLE)) AS INT) END AS severity
    FROM rated_issues),
usable_calls AS (
    SELECT * FROM payloads
    WHERE payload IS NOT NULL
      AND (issues IS NULL OR json_type(issues) = 'ARRAY' OR issues::VARCHAR IN ('{{}}', '""'))
      AND call_id NOT IN (SELECT call_id FROM issues WHERE severity IS NULL))
"""


def verdicts(
    notebooks: str, key: str = "notebook_id", calls: str = "model_replies"
) -> str:
    """Build the ``verdicts`` CTE: each row of ``notebooks`` with its latest model call's result."""
    return f"""
{ISSUES},
latest_calls AS (
    SELECT {key}, call_id, replied_at FROM {calls}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY replied_at DESC, call_id DESC) = 1),
scores AS (
    SELECT call_id, max(severity) AS highest, list(category ORDER BY issue_no) AS categories
    FROM issues JOIN usable_calls USING (call_id) GROUP BY call_id),
verdicts AS (
    SELECT n.*, call_id, latest_calls.replied_at, greatest(highest, 0) AS severity_score,
           if(payload IS NULL, 'unknown', {_json_member_text("payload", "estimated_impact", "'medium'")})
               AS estimated_impact,
           coalesce(categories, []) AS issue_categories,
           if(payload IS NULL, 'Analysis failed', {_json_member_text("payload", "reasoning", "''")})
               AS reasoning,
           if(payload IS NULL, '', {_json_member_text("payload", "optimized_code", "''")}) AS optimized_code
    FROM {notebooks} n LEFT JOIN latest_calls USING ({key})
    LEFT JOIN usable_calls USING (call_id) LEFT JOIN scores USING (call_id))
"""


def live_lines(notebooks: str) -> str:
    """Build the ``live_lines`` and ``live_code`` CTEs, which exclude comments and Markdown cells.

    The ``notebooks`` table must have ``notebook_id`` and ``code_content`` columns.
    """
    return rf"""
all_lines AS (
    SELECT notebook_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(code_content, '\r?\n') AS lines FROM {notebooks})),
cell_lines AS (
    SELECT *, 1 + count(*) FILTER (regexp_full_match(line, '(#|--|//) COMMAND ----------'))
                      OVER (PARTITION BY notebook_id ORDER BY line_no)::INT AS cell_no
    FROM all_lines),
live_lines AS (
    SELECT notebook_id, line_no, cell_no,
           regexp_replace(line, '^(#|--|//) MAGIC ', '') AS code_line
    FROM cell_lines
    QUALIFY NOT bool_or(regexp_matches(line, '^(#|--|//) MAGIC %md'))
                    OVER (PARTITION BY notebook_id, cell_no)
        AND NOT regexp_matches(code_line, '^[ \t]*(#|--|//)')),
live_code AS (
    SELECT notebook_id, string_agg(code_line, chr(10) ORDER BY line_no) AS code
    FROM live_lines GROUP BY notebook_id)
"""


TEXT_RULES = r"""
text_rules(place, category, severity, pattern, excused) AS (VALUES
    (1, 'COLLECT_ANTIPATTERN', 8, '\.collect\(\)', '\.limit\(\d+\)[\s\v]*'),
    (2, 'TOPANDAS_ANTIPATTERN', 7, '\.toPandas\(\)', '\.limit\(\d+\)[\s\v]*'),
    (3, 'PYTHON_UDF', 6, '@udf\b|\budf\(|\.udf\.register\(', NULL),
    (5, 'SELECT_STAR', 3, '(?i)\bselect[\s\v]+\*|\.select\(["'']\*["'']\)', NULL),
    (8, 'CROSS_JOIN', 9, '(?i)\.crossJoin\(|\bcross[\s\v]+join\b', NULL)),
rule_checks AS (
    SELECT *, unnest((SELECT list(text_rules) FROM text_rules), recursive := true) FROM live_code),
text_counts AS (
    SELECT notebook_id, place, category, severity,
           len(regexp_extract_all(code, pattern))
               - coalesce(len(regexp_extract_all(code, excused || pattern)), 0) AS finding_count
    FROM rule_checks)
"""

TABLE_USES = r"""
table_reads AS (
    SELECT *, lower(unnest(regexp_extract_all(code, '\.table\(["'']([\w.]+)', 1))) AS table_name
    FROM live_code),
table_joins AS (
    SELECT notebook_id, lower(unnest(regexp_extract_all(
               code, '\.join\([\s\v]*spark\.table\(["'']([\w.]+)["'']\)', 1))) AS table_name
    FROM live_code),
unfiltered_reads AS (
    SELECT notebook_id, table_name FROM table_reads JOIN table_meta USING (table_name)
    WHERE NOT regexp_matches(code, '(?i)\b(filter|where)([^\w\n].*)?[^\w\n]'
                                   || regexp_escape(partition_column) || '(\W|$)')),
unhinted_joins AS (
    SELECT notebook_id, table_name FROM table_joins JOIN table_meta USING (table_name)
    WHERE size_bytes < 10485760)
"""


def findings(notebooks: str) -> str:
    """Build the ``findings`` CTE: one row per notebook in ``notebooks`` and matching rule."""
    return rf"""
{live_lines(notebooks)}, {TEXT_RULES}, {TABLE_USES},
actions AS (
    SELECT *, regexp_extract_all(code, '\b(\w+)\.(?:cache|persist)\(', 1) AS cached,
           unnest(regexp_extract_all(
               code, '\b(\w+)\.(?:count\(\)|show\(|collect\(|toPandas\()', 1)) AS name
    FROM live_code),
uncached AS (
    SELECT notebook_id, name FROM actions WHERE NOT list_contains(cached, name)
    GROUP BY ALL HAVING count(*) > 1),
usable_rules AS (
    SELECT * FROM custom_rules
    WHERE severity IS NOT NULL AND try(regexp_matches('', rule_pattern)) IS NOT NULL),
custom_checks AS (
    SELECT *, unnest((SELECT list(usable_rules) FROM usable_rules), recursive := true)
    FROM live_code),
counts(notebook_id, place, category, severity, finding_count, rule_name) AS (
    SELECT *, NULL FROM text_counts
    UNION ALL SELECT notebook_id, 4, 'MISSING_BROADCAST', 5, count(*), NULL
              FROM unhinted_joins GROUP BY notebook_id
    UNION ALL SELECT notebook_id, 6, 'NO_PARTITION_FILTER', 6, count(*), NULL
              FROM unfiltered_reads GROUP BY notebook_id
    UNION ALL SELECT notebook_id, 7, 'MISSING_CACHE', 4, count(*), NULL
              FROM uncached GROUP BY notebook_id
    UNION ALL SELECT notebook_id, 9, 'OTHER', severity,
                     len(list_filter(regexp_extract_all(code, rule_pattern), lambda m: m <> '')),
                     rule_name
              FROM custom_checks),
findings AS (SELECT * FROM counts WHERE finding_count > 0)
"""


def rule_verdicts(notebooks: str) -> str:
    """Build the ``rule_verdicts`` CTE: each notebook's rule-based score and issue categories."""
    return f"""
{findings(notebooks)},
rule_verdicts AS (
    SELECT notebook_id, notebook_path, greatest(max(severity), 0) AS severity_score,
           flatten(list(repeat([category], finding_count) ORDER BY place)) AS issue_categories
    FROM {notebooks} LEFT JOIN findings USING (notebook_id) GROUP BY ALL)
"""


def mean_score(decimals: int) -> str:
    """Build SQL for the mean score, rounded half up with integer arithmetic so ties are exact."""
    total, scale = "sum(severity_score)", 10**decimals
    return f"sign({total}) * ((2 * {scale} * abs({total}) + count(*)) // (2 * count(*))) / {scale}"


def patterns(results: str) -> str:
    """Build the ``occurrences`` and ``patterns`` CTEs: findings in ``results`` and their rollup."""
    return f"""
occurrences AS (
    SELECT notebook_path, severity_score, unnest(issue_categories) AS pattern_name FROM {results}),
totals AS (
    SELECT pattern_name, count(*)::INT AS occurrence_count, {mean_score(2)} AS avg_severity,
           {mean_score(1)} AS coarse_severity, count(DISTINCT notebook_path) AS notebook_count,
           list_sort(list(DISTINCT notebook_path)) AS affected_notebooks
    FROM occurrences GROUP BY pattern_name),
patterns AS (
    SELECT totals.*,
           CASE WHEN avg_severity >= 7 THEN 'HIGH' WHEN avg_severity >= 4 THEN 'MEDIUM'
                ELSE 'LOW' END AS priority,
           coalesce(fix_guidance, (SELECT fix_guidance FROM pattern_guidance
                                   WHERE pattern_name = 'OTHER')) AS fix_guidance
    FROM totals LEFT JOIN pattern_guidance USING (pattern_name))
"""


def includes(notebooks: str) -> str:
    """Build the ``resolved`` CTE: each ``notebook_path`` with its resolved ``%run`` targets."""
    return rf"""
lines AS (
    SELECT notebook_path, unnest(regexp_split_to_array(code_content, '\r?\n')) AS line
    FROM {notebooks}),
targets AS (
    SELECT notebook_path,
           regexp_extract(line, '^(?:#|--|//) MAGIC %run +(?:"([^"]*)"|([^ ]*))',
                          ['quoted', 'bare']) AS written,
           written['quoted'] || written['bare'] AS target,
           if(target LIKE '/%', '', regexp_extract(notebook_path, '(?s)^.*/')) AS base
    FROM lines),
resolved AS (
    SELECT DISTINCT notebook_path, coalesce(nullif(list_reduce(
        string_split(base || target, '/'),
        lambda path, segment: CASE WHEN segment IN ('', '.') THEN path
                                   WHEN segment = '..' THEN regexp_replace(path, '/[^/]*$', '')
                                   ELSE path || '/' || segment END,
        ''), ''), '/') AS target_path
    FROM targets WHERE target <> '')
"""
