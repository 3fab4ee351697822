"""DuckDB SQL equivalents of the rewrite queries, excluding checks that need a Python parser."""

from slowspot.queries.shared_sql import (
    CURRENT_NOTEBOOKS,
    CURRENT_RESULTS,
    findings,
    includes,
    live_lines,
)

COMPARE_CODE = f"""
WITH {CURRENT_NOTEBOOKS}, {CURRENT_RESULTS}
SELECT notebook_path, severity_score, estimated_impact, issue_categories, reasoning,
       code_content AS original_code,
       coalesce(nullif(optimized_code, ''), 'No optimization provided') AS optimized_code
FROM current_results JOIN current_notebooks USING (notebook_path)
"""

LOOKUP_NOTEBOOK = (
    f"{COMPARE_CODE} WHERE notebook_path = '/Repos/production/common/month''s close'"
)

VALIDATE_REWRITES = rf"""
WITH {CURRENT_NOTEBOOKS},
trimmed AS (
    SELECT r.notebook_id, notebook_path,
           [trim(l, ' ' || chr(9)) FOR l IN regexp_split_to_array(optimized_code, '\r?\n')] AS new,
           [trim(l, ' ' || chr(9)) FOR l IN regexp_split_to_array(code_content, '\r?\n')] AS old
    FROM analysis_results r LEFT JOIN current_notebooks USING (notebook_path)
    WHERE optimized_code <> '')
SELECT notebook_id, notebook_path, len([l FOR l IN new IF l LIKE '```%']) > 0 AS has_fence,
       if(old IS NULL, NULL, len([l FOR l IN new IF l LIKE '#%' AND NOT list_contains(old, l)]))
           AS added_comments
FROM trimmed
"""

REWRITE_RESIDUAL_FINDINGS = f"""
WITH {CURRENT_NOTEBOOKS}, {CURRENT_RESULTS},
sides AS (
    SELECT notebook_path, unnest(['before', 'after']) AS side,
           unnest([code_content, optimized_code]) AS code_content
    FROM current_results JOIN current_notebooks USING (notebook_path) WHERE optimized_code <> ''),
texts AS (SELECT *, side || notebook_path AS notebook_id FROM sides),
{findings("texts")},
compared AS (
    SELECT notebook_path, category,
           sum(if(side = 'before', finding_count, 0))::BIGINT AS findings_before,
           sum(if(side = 'after', finding_count, 0))::BIGINT AS findings_after
    FROM findings JOIN texts USING (notebook_id) GROUP BY ALL)
SELECT *, CASE WHEN findings_after = 0 THEN 'fixed'
               WHEN findings_after < findings_before THEN 'reduced'
               WHEN findings_after = findings_before THEN 'same' ELSE 'worse' END AS outcome
FROM compared
"""


def _dependencies(code_column: str) -> str:
    return rf"""
WITH texts AS (
    SELECT notebook_path, notebook_path AS notebook_id, {code_column} AS code_content FROM pairs),
{live_lines("texts")}, {includes("texts")},
tables(notebook_path, kind, name) AS (
    SELECT notebook_id, 'read', unnest(
        regexp_extract_all(code, '(?i)\.table\(["'']([\w.]+)', 1)
        || [name FOR name IN regexp_extract_all(
                code, '(?i)\b(?:from|join)[\s\v]+(\w+\.[\w.]+(?: +import\b)?)', 1)
            IF ' ' NOT IN name])
    FROM live_code
    UNION ALL
    SELECT notebook_id, 'write', unnest(
        regexp_extract_all(code, '(?i)\.(?:saveAsTable|insertInto)\(["'']([\w.]+)', 1)
        || regexp_extract_all(
               code, '(?i)\binsert[\s\v]+(?:into|overwrite)[\s\v]+(?:table[\s\v]+)?([\w.]+)', 1))
    FROM live_code)
SELECT notebook_path, kind, lower(name) AS name FROM tables
UNION
SELECT notebook_id, 'file', unnest(regexp_extract_all(
           code, '(?i)\.(?:parquet|csv|json|orc|load|save)\(["'']([^"''\n]+)', 1))
FROM live_code
UNION
SELECT notebook_path, 'include', target_path FROM resolved
"""


CURRENT_REWRITES = f"""
WITH {CURRENT_NOTEBOOKS}, {CURRENT_RESULTS}
SELECT r.notebook_id, notebook_path, code_content, optimized_code
FROM current_results r JOIN current_notebooks USING (notebook_path) WHERE optimized_code <> ''
"""

REWRITE_DEPENDENCY_CHANGES = f"""
WITH pairs AS ({CURRENT_REWRITES}),
original AS ({_dependencies("code_content")}), rewritten AS ({_dependencies("optimized_code")})
SELECT *, 'dropped' AS change FROM (FROM original EXCEPT FROM rewritten)
UNION ALL
SELECT *, 'added' FROM (FROM rewritten EXCEPT FROM original)
"""
