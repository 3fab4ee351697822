"""DuckDB reference SQL for the extraction queries.

Non-deterministic columns, such as generated IDs and timestamps, are omitted.
"""

from slowspot.queries.shared_sql import (
    CURRENT_NOTEBOOKS,
    CURRENT_RESULTS,
    DECODED,
    FAILED,
    FETCHED,
    REACHABLE_OBJECTS,
    WORKSPACE_NOTEBOOKS,
)

SETUP_AUDIT_TABLES = """
WITH stored(table_name, columns, row_count) AS (VALUES
    ('notebooks_inventory',
     ['notebook_id string', 'notebook_path string', 'notebook_name string', 'language string',
      'code_content string', 'size_bytes bigint', 'extracted_at timestamp'],
     (SELECT count(*) FROM notebooks_inventory)),
    ('analysis_results',
     ['notebook_id string', 'notebook_path string', 'severity_score int', 'estimated_impact string',
      'issue_categories array<string>', 'reasoning string', 'optimized_code string',
      'model_used string', 'analyzed_at timestamp'],
     (SELECT count(*) FROM analysis_results)),
    ('optimization_patterns',
     ['pattern_name string', 'occurrence_count int', 'avg_severity double',
      'affected_notebooks array<string>', 'fix_guidance string', 'updated_at timestamp'],
     0))
SELECT table_name, split_part(unnest(columns), ' ', 1) AS column_name,
       generate_subscripts(columns, 1)::INT AS position,
       split_part(unnest(columns), ' ', 2) AS data_type, row_count
FROM stored
"""

DISCOVER_OBJECTS = f"""
WITH RECURSIVE {REACHABLE_OBJECTS}
SELECT root_id, path, object_type, language, depth FROM reached
"""

SCAN_WARNINGS = f"""
WITH RECURSIVE {REACHABLE_OBJECTS}
SELECT root_id, path, 'unreadable' AS reason, list_error AS error
FROM scan_roots JOIN workspace_objects ON path = root_path WHERE list_error IS NOT NULL
UNION ALL
SELECT root_id, path, 'unreadable', list_error
FROM reached WHERE object_type = 'DIRECTORY' AND list_error IS NOT NULL
UNION ALL
SELECT root_id, root_path, 'missing', NULL
FROM scan_roots WHERE root_path NOT IN (SELECT unnest([path, parent_path]) FROM workspace_objects)
UNION ALL
SELECT root_id, path, 'not_entered', NULL
FROM reached
WHERE object_type <> 'DIRECTORY' AND path IN (SELECT parent_path FROM workspace_objects)
"""

UNION_ROOT_LISTINGS = f"""
WITH RECURSIVE {REACHABLE_OBJECTS}, {WORKSPACE_NOTEBOOKS}
SELECT n.*, min(root_path) AS root_path, count(*) AS times_listed
FROM reached JOIN workspace_notebooks n ON notebook_path = path GROUP BY ALL
"""

FILTER_NOTEBOOKS_BY_NAME = f"""
WITH {WORKSPACE_NOTEBOOKS}
SELECT * FROM workspace_notebooks
WHERE contains(notebook_name, '_etl') AND NOT contains(notebook_name, '_test')
"""

DECODE_EXPORTS = f"""
WITH {DECODED}
SELECT export_id, notebook_path, status, code_content, size_bytes FROM decoded
"""

EXTRACT_NOTEBOOKS = f"""
WITH RECURSIVE {FETCHED}
SELECT notebook_path, notebook_name, language, code_content, size_bytes
FROM fetched WHERE status = 'ok'
"""

EXTRACTION_FUNNEL = f"""
WITH RECURSIVE {FETCHED},
staged AS (SELECT *, NOT contains(notebook_name, '_test') AS passes FROM fetched)
SELECT root_id, root_path, count(status) AS found, count(*) FILTER (passes) AS after_filter,
       count(*) FILTER (passes AND status = 'ok') AS extracted,
       count(*) FILTER (passes AND status NOT IN ('ok', 'empty')) AS failed,
       count(*) FILTER (passes AND status = 'empty') AS empty
FROM scan_roots LEFT JOIN staged USING (root_id)
GROUP BY GROUPING SETS ((root_id, root_path), ())
"""

EXTRACTION_ERROR_SAMPLE = f"""
WITH RECURSIVE {FETCHED}
SELECT root_id, notebook_path AS path, coalesce(error, status) AS error,
       greatest(count(*) OVER () - 10, 0) AS remaining
FROM fetched WHERE status NOT IN ('ok', 'empty') ORDER BY path, root_id LIMIT 10
"""

UPSERT_INVENTORY = f"""
WITH RECURSIVE {FETCHED}, {CURRENT_NOTEBOOKS},
actions AS (
    SELECT notebook_path,
           CASE WHEN s.notebook_id IS NULL THEN 'inserted'
                WHEN f.code_content IS NULL THEN 'kept'
                WHEN f.code_content <> s.code_content OR f.language <> s.language THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM fresh f FULL JOIN current_notebooks s USING (notebook_path)
    WHERE notebook_path IN (SELECT notebook_path FROM workspace_notebooks))
SELECT notebook_path, notebook_name, language, code_content, size_bytes, action
FROM actions JOIN fresh USING (notebook_path) WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT notebook_path, notebook_name, language, code_content, size_bytes, action
FROM actions JOIN current_notebooks USING (notebook_path) WHERE action IN ('kept', 'unchanged')
"""

INVENTORY_SUMMARY = """
SELECT count(*) AS total_notebooks, sum(size_bytes)::BIGINT AS total_bytes,
       ((200 * sum(size_bytes) + 1048576) // (2 * 1048576)) / 100 AS total_mb,
       ((200 * sum(size_bytes) + 1024 * count(*)) // (2 * 1024 * count(*))) / 100 AS avg_kb
FROM notebooks_inventory
"""

LARGEST_NOTEBOOKS = """
SELECT notebook_path, language, size_bytes FROM notebooks_inventory
ORDER BY size_bytes DESC, notebook_path, notebook_id LIMIT 20
"""

AUDIT_COVERAGE = f"""
WITH {WORKSPACE_NOTEBOOKS}, {CURRENT_RESULTS},
stored AS (SELECT notebook_path, count(*) AS n FROM notebooks_inventory GROUP BY ALL),
analyzed AS (SELECT notebook_path, count(*) AS n FROM analysis_results GROUP BY ALL)
SELECT notebook_path,
       CASE WHEN notebook_name IS NULL THEN 'removed' WHEN stored.n IS NULL THEN 'not_extracted'
            WHEN analyzed.n IS NULL THEN 'not_analyzed' WHEN {FAILED} THEN 'failed'
            ELSE 'analyzed' END AS status,
       coalesce(stored.n, 0) AS inventory_rows, coalesce(analyzed.n, 0) AS result_rows
FROM workspace_notebooks FULL JOIN stored USING (notebook_path)
FULL JOIN analyzed USING (notebook_path) LEFT JOIN current_results USING (notebook_path)
"""
