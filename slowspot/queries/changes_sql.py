"""DuckDB reference SQL for the comparison queries. Run timestamps are omitted."""

from slowspot.queries.shared_sql import (
    CURRENT_NOTEBOOKS,
    CURRENT_RESULTS,
    FAILED,
    FETCHED,
    rule_verdicts,
    verdicts,
)

_PAIRED_RESULTS = f"""
{CURRENT_NOTEBOOKS}, {CURRENT_RESULTS}, {verdicts("current_notebooks")},
paired AS (
    SELECT notebook_path, o.severity_score AS old_score, n.severity_score AS new_score,
           list_sort(list_distinct(o.issue_categories)) AS old,
           list_sort(list_distinct(n.issue_categories)) AS new
    FROM (SELECT * FROM current_results WHERE NOT {FAILED}) o
    JOIN (SELECT * FROM verdicts WHERE NOT {FAILED}) n USING (notebook_path))
"""

SEVERITY_CHANGES = f"""
WITH {_PAIRED_RESULTS}
SELECT notebook_path, old_score, new_score,
       [c FOR c IN new IF NOT list_contains(old, c)] AS introduced,
       [c FOR c IN old IF NOT list_contains(new, c)] AS resolved
FROM paired WHERE old_score <> new_score OR old <> new
"""

PATTERN_TREND = f"""
WITH {_PAIRED_RESULTS}
SELECT pattern_name, count(*) FILTER (pattern_name NOT IN new) AS resolved,
       count(*) FILTER (pattern_name IN old AND pattern_name IN new) AS persisting,
       count(*) FILTER (pattern_name NOT IN old) AS introduced, introduced - resolved AS net_change
FROM (SELECT *, unnest(list_distinct(old || new)) AS pattern_name FROM paired) GROUP BY pattern_name
"""

UPSERT_RESULTS = f"""
WITH {_PAIRED_RESULTS},
taken AS (
    SELECT *, 'reviewer-2' AS model_used,
           if(notebook_path IN (SELECT notebook_path FROM current_results), 'updated', 'inserted')
               AS action
    FROM verdicts WHERE action = 'inserted' OR NOT {FAILED})
SELECT notebook_id, notebook_path, severity_score, estimated_impact, issue_categories, reasoning,
       optimized_code, model_used, action
FROM taken
UNION ALL
SELECT * EXCLUDE (analyzed_at), 'kept' FROM current_results ANTI JOIN taken USING (notebook_path)
"""

REANALYSIS_WORKLIST = f"""
WITH RECURSIVE {FETCHED}, {CURRENT_NOTEBOOKS}, {verdicts("current_notebooks")}
SELECT notebook_path,
       CASE WHEN notebook_id IS NULL THEN 'new'
            WHEN f.code_content <> v.code_content OR f.language <> v.language THEN 'edited'
            WHEN {FAILED} THEN 'failed' END AS reason,
       f.language, f.size_bytes
FROM fresh f LEFT JOIN verdicts v USING (notebook_path) WHERE reason IS NOT NULL
"""

RULES_VS_MODEL = f"""
WITH {rule_verdicts("notebooks_inventory")}, {verdicts("notebooks_inventory")},
asked AS (
    SELECT r.issue_categories AS rules, m.issue_categories AS model,
           unnest((SELECT list(pattern_name) FROM pattern_guidance)) AS pattern_name
    FROM rule_verdicts r JOIN verdicts m USING (notebook_id) WHERE NOT {FAILED}),
cells AS (
    SELECT pattern_name, list_contains(rules, pattern_name) AS by_rules,
           list_contains(model, pattern_name) AS by_model
    FROM pattern_guidance LEFT JOIN asked USING (pattern_name))
SELECT pattern_name, count(*) FILTER (by_rules AND by_model) AS both_found,
       count(*) FILTER (by_rules AND NOT by_model) AS rules_only,
       count(*) FILTER (by_model AND NOT by_rules) AS model_only,
       count(*) FILTER (NOT by_rules AND NOT by_model) AS neither,
       both_found / nullif(both_found + rules_only + model_only, 0) AS agreement
FROM cells GROUP BY pattern_name
"""
