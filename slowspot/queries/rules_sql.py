"""DuckDB SQL equivalents of the rule queries.

Free-text columns are excluded, as are the rewrite and timestamp of a rule-based audit.
"""

from slowspot.queries.shared_sql import (
    FETCHED,
    TABLE_USES,
    TEXT_RULES,
    findings,
    live_lines,
    patterns,
    rule_verdicts,
)


def _detect(category: str, key: str = "notebook_id") -> str:
    return f"""
WITH {findings("notebooks_inventory")}
SELECT {key}, notebook_path, category, severity, finding_count
FROM findings JOIN notebooks_inventory USING (notebook_id) WHERE category = '{category}'
"""


DETECT_COLLECT = _detect("COLLECT_ANTIPATTERN")
DETECT_TOPANDAS = _detect("TOPANDAS_ANTIPATTERN")
DETECT_PYTHON_UDF = _detect("PYTHON_UDF")
DETECT_MISSING_BROADCAST = _detect("MISSING_BROADCAST")
DETECT_SELECT_STAR = _detect("SELECT_STAR")
DETECT_NO_PARTITION_FILTER = _detect("NO_PARTITION_FILTER")
DETECT_MISSING_CACHE = _detect("MISSING_CACHE")
DETECT_CROSS_JOIN = _detect("CROSS_JOIN")
DETECT_OTHER = _detect("OTHER", key="notebook_id, rule_name")

CUSTOM_RULE_USAGE = f"""
WITH {findings("notebooks_inventory")}
SELECT rule_name, count(notebook_id) AS notebooks,
       coalesce(sum(finding_count), 0)::BIGINT AS findings
FROM custom_rules LEFT JOIN findings USING (rule_name) GROUP BY rule_name
"""

RULE_FINDINGS = f"""
WITH {findings("notebooks_inventory")}
SELECT notebook_id,
       coalesce(rule_name, ['collect', 'to_pandas', 'python_udf', 'missing_broadcast',
                            'select_star', 'no_partition_filter', 'missing_cache',
                            'cross_join'][place]) AS rule_name,
       notebook_path, category, severity, finding_count
FROM findings JOIN notebooks_inventory USING (notebook_id)
"""

AUDIT_WITH_RULES = f"""
WITH {rule_verdicts("notebooks_inventory")}
SELECT notebook_id, notebook_path, severity_score,
       CASE WHEN severity_score >= 7 THEN 'high' WHEN severity_score >= 4 THEN 'medium'
            ELSE 'low' END AS estimated_impact,
       issue_categories, 'rules' AS model_used
FROM rule_verdicts
"""

AUDIT_WORKSPACE_WITH_RULES = f"""
WITH RECURSIVE {FETCHED},
chosen AS (
    SELECT *, notebook_path AS notebook_id FROM fresh WHERE NOT contains(notebook_name, '_test')),
{rule_verdicts("chosen")}, {patterns("rule_verdicts")}
SELECT pattern_name, occurrence_count, notebook_count, avg_severity, priority, fix_guidance
FROM patterns
"""

NOTEBOOK_CODE_LINES = f"""
WITH {live_lines("notebooks_inventory")}
SELECT * FROM live_lines WHERE trim(code_line, ' ' || chr(9)) <> ''
"""

# Split the code on a rule's matches; the text preceding each match determines its line number.
FINDING_LOCATIONS = f"""
WITH {live_lines("notebooks_inventory")}, {TEXT_RULES},
cuts AS (
    SELECT *, regexp_extract_all(code, pattern) AS hits,
           string_split(regexp_replace(code, pattern, md5(code), 'g'), md5(code)) AS gaps
    FROM rule_checks),
pieces AS (
    SELECT notebook_id, category, excused, generate_subscripts(hits, 1) AS hit_no,
           unnest(hits) AS hit, unnest(gaps[:len(hits)]) AS gap
    FROM cuts),
placed AS (
    SELECT *, 2 - len(string_split(hit, chr(10))) + sum(len(string_split(gap || hit, chr(10))) - 1)
                  OVER (PARTITION BY notebook_id, category ORDER BY hit_no) AS live_no
    FROM pieces),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY notebook_id ORDER BY line_no) AS live_no
    FROM live_lines)
SELECT notebook_id, line_no, category, notebook_path, cell_no, code_line, count(*) AS finding_count
FROM placed JOIN numbered USING (notebook_id, live_no) JOIN notebooks_inventory USING (notebook_id)
WHERE regexp_matches(gap, excused || '$') IS NOT TRUE GROUP BY ALL
"""

FREQUENT_FLAGGED_LINES = f"""
SELECT trim(code_line, ' ' || chr(9)) AS code_line, count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS flagged_lines
FROM (SELECT DISTINCT notebook_id, line_no, code_line FROM ({FINDING_LOCATIONS}))
GROUP BY 1 QUALIFY 100 * approx_count >= flagged_lines
"""

TABLE_HOTSPOTS = f"""
WITH {live_lines("notebooks_inventory")}, {TABLE_USES},
counted AS (
    SELECT table_name, count(*) AS read_count, count(DISTINCT notebook_path) AS notebooks
    FROM table_reads JOIN notebooks_inventory USING (notebook_id) GROUP BY ALL)
SELECT c.*, m.table_name IS NOT NULL AS listed, size_bytes,
       (SELECT count(*) FROM unfiltered_reads WHERE table_name = c.table_name) AS unfiltered_reads,
       (SELECT count(*) FROM unhinted_joins WHERE table_name = c.table_name) AS unhinted_joins
FROM counted c LEFT JOIN table_meta m ON m.table_name = c.table_name
"""
