"""DuckDB SQL equivalents of the report queries, excluding run timestamps."""

from slowspot.queries.shared_sql import FAILED, mean_score, patterns

_PATTERNS = patterns("analysis_results")

_SEVERITY_BAND_COUNTS = """
count(*) AS total_notebooks,
sum((severity_score >= 7)::INT)::BIGINT AS high_severity,
sum((severity_score BETWEEN 4 AND 6)::INT)::BIGINT AS medium_severity,
sum((severity_score <= 3)::INT)::BIGINT AS low_severity
"""

AGGREGATE_PATTERNS = f"""
WITH {_PATTERNS}
SELECT pattern_name, occurrence_count, avg_severity, affected_notebooks, fix_guidance FROM patterns
"""

EXPLORE_RESULTS = f"""
WITH {_PATTERNS}
SELECT 'severity_summary' AS report, 1::BIGINT AS row_count
UNION ALL SELECT 'category_counts', count(*) FROM patterns
UNION ALL SELECT 'high_priority_notebooks', count(*) FROM analysis_results WHERE severity_score >= 7
UNION ALL SELECT 'ranked_results', count(*) FROM analysis_results
UNION ALL SELECT 'analyzed_paths', count(DISTINCT notebook_path) FROM analysis_results
UNION ALL SELECT 'compare_code', count(DISTINCT notebook_path) FROM analysis_results
          WHERE notebook_path IN (SELECT notebook_path FROM notebooks_inventory)
UNION ALL SELECT 'guidance_report', count(*) FROM patterns
"""

SEVERITY_SUMMARY = f"SELECT {_SEVERITY_BAND_COUNTS}, {mean_score(1)} AS avg_severity FROM analysis_results"

FOLDER_SEVERITY_ROLLUP = f"""
WITH placed AS (
    SELECT *, unnest([notebook_path[:i] FOR i IN range(1, length(notebook_path))
                      IF notebook_path[i + 1] = '/']) AS folder
    FROM analysis_results)
SELECT folder, {_SEVERITY_BAND_COUNTS}, sum(len(issue_categories))::BIGINT AS issue_count,
       {mean_score(1)} AS avg_severity
FROM placed GROUP BY folder
"""

IMPACT_BY_SEVERITY = f"""
WITH banded AS (
    SELECT estimated_impact,
           CASE WHEN {FAILED} THEN 'failed' WHEN len(issue_categories) = 0 THEN 'clean'
                WHEN severity_score >= 7 THEN 'high' WHEN severity_score >= 4 THEN 'medium'
                ELSE 'low' END AS severity_band
    FROM analysis_results)
SELECT severity_band, estimated_impact, count(*) AS notebooks,
       count(*) / sum(count(*)) OVER (PARTITION BY severity_band) AS band_share
FROM banded GROUP BY severity_band, estimated_impact
"""

ANALYZED_PATHS = "SELECT DISTINCT notebook_path FROM analysis_results"

RANKED_RESULTS = "SELECT * EXCLUDE (notebook_id, optimized_code) FROM analysis_results"

HIGH_PRIORITY_NOTEBOOKS = """
SELECT notebook_path, severity_score, estimated_impact, issue_categories, reasoning
FROM analysis_results WHERE severity_score >= 7
"""

CATEGORY_OCCURRENCES = """
SELECT notebook_id, generate_subscripts(issue_categories, 1)::INT AS issue_no, notebook_path,
       unnest(issue_categories) AS issue_category, severity_score
FROM analysis_results
"""

CATEGORY_COUNTS = f"""
WITH {_PATTERNS}
SELECT pattern_name AS issue_category, occurrence_count::BIGINT AS count,
       coarse_severity AS avg_severity
FROM patterns
"""

CATEGORY_PAIRS = """
WITH members AS (
    SELECT notebook_id, unnest(list_distinct(issue_categories)) AS category FROM analysis_results),
counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM members)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS together,
       a.n AS with_a, b.n AS with_b,
       count(*) * (SELECT count(*) FROM analysis_results) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.notebook_id = b.notebook_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
"""

PATTERN_NOTEBOOKS = f"""
WITH {_PATTERNS}
SELECT pattern_name, notebook_path, count(*) AS occurrences,
       sum(severity_score)::BIGINT AS severity_total, max(severity_score) AS severity_score
FROM occurrences GROUP BY ALL
"""

PATTERN_SUMMARY = f"""
WITH {_PATTERNS}
SELECT pattern_name AS issue_category, occurrence_count::BIGINT AS occurrences,
       coarse_severity AS avg_severity, affected_notebooks
FROM patterns
"""

WORST_NOTEBOOKS_PER_PATTERN = f"""
SELECT pattern_name,
       row_number() OVER (PARTITION BY pattern_name
           ORDER BY severity_score DESC, occurrences DESC, notebook_path)::INT AS place,
       notebook_path, severity_score, occurrences,
       count(*) OVER (PARTITION BY pattern_name) AS affected_count
FROM ({PATTERN_NOTEBOOKS}) QUALIFY place <= 10
"""

PRIORITY_MATRIX = f"""
WITH {_PATTERNS}
SELECT pattern_name, occurrence_count, avg_severity, priority, fix_guidance FROM patterns
"""

GUIDANCE_REPORT = f"SELECT * EXCLUDE (priority) FROM ({PRIORITY_MATRIX})"
