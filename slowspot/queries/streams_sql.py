"""DuckDB batch queries that compute the expected final tables of the streaming queries."""

from slowspot.queries.shared_sql import (
    CURRENT_RESULTS,
    DECODED,
    TEXT_RULES,
    WORKSPACE_NOTEBOOKS,
    live_lines,
    patterns,
    verdicts,
)

STREAM_EXPORTS_TO_INVENTORY = f"""
WITH {DECODED}, {WORKSPACE_NOTEBOOKS}
SELECT notebook_path, notebook_name, language, code_content, size_bytes, export_id, exported_at
FROM decoded JOIN workspace_notebooks USING (notebook_path) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY notebook_path ORDER BY exported_at DESC, export_id DESC) = 1
"""

STREAM_NEW_FINDINGS = f"""
WITH {DECODED},
versions AS (
    SELECT *, export_id AS notebook_id,
           lag(export_id) OVER (PARTITION BY notebook_path ORDER BY exported_at, export_id)
               AS previous_id
    FROM decoded WHERE status = 'ok'),
{live_lines("versions")}, {TEXT_RULES}
SELECT export_id, own.category, notebook_path, exported_at,
       coalesce(previous.finding_count, 0) AS previous_count, own.finding_count
FROM versions JOIN text_counts own USING (notebook_id)
LEFT JOIN text_counts previous
    ON previous.notebook_id = previous_id AND previous.category = own.category
WHERE own.finding_count > previous_count
"""

STREAM_REPLIES_TO_RESULTS = f"""
WITH {verdicts("notebooks_inventory")}
SELECT notebook_id, notebook_path, severity_score, estimated_impact, issue_categories, reasoning,
       optimized_code, call_id, replied_at
FROM verdicts WHERE call_id IS NOT NULL
"""

STREAM_MODEL_CALL_HEALTH = """
SELECT to_timestamp(floor(epoch(replied_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(error) AS failed_calls, count(*) FILTER (finish_reason = 'length') AS cut_off_calls,
       (coalesce(sum(prompt_tokens), 0) + coalesce(sum(completion_tokens), 0))::BIGINT
           AS total_tokens,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM model_replies) GROUP BY 1
"""

STREAM_OVERDUE_ANALYSES = """
SELECT n.notebook_id, n.notebook_path, extracted_at, count(DISTINCT call_id) AS failed_calls
FROM notebooks_inventory n LEFT JOIN model_replies c
    ON c.notebook_id = n.notebook_id
   AND epoch_us(replied_at) - epoch_us(extracted_at) BETWEEN 0 AND 3600000000
GROUP BY ALL HAVING count(call_id) = count(error)
"""

STREAM_PATTERN_TOTALS = f"""
WITH {CURRENT_RESULTS}, {patterns("current_results")}
SELECT pattern_name, occurrence_count, avg_severity, priority, fix_guidance FROM patterns
"""
