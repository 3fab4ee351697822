"""DuckDB reference SQL for the analysis queries.

Non-deterministic columns, such as the analysis timestamp, are omitted.
"""

from slowspot.queries.extraction_sql import UPSERT_INVENTORY
from slowspot.queries.rules_sql import AUDIT_WITH_RULES
from slowspot.queries.shared_sql import (
    CURRENT_RESULTS,
    FAILED,
    FETCHED,
    ISSUES,
    PAYLOADS,
    json_member,
    patterns,
    verdicts,
)

RENDER_PROMPTS = """
SELECT notebook_id, notebook_path,
       [{'role': 'system', 'content': system_text},
        {'role': 'user', 'content': list_reduce(
            list_transform(string_split(user_template, '{code}'),
                           lambda piece: replace(piece, '{language}', language)),
            lambda text, piece: text || code_content || piece)}] AS messages,
       8192 AS max_tokens, 0.1::DOUBLE AS temperature
FROM (SELECT *, 'audit' AS template_name FROM notebooks_inventory)
JOIN prompt_templates USING (template_name)
"""

PLAN_MODEL_CALLS = """
SELECT notebook_id, notebook_path, min(notebook_id) OVER request AS asked_id,
       count(*) OVER request AS sharing, notebook_id = asked_id AS needs_call
FROM notebooks_inventory WINDOW request AS (PARTITION BY language, code_content)
"""

CALL_MODEL_WITH_RETRIES = """
WITH tried AS (
    SELECT *, row_number() OVER (PARTITION BY notebook_id ORDER BY replied_at, call_id) AS attempt
    FROM (SELECT DISTINCT * FROM model_replies)),
deciding AS (
    SELECT * FROM tried WHERE attempt = 3 OR (attempt < 3 AND error IS NULL)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY notebook_id))
SELECT notebook_id, n.notebook_path, coalesce(attempt, 3)::INT AS attempts,
       if(deciding.error IS NULL, reply, NULL) AS reply,
       if(attempt IS NULL, 'no reply', deciding.error) AS error
FROM notebooks_inventory n LEFT JOIN deciding USING (notebook_id)
"""

ANALYZE_NOTEBOOKS = f"""
WITH {verdicts("notebooks_inventory")}
SELECT notebook_id, notebook_path, severity_score, estimated_impact, issue_categories, reasoning,
       optimized_code, 'reviewer-2' AS model_used
FROM verdicts
"""

ANALYZE_WITH_SHARED_CALLS = f"""
SELECT plan.notebook_id, plan.notebook_path, asked.* EXCLUDE (notebook_id, notebook_path)
FROM ({PLAN_MODEL_CALLS}) plan JOIN ({ANALYZE_NOTEBOOKS}) asked ON asked.notebook_id = asked_id
"""

RESUME_ANALYSIS = f"""
SELECT * EXCLUDE (model_used), 1::BIGINT AS saved_answers FROM ({ANALYZE_NOTEBOOKS})
"""

AUDIT_WORKSPACE = f"""
WITH RECURSIVE {FETCHED},
extracted AS (SELECT notebook_path FROM fetched WHERE status = 'ok'),
{verdicts("extracted", key="notebook_path")}, {patterns("verdicts")}
SELECT pattern_name, occurrence_count, avg_severity, priority, fix_guidance FROM patterns
"""

EXTRACT_REPLY_JSON = f"""
WITH {PAYLOADS}
SELECT call_id, notebook_id,
       CASE WHEN error IS NOT NULL THEN 'call_error' WHEN span IS NULL THEN 'no_json'
            WHEN payload IS NULL THEN 'invalid_json' ELSE 'ok' END AS status,
       payload
FROM payloads
"""

REPLY_ISSUES = f"""
WITH {ISSUES}
SELECT call_id, issue_no, notebook_id, notebook_path, category, description, severity
FROM issues JOIN usable_calls USING (call_id)
"""

VALIDATE_REPLIES = f"""
WITH {PAYLOADS},
parsed AS (
    SELECT call_id,
           json_type(issues) = 'ARRAY' AND call_id NOT IN (
               SELECT call_id FROM raw_issues WHERE json_type(issue) <> 'OBJECT') AS has_list,
           {json_member("payload", "estimated_impact")} AS impact,
           {json_member("payload", "reasoning")} AS reasoning,
           {json_member("payload", "optimized_code")} AS code
    FROM payloads WHERE payload IS NOT NULL),
listed AS (
    SELECT call_id, {json_member("issue", "category")} AS category,
           try_cast({json_member("issue", "severity")}::VARCHAR AS DOUBLE) AS severity
    FROM raw_issues JOIN parsed USING (call_id) WHERE has_list),
checks(call_id, violation, passed) AS (
    SELECT call_id, 'unparsable', payload IS NOT NULL FROM payloads WHERE error IS NULL
    UNION ALL SELECT call_id, 'bad_issues', has_list FROM parsed
    UNION ALL SELECT call_id, 'bad_impact', (impact ->> '$') IN ('low', 'medium', 'high')
              FROM parsed
    UNION ALL SELECT call_id, 'bad_reasoning', json_type(reasoning) = 'VARCHAR' FROM parsed
    UNION ALL SELECT call_id, 'bad_code', json_type(code) = 'VARCHAR' FROM parsed
    UNION ALL SELECT call_id, 'bad_severity', severity BETWEEN 1 AND 10 AND severity % 1 = 0
              FROM listed
    UNION ALL SELECT call_id, 'unknown_category', json_type(category) = 'VARCHAR'
                     AND (category ->> '$') IN (SELECT pattern_name FROM pattern_guidance)
              FROM listed)
SELECT call_id, violation, notebook_id, count(*) AS occurrences
FROM checks JOIN payloads USING (call_id) WHERE passed IS NOT TRUE GROUP BY ALL
"""

CALL_FAILURES_BY_SOURCE_SIZE = """
WITH latest_calls AS (
    SELECT * FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY notebook_id ORDER BY replied_at DESC, call_id DESC) = 1)
SELECT coalesce(list_max([1::BIGINT << n FOR n IN range(63) IF 1::BIGINT << n <= size_bytes]), 0)
           AS size_from,
       count(*) AS notebooks, count(*) FILTER (call_id IS NULL) AS not_called,
       count(error) AS errored,
       count(*) FILTER (error IS NULL AND finish_reason = 'length') AS cut_off,
       count(call_id) FILTER (error IS NULL AND finish_reason IS DISTINCT FROM 'length') AS answered
FROM notebooks_inventory LEFT JOIN latest_calls USING (notebook_id) GROUP BY 1
"""

MODEL_USAGE_BY_FOLDER = """
SELECT regexp_extract(notebook_path, '(?s)^(.*)/', 1) AS folder,
       make_timestamp(epoch_us(replied_at))::DATE AS call_day,
       count(*) AS calls, count(error) AS failed_calls, count(DISTINCT notebook_path) AS notebooks,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (error IS NULL AND (prompt_tokens IS NULL OR completion_tokens IS NULL))
           AS unmetered_calls
FROM (SELECT DISTINCT * FROM model_replies) GROUP BY 1, 2
"""

_VERDICT_COLUMNS = (
    "severity_score, estimated_impact, issue_categories, reasoning, optimized_code"
)

REFRESH_AUDIT = f"""
WITH merged AS ({UPSERT_INVENTORY}), {CURRENT_RESULTS}, {verdicts("merged", "notebook_path")},
earlier AS (SELECT * FROM current_results WHERE NOT {FAILED}),
decided AS (
    SELECT *,
           CASE WHEN has_result AND action IN ('kept', 'unchanged') THEN 'reused'
                WHEN NOT {FAILED} THEN 'analyzed'
                WHEN has_result THEN 'stale' ELSE 'failed' END AS status
    FROM verdicts
    LEFT JOIN (SELECT notebook_path, true AS has_result FROM earlier) USING (notebook_path))
SELECT notebook_path, {_VERDICT_COLUMNS}, 'reviewer-2' AS model_used, status
FROM decided WHERE status IN ('analyzed', 'failed')
UNION ALL
SELECT notebook_path, {_VERDICT_COLUMNS}, model_used, status
FROM earlier JOIN (SELECT notebook_path, status FROM decided) USING (notebook_path)
WHERE status IN ('reused', 'stale')
"""

AUDIT_WITHIN_BUDGET = f"""
WITH by_rules AS ({AUDIT_WITH_RULES}), {verdicts("notebooks_inventory")},
queue AS (
    SELECT notebook_id, severity_score AS rule_score,
           sum(greatest(size_bytes, 0)) OVER (
               ORDER BY severity_score DESC, greatest(size_bytes, 0), notebook_id)::BIGINT
               AS running_cost,
           running_cost <= sum(greatest(size_bytes, 0)) OVER () // 4 AS asked
    FROM by_rules JOIN notebooks_inventory USING (notebook_id)),
by_model AS (
    SELECT notebook_id, notebook_path, severity_score, estimated_impact, issue_categories,
           'reviewer-2' AS model_used
    FROM verdicts JOIN queue USING (notebook_id) WHERE asked AND NOT {FAILED})
SELECT *
FROM (FROM by_model UNION ALL FROM by_rules ANTI JOIN by_model USING (notebook_id))
JOIN queue USING (notebook_id)
"""

RETRY_FAILED_CALLS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER in_order AS call_no, first(error) OVER in_order AS first_error
    FROM (SELECT DISTINCT * FROM model_replies)
    WINDOW in_order AS (PARTITION BY notebook_id ORDER BY replied_at, call_id)),
last_made AS (SELECT * FROM numbered WHERE call_no = if(first_error IS NULL, 1, 2)),
{verdicts("notebooks_inventory", calls="last_made")}
SELECT v.notebook_id, v.notebook_path, {_VERDICT_COLUMNS}, coalesce(call_no, 2)::INT AS calls,
       if(call_no IS NULL, 'no reply', last_made.error) AS error,
       CASE WHEN call_no = 1 THEN 'kept'
            WHEN call_no = 2 AND last_made.error IS NULL THEN 'recovered'
            ELSE 'still_failing' END AS outcome
FROM verdicts v LEFT JOIN last_made USING (call_id)
"""
