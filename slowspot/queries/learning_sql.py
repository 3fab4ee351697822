"""DuckDB SQL for the rows, labels and splits of the learning queries, excluding predictions."""

from slowspot.queries.shared_sql import (
    CURRENT_NOTEBOOKS,
    CURRENT_RESULTS,
    FAILED,
    ISSUES,
)

_SPLIT = """
CASE WHEN label IS NULL THEN 'unlabeled' WHEN notebook_id[-1] IN ('0', '1', '2', '3') THEN 'test'
     ELSE 'train' END AS split
"""

LEARN_HIGH_SEVERITY = f"""
WITH {CURRENT_NOTEBOOKS}, {CURRENT_RESULTS},
labeled AS (
    SELECT notebook_path, severity_score >= 7 AS label FROM current_results WHERE NOT {FAILED})
SELECT notebook_path, notebook_id, {_SPLIT}, label
FROM current_notebooks LEFT JOIN labeled USING (notebook_path)
"""

LEARN_CALL_TOKENS = f"""
WITH labeled AS (
    SELECT notebook_id, prompt_tokens::BIGINT + completion_tokens AS label FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY notebook_id ORDER BY replied_at DESC, call_id DESC) = 1
        AND error IS NULL AND label > 0)
SELECT notebook_id, {_SPLIT}, label FROM notebooks_inventory LEFT JOIN labeled USING (notebook_id)
"""

LEARN_ISSUE_CATEGORY = f"""
WITH {ISSUES}
SELECT call_id, issue_no, notebook_id, category, pattern_name AS label, {_SPLIT}
FROM issues JOIN usable_calls USING (call_id) LEFT JOIN pattern_guidance ON pattern_name = category
WHERE description <> ''
"""
