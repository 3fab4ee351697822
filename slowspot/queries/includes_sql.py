"""DuckDB SQL equivalents of the include queries."""

from slowspot.queries.shared_sql import CURRENT_NOTEBOOKS, CURRENT_RESULTS, includes

_LINKS = f"""
{CURRENT_NOTEBOOKS}, {includes("current_notebooks")},
links AS (
    SELECT *, target_path IN (SELECT notebook_path FROM notebooks_inventory) AS found FROM resolved)
"""

# Breadth-first search from every notebook, tracking visited notebooks to handle cycles.
_TRANSITIVE_INCLUDES = """
search(start, frontier, seen, distance) AS (
    SELECT notebook_path, [notebook_path], [notebook_path], 0 FROM current_notebooks
    UNION ALL
    SELECT start, list(DISTINCT target_path), seen || list(DISTINCT target_path), distance + 1
    FROM (SELECT *, unnest(frontier) AS notebook_path FROM search) JOIN links USING (notebook_path)
    WHERE found AND NOT list_contains(seen, target_path) GROUP BY start, seen, distance),
runs AS (SELECT start, unnest(frontier) AS notebook_path, distance FROM search)
"""

INCLUDE_LINKS = f"WITH {_LINKS} SELECT * FROM links"

INHERITED_SEVERITY = f"""
WITH RECURSIVE {_LINKS}, {_TRANSITIVE_INCLUDES}, {CURRENT_RESULTS},
scored AS (
    SELECT start, notebook_path AS run, distance, coalesce(severity_score, 0) AS score
    FROM runs LEFT JOIN current_results USING (notebook_path))
SELECT start AS notebook_path, max(score) FILTER (distance = 0) AS own_score,
       max(score) AS effective_score,
       first(run ORDER BY score DESC, distance > 0, run) AS source_path
FROM scored GROUP BY start
"""

INCLUDE_REACH = f"""
WITH RECURSIVE {_LINKS}, {_TRANSITIVE_INCLUDES}, {CURRENT_RESULTS}
SELECT notebook_path, count(*) FILTER (distance = 1) AS direct_dependents,
       count(*) AS all_dependents, max(distance) AS max_distance, severity_score
FROM runs LEFT JOIN current_results USING (notebook_path) WHERE distance > 0 GROUP BY ALL
"""
