"""Constant labels and thresholds used in stored tables and reports."""

# Fix guidance for each of the nine issue categories, used when a team does not supply its own.
DEFAULT_GUIDANCE = {
    "COLLECT_ANTIPATTERN": "Keep the work in DataFrames and bring back a bounded result only.",
    "TOPANDAS_ANTIPATTERN": "Aggregate or limit first; a pandas frame must fit on one machine.",
    "PYTHON_UDF": "Express the logic with built-in functions, or vectorise it with Arrow.",
    "MISSING_BROADCAST": "Hint the small side of the join so that the large side stays in place.",
    "SELECT_STAR": "Name the columns that are used, so that the scan can skip the others.",
    "NO_PARTITION_FILTER": "Add a condition on the partition column, so that files are pruned.",
    "MISSING_CACHE": "Persist a result that several actions read, and release it afterwards.",
    "CROSS_JOIN": "Join on a key; without one the output is the product of both inputs.",
    "OTHER": "There is no standard fix; the notebook's own findings say what to change.",
}
CATEGORIES = tuple(DEFAULT_GUIDANCE)
OTHER = "OTHER"

# Severity scores range from 1 to 10. The high and medium thresholds are inclusive lower bounds.
MIN_SEVERITY = 1
MAX_SEVERITY = 10
HIGH_SEVERITY_THRESHOLD = 7
MEDIUM_SEVERITY_THRESHOLD = 4

# Valid impact ratings, and the default used when a reply omits the rating.
IMPACTS = ("low", "medium", "high")
DEFAULT_IMPACT = "medium"

# Placeholders stored for a failed analysis, or shown in a comparison when the rewrite is missing.
FAILED_IMPACT = "unknown"
FAILED_REASONING = "Analysis failed"
NO_REWRITE = "No optimization provided"

# Workspace object types handled by a scan, and the default for notebooks with no language set.
NOTEBOOK = "NOTEBOOK"
DIRECTORY = "DIRECTORY"
DEFAULT_LANGUAGE = "python"
