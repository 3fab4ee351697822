"""End-to-end audit pipeline: setup, extraction, analysis and aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slowspot.operators.discovery import NameFilter
from slowspot.operators.patterns import priority_matrix
from slowspot.plans.aggregate import aggregate, prioritize
from slowspot.plans.extract import extract
from slowspot.plans.runs import JobRun
from slowspot.sources.catalog import AuditTables
from slowspot.sources.workspace import Workspace

Analyzer = Callable[[AuditTables, DataFrame], JobRun]


@dataclass(frozen=True)
class AuditRun:
    """The job runs for the three stages of an audit."""

    extraction: JobRun
    analysis: JobRun
    aggregation: JobRun

    @property
    def priorities(self) -> DataFrame:
        """The priority matrix, showing which anti-patterns to fix first."""
        return priority_matrix(self.aggregation.table)


def audit(
    tables: AuditTables,
    workspace: Workspace,
    roots: DataFrame,
    analyzer: Analyzer,
    names: NameFilter = NameFilter(),
    distinct_paths: bool = False,
    guidance: DataFrame | None = None,
    priorities_only: bool = False,
) -> AuditRun:
    """Audit the notebooks under ``roots``. Each stage reads the previous stage's output table.

    ``analyzer`` is ``analyze_with_rules`` or ``analyze_with_model`` with its settings bound, as in
    ``partial(analyze_with_model, model=model)``. With ``priorities_only``, the last stage is
    ``prioritize`` instead of ``aggregate``.
    """
    tables.set_up()
    extraction = extract(tables, workspace, roots, names, distinct_paths)
    analysis = analyzer(tables, extraction.table)
    aggregator = prioritize if priorities_only else aggregate
    return AuditRun(extraction, analysis, aggregator(tables, analysis.table, guidance))
