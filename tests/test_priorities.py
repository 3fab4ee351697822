"""Tests that fix priorities are computed without collecting each pattern's paths into an array."""

import pytest

from slowspot.operators import patterns
from slowspot.plans import audit
from slowspot.queries.analysis import audit_workspace
from slowspot.queries.rules import audit_workspace_with_rules
from tests.builders import collect_rows


@pytest.mark.parametrize("query", [audit_workspace, audit_workspace_with_rules])
def test_priorities_without_rollup_match_full_aggregation(
    spark, awkward_folder, monkeypatch, query
):
    with monkeypatch.context() as patch:
        patch.delattr(patterns, "pattern_rollup")
        actual = collect_rows(query(spark, str(awkward_folder)))
    monkeypatch.setattr(audit, "prioritize", audit.aggregate)
    assert actual and actual == collect_rows(query(spark, str(awkward_folder)))
