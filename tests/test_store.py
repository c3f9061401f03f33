"""Published versions: their log, their removal, backups of them, and SQL on
the newest one."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from propsales.schema import SALES
from propsales.sinks import folders
from propsales.sources.tables import load

DAY = dt.date(2026, 11, 1)


def _scans(plan) -> list[int]:
    """Folders read by each file scan of an executed plan."""
    name, found = plan.getClass().getSimpleName(), []
    if name == "FileSourceScanExec" and plan.metrics().contains("numPartitions"):
        found.append(plan.metrics().apply("numPartitions").value())
    inner = {"AdaptiveSparkPlanExec": "executedPlan"}.get(name, "plan" if name.endswith("QueryStageExec") else None)
    nodes = [getattr(plan, inner)()] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
    return found + [n for node in nodes for n in _scans(node)]


def test_folders_of_others_are_never_removed(spark, scratch):
    kept = f"{scratch}/kept"
    os.makedirs(kept)
    assert folders.remove_made(spark, [kept]) == [kept] and os.path.isdir(kept)
    assert folders.remove_made(spark, []) == []
