"""The sales history against the states it was built from."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from propsales.plans import history
from propsales.schema import PAYLOAD, SALES
from propsales.sources.tables import load
from tests.compare import as_bag


def _sale(number: int):
    """A made-up sale; the NULL city and empty town have to survive."""
    return (f"id{number % 7}", dt.datetime(2020, 1, 1 + number % 9), number, dt.date(2014, 1, 1), "SW8 1AA", "F", "N",
            "L", "1", None, "ASH ROAD", "", None if number % 2 else "LONDON", "D1", "C1", "A", "A")


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_history_of_landed_snapshots(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = history.sales_history_job(spark, folder).persist()
    first = load(spark, folder, "sold_homes").select(*PAYLOAD).distinct()
    assert as_bag(history.as_of(rows, 1004).collect()) == as_bag(first.collect())
    assert rows.groupBy(*PAYLOAD, "from_snapshot").count().where("count > 1").count() == 0
    rows.unpersist()
