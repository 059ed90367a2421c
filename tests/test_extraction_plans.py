"""Extraction from many cells: no sorting of raw cells, and each text is read once."""

import re

from freshet.operators import components
from tests.compare import plan_of

CELLS = "dataset_id string, path string, row_id long, col_pos int, col_name string, value string"


def dated(spark):
    # A made-up file with a year and a month column.
    rows = [("d", "f.csv", i, p, n, v) for i, (y, m) in enumerate([("2020", "12"), ("2021", "3"), ("2021", "13"), ("n/a", "5"), (None, "1")])
            for p, n, v in [(0, "Year", y), (1, " month", m), (2, "Value", str(i))]]
    return spark.createDataFrame(rows, CELLS)


def test_components_are_not_sent_through_the_driver(spark, monkeypatch):
    plans, stage = [], components.stage
    monkeypatch.setattr(components, "stage", lambda df, name: plans.append(plan_of(df)) or stage(df, name))
    links = spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")
    assert {r.root for r in components.connected_components(links).collect()} == {0}
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)
