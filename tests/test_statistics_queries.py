import pytest

from freshet.operators import statistics as ops


def test_tables_meet_in_their_totals(spark):
    # Tables made up for the test: "b" breaks the figures of "a" down by age; one value is flagged, one is missing.
    lines = [("a", 0, "unit,sex,geo\\TIME_PERIOD\t2020 \t2021 "), ("a", 1, "PC,F,AT\t5.0 u\t7"),
             ("b", 0, "age,unit,sex,geo\\TIME_PERIOD\t2021 \t2020 "), ("b", 1, "TOTAL,PC,F,AT\t: \t6"), ("b", 2, "Y20,PC,F,AT\t1\t2 e")]
    got = [tuple(r) for r in ops.reconcile_totals(spark.createDataFrame(lines, "table_name string, line_no int, line string")).collect()]
    assert got == [("sex=F,unit=PC", "AT", "2020", 2, 2, 5.0, 6.0)]
