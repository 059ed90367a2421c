import math

import numpy as np
import pytest
from freshet.plans import spatial
from tests.compare import assert_same, duck_connection

CASES = [
    (spatial.bin_points_grid, spatial.BIN_POINTS_GRID_SQL),
    (spatial.join_grid_neighbors, spatial.JOIN_GRID_NEIGHBORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_grid_cell_of_example_point(spark):
    from pyspark.sql import functions as F
    from freshet.operators.spatial import grid_cell_id
    row = spark.range(1).select(grid_cell_id(F.lit(-0.7), F.lit(10.9)).alias("c"),
                                grid_cell_id(F.lit(12.34), F.lit(-5.5), 0.5, "ipcc_").alias("d")).first()
    assert row.c == "dcid:grid_1/0_10"
    assert row.d == "dcid:ipcc_50/12_-5.5"


def test_s2_bins_hold_every_point(spark, data_root):
    tables = f"{data_root}/sf0.01"
    bins = spatial.bin_points_s2(spark, tables).collect()
    points = spatial.rain_points(spark, tables).count()
    assert sum(b.n for b in bins) == points
    assert all(b.cell_id.startswith("dcid:s2CellId/0x") and len(b.cell_id) == len("dcid:s2CellId/0x") + 16
               for b in bins)


def test_cell_geometry(spark, data_root):
    rows = spatial.cell_geometry(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r.area_km2 > 0 and len(r.outline) == 5 and r.outline[0] == r.outline[-1] for r in rows)
