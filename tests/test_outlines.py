"""Outlines, their simplification and the choropleth tables."""

from __future__ import annotations

import time

import numpy as np
import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.plans import outlines as ol

CASES = [
    (ol.run_dept_price_map_classes, ol.DEPT_PRICE_MAP_CLASSES_SQL),
    (ol.run_region_price_map_classes, ol.REGION_PRICE_MAP_CLASSES_SQL),
    (ol.run_dept_indicator_map_classes, ol.DEPT_INDICATOR_MAP_CLASSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d).collect(), duck_rows(sql, d))


def _flat(row):
    return (row.level, row.code, row.geom_type,
            None if row.polygons is None else tuple(tuple(tuple(tuple(p) for p in r) for r in poly)
                                                    for poly in row.polygons), row.n_points)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_features_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = sorted(_flat(r) for r in ol.run_outline_features(spark, d).collect())
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW area_outlines AS SELECT * FROM read_parquet('{d}/area_outlines.parquet')")
    exp = []
    for level, code, gt, polys, n in con.execute(ol.OUTLINE_FEATURES_SQL).fetchall():
        exp.append((level, code, gt, None if polys is None else
                    tuple(tuple(tuple(tuple(p) for p in r) for r in poly) for poly in polys), n))
    assert got == sorted(exp)


def test_invalid_geometry_gives_null(spark):
    # made-up outlines for the test: one broken, one of another type
    df = spark.createDataFrame([("departement", "01", '{"type":"Polygon","coordinates":[[[0,0],[1'),
                                ("departement", "02", '{"type":"Point","coordinates":[0,0]}'),
                                ("region", "03", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}')],
                               "level string, code string, geometry string")
    rows = {r.code: r for r in ol.outline_features(df).collect()}
    assert rows["01"].polygons is None and rows["01"].n_points is None
    assert rows["02"].geom_type == "Point" and rows["02"].polygons is None
    assert rows["03"].polygons == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert rows["03"].n_points == 4


def _ring(*points):
    return np.array([*points, points[0]], float)
