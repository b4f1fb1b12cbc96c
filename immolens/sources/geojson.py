"""GeoJSON outlines as typed rows.

Polygon and MultiPolygon coordinates nest to different depths, so the
coordinates are first read as JSON text and then parsed with the schema of
the declared type; a Polygon is wrapped into MultiPolygon form so every
outline has the same column type. All of this is Spark's JSON reader, row by
row, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MULTIPOLYGON = "array<array<array<array<double>>>>"
POLYGON = "array<array<array<double>>>"
_HEAD = "struct<type:string, coordinates:string>"


def multipolygon_of(geometry) -> tuple[Column, Column]:
    """``(geom_type, polygons)`` of GeoJSON text: the type as written, and the
    coordinates as a list of polygons, each a list of rings of ``[x, y]``
    points (NULL when the text is not a valid Polygon or MultiPolygon)."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    head = F.from_json(g, _HEAD)
    gtype, coords = head.getField("type"), head.getField("coordinates")
    as_multi = F.from_json(coords, MULTIPOLYGON)
    as_poly = F.from_json(coords, POLYGON)
    polygons = (F.when(gtype == "MultiPolygon", as_multi)
                .when(gtype == "Polygon", F.when(as_poly.isNotNull(), F.array(as_poly))))
    ok = F.when(polygons.isNotNull()
                & ~F.exists(F.flatten(F.flatten(polygons)),
                            lambda p: (F.size(p) < 2) | F.exists(p, lambda v: v.isNull())),
                polygons)
    return gtype, ok


def point_count(polygons: Column) -> Column:
    """Number of positions of a MultiPolygon-form outline."""
    return F.size(F.flatten(F.flatten(polygons)))


def outline_rows(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace GeoJSON text by ``geom_type``, ``polygons`` and ``n_points``."""
    gtype, polys = multipolygon_of(geometry)
    keep = [c for c in df.columns if c != geometry]
    return df.select(*keep, gtype.alias("geom_type"), polys.alias("polygons")).withColumn(
        "n_points", F.when(F.col("polygons").isNotNull(), point_count(F.col("polygons"))))


def scan_geojson(spark: SparkSession, path: str, code_property: str = "code") -> DataFrame:
    """One ``(code, geom_type, polygons, n_points)`` row per feature of GeoJSON
    FeatureCollection files."""
    raw = (spark.read.option("multiLine", True)
           .schema("features array<struct<properties:map<string,string>, geometry:string>>")
           .json(path))
    feats = raw.select(F.explode("features").alias("f")).select(
        F.col("f.properties").getItem(code_property).alias("code"),
        F.col("f.geometry").alias("geometry"))
    return outline_rows(feats)
