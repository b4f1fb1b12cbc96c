"""Department and region outlines, simplified, and the map tables behind choropleths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.operators import geometry, stats
from immolens.operators.joins import attach_to_geometry
from immolens.plans import indicators as ind
from immolens.plans import market as mk
from immolens.plans import regions as reg
from immolens.plans import transactions as tx
from immolens.sources.geojson import outline_rows
from immolens.sources.landing import OUTLINES, read_landed

#: Number of equal-width classes of a choropleth.
MAP_CLASSES = 6


def outline_features(raw: DataFrame) -> DataFrame:
    """One typed row per outline: ``level, code, geom_type, polygons, n_points``."""
    return outline_rows(raw).select("level", "code", "geom_type", "polygons", "n_points")


def distinct_outlines(features: DataFrame, level: str) -> DataFrame:
    """Outlines of one level, one per code (stored copies collapse)."""
    return features.where(F.col("level") == level).dropDuplicates(["level", "code"])


def price_map(features: DataFrame, prices: DataFrame, level: str) -> DataFrame:
    """Outlines of ``level`` with the price of the same code (NULL if none) and its class."""
    shapes = distinct_outlines(features, level).select("code")
    joined = attach_to_geometry(shapes, prices.select("code", "prix_m2_moyen"))
    return stats.map_classes(joined, "prix_m2_moyen", MAP_CLASSES, name="price_class")


def indicator_map(features: DataFrame, indicators: dict[str, DataFrame]) -> DataFrame:
    """One row per indicator and department outline with the value of the same
    code (NULL if none) and its class among that indicator's values."""
    shapes = distinct_outlines(features, "departement").select("code")
    long = None
    for name, df in indicators.items():
        part = attach_to_geometry(shapes, df).select(F.lit(name).alias("indicator"), "code",
                                                     F.col("value").cast("double").alias("value"))
        long = part if long is None else long.unionByName(part)
    return stats.map_classes(long, "value", MAP_CLASSES, by="indicator", name="value_class")


# -- jobs -----------------------------------------------------------------------

def load_outlines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return outline_features(read_landed(spark, landing_dir, OUTLINES))


def run_outline_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed outlines from GeoJSON text."""
    return load_outlines(spark, landing_dir)


def run_simplify_outlines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outlines thinned with a 0.02-degree tolerance."""
    features = load_outlines(spark, landing_dir).dropDuplicates(["level", "code"])
    return geometry.simplify_outlines(features, 0.02)


def run_dept_price_map_classes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department outlines with their 2024 mean price per m² and map class."""
    prices = mk.run_mean_price_by_dept(spark, landing_dir)
    return price_map(load_outlines(spark, landing_dir), prices, "departement")


def run_region_price_map_classes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Region outlines with the regional mean price per m² and map class."""
    pop, inc, unemp, pov = (ind.load_population(spark, landing_dir),
                            ind.load_income(spark, landing_dir),
                            ind.load_unemployment(spark, landing_dir),
                            ind.load_poverty(spark, landing_dir))
    regions = reg.region_analysis(tx.load_sale_lines(spark, landing_dir),
                                  reg.load_mapping(spark, landing_dir), pop, inc, unemp, pov)
    prices = regions.select(F.col("code_region").alias("code"), "prix_m2_moyen")
    return price_map(load_outlines(spark, landing_dir), prices, "region")


def run_dept_indicator_map_classes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department outlines with the four indicators and their map classes."""
    indicators = {
        "taux_chomage": ind.load_unemployment(spark, landing_dir)
        .select("code", F.col("taux_chomage").alias("value")),
        "income_median": ind.load_income(spark, landing_dir)
        .select("code", F.col("income_median").alias("value")),
        "population": ind.load_population(spark, landing_dir)
        .select("code", F.col("population").alias("value")),
        "poverty_rate": ind.load_poverty(spark, landing_dir)
        .select("code", F.col("poverty_rate").alias("value")),
    }
    return indicator_map(load_outlines(spark, landing_dir), indicators)


# -- reference SQL (DuckDB dialect) ---------------------------------------------

# Typed outlines from GeoJSON text.
OUTLINE_FEATURES_SQL = """
SELECT level, code, geom_type, polygons,
       CAST(len(flatten(flatten(polygons))) AS INTEGER) AS n_points
FROM (
    SELECT level, code, json_extract_string(geometry, '$.type') AS geom_type,
           CASE json_extract_string(geometry, '$.type')
                WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
                WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           END AS polygons
    FROM area_outlines
) g
"""


def _class_sql(v: str, lo: str, hi: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {lo} = {hi} THEN 1 ELSE "
            f"CAST(least({MAP_CLASSES}, greatest(1, floor(({v} - {lo}) / (({hi} - {lo}) / "
            f"{MAP_CLASSES})) + 1)) AS INTEGER) END")


# Department outlines with their 2024 mean price per m² and map class.
DEPT_PRICE_MAP_CLASSES_SQL = mk.selection_cte(**mk.YEAR_2024) + f""",
means AS (SELECT dept AS code, avg(prix_m2) AS prix_m2_moyen FROM selection GROUP BY 1),
shapes AS (SELECT DISTINCT code FROM area_outlines WHERE level = 'departement'),
j AS (SELECT s.code, m.prix_m2_moyen FROM shapes s LEFT JOIN means m ON m.code = s.code),
b AS (SELECT min(prix_m2_moyen) AS lo, max(prix_m2_moyen) AS hi FROM j)
SELECT code, prix_m2_moyen, {_class_sql('prix_m2_moyen', 'lo', 'hi')} AS price_class FROM j, b
"""

# Region outlines with the regional mean price per m² and map class.
REGION_PRICE_MAP_CLASSES_SQL = (
    tx.CLEAN_SALES_SQL + "," + reg.MAPPING_CTE + "," + reg.REGION_PRICES_CTE + f""",
shapes AS (SELECT DISTINCT code FROM area_outlines WHERE level = 'region'),
j AS (SELECT s.code, p.prix_m2_moyen FROM shapes s LEFT JOIN region_prices p ON p.code_region = s.code),
b AS (SELECT min(prix_m2_moyen) AS lo, max(prix_m2_moyen) AS hi FROM j)
SELECT code, prix_m2_moyen, {_class_sql('prix_m2_moyen', 'lo', 'hi')} AS price_class FROM j, b
""")

# Department outlines with the four indicators and their map classes.
DEPT_INDICATOR_MAP_CLASSES_SQL = "WITH " + reg.INDICATOR_CTES + f""",
shapes AS (SELECT DISTINCT code FROM area_outlines WHERE level = 'departement'),
long AS (
    SELECT 'taux_chomage' AS indicator, s.code, CAST(u.taux_chomage AS DOUBLE) AS value
        FROM shapes s LEFT JOIN unemp u ON u.code = s.code
    UNION ALL SELECT 'income_median', s.code, CAST(i.income_median AS DOUBLE)
        FROM shapes s LEFT JOIN inc i ON i.code = s.code
    UNION ALL SELECT 'population', s.code, CAST(p.population AS DOUBLE)
        FROM shapes s LEFT JOIN pop p ON p.code = s.code
    UNION ALL SELECT 'poverty_rate', s.code, CAST(v.poverty_rate AS DOUBLE)
        FROM shapes s LEFT JOIN pov v ON v.code = s.code
),
b AS (SELECT indicator, min(value) AS lo, max(value) AS hi FROM long GROUP BY 1)
SELECT l.indicator, l.code, l.value, {_class_sql('l.value', 'b.lo', 'b.hi')} AS value_class
FROM long l JOIN b ON b.indicator = l.indicator
"""
