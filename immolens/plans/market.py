"""Interactive market queries: a filtered selection of sales and its figures.

A selection is one lazy filter over clean sale lines; every figure below
(KPIs, department means, histogram, box plot, preview, export) is an
aggregation or a bounded top-n over it, so only small results leave the
executors. When the sale lines come from the stored table partitioned by
month (see :mod:`immolens.plans.storage`), the date range also prunes month
folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import round_price, unit_price
from immolens.operators import stats
from immolens.operators.quantiles import exact_quantiles
from immolens.plans import indicators as ind
from immolens.plans import transactions as tx
from immolens.session import export_path, materialize
from immolens.sources.delimited import read_csv_with_schema, write_single_csv

SELECTION_COLUMNS = ("id", *tx.SALE_COLUMNS, "prix_m2", "dept")


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def market_selection(transactions: DataFrame, start=None, end=None, kind: str | None = None,
                     pmin: float | None = None, pmax: float | None = None) -> DataFrame:
    """Sales with ``start <= date <= end``, a positive area, a value, a price per m²
    within ``[pmin, pmax]`` and, if ``kind`` is given, exactly that property
    type. Omitted bounds are open. Adds ``prix_m2`` and ``dept``.
    """
    start, end = _as_date(start), _as_date(end)
    cond = (F.col("surface_reelle_bati") > 0) & F.col("valeur_fonciere").isNotNull()
    if start is not None:
        cond &= F.col("date_mutation") >= F.lit(start)
    if end is not None:
        cond &= F.col("date_mutation") <= F.lit(end)
    if kind is not None:
        cond &= F.col("type_local") == F.lit(kind)
    if "sale_month" in transactions.columns:
        if start is not None:
            cond &= F.col("sale_month") >= F.lit(start.strftime("%Y-%m"))
        if end is not None:
            cond &= F.col("sale_month") <= F.lit(end.strftime("%Y-%m"))
    df = transactions.where(cond).withColumn(
        "prix_m2", unit_price("valeur_fonciere", "surface_reelle_bati"))
    if pmin is not None:
        df = df.where(F.col("prix_m2") >= F.lit(float(pmin)))
    if pmax is not None:
        df = df.where(F.col("prix_m2") <= F.lit(float(pmax)))
    return df.withColumn("dept", F.substring("code_postal", 1, 2)).select(
        *[c for c in SELECTION_COLUMNS if c != "id" or "id" in transactions.columns])


def market_kpis(selection: DataFrame) -> DataFrame:
    """Sales count, exact median built area and mean price per m², in one row."""
    narrow = materialize(selection.select("surface_reelle_bati", "prix_m2"))
    mean = stats.scalar_row(narrow.agg(F.avg("prix_m2").alias("m")), ["m"])["m"]
    med = exact_quantiles(narrow, "surface_reelle_bati", [0.5], ["surface_mediane"],
                          input_materialized=True)
    return med.select(F.col("n").alias("nb_transactions"), "surface_mediane",
                      mean.alias("prix_m2_moyen"))


def mean_price_by_dept(selection: DataFrame) -> DataFrame:
    """Mean price per m² per department (``code``), in code order."""
    return (selection.groupBy(F.col("dept").alias("code"))
            .agg(F.avg("prix_m2").alias("prix_m2_moyen")).orderBy("code"))


def price_by_dept_and_type(selection: DataFrame) -> DataFrame:
    """Sales count and mean price per m² per department and property type; a NULL
    type is its own group."""
    return (selection.groupBy(F.col("dept").alias("code"), "type_local")
            .agg(F.count(F.lit(1)).alias("nb_transactions"),
                 F.avg("prix_m2").alias("prix_m2_moyen")))


def property_types(transactions: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL property types (binary string order)."""
    return (transactions.select("type_local").where(F.col("type_local").isNotNull())
            .distinct().orderBy("type_local"))


def price_bounds(transactions: DataFrame) -> DataFrame:
    """Lowest and highest price per m² over lines with a positive area and a value."""
    priced = transactions.where((F.col("surface_reelle_bati") > 0)
                                & F.col("valeur_fonciere").isNotNull())
    return stats.value_bounds(
        priced.select(unit_price("valeur_fonciere", "surface_reelle_bati").alias("p")), "p",
        "min_prix_m2", "max_prix_m2")


def price_vs_population(dept_means: DataFrame, population: DataFrame) -> DataFrame:
    """Department means next to the department's population (NULL if unknown)."""
    return dept_means.join(population.select("code", "population"), on="code", how="left")


def paginate(df: DataFrame, page: int, size: int, order: list[str]) -> DataFrame:
    """One-based page ``page`` of ``size`` rows in ascending ``order``, with ``page_count``.

    The columns of ``order``, which together should tell all rows apart, are dealt by range
    and counted. The counts say which ranges hold the page, and only their rows are read in
    full and sorted, so a page far back costs about as much as the first one.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    key = F.struct(*order)
    ranges = df.select(*order).repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).groupBy("__range").agg(
        F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy("__range").collect()
    begin, before, held = (page - 1) * size, 0, []
    for r in ranges:
        if before < begin + size and before + r.n > begin:
            held.append((before, r.low, r.high))
        before += r.n
    pages = F.lit(-(-before // size)).cast("int").alias("page_count")
    if not held:
        return df.select("*", pages).limit(0)
    (skipped, low, _), (_, _, high) = held[0], held[-1]
    low_key, high_key = (F.struct(*(F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order, end))) for end in (low, high))
    within = (key >= low_key) & (key <= high_key)
    if low[0] is not None:  # said of a plain column, the scan can skip files by it
        within &= F.col(order[0]).between(F.lit(low[0]), F.lit(high[0]))
    return df.where(within).orderBy(*order).offset(begin - skipped).limit(size).select("*", pages)


def summary_page(summary: DataFrame, page: int = 2, size: int = 10) -> DataFrame:
    """A page of the department summary with prices rounded to whole euros (ties to even)."""
    rounded = summary.select(F.col("dept").alias("code"), "nb_transactions",
                             round_price("prix_m2_moyen").alias("prix_m2_moyen"))
    return paginate(rounded, page, size, ["code"])


PREVIEW_ORDER = ("date_mutation", "code_postal", "commune", "valeur_fonciere",
                 "surface_reelle_bati", "nombre_pieces_principales", "nature_mutation")


def preview(selection: DataFrame, n: int = 10, order=PREVIEW_ORDER,
            drop=("date_mutation", "id")) -> DataFrame:
    """The first ``n`` rows in a stated order (ascending, NULLs first), without
    the dropped columns. Each task keeps its own top ``n`` before the merge."""
    ordered = selection.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return ordered.drop(*drop)


def export_selection(selection: DataFrame, path: str) -> DataFrame:
    """Write the selection as one headed UTF-8 CSV file (replacing an earlier
    export) and return the file read back with the selection's schema."""
    write_single_csv(selection, path)
    return read_csv_with_schema(selection.sparkSession, path, selection.schema)


# -- jobs -----------------------------------------------------------------------

#: Parameters of the interactive selection used by the dashboard views.
TEST_SELECTION = {"start": "2024-01-01", "end": "2024-06-30", "kind": "Appartement",
                  "pmin": 1000, "pmax": 8000}
YEAR_2024 = {"start": "2024-01-01", "end": "2024-12-31"}


def _selection(spark, landing_dir, **params) -> DataFrame:
    """A selection without ids: its date and type filters run before repeated lines are dropped."""
    return market_selection(tx.load_sale_lines(spark, landing_dir), **params)


def run_market_selection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flats sold in the first half of 2024 at 1,000 to 8,000 € per m², from the stored sales: only
    the files of these months are read."""
    tx.store_transactions(tx.load_transactions(spark, landing_dir))
    return market_selection(tx.stored_transactions(spark), **TEST_SELECTION)


def run_market_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headline figures of all 2024 sales."""
    return market_kpis(_selection(spark, landing_dir, **YEAR_2024))


def run_mean_price_by_dept(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean price per m² by department over 2024 sales."""
    return mean_price_by_dept(_selection(spark, landing_dir, **YEAR_2024))


def run_dept_price_by_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean price per m² and sales per department and property type, 2024."""
    return price_by_dept_and_type(_selection(spark, landing_dir, **YEAR_2024))


def run_price_histogram_auto(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Histogram of 2024 prices per m² between 500 and 15,000 with an automatic width."""
    sel = _selection(spark, landing_dir, **YEAR_2024, pmin=500, pmax=15000)
    return stats.auto_histogram(sel, "prix_m2", 500.0, 15000.0)


def run_price_box_by_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact box-plot figures of 2024 prices per m² per property type."""
    return stats.box_stats(_selection(spark, landing_dir, **YEAR_2024), "prix_m2", "type_local")


def run_approx_price_box_by_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Box-plot figures from approximate quartiles (rank error under 1%)."""
    return stats.box_stats(_selection(spark, landing_dir, **YEAR_2024), "prix_m2", "type_local",
                           exact=False)


def run_approx_dept_price_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate quartiles of price per m² per department (rank error under 1%)."""
    priced = _selection(spark, landing_dir)
    return stats.quantiles(priced, "prix_m2", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                           ["dept"], exact=False)


def run_price_vs_population(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department mean prices (2024) next to department population."""
    return price_vs_population(run_mean_price_by_dept(spark, landing_dir),
                               ind.load_population(spark, landing_dir))


def run_property_type_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Property types offered for filtering."""
    return property_types(tx.load_sale_lines(spark, landing_dir))


def run_price_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Domain of the price-per-m² filter."""
    return price_bounds(tx.load_sale_lines(spark, landing_dir))


def run_dept_summary_page(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Page 2 (ten departments per page) of the rounded department summary."""
    return summary_page(tx.dept_price_summary(tx.load_sale_lines(spark, landing_dir)), 2, 10)


def run_selection_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First ten rows of the test selection."""
    return preview(_selection(spark, landing_dir, **TEST_SELECTION))


def run_export_selection_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export the test selection as one CSV file and return it read back."""
    return export_selection(run_market_selection(spark, landing_dir),
                            export_path(spark, "market_selection"))


def run_describe_numeric_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summary statistics of value, built area and rooms over sales with a positive area."""
    sales = tx.load_sale_lines(spark, landing_dir).where(F.col("surface_reelle_bati") > 0)
    return stats.describe_numeric(
        sales, ["valeur_fonciere", "surface_reelle_bati", "nombre_pieces_principales"])



# -- reference SQL (DuckDB dialect) ---------------------------------------------

def selection_cte(start=None, end=None, kind=None, pmin=None, pmax=None) -> str:
    cond = ["surface_reelle_bati > 0", "valeur_fonciere IS NOT NULL"]
    if start:
        cond.append(f"date_mutation >= DATE '{start}'")
    if end:
        cond.append(f"date_mutation <= DATE '{end}'")
    if kind:
        cond.append(f"type_local = '{kind}'")
    outer = ["TRUE"]
    if pmin is not None:
        outer.append(f"prix_m2 >= {float(pmin)}")
    if pmax is not None:
        outer.append(f"prix_m2 <= {float(pmax)}")
    return tx.CLEAN_SALES_SQL + f""",
selection AS (
    SELECT * FROM (
        SELECT *, CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE) AS prix_m2,
               substr(code_postal, 1, 2) AS dept
        FROM clean_sales WHERE {' AND '.join(cond)}
    ) s WHERE {' AND '.join(outer)}
)
"""


# Headline figures of 2024 sales.
MARKET_KPIS_SQL = selection_cte(**YEAR_2024) + """
SELECT count(*) AS nb_transactions, median(CAST(surface_reelle_bati AS DOUBLE)) AS surface_mediane,
       avg(prix_m2) AS prix_m2_moyen
FROM selection
"""

# Mean price per m² by department, 2024.
MEAN_PRICE_BY_DEPT_SQL = selection_cte(**YEAR_2024) + """
SELECT dept AS code, avg(prix_m2) AS prix_m2_moyen FROM selection GROUP BY 1 ORDER BY 1
"""

# Sales and mean price per m² per department and property type, 2024.
DEPT_PRICE_BY_TYPE_SQL = selection_cte(**YEAR_2024) + """
SELECT dept AS code, type_local, count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen
FROM selection GROUP BY 1, 2
"""

# Exact box-plot figures per property type, 2024.
PRICE_BOX_BY_TYPE_SQL = selection_cte(**YEAR_2024) + """,
q AS (
    SELECT type_local, count(*) AS n, quantile_cont(prix_m2, 0.25) AS q1,
           quantile_cont(prix_m2, 0.5) AS median, quantile_cont(prix_m2, 0.75) AS q3
    FROM selection WHERE type_local IS NOT NULL GROUP BY 1
)
SELECT q.type_local, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN s.prix_m2 >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.prix_m2 END) AS whisker_low,
       max(CASE WHEN s.prix_m2 <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.prix_m2 END) AS whisker_high
FROM q JOIN selection s ON s.type_local = q.type_local
GROUP BY 1, 2, 3, 4, 5
"""

# Department mean prices (2024) next to population.
PRICE_VS_POPULATION_SQL = selection_cte(**YEAR_2024) + f""",
pop AS ({ind.POPULATION_SQL}),
means AS (SELECT dept AS code, avg(prix_m2) AS prix_m2_moyen FROM selection GROUP BY 1)
SELECT m.code, m.prix_m2_moyen, p.population FROM means m LEFT JOIN pop p ON p.code = m.code
"""

# Distinct property types.
PROPERTY_TYPE_VALUES_SQL = tx.CLEAN_SALES_SQL + """
SELECT DISTINCT type_local FROM clean_sales WHERE type_local IS NOT NULL ORDER BY 1
"""

# Global price-per-m² bounds.
PRICE_BOUNDS_SQL = tx.CLEAN_SALES_SQL + """
SELECT min(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS min_prix_m2,
       max(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS max_prix_m2
FROM clean_sales WHERE surface_reelle_bati > 0 AND valeur_fonciere IS NOT NULL
"""

# Page 2 of the rounded department summary, ten rows per page.
DEPT_SUMMARY_PAGE_SQL = tx.CLEAN_SALES_SQL + """,
summary AS (
    SELECT substr(code_postal, 1, 2) AS code, count(*) AS nb_transactions,
           avg(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE)) AS p
    FROM clean_sales WHERE surface_reelle_bati > 0 GROUP BY 1
)
SELECT code, nb_transactions, CAST(round_even(p, 0) AS BIGINT) AS prix_m2_moyen,
       CAST(ceil((SELECT count(*) FROM summary) / 10.0) AS INTEGER) AS page_count
FROM summary ORDER BY code LIMIT 10 OFFSET 10
"""

# First ten rows of the test selection.
SELECTION_PREVIEW_SQL = selection_cte(**TEST_SELECTION) + """
SELECT nature_mutation, valeur_fonciere, code_postal, commune, type_local, surface_reelle_bati,
       nombre_pieces_principales, prix_m2, dept
FROM selection
ORDER BY date_mutation NULLS FIRST, code_postal NULLS FIRST, commune NULLS FIRST,
         valeur_fonciere NULLS FIRST, surface_reelle_bati NULLS FIRST,
         nombre_pieces_principales NULLS FIRST, nature_mutation NULLS FIRST
LIMIT 10
"""

# The test selection without its id.
MARKET_SELECTION_NO_ID_SQL = selection_cte(**TEST_SELECTION) + """
SELECT date_mutation, nature_mutation, valeur_fonciere, code_postal, commune, type_local,
       surface_reelle_bati, nombre_pieces_principales, prix_m2, dept
FROM selection
"""

# Summary statistics of value, area and rooms over sales with a positive area.
DESCRIBE_NUMERIC_SALES_SQL = tx.CLEAN_SALES_SQL + """,
long AS (
    SELECT 'valeur_fonciere' AS "column", CAST(valeur_fonciere AS DOUBLE) AS v FROM clean_sales
        WHERE surface_reelle_bati > 0
    UNION ALL SELECT 'surface_reelle_bati', CAST(surface_reelle_bati AS DOUBLE) FROM clean_sales
        WHERE surface_reelle_bati > 0
    UNION ALL SELECT 'nombre_pieces_principales', CAST(nombre_pieces_principales AS DOUBLE)
        FROM clean_sales WHERE surface_reelle_bati > 0
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY 1
"""

# Histogram of 2024 prices per m² over [500, 15000] with an automatic bin width.
PRICE_HISTOGRAM_AUTO_SQL = selection_cte(**YEAR_2024, pmin=500, pmax=15000) + """,
x AS (SELECT prix_m2 AS x FROM selection WHERE prix_m2 BETWEEN 500 AND 15000),
st AS (
    SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.75) AS q3 FROM x
),
w AS (
    SELECT CASE WHEN q3 - q1 = 0 THEN (mx - mn) / (log2(n) + 1)
                ELSE least(2 * (q3 - q1) / cbrt(n), (mx - mn) / (log2(n) + 1)) END AS width
    FROM st
),
k AS (
    SELECT CAST(CASE WHEN width IS NULL OR width <= 0 THEN 1
                     ELSE least(ceil((15000.0 - 500.0) / width), 10000) END AS INTEGER) AS k
    FROM w
),
edges AS (
    SELECT CAST(b AS INTEGER) AS bin,
           500.0 + (b - 1) * ((15000.0 - 500.0) / k) AS bin_lo,
           CASE WHEN b = k THEN 15000.0 ELSE 500.0 + b * ((15000.0 - 500.0) / k) END AS bin_hi
    FROM k, range(1, k + 1) r(b)
)
SELECT e.bin, e.bin_lo, e.bin_hi,
       (SELECT count(*) FROM x WHERE x.x >= e.bin_lo AND (x.x < e.bin_hi OR (e.bin_hi = 15000.0 AND x.x <= e.bin_hi))) AS count
FROM edges e
"""
