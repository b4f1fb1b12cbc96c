"""Communes: what homes cost there, beside what people earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import pad_code, parse_decimal, parse_integer
from immolens.operators.filters import filter_observations
from immolens.operators.quantiles import exact_quantiles
from immolens.plans.sales import run_sales_from_lines
from immolens.session import materialize
from immolens.sources.landing import COMMUNE_COMPARE, COMMUNES, INCOME, read_landed


def commune_market_profile(communes: DataFrame, sales: DataFrame, income: DataFrame, compared: DataFrame,
                           year: str = "2021") -> DataFrame:
    """One row per commune: its sales, median prices, median income, poverty rate and population, and how
    many years of that income the median sale costs.

    ``communes``, ``income`` and ``compared`` are the raw files, ``sales`` whole sales. Delegated and associated
    communes are left out, as are sales of communes that the list lacks. What is missing is NULL.
    """
    code = F.col("code_commune")
    priced = materialize(sales.where("prix_m2 is not null").select("code_commune", "prix_m2", F.col("valeur_fonciere").cast("double")))
    prices = exact_quantiles(priced, "prix_m2", [0.5], ["prix_m2_median"], ["code_commune"], input_materialized=True)
    values = exact_quantiles(priced, "valeur_fonciere", [0.5], ["valeur_mediane"], ["code_commune"], input_materialized=True)
    observed = filter_observations(income, "MED_SL", "EUR_YR", "F", year).where("GEO_OBJECT = 'COM'").select(
        pad_code("GEO", 5).alias("code_commune"), parse_decimal("OBS_VALUE").alias("income")).where(F.length(code) == 5)
    incomes = exact_quantiles(observed, "income", [0.5], ["income_median"], ["code_commune"], input_materialized=True)
    figures = compared.select(F.col("CODGEO").alias("code_commune"), parse_decimal("TP6021").alias("poverty_rate"),
                              parse_integer("P21_POP").alias("population"))
    listed = communes.where("typecom = 'COM'").select(F.col("code").alias("code_commune"), F.col("libelle").alias("nom_commune"))
    for part in (prices.withColumnRenamed("n", "nb_ventes"), values.drop("n"), incomes.drop("n"), figures):
        listed = listed.join(part, "code_commune", "left")
    return listed.select(
        "code_commune", "nom_commune", F.coalesce("nb_ventes", F.lit(0)).alias("nb_ventes"), "prix_m2_median", "valeur_mediane",
        "income_median", "poverty_rate", "population", F.try_divide("valeur_mediane", "income_median").alias("annees_revenu"))


def run_commune_market_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Prices, income, poverty and population of every commune."""
    return commune_market_profile(read_landed(spark, landing_dir, COMMUNES), run_sales_from_lines(spark, landing_dir),
                                  read_landed(spark, landing_dir, INCOME), read_landed(spark, landing_dir, COMMUNE_COMPARE))


# Commune profile (DuckDB dialect).
COMMUNE_MARKET_PROFILE_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM mutation_lines),
parsed AS (
    SELECT no_disposition, nature_mutation, no_voie, b_t_q, type_de_voie, code_voie, voie,
           CAST(COALESCE(try_strptime(regexp_replace(date_mutation, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'),
                         try_strptime(regexp_replace(date_mutation, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')) AS DATE) AS jour,
           TRY_CAST(replace(regexp_replace(valeur_fonciere, '\s', '', 'g'), ',', '.') AS DECIMAL(12,2)) AS valeur,
           CASE WHEN length(code_departement) < 2 THEN lpad(code_departement, 2, '0') ELSE code_departement END AS dept,
           code_commune,
           TRY_CAST(replace(regexp_replace(surface_reelle_bati, '\s', '', 'g'), ',', '.') AS DECIMAL(10,2)) AS surface
    FROM lines
),
sales AS (
    SELECT dept || lpad(code_commune, CAST(greatest(length(code_commune), 5 - length(dept)) AS INTEGER), '0') AS code,
           CAST(valeur AS DOUBLE) AS valeur, CAST(sum(surface) AS DOUBLE) AS surface
    FROM parsed WHERE jour IS NOT NULL AND valeur IS NOT NULL
    GROUP BY no_disposition, jour, nature_mutation, parsed.valeur, no_voie, b_t_q, type_de_voie, code_voie, voie, 1
    HAVING sum(parsed.surface) > 0
),
prices AS (SELECT code, count(*) AS n, median(valeur / surface) AS prix, median(valeur) AS valeur FROM sales GROUP BY code),
incomes AS (
    SELECT lpad(GEO, 5, '0') AS code, median(TRY_CAST(replace(OBS_VALUE, ',', '.') AS DOUBLE)) AS income
    FROM income_obs
    WHERE FILOSOFI_MEASURE = 'MED_SL' AND UNIT_MEASURE = 'EUR_YR' AND CONF_STATUS = 'F' AND TIME_PERIOD = '2021'
      AND GEO_OBJECT = 'COM' AND OBS_VALUE <> '' AND length(GEO) <= 5
    GROUP BY 1
)
SELECT c.code AS code_commune, c.libelle AS nom_commune, COALESCE(p.n, 0) AS nb_ventes, p.prix AS prix_m2_median,
       p.valeur AS valeur_mediane, i.income AS income_median, TRY_CAST(replace(k.TP6021, ',', '.') AS DOUBLE) AS poverty_rate,
       TRY_CAST(k.P21_POP AS BIGINT) AS population, p.valeur / nullif(i.income, 0) AS annees_revenu
FROM communes_ref c LEFT JOIN prices p ON p.code = c.code LEFT JOIN incomes i ON i.code = c.code
LEFT JOIN commune_compare k ON k.CODGEO = c.code
WHERE c.typecom = 'COM'
"""
