"""Whole sales, put together from the lines that the sales file spreads them over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import normalize_headers, pad_code, parse_day_first, parse_decimal, unit_price
from immolens.functions.codes import dept_from_commune
from immolens.operators.quantiles import exact_quantiles
from immolens.plans.pages import listing_cards
from immolens.plans.transactions import load_sale_lines
from immolens.session import materialize
from immolens.sources.landing import PAGES, SALES, read_landed
from immolens.sources.tables import write_table

ABERRANT_TABLE = "aberrant_sales"
#: What the lines of one sale have in common, besides date, nature, value and commune.
PLACE_COLUMNS = ("no_disposition", "no_voie", "b_t_q", "type_de_voie", "code_voie", "voie")


def fingerprint(columns: Sequence[str], date: Column | None = None) -> Column:
    """128 bits of the SHA-256 of several text columns and a date that isn't NULL; NULL agrees with NULL alone.

    Where wide columns only tell rows apart, these 16 bytes are shuffled in their place. That two of a
    billion different rows agree has a chance of about one in 10 ** 21.
    """
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    if date is not None:
        parts.append(date.cast("string"))
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def sales_from_lines(raw: DataFrame) -> DataFrame:
    """One row per sale, with its lines, homes, whole built area and price per m².

    The sales file repeats a sale's value on each of its lines. Repeated lines count
    once; lines without a date or a value are dropped.
    """
    lines = normalize_headers(raw)
    dept = pad_code("code_departement", 2)
    commune = F.col("code_commune")
    lines = lines.select(
        parse_day_first("date_mutation").alias("date_mutation"), "nature_mutation",
        parse_decimal("valeur_fonciere", to="decimal(12,2)").alias("valeur_fonciere"),
        F.concat(dept, F.lpad(commune, F.greatest(F.length(commune), 5 - F.length(dept)), "0")).alias("code_commune"),
        dept.alias("dept"), (F.col("type_local") == "Maison").alias("maison"), (F.col("type_local") == "Appartement").alias("appartement"),
        parse_decimal("surface_reelle_bati", to="decimal(10,2)").alias("area"),
        fingerprint([*PLACE_COLUMNS, "nature_mutation"], parse_day_first("date_mutation")).alias("sale"),
        fingerprint(lines.columns).alias("line"),
    ).where("date_mutation is not null and valeur_fonciere is not null")
    # Columns that a fingerprint determines are aggregated, not grouped by: jobs that don't read them then don't shuffle
    # them. Text stays in the first grouping, since Spark would sort all lines to aggregate it.
    distinct = lines.groupBy("line", "sale", "nature_mutation", "valeur_fonciere", "code_commune", "dept").agg(
        *(F.max(c).alias(c) for c in ("date_mutation", "maison", "appartement", "area")))
    sales = distinct.groupBy("sale", "valeur_fonciere", "code_commune").agg(
        F.max("date_mutation").alias("date_mutation"), F.max("nature_mutation").alias("nature_mutation"),
        F.min("dept").alias("dept"), F.count("*").alias("nb_lignes"),
        F.count_if("maison").alias("nb_maisons"),
        F.count_if("appartement").alias("nb_appartements"),
        F.coalesce(F.sum("area"), F.lit(0)).cast("double").alias("surface_bati"))
    return sales.select(
        "date_mutation", "nature_mutation", "valeur_fonciere", "code_commune", "dept", "nb_lignes", "nb_maisons",
        "nb_appartements", "surface_bati",
        F.when(F.col("surface_bati") > 0, unit_price("valeur_fonciere", "surface_bati")).alias("prix_m2"))


def with_aberrant_flag(sales: DataFrame) -> DataFrame:
    """Priced sales and whether each one's price per m² lies more than 1.5 interquartile
    ranges outside its department's quartiles."""
    priced = materialize(sales.where("prix_m2 is not null"))
    quartiles = exact_quantiles(priced, "prix_m2", [0.25, 0.75], ["q1", "q3"], ["dept"], input_materialized=True)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    aberrant = (F.col("prix_m2") < F.col("q1") - reach) | (F.col("prix_m2") > F.col("q3") + reach)
    return priced.join(quartiles, "dept").select(*priced.columns, aberrant.alias("aberrante"))


def prices_without_outliers(flagged: DataFrame) -> DataFrame:
    """Mean and median price per m² of each department's kept sales, and how many were set aside."""
    numbers = flagged.groupBy("dept").agg(
        F.count_if(~F.col("aberrante")).alias("nb_ventes"), F.count_if("aberrante").alias("nb_aberrantes"),
        F.avg(F.when(~F.col("aberrante"), F.col("prix_m2"))).alias("prix_m2_moyen"))
    medians = exact_quantiles(flagged.where(~F.col("aberrante")), "prix_m2", [0.5], ["prix_m2_median"], ["dept"],
                              input_materialized=True)
    return numbers.join(medians.drop("n"), "dept", "left")


def asking_and_sale_prices(adverts: DataFrame, sales: DataFrame) -> DataFrame:
    """Median price per m² of adverts and of sales in each department, and the gap in percent.

    An advert's department ends the last folder of its address (``/maison/le-bourg-2a/12.htm``);
    adverts without one, without a price or without an area are left out.
    """
    asked = adverts.select("url", "prix_euro", "surface_m2").distinct().select(
        F.upper(F.regexp_extract("url", r"-([^-/]*)/[^/]*$", 1)).alias("dept"),
        parse_decimal("prix_euro").alias("price"), parse_decimal("surface_m2").alias("area"))
    asked = asked.where(F.col("dept").rlike("^([0-9]{2}|2[AB]|9[78][0-9])$") & F.col("price").isNotNull() & (F.col("area") > 0))
    sold = sales.where("surface_reelle_bati > 0").select(
        dept_from_commune("code_postal").alias("dept"), unit_price("valeur_fonciere", "surface_reelle_bati").alias("price_m2"))
    asked = exact_quantiles(asked, F.col("price") / F.col("area"), [0.5], ["annonce_prix_m2"], ["dept"])
    sold = exact_quantiles(sold, "price_m2", [0.5], ["vente_prix_m2"], ["dept"])
    both = asked.withColumnRenamed("n", "nb_annonces").join(sold.withColumnRenamed("n", "nb_ventes"), "dept", "full")
    return both.select(
        "dept", F.coalesce("nb_annonces", F.lit(0)).alias("nb_annonces"), "annonce_prix_m2",
        F.coalesce("nb_ventes", F.lit(0)).alias("nb_ventes"), "vente_prix_m2",
        (100 * (F.try_divide("annonce_prix_m2", "vente_prix_m2") - 1)).alias("ecart_pct"))


def run_sales_from_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every sale of the sales file as one row."""
    return sales_from_lines(read_landed(spark, landing_dir, SALES))


def run_dept_price_without_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Department prices without aberrant sales, which go to table ``aberrant_sales``."""
    flagged = materialize(with_aberrant_flag(run_sales_from_lines(spark, landing_dir)))
    write_table(flagged.where("aberrante").drop("aberrante"), ABERRANT_TABLE)
    return prices_without_outliers(flagged)


def run_listing_vs_sales_gap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Asking prices of landed adverts beside sale prices, per department."""
    return asking_and_sale_prices(listing_cards(read_landed(spark, landing_dir, PAGES)), load_sale_lines(spark, landing_dir))
