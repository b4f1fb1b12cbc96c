"""Monthly price index that compares like with like.

Homes sold in one month differ from those of the next in place and size, so mean prices
move without any home changing its price. Here a least-squares fit explains the logarithm
of a sale's value by a level for its commune, by its built area, and by its month; the
months' effects are the index.

Communes may be many, months are few. The fit therefore works on deviations from the
commune's own mean, which takes the communes' levels out exactly. What remains to be solved
has one unknown for each month and one for the area, from sums that Spark adds up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions.dates import month_key
from immolens.plans.sales import run_sales_from_lines, with_aberrant_flag

BASE_MONTH = "2024-01"
#: Directions of the scaled equations that weigh less than this are left open by the homes.
OPEN_BELOW = 1e-9


def single_homes(sales: DataFrame) -> DataFrame:
    """Sales of exactly one house or flat, with its ``type_local``."""
    return sales.where("nb_maisons + nb_appartements = 1").withColumn(
        "type_local", F.when(F.col("nb_maisons") == 1, "Maison").otherwise("Appartement"))


def month_effects(products: dict[tuple[str, str], float], values: dict[str, float], base: str) -> dict[str, float | None]:
    """Each month's effect over that of month ``base``, or None where the equations leave it open.

    ``products`` holds the sums of products of every two unknowns' deviations and ``values`` those
    with the deviations of the explained figure. The unknown ``""`` stands for the area.
    """
    names = sorted(values)
    at = {name: k for k, name in enumerate(names)}
    matrix = np.zeros((len(names), len(names)))
    for (a, b), total in products.items():
        matrix[at[a], at[b]] = total
    scale = np.sqrt(np.maximum(np.diag(matrix), 0))
    scale[scale < 1e-6] = np.inf  # an unknown that never deviates is open
    weights, directions = np.linalg.eigh(matrix / np.outer(scale, scale))
    known = weights > OPEN_BELOW
    target = np.array([values[name] for name in names]) / scale
    found = directions[:, known] @ ((directions[:, known].T @ target) / weights[known]) / scale
    effects = {}
    for name in names:
        if name:
            # The difference of two effects is settled if it has no part in the open directions.
            difference = np.zeros(len(names))
            if base in at and name != base:
                difference[at[name]], difference[at[base]] = 1, -1
            usable = base in at and np.isfinite(scale[difference != 0]).all()
            if usable:
                difference = difference / scale
                usable = np.abs(directions[:, ~known].T @ difference).max(initial=0) <= 1e-6 * np.abs(difference).max()
            effects[name] = float(found[at[name]] - found[at[base]]) if usable else None
    return effects


def price_index(homes: DataFrame, base: str = BASE_MONTH) -> DataFrame:
    """Index of every type and month with sales among ``homes`` (type_local, code_commune, date_mutation,
    surface_bati, valeur_fonciere): 100 in month ``base``, NULL where the homes don't settle it.

    Only sums for each type and pair of months reach the driver.
    """
    size, value = F.ln("surface_bati"), F.ln(F.col("valeur_fonciere").cast("double"))
    homes = homes.where("surface_bati > 0 and valeur_fonciere > 0").select(
        "type_local", "code_commune", month_key("date_mutation").alias("mois"), size.alias("s"), value.alias("v"))
    months = homes.groupBy("type_local", "code_commune", "mois").agg(
        F.count("*").alias("n"), F.sum("s").alias("s"), F.sum("v").alias("v"), F.sum(F.col("s") * F.col("s")).alias("ss"),
        F.sum(F.col("s") * F.col("v")).alias("sv"))
    communes = months.groupBy("type_local", "code_commune").agg(
        F.collect_list(F.struct("mois", "n", "s", "v")).alias("months"),
        *(F.sum(c).alias(c) for c in ("n", "s", "v", "ss", "sv")))
    of_months = communes.select("*", F.explode("months").alias("cell"))
    share = F.col("cell.n") / F.col("n")
    pairs = of_months.select("type_local", F.col("cell.mois").alias("a"), F.explode(F.transform("months", lambda b: F.struct(
        b["mois"].alias("b"), (F.when(b["mois"] == F.col("cell.mois"), b["n"]).otherwise(0) - share * b["n"]).alias("x")))).alias("p"))
    sums = pairs.groupBy("type_local", "a", "p.b").agg(F.sum("p.x").alias("x"), F.lit(None).cast("double").alias("y"), F.lit(0).cast("long").alias("n"))
    sums = sums.unionByName(of_months.groupBy("type_local", F.col("cell.mois").alias("a"), F.lit("").alias("b")).agg(
        F.sum(F.col("cell.s") - share * F.col("s")).alias("x"), F.sum(F.col("cell.v") - share * F.col("v")).alias("y"), F.sum("cell.n").alias("n")))
    spread = F.col("ss") - F.col("s") * F.col("s") / F.col("n")
    sums = sums.unionByName(communes.groupBy("type_local", F.lit("").alias("a"), F.lit("").alias("b")).agg(
        F.sum(F.when(spread > 1e-12 * F.col("ss"), spread).otherwise(0)).alias("x"),  # less is rounding: all areas are equal
        F.sum(F.col("sv") - F.col("s") * F.col("v") / F.col("n")).alias("y"), F.lit(0).cast("long").alias("n")))
    types: dict[str, tuple[dict, dict, dict]] = {}
    for r in sums.collect():
        products, values, counts = types.setdefault(r.type_local, ({}, {}, {}))
        products[r.a, r.b] = products[r.b, r.a] = r.x
        if r.y is not None:
            values[r.a] = r.y
        if r.n:
            counts[r.a] = r.n
    rows = [(kind, month, counts[month], None if effect is None else float(100 * np.exp(effect)))
            for kind, (products, values, counts) in sorted(types.items())
            for month, effect in month_effects(products, values, base).items()]
    return homes.sparkSession.createDataFrame(rows, "type_local string, mois string, nb_ventes long, indice double")


def run_hedonic_price_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly price index of houses and of flats, aberrant sales aside."""
    return price_index(single_homes(with_aberrant_flag(run_sales_from_lines(spark, landing_dir)).where("not aberrante")))
