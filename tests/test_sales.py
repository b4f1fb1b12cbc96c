"""Whole sales, outliers and the gap between asking and sale prices."""

from __future__ import annotations

import re
import statistics

from immolens.plans import sales
from immolens.sources.tables import read_table

COLUMNS = ("no_disposition date_mutation nature_mutation valeur_fonciere no_voie b_t_q type_de_voie code_voie voie "
           "code_departement code_commune type_local surface_reelle_bati").split()


def test_lines_of_a_sale_come_together(spark):
    # made-up sale lines
    house = ("1", "05/01/2024", "Vente", "200000,00", "3", None, "RUE", "0010", "DU LAC", "1", "53", "Maison", "80")
    rows = [house, house, (*house[:11], "Dépendance", None), (*house[:11], "Appartement", "20"),
            (*house[:3], None, *house[4:]), (*house[:9], "971", "5", None, None)]
    got = sales.sales_from_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))).collect()
    assert sorted((r.code_commune, r.dept, r.nb_lignes, r.nb_maisons, r.nb_appartements, r.surface_bati, r.prix_m2)
                  for r in got) == [("01053", "01", 3, 1, 1, 100.0, 2000.0), ("97105", "971", 1, 0, 0, 0.0, None)]


def test_wide_columns_of_sale_lines_are_not_shuffled(spark, small_dir):
    plan = sales.run_sales_from_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffled) == 2
    assert not any(re.search(r"\b(voie|section|no_plan|nature_culture|surface_terrain)#", keys) for keys in shuffled)


def test_columns_that_are_not_read_are_not_shuffled(spark, small_dir):
    prices = sales.run_sales_from_lines(spark, small_dir).select("code_commune", "prix_m2")
    plan = prices._jdf.queryExecution().executedPlan().toString()
    by_line, by_sale = sorted(re.findall(r"HashAggregate\(keys=\[(.*?)\], functions=\[(.*)\]", plan), key=lambda a: "line#" not in a[0])[::2]
    assert not re.search(r"date_mutation|maison|appartement", " ".join(by_line))
    assert not re.search(r"date_mutation|nature_mutation|dept", " ".join(by_sale))


def test_sales_with_missing_or_differently_written_columns(spark):
    # made-up sale lines: one sale with its date written in two ways, one of the next day, one of another nature
    line = ("1", "05/01/2024", None, "200000,00", None, None, None, None, None, "1", "53", None, "80")
    rows = [line, line, (line[0], "2024-01-05", *line[2:]), (line[0], "06/01/2024", *line[2:]), (*line[:2], "", *line[3:]),
            (*line[:9], None, None, *line[11:])]
    got = sales.sales_from_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))).collect()
    assert sorted((str(r.date_mutation), str(r.nature_mutation), str(r.code_commune), str(r.dept), r.nb_lignes, r.surface_bati) for r in got) == [
        ("2024-01-05", "", "01053", "01", 1, 80.0), ("2024-01-05", "None", "01053", "01", 2, 160.0),
        ("2024-01-05", "None", "None", "None", 1, 80.0), ("2024-01-06", "None", "01053", "01", 1, 80.0)]


def test_fingerprints_agree_only_for_equal_columns(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("-", "ab"), ("1:a", "b"), (None, None), ("", "")]
    found = spark.createDataFrame(rows + rows, "x string, y string").select(sales.fingerprint(["x", "y"]).alias("f")).collect()
    assert len({bytes(r.f) for r in found}) == len(rows)
    assert all(len(r.f) == 16 for r in found)


def test_outliers_are_set_aside(spark, medium_dir):
    by_dept = {}
    for r in sales.run_sales_from_lines(spark, medium_dir).where("prix_m2 is not null").collect():
        by_dept.setdefault(r.dept, []).append(r.prix_m2)
    got = {r.dept: r for r in sales.run_dept_price_without_outliers(spark, medium_dir).collect()}
    assert got.keys() == by_dept.keys()
    for dept, prices in by_dept.items():
        q1, _, q3 = statistics.quantiles(prices, method="inclusive") if len(prices) > 1 else prices * 3
        kept = [p for p in prices if q1 - 1.5 * (q3 - q1) <= p <= q3 + 1.5 * (q3 - q1)]
        assert (got[dept].nb_ventes, got[dept].nb_aberrantes) == (len(kept), len(prices) - len(kept))
        assert abs(got[dept].prix_m2_median - statistics.median(kept)) < 1e-6
    assert read_table(spark, sales.ABERRANT_TABLE).count() == sum(r.nb_aberrantes for r in got.values())


def test_gap_between_asking_and_sale_prices(spark):
    # made-up adverts and sales
    adverts = spark.createDataFrame(
        [("https://a.test/maison/le-bourg-2a/12.htm", "300000", "100"), ("https://a.test/maison/le-bourg-2a/12.htm", "300000", "100"),
         ("https://a.test/maison/x-33/1.htm", "100", "0"), ("https://a.test/maison/x/1.htm", "100", "10")],
        "url string, prix_euro string, surface_m2 string")
    sold = spark.createDataFrame([("20100", 200000.0, 100.0), ("97110", 1000.0, 10.0), ("33000", 5.0, 0.0)],
                                 "code_postal string, valeur_fonciere double, surface_reelle_bati double")
    got = {r.dept: tuple(r)[1:] for r in sales.asking_and_sale_prices(adverts, sold).collect()}
    assert got == {"2A": (1, 3000.0, 1, 2000.0, 50.0), "971": (0, None, 1, 100.0, None)}
