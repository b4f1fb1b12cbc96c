"""Sales ingest and the department price summary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.functions.headers import MissingColumnsError
from immolens.plans import transactions as tx


def test_dept_summary_matches_reference_sql(spark, medium_dir):
    got = tx.run_dept_price_summary(spark, medium_dir).collect()
    assert_same_rows(got, duck_rows(tx.DEPT_PRICE_SUMMARY_SQL, medium_dir), ordered=True)


def test_dept_summary_order_is_text_order(spark, small_dir):
    depts = [r.dept for r in tx.run_dept_price_summary(spark, small_dir).collect()]
    assert depts == sorted(depts)


def test_clean_lines_match_reference_sql(spark, odd_dir):
    got = tx.load_transactions(spark, odd_dir).drop("id").collect()
    exp = duck_rows(tx.CLEAN_SALES_SQL + "SELECT * FROM clean_sales", odd_dir)
    assert_same_rows(got, exp)


def test_ids_are_distinct(spark, odd_dir):
    df = tx.load_transactions(spark, odd_dir)
    assert df.select("id").distinct().count() == df.count()


def _raw(spark, rows):
    # Sale lines made up for the test, with raw-file headers.
    cols = ["Date mutation", "Nature mutation", "Valeur foncière", "Code postal", "Commune",
            "Type local", "Surface reelle bati", "Nombre pieces principales"]
    return spark.createDataFrame(rows, ",".join(f"`{c}` string" for c in cols))


def test_cleaning_edge_cases(spark):
    rows = [
        ("03/02/2024", "Vente", "250000,00", "1000.0", "BOURG", "Maison", "100", "4"),
        ("03/02/2024", "Vente", "250000,00", "1000.0", "BOURG", "Maison", "100", "4"),  # repeat
        (" 2024-03-05 ", "Vente", "1 234,50", "20000", "AJACCIO", None, None, "3.0"),
        ("31/02/2024", "Vente", "100,00", "75001", "PARIS", "Maison", "10", "1"),  # bad date
        ("04/02/2024", "Vente", None, "75001", "PARIS", "Maison", "10", "1"),  # no value
        ("05/02/2024", "Vente", "abc", "75001", "PARIS", "Maison", "10", "x"),  # bad value
        ("06/02/2024", "Echange", "50,00", None, "PARIS", "Maison", "10", "1"),  # no postal code
        ("07/02/2024", "Echange", "80,00", "97400", "ST DENIS", "Appartement", "0", "2.5"),
    ]
    out = tx.clean_transactions(_raw(spark, rows)).drop("id").collect()
    got = sorted(tuple(r) for r in out)
    assert got == sorted([
        (dt.date(2024, 2, 3), "Vente", Decimal("250000.00"), "01000", "BOURG", "Maison",
         Decimal("100.00"), 4),
        (dt.date(2024, 3, 5), "Vente", Decimal("1234.50"), "20000", "AJACCIO", None, None, 3),
        (dt.date(2024, 2, 7), "Echange", Decimal("80.00"), "97400", "ST DENIS", "Appartement",
         Decimal("0.00"), None),
    ])


def test_missing_header_is_named(spark):
    df = spark.createDataFrame([("x",)], "date_mutation string")
    with pytest.raises(MissingColumnsError, match="valeur_fonciere"):
        tx.clean_transactions(df)


def test_unit_price_summary_edge_case(spark):
    # (value, area): (100, 10), (600, 20), (NULL, 5), (50, 0): count 3, mean 20
    df = spark.createDataFrame(
        [("01000", Decimal("100"), Decimal("10")), ("01000", Decimal("600"), Decimal("20")),
         ("01000", None, Decimal("5")), ("01000", Decimal("50"), Decimal("0"))],
        "code_postal string, valeur_fonciere decimal(12,2), surface_reelle_bati decimal(10,2)")
    (row,) = tx.dept_price_summary(df).collect()
    assert (row.dept, row.nb_transactions, row.prix_m2_moyen) == ("01", 3, 20.0)


def test_ids_are_stable_across_actions(spark, odd_dir):
    df = tx.load_transactions(spark, odd_dir)
    first = {(r.id, r.commune, r.date_mutation, r.valeur_fonciere) for r in df.collect()}
    again = {(r.id, r.commune, r.date_mutation, r.valeur_fonciere) for r in df.collect()}
    assert first == again


def test_ingest_from_pipe_separated_file(spark, tmp_path):
    # A sales file made up for the test, with published-style headers.
    text = ("Date mutation|Nature mutation|Valeur fonciere|Code postal|Commune|Type local|"
            "Surface reelle bati|Nombre pieces principales|Section\n"
            "03/02/2024|Vente|250000,00|1000|BOURG|Maison|100|4|AB\n"
            "03/02/2024|Vente|250000,00|1000|BOURG|Maison|100|4|AB\n"
            "04/02/2024|Vente||75001|PARIS|Appartement|50|2|CD\n")
    path = tmp_path / "ventes.txt"
    path.write_text(text, encoding="utf-8")
    rows = tx.ingest_sales_file(spark, str(path)).drop("id").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 2, 3), "Vente", Decimal("250000.00"), "01000", "BOURG", "Maison",
         Decimal("100.00"), 4)]


def test_figures_do_not_sort_sale_lines(spark, small_dir):
    from immolens.plans import transactions

    plan = transactions.dept_price_stats(transactions.with_unit_price(
        transactions.load_sale_lines(spark, small_dir)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1  # the result's own order


def test_months_are_gathered_without_their_text(spark):
    # made-up sale lines, one without a date and one twice
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 1), dt.date(2024, 2, 29), None]
    lines = tx.gathered_by_month(spark.createDataFrame([(d,) for d in dates], "date_mutation date"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.index("date_format(") < plan.index("Exchange") and "date_format(" not in plan[plan.index("Exchange"):]
    assert sorted((str(r.date_mutation), r.sale_month) for r in lines.collect() if r.date_mutation) == [
        ("2024-01-31", "2024-01"), ("2024-02-01", "2024-02"), ("2024-02-01", "2024-02"), ("2024-02-29", "2024-02")]
    assert lines.where("sale_month is null").count() == 1
