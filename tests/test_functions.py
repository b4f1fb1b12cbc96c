"""Column functions on the edge cases of French statistics and sales files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immolens.functions import (
    dept_from_commune,
    dept_from_prefix,
    is_dept_code,
    merge_text,
    normalize_name,
    pad_code,
    parse_day_first,
    parse_decimal,
    parse_integer,
    round_price,
    scrub_number,
    slug,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_header_names():
    assert normalize_name(" Valeur foncière ") == "valeur_fonciere"
    assert normalize_name("Nombre pièces principales") == "nombre_pieces_principales"


def test_numbers(spark):
    assert _one(spark, ["1 234,50", "s", "", "NaN", None, "1 000", "-2,5"], parse_decimal) == [
        1234.5, None, None, None, None, 1000.0, -2.5]
    assert _one(spark, ["650 000", "1 154 293", "x", "3.0"], parse_integer) == [
        650000, 1154293, None, None]
    assert _one(spark, ["12,5 %", "-", "8 991 062"], scrub_number) == [12.5, None, 8991062.0]


def test_strict_numbers_raise(spark):
    df = spark.createDataFrame([("12,5",), ("abc",)], "v string")
    with pytest.raises(Exception, match="not a number: abc"):
        df.select(parse_decimal("v", strict=True)).collect()
    ok = spark.createDataFrame([("12,5",), ("",), (None,)], "v string")
    assert [r[0] for r in ok.select(parse_decimal("v", strict=True)).collect()] == [12.5, None, None]


def test_codes(spark):
    assert _one(spark, ["1", "2A", "971", None], lambda c: pad_code(c, 2)) == ["01", "2A", "971", None]
    assert _one(spark, ["1000.0", "20000", "97400", "01400"], dept_from_prefix) == ["01", "20", "97", "01"]
    assert _one(spark, ["1053", "20100", "20200", "2A004", "97411", "75"], dept_from_commune) == [
        "01", "2A", "2B", "2A", "974", "00"]
    assert _one(spark, ["01", "2A", "971", "nan", "R11", "1B"], is_dept_code) == [
        True, True, False, False, False, True]


def test_slug(spark):
    assert _one(spark, ["Île-de-France", "Côte d'Azur 2", "ÎLES-DU-LEVANT", "Pays d'Ormesson"], slug) == [
        "iledefrance", "cotedazur", "ilesdulevant", "paysdormesson"]


def test_dates(spark):
    assert _one(spark, ["03/02/2024", "31/02/2024", " 2024-03-05 ", "3/2/2024", "", None, "\t05/06/2024"],
                parse_day_first) == [dt.date(2024, 2, 3), None, dt.date(2024, 3, 5), dt.date(2024, 2, 3),
                                     None, None, dt.date(2024, 6, 5)]


def test_merge_text(spark):
    df = spark.createDataFrame([(" nice ", "loud"), (None, None), ("\t", " bad "), ("ok", "")],
                               "a string, b string")
    assert [r[0] for r in df.select(merge_text("a", "b")).collect()] == ["nice loud", "", "bad", "ok"]


def test_round_price(spark):
    assert _one(spark, [2.5, 3.5, -2.5, None], round_price, "double") == [2, 4, -2, None]
