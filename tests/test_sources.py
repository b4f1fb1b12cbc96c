"""Readers and writers: delimited text, sheets, documents, GeoJSON, tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from immolens.functions import normalize_headers, select_by_fragment, select_required
from immolens.functions.headers import MissingColumnsError
from immolens.operators.filters import count_by, drop_incomplete, filter_range
from immolens.sources import delimited, documents, geojson, tables


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_delimited_keeps_zeros_accents_quotes(spark):
    # Files in this module are made up for the test.
    d = tempfile.mkdtemp(prefix="src-")
    p = _write(os.path.join(d, "pop.csv"),
               '﻿DEP;LIBDEP;PTOT\n01;"Ain, ""l\'Ain""";650 000\n2A;Corse-du-Sud;158 000\n')
    df = delimited.scan_delimited(spark, p, sep=";")
    assert df.columns == ["DEP", "LIBDEP", "PTOT"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("01", 'Ain, "l\'Ain"', "650 000"), ("2A", "Corse-du-Sud", "158 000")]
    assert all(t == "string" for _, t in df.dtypes)


def test_latin1_and_separator_sniffing(spark):
    d = tempfile.mkdtemp(prefix="src-")
    p = _write(os.path.join(d, "rev.csv"), "Positive_Review,Negative_Review\nTrès bien,Bruyant\n",
               encoding="latin-1")
    df = delimited.scan_any_delimiter(spark, p, encoding="latin1")
    assert [tuple(r) for r in df.collect()] == [("Très bien", "Bruyant")]
    q = _write(os.path.join(d, "map.csv"), "dep;reg\n1;84\n")
    assert delimited.sniff_separator(spark, q) == ";"


def test_sheet_export_rows(spark):
    d = tempfile.mkdtemp(prefix="src-")
    p = _write(os.path.join(d, "sheet.csv"), "Titre;;\nSous-titre;;\n;;\nCode;Libellé;T1_2025\n1;Ain;5.6\n")
    rows = {r.row_no: r.cells for r in delimited.scan_sheet_export(spark, p).collect()}
    assert rows[3] == [None, None, None]
    assert rows[4] == ["Code", "Libellé", "T1_2025"] and rows[5] == ["1", "Ain", "5.6"]


def test_csv_round_trip(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 2, 3), Decimal("1234.50"), "01000", ' a "quoted", text ', None),
         (2, dt.date(2024, 2, 4), None, "2A004", "Île-de-France\nsecond line", "x")],
        "id bigint, d date, v decimal(12,2), cp string, t string, n string")
    path = os.path.join(tempfile.mkdtemp(prefix="src-"), "out")
    delimited.write_single_csv(df, path)
    back = delimited.read_csv_with_schema(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_large_csv_is_read_back_by_several_tasks(spark):
    # made-up texts; the last one has a line break, which only a reader of the whole file gets right
    df = spark.range(2000).selectExpr("id", """concat('a "quoted", text ', id) AS t""")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for rows, split in ((df, True), (df.union(spark.createDataFrame([(2000, "two\nlines")], df.schema)), False)):
            path = os.path.join(tempfile.mkdtemp(prefix="src-"), "out")
            delimited.write_single_csv(rows, path)
            back = delimited.read_csv_with_schema(spark, path, rows.schema)
            assert (back.rdd.getNumPartitions() > 1) == split
            assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_to_parquet_keeps_text(spark):
    d = tempfile.mkdtemp(prefix="src-")
    _write(os.path.join(d, "a.csv"), "code,population\n01,650000\n")
    out = delimited.csv_to_parquet(spark, d, os.path.join(d, "pq"))
    assert out.dtypes == [("code", "string"), ("population", "string")]
    assert [tuple(r) for r in out.collect()] == [("01", "650000")]


def test_documents_round_trip(spark):
    df = spark.createDataFrame([(1, "Très bien"), (2, "ok")], "review_id bigint, commentaire string")
    path = os.path.join(tempfile.mkdtemp(prefix="src-"), "docs")
    documents.write_documents(df, path)
    documents.write_documents(df.limit(1), path)
    back = documents.scan_documents(spark, path, df.schema)
    assert [tuple(r) for r in back.collect()] == [(1, "Très bien")]


def test_geojson_features(spark):
    d = tempfile.mkdtemp(prefix="src-")
    p = _write(os.path.join(d, "f.geojson"), """{"type":"FeatureCollection","features":[
      {"type":"Feature","properties":{"code":"01"},"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}},
      {"type":"Feature","properties":{"code":"02"},"geometry":{"type":"MultiPolygon","coordinates":[[[[0,0],[2,0],[2,2],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}}]}""")
    rows = {r.code: r for r in geojson.scan_geojson(spark, p).collect()}
    assert rows["01"].geom_type == "Polygon" and rows["01"].n_points == 4
    assert rows["02"].n_points == 8 and len(rows["02"].polygons) == 2


def test_tables_overwrite_append_and_snapshot(spark):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    tables.write_table(df, "scratch_t")
    tables.write_table(df, "scratch_t")
    assert tables.read_table(spark, "scratch_t").count() == 1
    tables.write_table(df, "scratch_t", mode="append")
    assert tables.read_table(spark, "scratch_t").count() == 2
    snap = os.path.join(tempfile.mkdtemp(prefix="src-"), "snap")
    day = spark.createDataFrame([("x", dt.date(2024, 1, 1)), ("y", dt.date(2024, 1, 2))],
                                "v string, run_date date")
    assert tables.write_snapshot(day, snap)
    assert tables.write_snapshot(day.where("v = 'y'").selectExpr("'z' AS v", "run_date"), snap)
    assert sorted(n for n in os.listdir(snap) if n.startswith("run_date=")) == [
        "run_date=2024-01-01", "run_date=2024-01-02"]
    back = spark.read.option("header", True).csv(snap)
    assert sorted((r.v, str(r.run_date)) for r in back.collect()) == [("x", "2024-01-01"), ("z", "2024-01-02")]
    assert not tables.write_snapshot(day.limit(0), snap)


def test_query_table_binds_parameters(spark):
    df = spark.createDataFrame([(1, "Maison"), (2, "Appartement")], "id int, t string")
    out = tables.query_table(spark, "SELECT id FROM {s} WHERE t = :kind", {"s": df}, {"kind": "Maison"})
    assert [r.id for r in out.collect()] == [1]


def test_header_helpers(spark):
    df = spark.createDataFrame([("1", "2", "3")], "` Valeur foncière ` string, `Code Postal` string, x string")
    assert normalize_headers(df).columns == ["valeur_fonciere", "code_postal", "x"]
    clash = spark.createDataFrame([("1", "2")], "`A b` string, `a_b` string")
    with pytest.raises(ValueError):
        normalize_headers(clash)
    m = spark.createDataFrame([("1", "84", "x")], "num_dep string, num_reg string, region_name string")
    assert select_by_fragment(m, {"d": "dep", "r": "reg"}).columns == ["d", "r"]
    with pytest.raises(MissingColumnsError, match="pop"):
        select_required(m, {"pop": ("PTOT", "pop_totale")})


def test_filter_helpers(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 5.0)], "k string, v double")
    assert drop_incomplete(df, ["v"]).count() == 2
    assert filter_range(df, "v", 0, 2).count() == 1
    assert [tuple(r) for r in count_by(df, ["k"]).collect()] == [("a", 2), ("b", 1)]
    assert count_by(df).first()[0] == 3
