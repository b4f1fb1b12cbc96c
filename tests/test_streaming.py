"""Incremental ingest and listing extraction give the batch results, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from immolens.plans import pages as pg
from immolens.plans import transactions as tx
from immolens.sources.landing import PAGES, SALES, read_landed
from immolens.streaming import listings_stream as ls
from immolens.streaming import transactions_stream as ts


def _no_id(df):
    return Counter(tuple(r) for r in df.drop("id").collect())


def test_sales_stream_equals_batch_across_restart(spark, odd_dir):
    raw = read_landed(spark, odd_dir, SALES)
    work = tempfile.mkdtemp(prefix="sales-stream-")
    src, cp = (os.path.join(work, x) for x in ("in", "cp"))
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    tx.run_ingest_transactions(spark, odd_dir)  # the stream takes the table over
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(src, f"f{i}"))
    q = ts.ingest_sales_stream(spark, os.path.join(src, "*"), "restarted", cp, raw.schema,
                               max_files_per_trigger=1)
    q.awaitTermination()
    first = tx.stored_transactions(spark).drop("sale_month")
    ids_before = {r.id: tuple(r) for r in first.collect()}
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(os.path.join(src, f"f{i}"))
    q = ts.ingest_sales_stream(spark, os.path.join(src, "*"), "restarted", cp, raw.schema,
                               max_files_per_trigger=1)
    q.awaitTermination()
    final = tx.stored_transactions(spark).drop("sale_month")
    assert _no_id(final) == _no_id(tx.clean_transactions(raw))
    ids = [r.id for r in final.select("id").collect()]
    assert len(ids) == len(set(ids))
    after = {r.id: tuple(r) for r in final.collect()}
    assert all(after[i] == row for i, row in ids_before.items())


def test_registered_sales_stream_rerun_is_stable(spark, small_dir):
    a = ts.run_transactions_incremental_stream(spark, small_dir)
    n = a.count()
    tx.store_transactions(tx.load_transactions(spark, small_dir).limit(3))
    b = ts.run_transactions_incremental_stream(spark, small_dir)
    assert b.count() == n == tx.load_transactions(spark, small_dir).count()


def _snapshot_rows(spark, path):
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .schema("crawl_id string, page_no int, card_no int, prix_euro string, surface_m2 string, "
                  "adresse string, url string, run_date date").csv(path))
    return Counter(tuple(r) for r in df.collect())


def test_listing_stream_equals_batch_across_restart(spark, medium_dir):
    pages = read_landed(spark, medium_dir, PAGES)
    work = tempfile.mkdtemp(prefix="listing-stream-")
    src, parsed, snaps, cp = (os.path.join(work, x) for x in ("in", "parsed", "snaps", "cp"))
    ordered = pages.withColumn("part", F.ntile(5).over(Window.orderBy("fetched_at", "page_id")))
    for i in range(1, 6):
        if i == 4:
            q = ls.extract_listings_stream(spark, os.path.join(src, "*"), parsed, snaps, cp,
                                           pages.schema, max_files_per_trigger=1)
            q.awaitTermination()
        ordered.where(F.col("part") == i).drop("part").write.parquet(os.path.join(src, f"p{i}"))
    q = ls.extract_listings_stream(spark, os.path.join(src, "*"), parsed, snaps, cp,
                                   pages.schema, max_files_per_trigger=1)
    q.awaitTermination()
    expected = Counter(tuple(r) for r in pg.listing_cards(pages).collect())
    got = Counter(tuple(r) for r in pg.cards_from_parsed(ls.read_parsed(spark, parsed)).collect())
    assert got == expected
    assert _snapshot_rows(spark, snaps) == expected


def test_late_empty_page_withdraws_cards(spark):
    card = ("<li class='c-pa-item'><div class='c-pa-price'>1 €</div><div class='c-pa-m'>1m²</div>"
            "<a class='c-pa-link' href='/x'>x</a></li>")

    def page(n):
        return f"<ul><li class='c-pa-list'><ul>{card * n}</ul></li></ul>"

    ts_ = dt.datetime(2024, 5, 1, 8, 0)
    schema = ("page_id bigint, url string, site string, crawl_id string, page_no int, "
              "fetched_at timestamp_ntz, http_status int, html string")
    # made-up crawl: pages 1 and 3 arrive first, then page 2 with no cards
    early = spark.createDataFrame([(1, "u1", "listings", "c1", 1, ts_, 200, page(2)),
                                   (3, "u3", "listings", "c1", 3, ts_, 200, page(3))], schema)
    late = spark.createDataFrame([(2, "u2", "listings", "c1", 2, ts_, 200, page(0))], schema)
    work = tempfile.mkdtemp(prefix="listing-late-")
    src, parsed, snaps, cp = (os.path.join(work, x) for x in ("in", "parsed", "snaps", "cp"))
    early.write.parquet(os.path.join(src, "a"))
    ls.extract_listings_stream(spark, os.path.join(src, "*"), parsed, snaps, cp,
                               early.schema).awaitTermination()
    assert sum(_snapshot_rows(spark, snaps).values()) == 5
    late.write.parquet(os.path.join(src, "b"))
    ls.extract_listings_stream(spark, os.path.join(src, "*"), parsed, snaps, cp,
                               early.schema).awaitTermination()
    assert sorted((r[1], r[2]) for r in _snapshot_rows(spark, snaps).elements()) == [(1, 1), (1, 2)]


def test_each_fetch_date_has_one_small_file(spark):
    card = "<li class='c-pa-item'><i class='c-pa-price'>1 €</i><i class='c-pa-m'>1m²</i><a class='c-pa-link' href='/x'>x</a></li>"
    html = f"<ul><li class='c-pa-list'><ul>{card}</ul></li></ul>"
    # made-up crawls over three days: one has no name, one ends with a page without HTML, one page comes twice
    rows = [(day * 100 + n, "u", "listings", None if n % 3 == 2 else f"c{day}-{n % 3}", n, dt.datetime(2024, 5, day, 8), 200,
             None if n == 27 else html) for day in (1, 2, 3) for n in range(30)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id bigint, url string, site string, crawl_id string, page_no int, "
                                  "fetched_at timestamp_ntz, http_status int, html string")
    work = tempfile.mkdtemp(prefix="listing-files-")
    src, parsed, snaps, cp = (os.path.join(work, x) for x in ("in", "parsed", "snaps", "cp"))
    pages.coalesce(1).write.parquet(os.path.join(src, "a"))
    ls.extract_listings_stream(spark, os.path.join(src, "*"), parsed, snaps, cp, pages.schema).awaitTermination()
    for folder in (parsed, snaps):
        files = Counter(os.path.basename(d) for d, _, names in os.walk(folder) for n in names if n.startswith("part-"))
        assert {d: n for d, n in files.items() if d.startswith("run_date=")} == {f"run_date=2024-05-0{day}": 1 for day in (1, 2, 3)}
    expected = Counter(tuple(r) for r in pg.listing_cards(pages).collect())
    assert Counter(tuple(r) for r in pg.cards_from_parsed(ls.read_parsed(spark, parsed)).collect()) == expected
    # the snapshots hold the crawls that have a name
    assert _snapshot_rows(spark, snaps) == Counter({r: n for r, n in expected.items() if r[0] is not None})
