"""HTML tables, regional statistics pages and listing adverts."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from immolens.plans import pages as pg
from immolens.sources.html import PAGES_AT_ONCE, few_pages, parse_cards, parse_tables
from immolens.sources.landing import PAGES, read_landed

# Made-up page for the test: decoy markup in a script, a two-row header with a
# spanning cell, entities, <br>, no-break spaces and an unclosed row.
PAGE = """<html><head><script>var t='<table><tr><td>x</td></tr></table>';</script>
<style>td {color: red}</style></head><body><!-- <table><tr><td>no</td></tr></table> -->
<table><tr><th colspan='2'>Niveau&nbsp;de vie</th></tr><tr><th>Région</th><th>Médiane</th></tr>
<tr><td>Île-de-France</td><td>25&#8239;000</td></tr>
<tr><td>A<br>B &amp; C</td><td>  7,5 </td>
</table>
<table><thead><tr><th>Code</th></tr></thead><tbody></tbody></table>
<table><tr><td>1</td><td colspan="2">x</td></tr></table></body></html>"""


def test_parse_tables_edge_cases():
    tables = parse_tables(PAGE)
    assert len(tables) == 3
    header, body = tables[0]
    assert header == ["Niveau de vie Région", "Niveau de vie Médiane"]
    assert body == [["Île-de-France", "25 000"], ["A B & C", "7,5"]]
    assert tables[1] == (["Code"], [])
    assert tables[2] == (None, [["1", "x", "x"]])


def test_page_tables_rows(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>no table</p>")],
                               "page_id bigint, html string")
    rows = pg.page_tables(df).orderBy("table_no", "row_no").collect()
    assert [(r.page_id, r.table_no, r.row_no) for r in rows] == [(1, 1, 1), (1, 1, 2), (1, 3, 1)]


def test_large_batches_are_parsed_a_few_pages_at_a_time(spark):
    n = 2 * PAGES_AT_ONCE + 1
    parts = list(few_pages(iter([pa.record_batch({"page_id": list(range(n))})])))
    assert [p.num_rows for p in parts] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    pages = spark.createDataFrame([(k, f"<table><tr><td>{k}</td></tr></table>") for k in range(n)], "page_id bigint, html string")
    rows = pg.page_tables(pages.coalesce(1)).collect()
    assert sorted((r.page_id, r.cells) for r in rows) == [(k, [str(k)]) for k in range(n)]


def test_cards_edge_cases():
    # made-up listing page for the test
    html = """<ul><li class='c-pa-item'>menu</li></ul><ul><li class='c-pa-list'><ul>
    <li class='c-pa-item'><div class='c-pa-price'>350&nbsp;000 €</div><div class='c-pa-m'>42m²</div>
      <a class='c-pa-link' title='Maison &amp; jardin' href='/a/1.htm'>Voir</a></li>
    <li class='c-pa-item'><div class='c-pa-m'>10m²</div><a class='c-pa-link' href='/a/2.htm'>x</a></li>
    <li class='c-pa-item'><div class='c-pa-price'>1 €</div><div class='c-pa-m'>9m²</div>
      <a class='c-pa-link' href='/a/3.htm'>x</a>
    <li class='c-pa-item'><div class='c-pa-price'>2 €</div><div class='c-pa-m'>8m²</div>
      <a class='c-pa-link' title='t'>no href</a></li>
    </ul></li></ul>"""
    cards = parse_cards(html)
    assert len(cards) == 4
    assert cards[0]["price"] == "350\xa0000 €" and cards[0]["title"] == "Maison & jardin"
    assert cards[1]["price"] is None
    assert cards[2]["title"] is None and cards[2]["href"] == "/a/3.htm"
    assert cards[3]["href"] is None


def _brute_listing(rows):
    latest = {}
    for r in rows:
        if r.site != "listings" or r.http_status != 200:
            continue
        k = (r.crawl_id, r.page_no)
        if k not in latest or (r.fetched_at, r.page_id) > (latest[k].fetched_at, latest[k].page_id):
            latest[k] = r
    by_crawl = {}
    for (crawl, page_no), r in latest.items():
        by_crawl.setdefault(crawl, []).append((page_no, r))
    out = set()
    for crawl, pages in by_crawl.items():
        for page_no, r in sorted(pages, key=lambda p: p[0]):
            cards = parse_cards(r.html)
            if not cards:
                break
            for i, c in enumerate(cards, start=1):
                if c["price"] is None or c["area"] is None or not c["href"]:
                    continue
                price = "".join(c["price"].replace("€", "").split())
                area = c["area"].replace("m²", "").strip()
                out.add((crawl, page_no, i, price, area, c["title"],
                         pg.LISTING_SITE + c["href"], r.fetched_at.date()))
    return out


def test_listing_snapshot_matches_brute_force(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        got = {tuple(r) for r in pg.run_listing_snapshot(spark, d).collect()}
        exp = _brute_listing(read_landed(spark, d, PAGES).collect())
        assert got == exp


def test_listing_stops_at_first_empty_page(spark):
    # made-up crawl: pages 1-3 with 2, 0 and 5 cards
    card = ("<li class='c-pa-item'><div class='c-pa-price'>1 €</div><div class='c-pa-m'>1m²</div>"
            "<a class='c-pa-link' href='/x'>x</a></li>")
    def page(n):
        return f"<ul><li class='c-pa-list'><ul>{card * n}</ul></li></ul>"
    ts = dt.datetime(2024, 5, 1, 8, 0)
    df = spark.createDataFrame(
        [(i, f"u{i}", "listings", "c1", i, ts, 200, page(n)) for i, n in ((1, 2), (2, 0), (3, 5))],
        "page_id bigint, url string, site string, crawl_id string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, html string")
    rows = pg.listing_cards(df).collect()
    assert {(r.page_no, r.card_no) for r in rows} == {(1, 1), (1, 2)}


def test_region_indicators_from_pages(spark, medium_dir):
    rows = {r.code_region: r for r in pg.run_region_indicators_from_pages(spark, medium_dir).collect()}
    assert len(rows) == 18
    assert rows["01"].population == 8991062 and rows["01"].income_median == 23224.0
    assert rows["01"].poverty_rate == 19.6 and rows["01"].taux_chomage == 11.9
    assert rows["44"].income_median is None
    assert len({r.ingested_at for r in rows.values()}) == 1


def test_tables_in_noscript_count_and_first_link_with_href_wins():
    """Made-up markup."""
    assert parse_tables("<noscript><table><tr><td>1</td></tr></table></noscript>")
    card, = parse_cards('<li class="c-pa-list"><ul><li class="c-pa-item"><a class="c-pa-link">x</a>'
                        '<a class="c-pa-link" title="t" href="/b">y</a></li></ul></li>')
    assert (card["title"], card["href"]) == ("t", "/b")
