"""Landed web pages: their tables, regional statistics and property adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.functions import (
    clean_area_text,
    clean_price_text,
    pad_code,
    scrub_number,
    slug,
    stamp_ingestion,
)
from immolens.session import export_path, materialize
from immolens.sources.html import extract_html_tables, extract_listing_cards
from immolens.sources.landing import PAGES, read_landed
from immolens.sources.tables import write_snapshot, write_table

REGION_INDICATORS_TABLE = "region_indicators"
LISTINGS_SNAPSHOT = "listings"
#: Site prefix of advert links, which pages give as paths.
LISTING_SITE = "https://annonces.example.test"


def page_tables(pages: DataFrame) -> DataFrame:
    """Every table body row of every page with HTML."""
    return extract_html_tables(pages.where(F.col("html").isNotNull()))


# -- regional statistics pages ----------------------------------------------------

def pick_table(cells: DataFrame, pages: DataFrame, matches) -> DataFrame:
    """Rows of the first table (by position) that satisfies ``matches`` (a
    condition on ``header``), on the latest fetched page that has one."""
    tables = (cells.where(matches).select("page_id", "table_no").distinct()
              .join(pages.select("page_id", "fetched_at"), on="page_id"))
    best = tables.agg(F.max_by(F.struct("page_id", "table_no"),
                               F.struct("fetched_at", "page_id", -F.col("table_no"))).alias("t"))
    pick = best.select(F.col("t.page_id").alias("page_id"), F.col("t.table_no").alias("table_no"))
    return cells.join(pick, on=["page_id", "table_no"], how="inner")


def _header_has(text: str, first_only: bool = False):
    if first_only:
        return F.coalesce(F.try_element_at("header", F.lit(1)).contains(text), F.lit(False))
    return F.coalesce(F.exists("header", lambda h: h.contains(text)), F.lit(False))


def _cell(i: int):
    return F.try_element_at("cells", F.lit(i))


def _by_slug(df: DataFrame, name_col: str, values: dict) -> DataFrame:
    """One row per name slug (the first row wins), with the value columns."""
    keyed = df.select(slug(name_col).alias("slug"), "row_no",
                      *[v.alias(k) for k, v in values.items()])
    w = Window.partitionBy("slug").orderBy("row_no")
    return (keyed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .drop("__rn", "row_no"))


def region_indicators_from_pages(pages: DataFrame) -> DataFrame:
    """Regional population, income, poverty and unemployment from statistics pages.

    Population rows (the first table whose first header cell holds ``Code
    région``) give the codes; income and poverty (``Niveau de vie annuel``)
    and unemployment (``trim. 2025``) join on the region name's slug, so case,
    accents and hyphens do not matter. Names without a population row, such as
    national totals, drop out.
    """
    stats_pages = pages.where((F.col("site") == "stats") & (F.col("http_status") == 200)
                              & F.col("html").isNotNull())
    cells = materialize(page_tables(stats_pages))  # parsed once, read for three tables
    pop = pick_table(cells, stats_pages, _header_has("Code région", first_only=True))
    inc = pick_table(cells, stats_pages, _header_has("Niveau de vie annuel"))
    une = pick_table(cells, stats_pages, _header_has("trim. 2025"))
    base = pop.select(pad_code(_cell(1), 2).alias("code_region"), slug(_cell(2)).alias("slug"),
                      scrub_number(_cell(3)).cast("bigint").alias("population"))
    income = _by_slug(inc.withColumn("name", _cell(1)), "name",
                      {"income_median": scrub_number(_cell(3)),
                       "poverty_rate": scrub_number(_cell(6))})
    jobless = _by_slug(une.withColumn("name", _cell(1)), "name",
                       {"taux_chomage": scrub_number(_cell(2))})
    out = base.join(income, on="slug", how="left").join(jobless, on="slug", how="left")
    return out.select("code_region", "population", "income_median", "poverty_rate",
                      "taux_chomage")


# -- listing pages -------------------------------------------------------------------

def parsed_listing_pages(pages: DataFrame) -> DataFrame:
    """Listing pages fetched with status 200, parsed: ``page_id, crawl_id,
    page_no, fetched_at, n_cards`` (all cards, bad ones included) and ``cards``."""
    listing = pages.where((F.col("site") == "listings") & (F.col("http_status") == 200))
    return extract_listing_cards(listing, keep=("crawl_id", "page_no", "fetched_at"))


def cards_from_parsed(parsed: DataFrame, base_url: str = LISTING_SITE) -> DataFrame:
    """Adverts of parsed listing pages, each crawl cut at its first page without cards.

    A ``(crawl_id, page_no)`` fetched more than once counts by its latest
    fetch. A card without a price, an area or a link with an ``href`` is
    dropped. Price and area stay text, cleaned of the euro sign, spaces and
    ``m²``; the link gets the site prefix.
    """
    w = Window.partitionBy("crawl_id", "page_no").orderBy(F.col("fetched_at").desc(),
                                                          F.col("page_id").desc())
    latest = parsed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    first_empty = (latest.where(F.col("n_cards") == 0).groupBy("crawl_id")
                   .agg(F.min("page_no").alias("__stop")))
    kept = (latest.join(first_empty, on="crawl_id", how="left")
            .where(F.col("__stop").isNull() | (F.col("page_no") < F.col("__stop"))))
    cards = kept.select("crawl_id", "page_no", "fetched_at", F.explode("cards").alias("c"))
    good = cards.where(F.col("c.price").isNotNull() & F.col("c.area").isNotNull()
                       & F.col("c.has_link") & F.col("c.href").isNotNull())
    return good.select(
        "crawl_id", F.col("page_no").cast("int").alias("page_no"),
        F.col("c.card_no").alias("card_no"),
        clean_price_text(F.col("c.price")).alias("prix_euro"),
        clean_area_text(F.col("c.area")).alias("surface_m2"),
        F.col("c.title").alias("adresse"),
        F.concat(F.lit(base_url), F.col("c.href")).alias("url"),
        F.to_date("fetched_at").alias("run_date"))


def listing_cards(pages: DataFrame, base_url: str = LISTING_SITE) -> DataFrame:
    """Adverts of landed listing pages (see :func:`cards_from_parsed`)."""
    return cards_from_parsed(parsed_listing_pages(pages), base_url)


# -- jobs -----------------------------------------------------------------------

def run_page_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every HTML table row of every landed page."""
    return page_tables(read_landed(spark, landing_dir, PAGES))


def run_region_indicators_from_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Regional indicators from the statistics pages, stamped with one load time
    and stored as table ``region_indicators``."""
    df = stamp_ingestion(region_indicators_from_pages(read_landed(spark, landing_dir, PAGES)))
    return write_table(df, REGION_INDICATORS_TABLE)


def run_listing_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Adverts of all listing crawls, written as one headed CSV snapshot per
    fetch date (a rerun replaces that date's snapshot; nothing is written when
    no card survives)."""
    cards = write_table(listing_cards(read_landed(spark, landing_dir, PAGES)),
                        "listing_cards")
    write_snapshot(cards, export_path(spark, LISTINGS_SNAPSHOT), "run_date")
    return cards
