"""Stored tables keep their declared column names and types."""

from __future__ import annotations

import pytest

from immolens import schemas
from immolens.plans import catalog, indicators, pages, regions, reviews, transactions

JOBS = [
    (transactions.run_ingest_transactions, schemas.TRANSACTIONS),
    (transactions.run_dept_price_summary, schemas.DEPT_ANALYSIS),
    (indicators.run_ingest_population, schemas.POPULATION),
    (indicators.run_ingest_income, schemas.INCOME),
    (indicators.run_ingest_poverty, schemas.POVERTY),
    (indicators.run_ingest_unemployment, schemas.UNEMPLOYMENT),
    (indicators.run_ingest_regions, schemas.REGIONS),
    (indicators.run_ingest_communes, schemas.COMMUNES),
    (regions.run_region_analysis, schemas.REGION_ANALYSIS),
    (catalog.run_region_indicators_from_catalog, schemas.REGION_INDICATORS_FROM_CATALOG),
    (pages.run_region_indicators_from_pages, schemas.REGION_INDICATORS),
    (pages.run_listing_snapshot, schemas.LISTINGS),
    (reviews.run_ingest_comments, schemas.COMMENTS),
]


@pytest.mark.parametrize("job,ddl", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stored_schema(spark, small_dir, job, ddl):
    got = [(f.name, f.dataType) for f in job(spark, small_dir).schema.fields]
    want = [(f.name, f.dataType) for f in schemas.struct(ddl).fields]
    assert got == want
