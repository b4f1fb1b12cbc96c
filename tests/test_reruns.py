"""Rerunning a storing job replaces what it stored instead of appending to it."""

from __future__ import annotations

import pytest

from immolens.plans import  reviews
from immolens.session import export_path
from immolens.sources.tables import read_table


def test_comment_exports_are_replaced(spark, small_dir):
    n = reviews.run_ingest_comments(spark, small_dir).count()
    reviews.run_ingest_comments(spark, small_dir)
    csv = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        export_path(spark, reviews.COMMENTS_EXPORT))
    assert csv.count() == n
    docs = spark.read.json(export_path(spark, reviews.COMMENT_DOCUMENTS))
    assert docs.count() == n
