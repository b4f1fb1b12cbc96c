"""Questions to the stored sales in SQL, and sheets with awkward cells."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from immolens.plans import market, stored_sales
from immolens.sources.delimited import scan_sheet_export, sniff_separator
from table_checks import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_sales_activity_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(stored_sales.run_stored_sales_sql(spark, d).collect(), duck_rows(stored_sales.SALES_ACTIVITY_SQL, d))
    ask = lambda *depts: stored_sales.sales_activity(spark, dt.date(2024, 2, 1), dt.date(2024, 3, 31), 20, 150, list(depts))
    assert ask("33' OR '1'='1").count() == 0
    plan = ask("33")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan


def test_market_selection_reads_its_months_without_a_sort(spark, small_dir):
    plan = market.run_market_selection(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan and "PartitionFilters: [isnotnull(sale_month" in plan


def test_sheet_cells_keep_separators_quotes_and_breaks(spark):
    # A sheet made up for the test.
    text = 'Title\r\n\n"a;b";;"line\none ""quoted"""\nx;"";last;\n;;\nend'
    for sep in ";|":
        path = os.path.join(tempfile.mkdtemp(prefix="sheet-"), "sheet.csv")
        for ending in ("", "\n"):
            with open(path, "w", newline="") as f:
                f.write(text.replace(";", sep) + ending)
            got = {r.row_no: r.cells for r in scan_sheet_export(spark, path, sep).collect()}
            assert got == {1: ["Title"], 2: [None], 3: [f"a{sep}b", None, 'line\none "quoted"'], 4: ["x", None, "last", None],
                           5: [None, None, None], 6: ["end"]}


def test_quoted_header_names_do_not_decide_the_separator(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="header-"), "h.csv")
    with open(path, "w") as f:
        f.write('"a,b,c,d";e;f\n1;2;3\n')
    assert sniff_separator(spark, path) == ";"
