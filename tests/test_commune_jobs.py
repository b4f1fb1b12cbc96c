"""Commune profile, rejected sales lines and the like-for-like price index."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from table_checks import assert_same_rows, duck_rows
from immolens.plans import communes, price_index, rejected
from immolens.plans.transactions import SALE_COLUMNS, load_transactions


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_commune_profile_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(communes.run_commune_market_profile(spark, d).collect(), duck_rows(communes.COMMUNE_MARKET_PROFILE_SQL, d))


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_rejected_and_kept_lines_add_up(spark, request, which):
    d = request.getfixturevalue(which)
    got = rejected.run_rejected_sale_lines(spark, d).collect()
    count = lambda rows: Counter((*r[:-1], tuple(r[-1])) for r in rows)
    assert count(got) == count(duck_rows(rejected.REJECTED_SALE_LINES_SQL, d))
    assert len(got) + load_transactions(spark, d).count() == duck_rows("SELECT count(*) FROM mutation_lines", d)[0][0]


def test_each_further_copy_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(rejected, "COPIES_AT_ONCE", 3)
    # made-up sales lines
    line = ("03/06/2024", "Vente", "1,0", "1000", "A", None, None, None)
    rows = [line] * 8 + [(" 03/06/2024", *line[1:])] * 2 + [("x", "Vente", None, None, "A", None, None, None)] * 2
    got = rejected.rejected_sale_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALE_COLUMNS))).collect()
    assert Counter((r.date_mutation, tuple(r.motifs)) for r in got) == {
        ("03/06/2024", ("repetition",)): 8, (" 03/06/2024", ("repetition",)): 1,
        ("x", ("date_mutation", "valeur_fonciere", "code_postal")): 2}


def _index_by_full_fit(homes):
    """Least squares with a column for each commune and month; months open by rank are None."""
    places, months = sorted({h[1] for h in homes}), sorted({h[2].strftime("%Y-%m") for h in homes})
    rows = np.array([[*(h[1] == p for p in places), *(h[2].strftime("%Y-%m") == m for m in months), math.log(h[3])] for h in homes], float)
    fit = np.linalg.lstsq(rows, np.log([h[4] for h in homes]), rcond=None)[0]
    index, rank = {}, np.linalg.matrix_rank(rows)
    for k, month in enumerate(months):
        difference = np.zeros(rows.shape[1])
        difference[len(places) + k] += 1
        difference[len(places) + months.index("2024-01")] -= 1
        settled = np.linalg.matrix_rank(np.vstack([rows, difference])) == rank
        index[month] = 100 * math.exp(difference @ fit) if settled else None
    return index


def test_price_index_equals_the_full_fit(spark):
    draw = random.Random(5)
    # made-up homes; c0 and c1 never sell in the same months as the others
    homes = [("Maison", f"c{draw.randrange(2, 9)}", dt.date(2024, draw.randrange(1, 7), 3), draw.uniform(20, 200), draw.uniform(1e5, 5e5))
             for _ in range(150)]
    homes += [("Maison", f"c{k % 2}", dt.date(2024, 8 + k % 3, 1), 50.0 + k, 1e5 + k) for k in range(12)]
    homes += [("Maison", "c20", dt.date(2024, 12, 1), 70.0, 2e5)]
    frame = spark.createDataFrame(
        homes + [("Appartement", "c3", dt.date(2024, 5, 1), 30.0, 1e5)],
        "type_local string, code_commune string, date_mutation date, surface_bati double, valeur_fonciere double")
    got = price_index.price_index(frame).collect()
    expected = _index_by_full_fit(homes)
    assert {r.mois: r.indice is None for r in got if r.type_local == "Maison"} == {m: v is None for m, v in expected.items()}
    assert all(r.indice is None or math.isclose(r.indice, expected[r.mois], rel_tol=1e-8) for r in got if r.type_local == "Maison")
    assert expected["2024-03"] is not None and expected["2024-08"] is None
    assert [(r.mois, r.nb_ventes, r.indice) for r in got if r.type_local == "Appartement"] == [("2024-05", 1, None)]
    assert price_index.price_index(frame.limit(0)).count() == 0
