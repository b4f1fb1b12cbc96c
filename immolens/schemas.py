"""Schemas of the stored tables, as Spark DDL.

These are the tables downstream users read; the tests check that each job
produces exactly these column names and types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TRANSACTIONS = ("id bigint, date_mutation date, nature_mutation string, "
                "valeur_fonciere decimal(12,2), code_postal string, commune string, "
                "type_local string, surface_reelle_bati decimal(10,2), "
                "nombre_pieces_principales int")
POPULATION = "code string, population bigint"
INCOME = "code string, income_median double"
POVERTY = "code string, poverty_rate double"
UNEMPLOYMENT = "code string, libelle string, taux_chomage double"
REGIONS = "code_region string, nom_region string"
COMMUNES = "code_commune string, nom_commune string, code_departement string, code_region string"
DEPT_ANALYSIS = "dept string, nb_transactions bigint, prix_m2_moyen double"
REGION_ANALYSIS = ("code_region string, nb_transactions bigint, prix_m2_moyen double, "
                   "population bigint, income double, unemployment double, poverty double")
REGION_INDICATORS = ("code_region string, population bigint, income_median double, "
                     "poverty_rate double, taux_chomage double, ingested_at timestamp")
# The catalogue job writes the same table with the unemployment rate second.
REGION_INDICATORS_FROM_CATALOG = ("code_region string, population bigint, taux_chomage double, "
                                  "income_median double, poverty_rate double, "
                                  "ingested_at timestamp")
LISTINGS = ("crawl_id string, page_no int, card_no int, prix_euro string, surface_m2 string, "
            "adresse string, url string, run_date date")
COMMENTS = "review_id bigint, commentaire string"


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a DDL string (needs an active Spark session)."""
    return StructType.fromDDL(ddl)
