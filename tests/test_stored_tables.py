"""Versions of stored tables: readers keep theirs, months are replaced alone, jobs may run side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from immolens.plans import indicators, regions
from immolens.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_readers_keep_their_version(spark):
    old = tables.write_table(spark.createDataFrame([(1,)], "v int"), "versions")
    new = tables.write_table(spark.createDataFrame([(2,)], "v int"), "versions")
    assert _rows(old) == [(1,)] and _rows(new) == _rows(tables.read_table(spark, "versions")) == [(2,)]
    assert len(tables.unused_loads(spark, "versions")) == 1


def test_partitions_are_replaced_alone(spark):
    write = lambda rows, mode: tables.write_table(spark.createDataFrame(rows, "v int, m string"), "monthly", mode, ["m"])
    write([(1, "2024-01"), (2, "2024-02"), (3, None)], "overwrite")
    before = {f for f in tables.read_table(spark, "monthly").inputFiles() if "2024-01" in f}
    assert _rows(write([(4, "2024-02"), (5, "2024-03")], "replace_partitions").where("m is not null")) == [
        (1, "2024-01"), (4, "2024-02"), (5, "2024-03")]
    assert before <= set(tables.read_table(spark, "monthly").inputFiles())
    assert write([], "replace_partitions").count() == 4 and write([(6, "2024-01")], "append").count() == 5
    assert write([], "overwrite").schema.simpleString() == "struct<v:int,m:string>"


def test_writers_at_once_lose_nothing(spark):
    tables.write_table(spark.createDataFrame([], "v int"), "together")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: tables.write_table(spark.createDataFrame([(k,)], "v int"), "together", "append"), range(6)))
    assert _rows(tables.read_table(spark, "together")) == [(k,) for k in range(6)]


def test_refresh_beside_an_ingest(spark, small_dir):
    expected = _rows(regions.run_etl_full_refresh(spark, small_dir))
    with ThreadPoolExecutor(2) as pool:
        refresh = pool.submit(lambda: _rows(regions.run_etl_full_refresh(spark, small_dir)))
        ingests = [pool.submit(lambda: _rows(indicators.run_ingest_poverty(spark, small_dir))) for _ in range(3)]
        assert refresh.result() == expected
        assert ingests[0].result() == ingests[1].result() == ingests[2].result()


def test_stored_sql_binds_values_and_names_absent_tables(spark):
    tables.write_table(spark.createDataFrame([("33", 1), ("75", 2)], "dept string, v int"), "bound")
    sql = "select v from {bound} where array_contains(:depts, dept) and v <= :most"
    ask = lambda *depts: _rows(tables.query_stored(spark, sql, ["bound"], {"depts": depts, "most": 5}))
    assert ask("33", "75") == [(1,), (2,)] and ask("33' OR '1'='1") == []
    with pytest.raises(LookupError, match="never_stored"):
        tables.query_stored(spark, "select * from {never_stored}", ["never_stored"])
