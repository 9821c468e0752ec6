"""Generic table operators: flag filters, column-filling joins, date backfill, size-checked broadcast, scans."""

from __future__ import annotations

import datetime as dt

from rimon.operators import history as hist
from rimon.operators.tables import has_all_flags, join_new_columns
from rimon.sources import lake


def test_filter_all_flags_treats_null_as_false(spark):
    df = spark.createDataFrame(
        [(1, True, True), (2, True, None), (3, False, True), (4, None, None), (5, True, True)],
        "id int, a boolean, b boolean")
    assert sorted(r.id for r in df.filter(has_all_flags(["a", "b"])).collect()) == [1, 5]
    assert sorted(r.id for r in df.filter(has_all_flags(["a"])).collect()) == [1, 2, 5]
    assert df.filter(has_all_flags([])).count() == 5


def test_join_new_columns_matches_brute_force(spark):
    base_rows = [("k1", 1, None), ("k1", 0, "b0"), ("k2", 5, "b5"), ("k3", 7, None), (None, 9, "bn")]
    other_rows = [("k1", "kept", "o-k1-late", 2), ("k1", "lost", "o-k1-early", 1), ("k2", "x", "o-k2", 1),
                  ("k4", "y", "o-k4", 1), (None, "z", "o-null", 1)]
    base = spark.createDataFrame(base_rows, "key string, seq int, name string")
    other = spark.createDataFrame(other_rows, "key string, name string, extra string, seq int")
    got = sorted((tuple(r) for r in join_new_columns(base, other, "key", "seq").collect()), key=repr)

    # Brute force: first other row per key by seq gives the new column; base keeps its own name.
    first_other = {}
    for key, _, extra, seq in sorted(other_rows, key=lambda r: r[3]):
        if key is not None:
            first_other.setdefault(key, extra)
    first_base = {}
    for key, seq, name in sorted(base_rows, key=lambda r: r[1]):
        first_base.setdefault(key, (key, seq, name, first_other.get(key)))
    assert got == sorted(first_base.values(), key=repr)
    assert join_new_columns(base, other, "key", "seq").columns == ["key", "seq", "name", "extra"]


def test_backfill_dates_only_fills_missing(spark):
    df = spark.createDataFrame([("a", dt.date(2025, 1, 2)), ("b", None)], "ds_id string, snapshot_date date")
    out = dict((r.ds_id, r.snapshot_date) for r in hist.backfill_dates(df, dt.date(2025, 3, 1)).collect())
    assert out == {"a": dt.date(2025, 1, 2), "b": dt.date(2025, 3, 1)}


def test_scan_table_projects_nested_columns(spark, sf001):
    lake.register_lake(spark, sf001)
    df = lake.scan_table(spark, "graph.products", ["product_id", "best_access_right.label"])
    assert df.columns == ["product_id", "label"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,best_access_right:struct<label:string>>" in plan
    assert df.count() == spark.table("graph.products").count()


def test_scale_conf_sizes_shuffles_from_the_input(spark, sf001):
    from rimon.session import TARGET_PARTITION_BYTES, input_bytes, scale_conf
    assert scale_conf(0, 8)["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 * 1024 ** 4, 4000)
    reducers = int(big["spark.sql.shuffle.partitions"])
    mappers = 100 * 1024 ** 4 // int(big["spark.sql.files.maxPartitionBytes"])
    # A shuffle has a block for each pair of tasks; each task still has gigabytes at most.
    assert 8000 <= reducers <= 20_000 and reducers * mappers < 10 ** 9
    small = scale_conf(10 * 1024 ** 3, 4)
    assert small["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
    size = input_bytes(spark, sf001)
    assert size > 0 and size >= input_bytes(spark, sf001 + "/products.parquet")
