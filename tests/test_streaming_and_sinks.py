"""Streams over several files with a restart, and the writers' reuse and idempotence rules."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from rimon.operators import history as hist
from rimon.operators import warehouse as wh
from rimon.operators.taxonomy import jsonld_context
from rimon.plans import history as hist_jobs, taxonomy as tax_jobs
from rimon.plans.stages import Stages
from rimon.sources.sinks import append_dates, materialize, read_dates, read_stage, write_json_lines
from rimon.sources.tables import read_table
from rimon.streaming import jobs


def _split(spark, data_dir, name, out, parts, order):
    """Write a table as several files, in ``order``, so a stream sees several micro-batches."""
    df = read_table(spark, data_dir, name)
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(out)
    return df.schema


def test_daily_counts_stream_survives_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "products")
    schema = _split(spark, sf001, "products", src, 4, "indexed_at")
    sink, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    stream = jobs.stream_files(spark, src, "*.parquet", schema, max_files_per_trigger=1)
    jobs.start_daily_source_counts(stream, sink, ckpt).awaitTermination()
    # A second run over the same checkpoint finds nothing new and counts nothing twice.
    stream = jobs.stream_files(spark, src, "*.parquet", schema, max_files_per_trigger=1)
    jobs.start_daily_source_counts(stream, sink, ckpt).awaitTermination()
    got = {(r.ds_id, r.day): r.n for r in jobs.read_daily_source_counts(spark, sink).collect()}
    products = read_table(spark, sf001, "products").dropDuplicates(["product_id"])
    batch = (products.select(F.explode(F.array_distinct("source_ids")).alias("ds_id"),
                             F.to_date("indexed_at").alias("day"))
                     .groupBy("ds_id", "day").count().collect())
    assert got == {(r.ds_id, r.day): r["count"] for r in batch}


def test_history_stream_equals_batch_history(spark, odd, tmp_path):
    src = str(tmp_path / "log")
    schema = _split(spark, odd, "snapshot_log", src, 3, "seq")
    sink, quarantine, ckpt = str(tmp_path / "h"), str(tmp_path / "q"), str(tmp_path / "c")
    for q in jobs.start_history_append(jobs.stream_files(spark, src, "*.parquet", schema, 1), sink, quarantine, ckpt):
        q.awaitTermination()
    got = sorted(jobs.read_history(spark, sink).collect())
    expected = sorted(hist_jobs.clean_history(spark, odd).select(*jobs.STREAM_HISTORY_COLUMNS).collect())
    assert got == expected
    assert spark.read.parquet(quarantine).count() == Stages(spark, odd).quarantine.count()


def test_history_upsert_survives_restart_and_replay(spark, odd, tmp_path):
    src = str(tmp_path / "log")
    schema = _split(spark, odd, "snapshot_log", src, 4, "seq")
    sink, quarantine = str(tmp_path / "h"), str(tmp_path / "q")
    expected = sorted(hist_jobs.clean_history(spark, odd).select(*jobs.STREAM_HISTORY_COLUMNS).collect())
    # Two files per run, then a restart on the same checkpoint picks up the rest.
    for _ in range(2):
        stream = jobs.stream_files(spark, src, "*.parquet", schema, max_files_per_trigger=2)
        for q in jobs.start_history_append(stream, sink, quarantine, str(tmp_path / "c")):
            q.awaitTermination()
    assert sorted(jobs.read_history(spark, sink).collect()) == expected
    batches = [d for d in os.listdir(sink) if d.startswith("batch_id=")]
    # Replaying finished batches (a lost checkpoint commit) adds no attempt and no row.
    stream = jobs.stream_files(spark, src, "*.parquet", schema, max_files_per_trigger=2)
    for q in jobs.start_history_append(stream, sink, str(tmp_path / "q2"), str(tmp_path / "c2")):
        q.awaitTermination()
    assert sorted(d for d in os.listdir(sink) if d.startswith("batch_id=")) == sorted(batches)
    assert all(len(os.listdir(os.path.join(sink, b))) == 1 for b in batches)
    assert sorted(jobs.read_history(spark, sink).collect()) == expected
    # Stored attempts are partitioned by date, so a batch checks only its own dates.
    first_attempt = os.path.join(sink, batches[0], os.listdir(os.path.join(sink, batches[0]))[0])
    assert any(d.startswith("snapshot_date=") for d in os.listdir(first_attempt))
    # A stored key is never written twice across batches.
    stored = spark.read.parquet(sink)
    assert stored.count() == stored.select("ds_id", "snapshot_date").distinct().count()


def test_endpoint_status_keeps_newest_reply(spark, sf001, tmp_path):
    src = str(tmp_path / "replies")
    schema = _split(spark, sf001, "oai_responses", src, 2, "fetched_at")
    sink, ckpt = str(tmp_path / "s"), str(tmp_path / "c")
    jobs.start_endpoint_status(jobs.stream_files(spark, src, "*.parquet", schema, 1), sink, ckpt).awaitTermination()
    got = jobs.read_endpoint_status(spark, sink).collect()
    replies = read_table(spark, sf001, "oai_responses")
    assert len(got) == replies.select("request_url").distinct().count()
    parsed = {r.request_url: r.prefixes for r in Stages(spark, sf001).parsed_replies.collect()}
    for r in got:
        assert r.ok == (parsed.get(r.request_url) is not None)


def test_endpoint_status_is_that_of_the_greatest_fetch_time(spark, tmp_path):
    columns = "request_url string, status int, body string, transport_error string, fetched_at timestamp"
    time = lambda hour: dt.datetime(2025, 2, 1, hour, tzinfo=dt.timezone.utc)
    # The newest reply of "u" comes first, that of "v" last.
    batches = [[("u", 503, None, None, time(9)), ("v", None, None, "timeout", time(1))],
               [("u", 404, None, None, time(3)), ("v", 500, None, None, time(5)), ("v", 502, None, None, time(4))]]
    src = str(tmp_path / "replies")
    for batch in batches:
        spark.createDataFrame(batch, columns).coalesce(1).write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    sink, ckpt = str(tmp_path / "s"), str(tmp_path / "c")
    jobs.start_endpoint_status(jobs.stream_files(spark, src, "*.parquet", schema, 1), sink, ckpt).awaitTermination()
    got = {r.request_url: (r.ok, r.message) for r in jobs.read_endpoint_status(spark, sink).collect()}
    assert got == {"u": (False, "HTTP 503"), "v": (False, "HTTP 500")}


def test_snapshot_partition_is_reused(spark, sf001, tmp_path):
    path = str(tmp_path / "snapshots")
    snap = Stages(spark, sf001).snapshot
    assert append_dates(snap, path) == ["2025-03-01"]
    first = sorted(read_dates(spark, path, snap.schema).collect())
    assert len(first) == snap.count()
    changed = snap.withColumn("totals", F.col("totals") + 1)
    assert append_dates(changed, path) == []
    assert sorted(read_dates(spark, path, snap.schema).collect()) == first
    assert append_dates(snap.limit(0), str(tmp_path / "empty")) == []
    assert not os.path.exists(str(tmp_path / "empty"))


def test_materialize_reuses_complete_output(spark, sf001, tmp_path):
    path = str(tmp_path / "stage")
    calls = []

    def build():
        calls.append(1)
        return Stages(spark, sf001).cleaned

    a = materialize(spark, build, path, reuse=True)
    b = materialize(spark, build, path, reuse=True)
    assert len(calls) == 1 and sorted(a.collect()) == sorted(b.collect())
    # Without reuse a new version is written beside the first, which stays.
    c = materialize(spark, build, path)
    assert len(calls) == 2 and sorted(c.collect()) == sorted(a.collect())
    assert len([d for d in os.listdir(path) if d.startswith("v=")]) == 2
    assert sorted(read_stage(spark, path).collect()) == sorted(a.collect())


def test_jsonld_records_round_trip(spark, sf001, tmp_path):
    recs = tax_jobs.taxonomy_jsonld(spark, sf001)
    out = str(tmp_path / "jsonld")
    out = write_json_lines(recs, "record", out, jsonld_context())
    back = [json.loads(r.value) for r in spark.read.text(os.path.join(out, "records")).collect()]
    assert len(back) == recs.count()
    ctx = json.loads(spark.read.text(os.path.join(out, "context")).first().value)
    assert ctx["@context"]["hasTarget"] == {"@id": "sdg:hasTarget", "@type": "@id"}
    nodes = {(r.node_type, r.uri): r for r in tax_jobs.taxonomy_nodes(spark, sf001).collect()}
    for rec in back:
        node = nodes[(rec["@type"], rec["@id"])]
        assert rec.get("indicatorCode") == node.code
        if rec["@type"] == "sdg:Goal":
            assert rec["hasTarget"] == node.children
        assert ("label" in rec) == (node.label is not None)


def test_warehouse_refresh_replaces_rows(spark, sf001, tmp_path):
    db = "rimon_wh_test"
    wh.create_warehouse(spark, db, str(tmp_path / "wh"))
    wh.create_warehouse(spark, db, str(tmp_path / "wh"))
    s = Stages(spark, sf001)
    for _ in range(2):
        wh.refresh_table(wh.warehouse_orgs(s.enriched), db, "orgs")
        wh.refresh_table(wh.warehouse_snapshot(s.history), db, "snapshot")
    assert spark.table(f"{db}.orgs").count() == wh.warehouse_orgs(s.enriched).count()
    assert spark.table(f"{db}.snapshot").count() == s.history.count()
    dup = wh.warehouse_orgs(s.enriched).unionByName(wh.warehouse_orgs(s.enriched))
    try:
        wh.refresh_table(dup, db, "orgs")
    except ValueError:
        pass
    else:
        raise AssertionError("a repeated key must be refused")


def test_history_dates_written_as_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    Stages(spark, sf001).history.write.partitionBy("snapshot_date").parquet(path)
    parts = [p for p in os.listdir(path) if p.startswith("snapshot_date=")]
    assert len(parts) == Stages(spark, sf001).history.select("snapshot_date").distinct().count()
    latest = spark.read.parquet(path).filter(
        F.col("snapshot_date") == spark.read.parquet(path).agg(F.max("snapshot_date")).scalar())
    assert latest.count() > 0
    assert dt.date(2025, 3, 1) >= latest.first().snapshot_date


def test_stream_jobs_read_table_folders(spark, odd, tmp_path):
    from rimon.plans import streams
    folder = str(tmp_path / "data")
    read_table(spark, odd, "oai_responses").repartition(3).write.parquet(os.path.join(folder, "oai_responses.parquet"))
    got = sorted(streams.stream_endpoint_status(spark, folder).collect())
    assert got == sorted(streams.stream_endpoint_status(spark, odd).collect())
    assert len(got) == read_table(spark, odd, "oai_responses").select("request_url").distinct().count()


def test_snapshot_from_daily_events_equals_full_count(spark, sf001, tmp_path):
    src = str(tmp_path / "products")
    schema = _split(spark, sf001, "products", src, 3, "indexed_at")
    sink, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    stream = jobs.stream_files(spark, src, "*.parquet", schema, max_files_per_trigger=1)
    jobs.start_daily_source_counts(stream, sink, ckpt).awaitTermination()
    s = Stages(spark, sf001)
    for as_of in (dt.date(2024, 10, 1), dt.date(2025, 3, 1)):
        full = sorted(hist.snapshot_counts(s.links, s.t.products, as_of).collect())
        assert sorted(jobs.snapshot_counts_from_events(spark, sink, s.links, as_of).collect()) == full
