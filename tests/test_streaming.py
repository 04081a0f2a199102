"""Streamed results equal batch results, also across a restart with late files."""

from pyspark.sql import functions as F

from conftest import sf
from vulnframe.plans import ingest, loads
from vulnframe.sources import feed as pages
from vulnframe.sources.tables import TableStore, read_stored, read_table
from vulnframe.streaming import feed as feed_stream
from vulnframe.streaming import requests as request_stream
from vulnframe.plans.usage import route_family


def land(df, folder, n_files, keys=("path", "landed_at")):
    """Write rows as n files into a landing folder, in a fixed order."""
    parts = df.withColumn("_f", F.abs(F.hash(*keys)) % n_files)
    for i in range(n_files):
        parts.where(F.col("_f") == i).drop("_f").coalesce(1).write.mode("append").parquet(folder)


def business(df):
    return sorted(df.select(*[c for c in df.columns if not c.startswith("_")]).collect())


def test_stream_load_equals_batch_load_after_restart(spark, scratch):
    root = sf("sf0.001")
    feed = read_table(spark, root, "feed_files")
    early = feed.where(F.col("crawl_id") == 1)
    late = feed.where(F.col("crawl_id") != 1)
    landing = f"{scratch}/landing"
    land(late, landing, 2)  # later crawls land first
    snap = read_stored(spark, root)
    args = (f"{scratch}/store", f"{scratch}/ckpt")
    feed_stream.stream_load(spark, landing, snap, *args)
    land(early, landing, 2)  # crawl 1 lands late, after a stop
    streamed = feed_stream.stream_load(spark, landing, snap, *args)
    batch = loads.plan_feed_load(feed, snap, persist=False).tables
    for t in batch:
        assert business(streamed[t]) == business(batch[t]), t
    # Each batch wrote its own rows only.
    added = feed_stream.StreamedTables(spark, args[0], snap).store.all_versions("cves").count()
    assert 0 < added <= loads.checked_occurrences(feed).count()
    again = feed_stream.stream_load(spark, landing, snap, *args)
    assert sorted(again["cves"].collect()) == sorted(streamed["cves"].collect())
    cves = streamed["cves"]
    assert cves.where(F.col("_created_at") > F.col("_modified_at")).count() == 0


def test_stream_crawl_views_equal_batch(spark, scratch):
    root = sf("sf0.01")
    feed = read_table(spark, root, "feed_files")
    landing = f"{scratch}/landing"
    land(feed, landing, 3)
    views = feed_stream.track_landings(spark, landing, f"{scratch}/views", f"{scratch}/ckpt")
    assert sorted(views["crawl_summary"].collect()) == sorted(ingest.crawl_summary(feed).collect())
    assert sorted(views["page_gaps"].collect()) == sorted(pages.page_coverage(feed).collect())


def test_stream_alerts_pick_first_critical_occurrence(spark, scratch):
    root = sf("sf0.001")
    feed = read_table(spark, root, "feed_files")
    landing = f"{scratch}/landing"
    land(feed, landing, 3)
    alerts = feed_stream.keep_alerts(spark, landing, f"{scratch}/alerts", f"{scratch}/ckpt")
    whole = feed_stream.first_alerts(feed_stream.critical_occurrences(
        loads.accepted(loads.checked_occurrences(feed)))).drop("_arrival")
    assert sorted(alerts.collect()) == sorted(whole.collect())


def test_request_streams_equal_batch(spark, scratch):
    root = sf("sf0.01")
    req = read_table(spark, root, "api_requests")
    landing = f"{scratch}/req"
    land(req, landing, 4, ["request_id"])  # every file spans the whole log
    out = request_stream.deliver_requests(spark, landing, f"{scratch}/sink", f"{scratch}/c1")
    assert out.count() == req.select("request_id").distinct().count()
    assert out.select("request_id").distinct().count() == out.count()
    land(req, landing, 1, ["request_id"])  # all of it again, after a stop
    out = request_stream.deliver_requests(spark, landing, f"{scratch}/sink", f"{scratch}/c1")
    assert out.count() == req.select("request_id").distinct().count()
    counts = request_stream.hourly_request_counts(spark, landing, f"{scratch}/counts",
                                                  f"{scratch}/c2")
    want = (req.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"),
                        route_family(F.col("route")).alias("route_family"))
            .agg(F.countDistinct("request_id").alias("n_requests")))
    assert sorted(counts.collect()) == sorted(want.collect())


def test_small_files_share_a_micro_batch(spark, scratch):
    req = read_table(spark, sf("sf0.001"), "api_requests")
    landing = f"{scratch}/req"
    land(req, landing, 4, ["request_id"])
    out = request_stream.deliver_requests(spark, landing, f"{scratch}/sink", f"{scratch}/c", files_per_batch=None)
    assert out.count() == req.select("request_id").distinct().count()
    assert TableStore(spark, f"{scratch}/sink").commits().count() == 1
