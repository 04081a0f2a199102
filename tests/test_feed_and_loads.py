"""Feed pages, flattening, validation and keyed loads on a hand-built feed."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import feedcase
from vulnframe.operators.normalize import feed_children, feed_records, record_occurrences
from vulnframe.operators.upsert import split_by_keys
from vulnframe.operators.validate import feed_violations, quarantine_records, with_violations
from conftest import sf
from vulnframe.plans import ingest, loads, profiles
from vulnframe.schemas import FEED_FILES
from vulnframe.sources import feed as pages
from vulnframe.sources.tables import TableStore, empty_tables, read_table


@pytest.fixture()
def feed(spark):
    return feedcase.feed(spark)


def test_every_landing_is_valid_or_bad(feed):
    valid = {(r.path, r.landed_at) for r in pages.scan_feed_pages(feed).collect()}
    bad = {(r.path, r.landed_at) for r in pages.bad_pages(feed).collect()}
    assert len(valid) == 3 and len(bad) == 2
    assert not valid & bad
    assert len(valid | bad) == feed.select("path", "landed_at").distinct().count()


def test_page_coverage_finds_missing_and_bad_offsets(feed):
    rows = {(r.crawl_id, r.start_index) for r in pages.page_coverage(feed).collect()}
    assert rows == {(2, 4), (2, 8)}


@pytest.mark.parametrize("after", ["] junk", ", {}", "}", ' , {"vulnerabilities": []}] x'])
def test_text_after_the_page_makes_it_bad(spark, after):
    body = feedcase.page(0, feedcase.PAGE0)
    rows = [("a", 1, feedcase.t(0), body + after), ("b", 1, feedcase.t(1), f" {body}\n")]
    feed = spark.createDataFrame(rows, FEED_FILES)
    assert [r.path for r in pages.bad_pages(feed).collect()] == ["a"]
    assert [r.path for r in pages.scan_feed_pages(feed).collect()] == ["b"]


def test_not_a_number_makes_a_page_bad(spark):
    body = feedcase.page(0, []).replace('"totalResults": 8', '"totalResults": NaN')
    assert "NaN" in body
    assert pages.bad_pages(spark.createDataFrame([("a", 1, feedcase.t(0), body)], FEED_FILES)).count() == 1


def test_size_and_total_come_from_the_first_page(spark):
    rows = [("a", 1, feedcase.t(0), feedcase.page(-2, [], total=2, size=2)),
            ("b", 1, feedcase.t(1), feedcase.page(0, [], total=6, size=2)),
            ("c", 1, feedcase.t(2), feedcase.page(4, [], total=6, size=2))]
    got = pages.page_coverage(spark.createDataFrame(rows, FEED_FILES)).collect()
    assert [r.start_index for r in got] == [2]


def test_records_parse_times_and_keep_text(feed):
    occ = record_occurrences(feed)
    recs = {r.id: r for r in feed_records(occ).where(F.col("crawl_id") == 1).collect()}
    assert recs["CVE-2020-0000002"].published_at == dt.datetime(2020, 2, 2)
    assert recs["CVE-2020-0000003"].published_at is None
    desc = feed_children(occ, "cve_description").where(F.col("lang") == "en").first()
    assert desc.value == " first "


def test_metrics_map_by_version_and_ignore_other_families(feed):
    m = feed_children(record_occurrences(feed), "cve_impact").where(
        (F.col("cve_id") == "CVE-2020-0000002")).collect()
    assert len(m) == 1
    assert m[0].access_vector == "LOCAL" and m[0].base_severity == "MEDIUM"
    assert m[0].ac_insuf_info is False
    bad = feed_children(record_occurrences(feed), "cve_impact").where(
        F.col("cve_id") == "CVE-2020-0000005").first()
    assert bad.base_score is None


def test_cpe_levels_flatten_with_null_arrays(feed):
    rows = feed_children(record_occurrences(feed), "cve_cpe").where(
        F.col("crawl_id").isNull() | True).where(F.col("path").contains("crawl=1")).collect()
    assert [r.item_pos for r in rows] == [0, 1]


def test_violations_cover_each_rule(feed):
    v = {(r.record_pos, r.tbl, r.col, r.rule)
         for r in feed_violations(with_violations(record_occurrences(feed)))
         .where(F.col("path").contains("crawl=1")).collect()}
    assert (2, "cves", "published_at", "parse") in v
    assert (3, "cves", "id", "length") in v
    assert (0, "cve_impact", "base_score", "parse") in v   # 7.55 on the second page
    assert (1, "cves", "vuln_status", "enum") in v          # Deferred
    assert not any(r[2] == "published_at" and r[3] == "not_null" for r in v)


def test_quarantine_counts_violations(feed):
    q = quarantine_records(with_violations(record_occurrences(feed))).collect()
    assert {r.cve_id for r in q} == {"CVE-2020-0000003", "CVE-2020-0000004-TOO-LONG-ID",
                                     "CVE-2020-0000005", "CVE-2020-0000006"}


def test_load_last_arrival_wins_and_children_survive(spark, feed, scratch):
    snap = empty_tables(spark)
    ts = dt.datetime(2024, 7, 1)
    load = loads.plan_feed_load(feed, snap, ts)
    cves = {r.id: r for r in load.tables["cves"].collect()}
    # The later copy (crawl 2) wins although its lastModified is older than crawl 1's second copy.
    assert cves["CVE-2020-0000001"].vuln_status == "Analyzed"
    assert set(cves) == {"CVE-2020-0000001", "CVE-2020-0000002"}
    imp = {(r.cve_id, r.version): r for r in load.tables["cve_impact"].collect()}
    # Of two 3.1 entries in one record, the second wins.
    assert imp[("CVE-2020-0000001", Decimal("3.1"))].base_score == Decimal("7.5")
    refs = {(r.cve_id, r.url): r.source for r in load.tables["cve_references"].collect()}
    assert refs[("CVE-2020-0000001", "https://Example.org/a")] is None
    cpe = {(r.cve_id, r.match_criteria_id): r for r in load.tables["cve_cpe"].collect()}
    assert cpe[("CVE-2020-0000001", "M1")].cpe23_uri == "cpe:2.3:a:acme:widget:2"
    for t in load.tables.values():
        assert t.where(F.col("_created_at") != F.col("_modified_at")).count() == 0
    load.checked.unpersist()


def test_reload_changes_only_modified_at(spark, feed, scratch):
    first = loads.load_feed(spark, feed, empty_tables(spark), f"{scratch}/a",
                            dt.datetime(2024, 7, 1))
    second = loads.load_feed(spark, feed, first, f"{scratch}/b", dt.datetime(2024, 8, 1))
    for name in first:
        biz = [c for c in first[name].columns if not c.startswith("_")]
        assert sorted(first[name].select(*biz).collect()) == sorted(second[name].select(*biz).collect())
        assert second[name].where(F.col("_created_at") == dt.datetime(2024, 7, 1)).count() == \
            second[name].count()


def test_store_commits_versions(spark, feed, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.current() is None
    loads.load_feed(spark, feed, empty_tables(spark), store.root, dt.datetime(2024, 7, 1))
    assert store.current_root() is not None
    assert store.current()["cves"].count() == 2


def test_strict_load_refuses_and_writes_nothing(spark, feed, scratch):
    with pytest.raises(loads.FeedRejected) as refused:
        loads.load_feed_strict(spark, feed, empty_tables(spark), f"{scratch}/s",
                               dt.datetime(2024, 7, 1))
    rules = {r.rule for r in refused.value.report.collect()}
    assert "bad_page" in rules and "parse" in rules
    assert TableStore(spark, f"{scratch}/s").current() is None


def test_crawl_summary(feed):
    rows = {r.crawl_id: r for r in ingest.crawl_summary(feed).collect()}
    assert (rows[1].n_landings, rows[1].n_valid, rows[1].n_bad, rows[1].n_records) == (2, 2, 0, 7)
    assert rows[1].n_distinct_cves == 6
    assert (rows[2].n_landings, rows[2].n_bad, rows[2].n_missing_pages) == (3, 2, 2)


def test_load_summary_balances(spark):
    from conftest import sf
    load, feed = loads._planned(spark, sf("sf0.01"))
    for r in loads.load_summary(load, feed).collect():
        assert r.n_after == r.n_before + r.n_inserted
    load.checked.unpersist()


def page(start: int, **more) -> str:
    return json.dumps({"startIndex": start, "resultsPerPage": 1, "totalResults": 1,
                       "vulnerabilities": [], **more})


def test_page_validity(spark):
    # Bodies made up for the test; some are deliberately broken.
    good = {"plain": page(0), "newline": page(1) + "\n", "tabs": "\t\r\n" + page(2) + " \t",
            "text size": page(3, resultsPerPage="2")}
    bad = {"two": page(4) + page(5), "list": page(4) + "," + page(5), "junk": page(6) + " junk }",
           "quotes": page(7).replace('"', "'"), "cut": page(8)[:-3], "html": "<html></html>",
           "empty": "", "null": None, "text start": page(0).replace('"startIndex": 0', '"startIndex": "0"')}
    rows = [(k, 1, dt.datetime(2024, 6, 1), b) for k, b in (good | bad).items()]
    feed = spark.createDataFrame(rows, "path string, crawl_id long, landed_at timestamp, body string")
    got = {r.path: r.results_per_page for r in pages.scan_feed_pages(feed).collect()}
    assert got == {"plain": 1, "newline": 1, "tabs": 1, "text size": None}
    assert {r.path for r in pages.bad_pages(feed).collect()} == set(bad)


def test_second_load_builds_on_the_first(spark, scratch):
    root, store = sf("sf0.001"), f"{scratch}/store"
    first = loads.run_load(spark, root, "cves", store)
    held = sorted(first.drop("_modified_at").collect())
    again = loads.run_load(spark, root, "cves", store, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(again.drop("_modified_at").collect()) == held
    assert sorted(first.drop("_modified_at").collect()) == held  # the old version is as it was
    current = TableStore(spark, store).current_root()
    assert sorted(read_table(spark, current, "cves").collect()) == sorted(again.collect())


def test_documents_are_as_stored(spark, scratch):
    root = sf("sf0.001")
    docs = profiles.run_assemble_cve_documents(spark, root, f"{scratch}/docs")
    fields = ["id", "published_at", "last_modified_at", "source_identifier", "vuln_status"]
    assert sorted(docs.select(*fields).collect()) == sorted(
        read_table(spark, root, "cves").select(*fields).collect())


def test_upsert_joins_only_rows_that_the_batch_may_hold(spark):
    rows = spark.range(20_000).selectExpr("concat('k', id) AS k", "cast(id % 7 AS decimal(3,1)) AS version")
    batch = rows.where("k LIKE 'k1%' AND version < 3").selectExpr("k", "cast(version AS decimal(10,4)) AS version")
    maybe, surely_not = split_by_keys(rows, batch)
    n = batch.count()
    assert maybe.join(batch, ["k", "version"], "left_semi").count() == n
    assert n <= maybe.count() < 1.1 * n
    assert maybe.count() + surely_not.count() == 20_000


def test_planned_batches_are_written_first(spark):
    """Spark then knows their size, and sends no large batch to all tasks."""
    load, _ = loads._planned(spark, sf("sf0.001"), persist=False, staged=["cve_cpe"])
    assert load.batches["cve_cpe"].inputFiles()[0].endswith(".parquet")
    assert not load.batches["cve_cpe"].isEmpty()
