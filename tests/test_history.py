"""Monthly loads on one store, the history of keys and withdrawn rows (all content made up)."""

import datetime as dt

import pytest

from feedcase import UTC, page, record, v2, v31
from vulnframe.plans import history, loads
from vulnframe.schemas import FEED_FILES, KEYS, TABLES
from vulnframe.sources.tables import TableStore, empty_tables


def month(m, day=3):
    return dt.datetime(2024, m, day, 12, tzinfo=UTC)


def cpe(*keys, product="widget"):
    return [{"nodes": [{"cpeMatch": [{"matchCriteriaId": k, "criteria": f"cpe:2.3:a:acme:{product}:{k}:*",
                                      "vulnerable": True} for k in keys]}]}]


def text(**by_lang):
    return [{"lang": k, "value": v} for k, v in by_lang.items()]


A = record("CVE-A", descriptions=text(en="first", es="uno"), configurations=cpe("M1", "M2"),
           metrics={"cvssMetricV2": [v2(5.0, "MEDIUM")], "cvssMetricV31": [v31(9.8, "CRITICAL")]},
           references=[{"url": "https://example.org/a"}])
B = record("CVE-B", descriptions=text(en="second"), configurations=cpe("M1"), references=[{"url": "u"}])
A2 = record("CVE-A", status="Modified", descriptions=text(en="first"), configurations=cpe("M2", "M3"),
            metrics={"cvssMetricV31": [v31(9.8, "CRITICAL")]}, references=[{"url": "https://example.org/a"}])
B2 = record("CVE-B", descriptions=None, references=[])
C = record("CVE-C", descriptions=text(en="third"), metrics={"cvssMetricV31": [v31(4.0, "MEDIUM")]})
BROKEN = record("CVE-B", status="No Such Status")
FILES = [("p1", 1, month(6), page(0, [A, B])), ("p1", 1, month(6), page(0, [A, B])),
         ("p2", 2, month(7), page(0, [A2, C])), ("p3", 2, month(7, 9), page(4, [B2, BROKEN])),
         ("p4", 3, month(8), "<html>")]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    made = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    history.load_months(spark, spark.createDataFrame(FILES, FEED_FILES), empty_tables(spark), made)
    return made


def business(tables):
    """Each table's rows by key, without audit columns."""
    return {t: {tuple(r[k] for k in KEYS[t]): tuple(r[c] for c in loads.VALUE_COLUMNS[t])
                for r in df.collect()} for t, df in tables.items()}


def test_last_month_equals_one_load_of_all(spark, store, scratch):
    whole = loads.load_feed(spark, spark.createDataFrame(FILES, FEED_FILES), empty_tables(spark), scratch)
    assert business(store.current()) == business(whole)


def test_reports_follow_each_month(store):
    got = {}
    for r in history.refresh_reports(store).orderBy("report", "rank").collect():
        got.setdefault((r.load_month, r.report), []).append((r["item"], float(r.value)))
    assert got["2024-06", "severity_distribution"] == [("CRITICAL", 1.0)]
    assert got["2024-07", "severity_distribution"] == [("MEDIUM", 1.0), ("CRITICAL", 1.0)]
    assert got["2024-07", "worst_products"] == [("widget", 4.0), (None, 1.0)]
    assert got["2024-07", "highest_impact"] == [("CVE-A", 5.9), ("CVE-C", 5.9)]
    # A month with only bad pages changes nothing but is answered.
    assert {k[1]: v for k, v in got.items() if k[0] == "2024-07"} == {
        k[1]: v for k, v in got.items() if k[0] == "2024-08"}


def expected_history(store):
    """Changes found by comparing each version with the one before it."""
    want, numbers = set(), {}
    before = {t: {} for t in TABLES}
    for label, tables in store.versions():
        after = business(tables)
        for t, rows in after.items():
            for key, values in rows.items():
                if before[t].get(key) != values:
                    n = numbers[t, key] = numbers.get((t, key), 0) + 1
                    child = None if t == "cves" else str(key[1])
                    want.add((t, key[0], child, label, n, "updated" if key in before[t] else "inserted"))
        before = after
    return want


def test_history_equals_comparing_versions(spark, store):
    got = [tuple(r) for r in history.load_history(store, empty_tables(spark)).collect()]
    want = expected_history(store)
    assert len(got) == len(want) and set(got) == want
    assert ("cves", "CVE-A", None, "2024-07", 2, "updated") in want
    assert not any(r[:2] == ("cve_references", "CVE-A") and r[3] == "2024-07" for r in want)


def test_history_starts_from_the_tables_before(spark, store):
    first = store.versions()[0][1]
    got = {tuple(r) for r in history.load_history(store, first).collect()}
    assert ("cve_cpe", "CVE-A", "M3", "2024-07", 1, "inserted") in got
    assert not any(r[3] == "2024-06" for r in got)


def test_counts_kept_current_equal_a_recount(spark, store):
    def counted(tables):
        return {(r.report, r["item"]): r.n for r in history.group_counts(tables).collect()}

    first = empty_tables(spark)
    got = history.report_count_changes(store, first).collect()
    before, want = counted(first), set()
    for month, tables in store.versions():
        after = counted(tables)
        want |= {(month, *g, before.get(g, 0), after.get(g, 0)) for g in before.keys() | after.keys()
                 if before.get(g, 0) != after.get(g, 0)}
        before = after
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert ("2024-07", "worst_products", None, 0, 1) in want
    # Counts that are stored already stay as they are.
    assert {tuple(r) for r in history.report_count_changes(store, first).collect()} == want


def test_a_repeated_month_loses_and_changes_nothing(spark, store):
    before, told = business(store.current()), history.load_history(store, empty_tables(spark)).collect()
    history.load_months(spark, spark.createDataFrame(FILES, FEED_FILES), empty_tables(spark), store)
    assert [label for label, _ in store.versions()] == ["2024-06", "2024-07", "2024-08"]
    assert business(store.current()) == before
    assert set(history.load_history(store, empty_tables(spark)).collect()) == set(told)


def test_withdrawn_rows_go_once(spark, scratch):
    feed = spark.createDataFrame(FILES, FEED_FILES)
    loads.load_feed(spark, feed, empty_tables(spark), scratch)
    made = TableStore(spark, scratch)
    before = {t: {tuple(r) for r in df.collect()} for t, df in made.current().items()}
    gone = {tuple(r)[:3] for r in history.purge_withdrawn_children(spark, feed, made).collect()}
    assert gone == {("cve_description", "CVE-A", "es"), ("cve_impact", "CVE-A", "2.0"), ("cve_cpe", "CVE-A", "M1"),
                    ("cve_description", "CVE-B", "en"), ("cve_cpe", "CVE-B", "M1"), ("cve_references", "CVE-B", "u")}
    after = {t: {tuple(r) for r in df.collect()} for t, df in made.current().items()}
    assert all(after[t] <= before[t] for t in TABLES) and after["cves"] == before["cves"]
    assert sum(map(len, before.values())) - sum(map(len, after.values())) == len(gone)
    assert history.purge_withdrawn_children(spark, feed, made).count() == 0
