"""Scalar column functions on small rows built here (including odd ones)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vulnframe.functions.cpe import CPE_FIELDS, cpe_attributes, report_product
from vulnframe.functions.parsing import exact_decimal, feed_time
from vulnframe.functions.text import strip_unicode, url_host
from vulnframe.plans.reports import parse_bound


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_feed_time(spark):
    got = one_col(spark, ["2024-06-02T03:24:40.448", "2024-05-01", "2024-05-01T10:00",
                          "2023-02-30", "junk", "2024-5-1", None], feed_time)
    assert got == [dt.datetime(2024, 6, 2, 3, 24, 40, 448000), dt.datetime(2024, 5, 1),
                   dt.datetime(2024, 5, 1, 10), None, None, None, None]


def test_exact_decimal(spark):
    got = one_col(spark, ["7.5", "7.55", "7.50", "100.0", "abc", "3", None], exact_decimal)
    assert got == [Decimal("7.5"), None, Decimal("7.5"), None, None, Decimal("3.0"), None]


def test_report_product_splits_at_every_colon(spark):
    got = one_col(spark, ["cpe:2.3:a:acme:foo\\:bar:1", "cpe:2.3:a", "cpe:2.3:o:v:p:1"],
                  report_product)
    assert got == ["foo\\", "", "p"]


def test_cpe_attributes_honour_escapes(spark):
    df = spark.createDataFrame([("cpe:2.3:a:acme:foo\\:bar:1:*:*:*:*:*:*:*",),
                                ("cpe:2.3:a:v:p:1:*:*:*:*:*:*:*:x:y",), ("x:y",),
                                ("cpe:2.3:a:b\\\\:c",)], "u string")
    a = cpe_attributes(F.col("u"))
    rows = df.select(*[a[n].alias(n) for n in CPE_FIELDS]).collect()
    assert rows[0].product == "foo\\:bar" and rows[0].version == "1" and rows[0].other == "*"
    assert rows[1].other == "*:x:y"
    assert all(v is None for v in rows[2])
    assert rows[3].vendor == "b\\\\" and rows[3].product == "c" and rows[3].version is None


def test_url_host(spark):
    got = one_col(spark, ["https://Example.ORG/a?b", "http://h:8080/x", "mailto:x@y", "a://b#c"],
                  url_host)
    assert got == ["example.org", "h", None, "b"]


def test_strip_unicode(spark):
    got = one_col(spark, ["\u00a0 text \u2003", "in\u00a0side"], strip_unicode)
    assert got == ["text", "in\u00a0side"]


def test_parse_bound():
    assert parse_bound("2022-12-31") == dt.datetime(2022, 12, 31, tzinfo=dt.timezone.utc)
    assert parse_bound("2022-12-31T10:30") == dt.datetime(2022, 12, 31, 10, 30,
                                                          tzinfo=dt.timezone.utc)
    for bad in ["2023-13-01", "yesterday", "2023-02-30", ""]:
        with pytest.raises(ValueError):
            parse_bound(bad)
