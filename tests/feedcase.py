"""A small hand-built landed feed (all content made up for the tests)."""

import datetime as dt
import json

from vulnframe.schemas import FEED_FILES

UTC = dt.timezone.utc


def record(cve_id, published="2021-01-01T00:00:00.000", status="Analyzed", **extra):
    cve = {"id": cve_id, "sourceIdentifier": "cna@example.org", "published": published,
           "lastModified": extra.pop("lastModified", "2024-06-01T00:00:00.000"),
           "vulnStatus": status}
    cve.update(extra)
    return {"cve": cve}


def v31(score, severity, av="NETWORK", impact=5.9, expl=3.9):
    return {"cvssData": {"version": "3.1", "baseScore": score, "baseSeverity": severity,
                         "vectorString": "CVSS:3.1/AV:N", "attackVector": av,
                         "attackComplexity": "LOW", "privilegesRequired": "NONE"},
            "impactScore": impact, "exploitabilityScore": expl}


def v2(score, severity, av="LOCAL"):
    return {"cvssData": {"version": "2.0", "baseScore": score, "vectorString": "AV:L",
                         "accessVector": av, "accessComplexity": "LOW", "authentication": "NONE"},
            "baseSeverity": severity, "impactScore": 2.9, "exploitabilityScore": 3.9,
            "acInsufInfo": False}


def page(start, records, total=8, size=4, indent=None):
    return json.dumps({"resultsPerPage": size, "startIndex": start, "totalResults": total,
                       "vulnerabilities": records}, indent=indent)


def t(minutes):
    return dt.datetime(2024, 6, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minutes)


PAGE0 = [
    record("CVE-2020-0000001",
           descriptions=[{"lang": "en", "value": " first "}, {"lang": "es", "value": "uno"}],
           metrics={"cvssMetricV2": [v2(5.0, "MEDIUM")],
                    "cvssMetricV31": [v31(9.8, "CRITICAL"), v31(7.5, "HIGH")]},
           configurations=[{"nodes": [{"cpeMatch": [
               {"matchCriteriaId": "M1", "criteria": "cpe:2.3:a:acme:widget:1", "vulnerable": True},
               {"matchCriteriaId": "M1", "criteria": "cpe:2.3:a:acme:widget:2", "vulnerable": False},
           ]}, {"cpeMatch": None}]}, {"nodes": None}],
           references=[{"url": "https://Example.org/a", "source": "s1"},
                       {"url": "https://Example.org/a"}]),
    record("CVE-2020-0000002", published="2020-02-02",
           metrics={"cvssMetricV2": [v2(4.0, "MEDIUM")], "cvssMetricV40": [v31(1.0, "LOW")]},
           descriptions=None, references=[]),
    record("CVE-2020-0000003", published="junk"),
    record("CVE-2020-0000004-TOO-LONG-ID"),
]
PAGE4 = [
    record("CVE-2020-0000005", metrics={"cvssMetricV31": [v31(7.55, "HIGH")]}),
    record("CVE-2020-0000006", status="Deferred"),
    record("CVE-2020-0000001", lastModified="2023-01-01T00:00:00.000", status="Modified",
           metrics={"cvssMetricV31": [v31(5.0, None, av=None)]}),
]

ROWS = [
    ("landing/crawl=1/page-00000000.json", 1, t(0), page(0, PAGE0)),
    ("landing/crawl=1/page-00000000.json", 1, t(0), page(0, PAGE0)),
    ("landing/crawl=1/page-00000004.json", 1, t(5), page(4, PAGE4, indent=2)),
    ("landing/crawl=2/page-00000000.json", 2, t(60), page(0, PAGE0[:1], total=12)),
    ("landing/crawl=2/page-00000004.json", 2, t(61), page(4, PAGE4)[:200]),
    ("landing/crawl=2/page-00000008.json", 2, t(62), "<html><body>503</body></html>"),
]


def feed(spark):
    return spark.createDataFrame(ROWS, FEED_FILES)
