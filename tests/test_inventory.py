"""Version ranges and inventory matching, against plain Python on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from feedcase import page, record, t
from vulnframe.functions.versions import plain_version, version_key
from vulnframe.plans.inventory import BOUNDS, cpe_version_ranges, match_inventory, plan_upgrades
from vulnframe.schemas import CVE_CPE, FEED_FILES, INVENTORY

RANGES = "match_criteria_id string, cpe23_uri string, " + ", ".join(f"{b} string" for b in BOUNDS)


def number(text):
    """The numbers of a dotted version without zeros at the end, or None."""
    parts = (text or "").split(".")
    if not all(p.isascii() and p.isdigit() for p in parts):
        return None
    parts = [int(p) for p in parts]
    while parts and parts[-1] == 0:
        parts.pop()
    return parts


def test_versions_order_by_number(spark):
    texts = ["2.4", "2.4.0", "02.4", "2.10", "0", "0.0", "", "1..2", ".1", "1.", "1.2\n", "2.4-rc1", "*",
             "10" * 30, "9" * 59, "1." * 5000 + "1", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, v string")
    a = rows.select("i", version_key(F.col("v")).alias("ka"), plain_version(F.col("v")).alias("pa"))
    b = a.toDF("j", "kb", "pb")
    for r in a.crossJoin(b).selectExpr("i", "j", "ka < kb AS less", "pa = pb AS same").collect():
        x, y = number(texts[r.i]), number(texts[r.j])
        assert r.less == (None if x is None or y is None else x < y)
        if texts[r.i] is not None and texts[r.j] is not None:
            assert r.same == (texts[r.i] == texts[r.j] if x is None or y is None else x == y)


def ranged(cve_id, *matches):
    return record(cve_id, configurations=[{"nodes": [{"cpeMatch": list(matches)}]}])


def test_last_arrival_gives_all_bounds(spark):
    def match(key, **bounds):
        return {"matchCriteriaId": key, "criteria": f"cpe:2.3:a:v:{key}:*", "vulnerable": True, **bounds}

    old = page(0, [ranged("CVE-1", match("A", versionStartIncluding="1.0", versionEndExcluding="2.0"),
                          match("B"), {"criteria": "no id"}),
                   ranged("CVE-ID-OF-MORE-THAN-20-CHARACTERS", match("C", versionEndIncluding=3))])
    new = page(0, [ranged("CVE-2", match("A", versionEndExcluding="2.5"))])
    files = [("p1", 1, t(0), old), ("p1", 1, t(0), old), ("p2", 2, t(9), new), ("p3", 2, t(10), old[:99])]
    got = {r[0]: tuple(r)[2:] for r in cpe_version_ranges(spark.createDataFrame(files, FEED_FILES)).collect()}
    assert got == {"A": (None, None, None, "2.5"), "B": (None,) * 4, "C": (None, None, "3", None)}
    # The old page lands again and applies again.
    files.append(("p1", 1, t(20), old))
    got = {r[0]: tuple(r)[2:] for r in cpe_version_ranges(spark.createDataFrame(files, FEED_FILES)).collect()}
    assert got["A"] == ("1.0", None, None, "2.0")


def affects(version, named, bounds):
    """Whether a name's version and bounds affect an installed version."""
    if named is None:
        return False
    if named != "*":
        if version is None:
            return False
        x, y = number(version), number(named)
        return version == named if x is None or y is None else x == y
    v = number(version)
    for name, text in zip(BOUNDS, bounds):
        if text is None:
            continue
        b = number(text)
        if v is None or b is None:
            return False
        if not {"version_start_including": v >= b, "version_start_excluding": v > b,
                "version_end_including": v <= b, "version_end_excluding": v < b}[name]:
            return False
    return True


def random_rows(seed):
    """Installs, ranges and names with odd versions and bounds."""
    rng = random.Random(seed)
    versions = ["2.4", "2.4.0", "2.10", "1", "0.9.11", "2.4-rc1", "-", "", None, "*", "3.0.1"]
    bounds = [None, None, None, "1.0", "2.4", "2.10", "3", "3.0", "soon"]
    installs = [(i, rng.randrange(9), rng.choice(["acme", "ACME", "other"]), rng.choice(["app", "App", "none"]),
                 rng.choice(versions)) for i in range(80)]
    ranges = [(f"M{i}", "cpe", *[rng.choice(bounds) for _ in BOUNDS]) for i in range(25)]
    names = []
    for i in range(300):
        version = rng.choice([*versions, "*", "*", "*"])
        uri = f"cpe:2.3:a:{rng.choice(['acme', 'Acme', 'x'])}:app" + ("" if version is None else f":{version}:*")
        names.append((f"CVE-{i % 50}", f"M{rng.randrange(30)}", rng.random() < 0.8, uri, None, None))
    return installs, ranges, names


def affecting(vendor, product, version, names, ranges):
    """CVEs that affect one version of a product."""
    known = {r[0]: r[2:] for r in ranges}
    found = set()
    for cve, key, vulnerable, uri, *_ in names:
        _, _, _, v, p, *rest = uri.split(":")
        if (vulnerable and (v.lower(), p.lower()) == (vendor, product)
                and affects(version, rest[0] if rest else None, known.get(key, (None,) * 4))):
            found.add(cve)
    return found


def frames(spark, installs, ranges, names):
    return (spark.createDataFrame(installs, INVENTORY), spark.createDataFrame(names, CVE_CPE),
            spark.createDataFrame(ranges, RANGES))


@pytest.mark.parametrize("rows_per_part", [3, 20_000])
def test_matches_equal_brute_force(spark, rows_per_part):
    installs, ranges, names = random_rows(5)
    want = {}
    for v, p, version in {(v.lower(), p.lower(), n) for _, _, v, p, n in installs}:
        assets = [a for _, a, x, y, n in installs if (x.lower(), y.lower(), n) == (v, p, version)]
        for cve in affecting(v, p, version, names, ranges):
            want[(v, p, version, cve)] = (len(assets), len(set(assets)))
    got = match_inventory(*frames(spark, installs, ranges, names), rows_per_part).collect()
    assert len(got) == len(want) > 100
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_upgrades_equal_brute_force(spark):
    chosen = 0
    for seed in (6, 7):
        installs, ranges, names = random_rows(seed)
        ends = {r[0]: r[5] for r in ranges}
        want = {}
        for v, p, version in {(v.lower(), p.lower(), n) for _, _, v, p, n in installs}:
            n_cves = len(affecting(v, p, version, names, ranges))
            if not n_cves:
                continue
            fixed = {ends.get(key) for _, key, vulnerable, uri, *_ in names
                     if vulnerable and uri.lower().startswith(f"cpe:2.3:a:{v}:{p}:*")}
            options = [(len(affecting(v, p, f, names, ranges)), number(f), len(f), f) for f in fixed
                       if number(f) is not None and number(version) is not None and number(f) > number(version)]
            best = min(options, default=(n_cves,))
            assets = {a for _, a, x, y, n in installs if (x.lower(), y.lower(), n) == (v, p, version)}
            want[(v, p, version)] = (len(assets), n_cves, *((best[3], best[0]) if best[0] < n_cves else (None, None)))
        got = plan_upgrades(*frames(spark, installs, ranges, names)).collect()
        assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
        chosen += sum(w[2] is not None for w in want.values())
    assert chosen
