"""Connected components against a brute-force union-find; sketches against exact counts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import sf
from vulnframe.functions.cpe import has_product, report_product, report_vendor
from vulnframe.operators import graph, similarity, sketches
from vulnframe.operators.graph import bipartite_components
from vulnframe.plans import graphs, profiles
from vulnframe.session import cut_lineage
from vulnframe.sources.tables import read_table


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in edges:
        find(node)
        by_hub.setdefault(hub, []).append(node)
    for nodes in by_hub.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain, a hub with many nodes, repeated edges and isolated pairs.
    edges = [(f"n{i:03d}", f"h{i}") for i in range(60)] + [(f"n{i + 1:03d}", f"h{i}")
                                                           for i in range(59)]
    edges += [(f"m{i:03d}", "big") for i in range(300)] + [("m000", "big")] * 3
    edges += [(f"r{rng.randrange(80):03d}", f"g{rng.randrange(40)}") for _ in range(120)]
    df = spark.createDataFrame(edges, "node string, hub string")
    got = {r.node: (r.component, r.size) for r in bipartite_components(df).collect()}
    assert got == union_find(edges)


def test_product_components_on_stored_cpe(spark):
    cpe = read_table(spark, sf("sf0.001"), "cve_cpe")
    rows = (cpe.where(has_product(F.col("cpe23_uri")))
            .select(F.concat_ws(":", report_vendor(F.col("cpe23_uri")),
                                report_product(F.col("cpe23_uri"))).alias("n"), "cve_id")
            .collect())
    want = union_find([(r.n, r.cve_id) for r in rows])
    got = {f"{r.vendor}:{r.product}": (r.component, r.size)
           for r in graphs.product_components(cpe).collect()}
    assert got == want


def test_criteria_components_on_stored_cpe(spark):
    cpe = read_table(spark, sf("sf0.001"), "cve_cpe")
    want = union_find([(r.cve_id, r.match_criteria_id) for r in cpe.collect()])
    got = {r.cve_id: (r.component, r.size)
           for r in graphs.cve_criteria_components(cpe).collect()}
    assert got == want


def test_sketches_within_tolerance(spark):
    root = sf("sf0.01")
    cpe = read_table(spark, root, "cve_cpe")
    exact = cpe.select(report_product(F.col("cpe23_uri"))).distinct().count()
    est = sketches.approx_distinct_products(cpe).first().n_products
    assert abs(est - exact) <= 0.02 * exact
    total = cpe.count()
    shares = {r[0]: r[1] / total for r in
              cpe.groupBy(report_product(F.col("cpe23_uri"))).count().collect()}
    heavy = {r.product: r.share for r in sketches.heavy_products(cpe).collect()}
    assert {p for p, s in shares.items() if s >= 0.01} <= set(heavy)
    assert all(shares[p] >= 0.009 and abs(heavy[p] - shares[p]) <= 0.001 for p in heavy)
    impact = read_table(spark, root, "cve_impact")
    for r in sketches.approx_score_quantiles(impact).collect():
        vals = sorted(float(x.base_score) for x in
                      impact.where(F.col("version") == r.version).select("base_score").collect())

        def exact_q(q):
            import math
            return vals[max(0, math.ceil(q * len(vals)) - 1)]
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert exact_q(q - 0.01) <= v <= exact_q(min(q + 0.01, 1.0))


def test_duplicate_descriptions_equal_exact_grouping(spark):
    desc = read_table(spark, sf("sf0.01"), "cve_description")
    got = {r.text: (r.n_cves, r.first_cve)
           for r in profiles.duplicate_descriptions(desc).collect()}
    groups = {}
    for r in desc.where(F.col("lang") == "en").collect():
        groups.setdefault(r.value.strip(), set()).add(r.cve_id)
    want = {t: (len(ids), min(ids)) for t, ids in groups.items() if len(ids) >= 2}
    assert got == want


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))
    links = spark.range(999).selectExpr("id AS a", "id + 1 AS b")
    got = graph.link_components(links).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert len(rounds) < 20


def test_chain_of_near_copies_comes_back_whole(spark):
    # Each text, made up for the test, differs from the next by two words of sixty.
    words = [f"w{i}" for i in range(60)]
    rows = []
    for k in range(12):
        rows.append((f"CVE-{k:02d}", "en", " ".join(words)))
        words[5 * k:5 * k + 1] = [f"new{k}"]
    rows += [("CVE-98", "en", "!!!"), ("CVE-99", "en", "???")]
    desc = spark.createDataFrame(rows, "cve_id string, lang string, value string")
    got = graphs.near_duplicate_descriptions(desc).collect()
    assert {r.cve_id for r in got} == {f"CVE-{k:02d}" for k in range(12)}
    assert {r.group_id for r in got} == {"CVE-00"}


def test_similar_texts_share_a_group_as_by_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for base in ([f"w{rng.randrange(400)}" for _ in range(n)] for n in (30, 60, 90, 6)):
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(words) + rng.choice(["", ".", "!"]))
    texts += ["one two", "One, two", "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0\u3067\u3059\u3002" * 3,
              "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0\u3067\u3059" * 3, "...", texts[0]]

    def runs(text):
        text = text.lower()
        words = re.findall(r"\w+", text) if " " in text else re.findall(r"\w", text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    ids = [f"CVE-{i:03d}" for i in range(len(texts))]
    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    want = {}
    for i, g in enumerate(group):
        if len({texts[k] for k in range(len(texts)) if group[k] == g}) > 1:
            want[ids[i]] = (ids[g], group.count(g), len(sets[i] & sets[g]) / len(sets[i] | sets[g]), texts[i] == texts[g])
    desc = spark.createDataFrame([(i, "en", t) for i, t in zip(ids, texts)], "cve_id string, lang string, value string")
    got = {r.cve_id: (r.group_id, r.n_members, pytest.approx(r.similarity), r.exact_copy)
           for r in graphs.near_duplicate_descriptions(desc).collect()}
    assert got == want and len(want) > 40


def test_sets_with_common_sentences_are_not_compared_pair_by_pair(spark):
    # 125 sets of three "sentences" each; any two share two of them at most, which is far from a match.
    rng = random.Random(21)
    sentences = [[rng.getrandbits(64) - (1 << 63) for _ in range(15)] for _ in range(15)]
    rows = [(f"{a}{b}{c}", sentences[a] + sentences[5 + b] + sentences[10 + c])
            for a in range(5) for b in range(5) for c in range(5)]
    rows.append(("copy", rows[0][1][:-1]))
    parts = similarity._parts(spark.createDataFrame(rows, "id string, tokens array<long>"), 0.8)
    found = similarity._candidates(parts, parts, 0.8, "a.id < b.id").collect()
    assert ("000", "copy") in [tuple(r) for r in found] and len(found) < 10
