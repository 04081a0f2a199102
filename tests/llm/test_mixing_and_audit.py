"""Source mixing and the filter audit against plain Python, on texts made up for the tests."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from vulnframe.llm import filter_audit, mixing

SCHEMA = "doc_id long, text string, source string, size string, queue string, id string, part string, n int"


def table(spark, rows):
    """(id, text, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x", 1) for r in rows], SCHEMA)


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing what is over, until no source is above its bound."""
    total, order = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    names = ["b", "a", None, "", "é", "z", "hot", "tiny"]
    rows = [(i, " ".join(["w"] * rng.randrange(0, 30)), rng.choice(names[:6] + ["hot"] * 6)) for i in range(900)]
    rows += [(900, "one\ttwo\x0bthree", "tiny"), (901, None, "tiny"), (902, "  \n", "nothing"), (None, "x y", "a"),
             (5, "x y", "a"), (5, "x y", "a")]
    got = mixing.mix(table(spark, rows)).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in {r[2] for r in rows}}
    targets = shares(sizes)
    for s, size in sizes.items():
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(targets[s])
        assert abs(sum(r.taken for r in own) - targets[s]) <= 30
        assert all(r.taken in {0, r.size, 2 * r.size, 3 * r.size} for r in own)
    assert 0 <= sum(sizes.values()) - sum(r.taken for r in got) <= 30
    assert [r.taken for r in got if r.source == "tiny" and r.size] == [9]
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(table(spark, rows[::-1])).collect()), key=str)


def test_mix_has_all_sources_at_any_point(spark):
    rows = [(i, "a b c", "big" if i % 4 else "small") for i in range(800)]
    order = mixing.mix(table(spark, rows), weights=(1, 1)).where("taken > 0").orderBy("finish").collect()
    half = [r.source for r in order[: len(order) // 2]]
    assert 0.3 < half.count("small") / len(half) < 0.7


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "", "a"), (2, " ", "b")]])
def test_nothing_to_mix(spark, rows):
    assert [r.taken for r in mixing.mix(table(spark, rows)).collect()] == [0] * len(rows)


def fails(doc_id, text, rows):
    words = text.encode().split()
    return {f for f, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": bool(set("#$%&*|") & set(text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}.items() if bad}


@pytest.mark.parametrize("bits", [63, 6])
def test_audit_equals_running_every_order(spark, bits):
    rng = random.Random(4)
    kinds = ["", "One ", "a | b ", "É Ü ", "x y\x0b"]
    rows = [(i, rng.choice(kinds) + " ".join(str(rng.randrange(rng.choice([60, 900]))) for _ in range(rng.choice([150, 260]))),
             rng.choice(["s1", "s2", None, ""])) for i in range(60)]
    rows += [(100 + i, rows[i % 3][1], "s1") for i in range(20)]
    rows += [(200, None, "s1"), (201, "", "s2"), (None, rows[0][1], "s1"), (300, "A" * 100_000, "s2"), (300, "A" * 100_000, "s2")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 120, 2)] + [(0, 0, True), (None, 1, True), (4, None, None)]
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t}
    labels = spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labels],
                                   "doc_id long, quality int, toxic int")

    want, part_of = {}, [(i, s or "", fails(i, t or "", rows)) for i, t, s in rows]
    for part in {p for _, p, _ in part_of}:
        docs = [(i, f) for i, p, f in part_of if p == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for k, f in enumerate(order):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed[f] += len(out)
                want[part, "".join(order), k + 1] = [
                    len(left), len(out), sum(f in d[1] for d in docs) - len(out), sum(d[1] == {f} for d in docs),
                    sum(d[0] in good - {None} for d in out), sum(d[0] in toxic - {None} for d in out)]
        for key in want:
            if key[0] == part:
                want[key].append(removed[key[1][key[2] - 1]])
    failed = filter_audit.failed_filters(table(spark, rows), bits=bits)
    got = filter_audit.audit_orders(failed, labels).collect()
    assert len(got) == len(want) == 3 * 120 * 5
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_words_that_share_a_hash_have_own_ids(spark):
    texts = spark.createDataFrame([(" ".join(map(str, range(300))),), (None,)], "text string")
    own = filter_audit.shared_ids(texts, bits=8)
    ids = {own.get(w, filter_audit.word_id(w, 8)) for w in (str(i).encode() for i in range(300))}
    assert len(ids) == 300 and filter_audit.shared_ids(texts) == {}


def test_audit_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failed_filters(table(spark, [])), labels).count() == 0
