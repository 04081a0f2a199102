"""Shared ranking blocks: newest CVSS version per CVE, domain order, top-k.

"Newest version per CVE" is written as an aggregate, the maximum of a struct led
by ``version``, rather than a ``row_number`` window. It gives the same single
row (versions are unique per CVE) but is combined map-side before the shuffle,
so only one row per CVE and task crosses the network and a CVE with many rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_version(impact: DataFrame, cols: list[str], where: Column | None = None) -> DataFrame:
    """Per cve_id, the listed columns of its row with the highest version.

    ``where`` filters rows *before* ranking (a fallback to older versions);
    filter the result instead to drop CVEs whose newest row lacks a value.
    """
    rows = impact if where is None else impact.where(where)
    top = F.max(F.struct("version", *[c for c in cols if c != "version"])).alias("_top")
    return (rows.groupBy("cve_id").agg(top)
            .select("cve_id", *[F.col(f"_top.{c}").alias(c) for c in cols]))


def rated_severity(impact: DataFrame) -> DataFrame:
    """Per CVE, the severity of its highest version that has one, and that version."""
    return (newest_version(impact, ["version", "base_severity"],
                           F.col("base_severity").isNotNull())
            .select("cve_id", F.col("base_severity").alias("severity"), "version"))


def domain_position(c: Column, labels: list[str]) -> Column:
    """1-based position of a label in its declared domain (0 when outside)."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), c)


def newest_score(impact: DataFrame, score: str) -> DataFrame:
    """Per cve_id, ``version`` and ``score`` of its highest-version row (nulls kept).

    Both are decimal(3,1), so the pair packs into one long ordered by version:
    the maximum is then a plain hash aggregate on a fixed-width value instead of
    the sort-based aggregate a struct maximum needs.
    """
    v = (F.col("version") * 10).cast("long")
    s = F.when(F.col(score).isNull(), F.lit(0)).otherwise((F.col(score) * 10).cast("long") + 1001)
    packed = impact.where(F.col("version").isNotNull()).select(
        "cve_id", (v * 4096 + s).alias("_p"))
    top = packed.groupBy("cve_id").agg(F.max("_p").alias("_p"))
    code = F.col("_p") % 4096
    return top.select(
        "cve_id",
        (F.floor(F.col("_p") / 4096) / 10).cast("decimal(3,1)").alias("version"),
        F.when(code == 0, F.lit(None)).otherwise((code - 1001) / 10).cast("decimal(3,1)")
        .alias(score))
