"""Installed software against affected version ranges.

The feed sends version ranges with its match criteria, while the stored CPE table only
keeps the criteria's names. ``cpe_version_ranges`` takes the ranges from landed pages;
``match_inventory`` joins them with the stored rows and the installed versions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cpe import cpe_attributes
from ..functions.versions import plain_version, version_key
from ..operators.normalize import ARRIVAL, cpe_items, record_occurrences
from ..operators.upsert import last_wins
from ..schemas import RANGE_RECORD
from ..session import cut_lineage, job
from ..sources.tables import read_table

#: Bound column, its name in the feed, and whether an installed version lies within it.
BOUNDS = {
    "version_start_including": ("versionStartIncluding", lambda v, bound: v >= bound),
    "version_start_excluding": ("versionStartExcluding", lambda v, bound: v > bound),
    "version_end_including": ("versionEndIncluding", lambda v, bound: v <= bound),
    "version_end_excluding": ("versionEndExcluding", lambda v, bound: v < bound),
}


def cpe_version_ranges(range_files: DataFrame) -> DataFrame:
    """One row per match criterion: its name and version bounds as last sent.

    All elements of all records of valid landings count. The last in arrival order gives
    the name and all four bounds together, so a bound that it lacks is null.
    """
    sent = record_occurrences(range_files, RANGE_RECORD).select(
        *ARRIVAL, F.posexplode(cpe_items(F.col("cve"))).alias("item_pos", "item"))
    rows = sent.where(F.col("item.matchCriteriaId").isNotNull()).select(
        *ARRIVAL, "item_pos", F.col("item.matchCriteriaId").alias("match_criteria_id"),
        F.col("item.criteria").alias("cpe23_uri"),
        *[F.col(f"item.{name}").alias(c) for c, (name, _) in BOUNDS.items()])
    return last_wins(rows, ["match_criteria_id"], [*ARRIVAL, "item_pos"], ["cpe23_uri", *BOUNDS])


def installed_software(inventory: DataFrame) -> DataFrame:
    """Distinct installed software with its numbers of installs and machines."""
    return (inventory.groupBy(F.lower("vendor").alias("vendor"), F.lower("product").alias("product"),
                              "version")
            .agg(F.count(F.lit(1)).alias("n_installs"),
                 F.count_distinct("asset_id").alias("n_assets")))


def vulnerable_names(cpe: DataFrame) -> DataFrame:
    """Vendor, product and version of the names of vulnerable configurations that have all three.

    The explode of one element keeps the filter from splitting each name again.
    """
    name = cpe_attributes(F.col("cpe23_uri"))
    parts = F.struct(F.lower(name["vendor"]).alias("vendor"),
                     F.lower(name["product"]).alias("product"), name["version"].alias("version"))
    return (cpe.where("flag_vulnerable")
            .select("cve_id", "match_criteria_id", F.explode(F.array(parts)).alias("name"))
            .select("cve_id", "match_criteria_id", "name.*")
            .where("vendor IS NOT NULL AND product IS NOT NULL AND version IS NOT NULL"))


def with_bound_keys(ranges: DataFrame) -> DataFrame:
    """Each criterion's bounds as version keys, and ``open`` where some version can satisfy them all."""
    return ranges.select(
        "match_criteria_id", *[version_key(F.col(b)).alias(b) for b in BOUNDS],
        reduce(and_, [F.col(b).isNull() | version_key(F.col(b)).isNotNull() for b in BOUNDS]).alias("open"))


def within_bounds(version: Column) -> Column:
    """True if a version key satisfies the bound keys of its row; null satisfies none."""
    return reduce(and_, [F.col(b).isNull() | F.coalesce(holds(version, F.col(b)), F.lit(False))
                         for b, (_, holds) in BOUNDS.items()])


def affected_software(software: DataFrame, cpe: DataFrame, ranges: DataFrame,
                      rows_per_part: int = 20_000) -> DataFrame:
    """Distinct software (lower-case vendor and product, version, more columns) with each CVE that affects it.

    Names with a version meet the software of that version in an equi-join. Names with
    version '*' meet all versions of their product, as about as many pairs match as are
    compared. A product with more than ``rows_per_part`` such names is dealt over several
    tasks by CVE, and its versions, which are few, go to each. The table of these products
    has at most one row for every ``rows_per_part`` names.
    """
    names = vulnerable_names(cpe)
    product = ["vendor", "product"]
    out = [*software.columns, "cve_id"]

    exact = (software.withColumn("plain", plain_version(F.col("version")))
             .join(names.where("version <> '*'")
                   .select(*product, plain_version(F.col("version")).alias("plain"), "cve_id").distinct(),
                   [*product, "plain"]).select(*out))

    ranged = (names.where("version = '*'").drop("version")
              .join(with_bound_keys(ranges), "match_criteria_id", "left")
              .where(F.coalesce("open", F.lit(True)))
              .select(*product, "cve_id", *BOUNDS).distinct())
    popular = (ranged.groupBy(*product).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > rows_per_part)
               .select(*product, F.ceil(F.col("n") / rows_per_part).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (ranged.join(F.broadcast(popular), product, "left")
             .withColumn("part", F.pmod(F.hash("cve_id"), parts)).drop("parts"))
    copies = (software.withColumn("key", version_key(F.col("version")))
              .join(F.broadcast(popular), product, "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts"))
    matched = (copies.join(dealt, [*product, "part"]).where(within_bounds(F.col("key")))
               .select(*out))
    return exact.unionByName(matched).distinct()


def match_inventory(inventory: DataFrame, cpe: DataFrame, ranges: DataFrame,
                    rows_per_part: int = 20_000) -> DataFrame:
    """One row per distinct installed software and CVE that affects it."""
    return affected_software(installed_software(inventory), cpe, ranges, rows_per_part).select(
        "vendor", "product", "version", "cve_id", "n_installs", "n_assets")


def fixed_versions(cpe: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct dotted versions before which a product is vulnerable: the first ones that aren't."""
    ends = ranges.select("match_criteria_id", F.col("version_end_excluding").alias("fixed"))
    return (vulnerable_names(cpe).where("version = '*'").join(ends, "match_criteria_id")
            .where(version_key(F.col("fixed")).isNotNull())
            .select("vendor", "product", F.col("fixed").alias("version")).distinct())


def plan_upgrades(inventory: DataFrame, cpe: DataFrame, ranges: DataFrame) -> DataFrame:
    """For installed software that CVEs affect, the fixed version with the fewest CVEs left.

    Only higher fixed versions of the product count; of equally good ones the lowest is taken.
    ``target_version`` and ``n_cves_left`` are null where none has fewer CVEs than the
    installed version. Installed and fixed versions are matched with the CVEs in one pass. What
    is named several times is written first, which keeps the plans small.
    """
    ranges = cut_lineage(ranges)
    software = ["vendor", "product", "version"]
    fixed = cut_lineage(fixed_versions(cpe, ranges))
    both = (installed_software(inventory).select(*software, "n_assets").withColumn("is_fix", F.lit(False))
            .unionByName(fixed.withColumn("n_assets", F.lit(0).cast("long")).withColumn("is_fix", F.lit(True))))
    counted = cut_lineage(affected_software(cut_lineage(both), cpe, ranges)
                          .groupBy(*software, "n_assets", "is_fix").agg(F.count(F.lit(1)).alias("n_cves")))
    affected = counted.where("NOT is_fix").select(*software, "n_assets", "n_cves")
    # A fixed version that no CVE affects has no row in the counts.
    choices = (fixed.withColumn("n", F.lit(0).cast("long"))
               .unionByName(counted.where("is_fix").select(*software, F.col("n_cves").alias("n")))
               .groupBy(*software).agg(F.max("n").alias("left"))
               .select("vendor", "product", F.struct(
                   "left", version_key(F.col("version")).alias("key"), F.length("version").alias("length"),
                   F.col("version").alias("text")).alias("choice")))
    better = ((version_key(F.col("version")) < F.col("choice.key")) & (F.col("choice.left") < F.col("n_cves")))
    best = (affected.join(choices, ["vendor", "product"]).where(better)
            .groupBy(*software).agg(F.min("choice").alias("best"))
            .select(F.col("vendor").alias("_v"), F.col("product").alias("_p"), F.col("version").alias("_n"), "best"))
    same = ((F.col("vendor") == F.col("_v")) & (F.col("product") == F.col("_p")) & (F.col("version") == F.col("_n")))
    return affected.join(best, same, "left").select(
        *software, "n_assets", "n_cves", F.col("best.text").alias("target_version"),
        F.col("best.left").alias("n_cves_left"))


@job
def run_cpe_version_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The affected version range of each match criterion in the landed range pages."""
    return cpe_version_ranges(read_table(spark, root, "range_files"))


@job
def run_match_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which CVEs affect the installed software under ``root``."""
    return match_inventory(read_table(spark, root, "inventory"), read_table(spark, root, "cve_cpe"),
                           run_cpe_version_ranges(spark, root))


@job
def run_plan_upgrades(spark: SparkSession, root: str) -> DataFrame:
    """Which fixed version to upgrade each vulnerable installed software to."""
    return plan_upgrades(read_table(spark, root, "inventory"), read_table(spark, root, "cve_cpe"),
                         run_cpe_version_ranges(spark, root))
