"""Feed ingestion reports: landed pages, flattened records, violations, crawls.

These are the read side of the load: what landed, what is valid, what each
record flattens to and what the load will reject. All read ``feed_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.normalize import ARRIVAL, feed_children, feed_records, record_occurrences
from ..operators.validate import (accepted, feed_violations, quarantine_records,
                                  with_violations)
from ..session import job, run_dir
from ..sources import feed as pages
from ..sources.tables import read_table


def landing_facts(feed_files: DataFrame) -> DataFrame:
    """One compact row per landing: validity, header, record count and record ids.

    Everything the crawl reports need, without the page bodies, so streamed
    landings can be accumulated cheaply.
    """
    parsed = pages.parse_pages(pages.landings(feed_files))
    return parsed.select(
        "path", "crawl_id", "landed_at", "valid", "start_index", "results_per_page",
        "total_results",
        F.when(F.col("valid"), F.size("records")).otherwise(0).cast("bigint").alias("n_records"),
        F.when(F.col("valid"), F.transform("records", lambda r: F.get_json_object(r, "$.cve.id")))
        .alias("ids"))


def summarize_landings(facts: DataFrame) -> DataFrame:
    """Per crawl: landings, valid and bad, records, distinct CVEs, gaps, landing times."""
    facts = facts.dropDuplicates(["path", "landed_at"])
    counts = facts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_bad"),
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    ids = (facts.where("valid")
           .select("crawl_id", F.explode("ids").alias("id"))
           .where(F.col("id").isNotNull())
           .groupBy("crawl_id").agg(F.countDistinct("id").alias("n_distinct_cves")))
    gaps = pages.missing_offsets(facts.where("valid")).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_missing_pages"))
    return (counts.join(ids, "crawl_id", "left").join(gaps, "crawl_id", "left")
            .select("crawl_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["n_landings", "n_valid", "n_bad", "n_records",
                                "n_distinct_cves", "n_missing_pages"]],
                    "first_landed", "last_landed"))


def crawl_summary(feed_files: DataFrame) -> DataFrame:
    """Operator summary of every crawl's landed pages."""
    return summarize_landings(landing_facts(feed_files))


def relanded_pages(feed_files: DataFrame) -> DataFrame:
    """Paths that landed at two or more distinct times, and whether the body changed."""
    return (feed_files.groupBy("path")
            .agg(F.min("crawl_id").alias("crawl_id"),
                 F.countDistinct("landed_at").alias("n_landings"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"),
                 # Bodies compare by 64-bit hash and length, keeping the aggregate
                 # hash-based instead of carrying whole page texts.
                 ((F.min(F.xxhash64("body")) == F.max(F.xxhash64("body")))
                  & (F.min(F.length("body")) == F.max(F.length("body")))).alias("same_body"))
            .where(F.col("n_landings") >= 2))


def stale_overwrites(checked: DataFrame) -> DataFrame:
    """Ids whose last-arriving accepted copy is older (by lastModified) than another."""
    rows = feed_records(accepted(checked))
    per_id = rows.groupBy("id").agg(
        F.max(F.struct(*ARRIVAL, "last_modified_at", "path")).alias("w"),
        F.max("last_modified_at").alias("newest_last_modified"),
        F.count(F.lit(1)).alias("n_copies"))
    return (per_id.where(F.col("w.last_modified_at") < F.col("newest_last_modified"))
            .select(F.col("id").alias("cve_id"),
                    F.col("w.last_modified_at").alias("winner_last_modified"),
                    "newest_last_modified",
                    F.col("w.path").alias("winner_path"),
                    F.col("w.landed_at").alias("winner_landed_at"), "n_copies"))


# ------------------------------------------------------------------- jobs

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_files")


@job
def run_scan_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Header of each valid landing (explicit page schema, no inference)."""
    return pages.scan_feed_pages(_feed(spark, root))


@job
def run_bad_pages(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Bad landings; their bodies are written to a quarantine folder."""
    feed = _feed(spark, root)
    pages.write_quarantine(pages.bad_landings(feed),
                           quarantine_dir or run_dir(spark, "quarantine_pages"))
    return pages.bad_pages(feed)


@job
def run_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, the page offsets with no valid landing."""
    return pages.page_coverage(_feed(spark, root))


@job
def run_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed header row per record occurrence of valid pages."""
    return feed_records(record_occurrences(_feed(spark, root)))


@job
def run_feed_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions of every record occurrence, all languages."""
    return feed_children(record_occurrences(_feed(spark, root)), "cve_description")


@job
def run_feed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """CVSS v2, v3.0 and v3.1 entries of every record occurrence, mapped by version."""
    return feed_children(record_occurrences(_feed(spark, root)), "cve_impact")


@job
def run_feed_cpe(spark: SparkSession, root: str) -> DataFrame:
    """CPE matches of every record occurrence, three nesting levels flattened."""
    return feed_children(record_occurrences(_feed(spark, root)), "cve_cpe")


@job
def run_feed_references(spark: SparkSession, root: str) -> DataFrame:
    """References of every record occurrence."""
    return feed_children(record_occurrences(_feed(spark, root)), "cve_references")


@job
def run_feed_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every constraint violation of the flattened feed, before deduplication."""
    return feed_violations(with_violations(record_occurrences(_feed(spark, root))))


@job
def run_quarantine_records(spark: SparkSession, root: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Rejected record occurrences; written with their raw JSON to a quarantine folder."""
    checked = with_violations(record_occurrences(_feed(spark, root)))
    (checked.where(F.size("violations") > 0)
     .select("path", "landed_at", "record_pos", F.col("cve.id").alias("cve_id"), "violations",
             "raw")
     .write.mode("overwrite").json(quarantine_dir or run_dir(spark, "quarantine_records")))
    return quarantine_records(checked)


@job
def run_crawl_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operator summary of every crawl."""
    return crawl_summary(_feed(spark, root))


@job
def run_relanded_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page files that landed more than once at different times."""
    return relanded_pages(_feed(spark, root))


@job
def run_stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """CVEs whose winning copy is older than another copy in the feed."""
    return stale_overwrites(with_violations(record_occurrences(_feed(spark, root))))
