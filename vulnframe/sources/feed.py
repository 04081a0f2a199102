"""Landed feed pages: one row per landing, parsed with the fixed page schema.

A landing is one distinct (path, landed_at). Identical repeated rows are one
landing; a later re-landing of the same path is another. Every landing is
either valid (its body is one JSON object with an integer ``startIndex`` and a
``vulnerabilities`` array) or bad; no page is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PAGE

PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}
# Follows each body in the parsed array. Where it isn't read as the second element, the
# body held more, or less, than one object.
END_MARK = "end of page body"


def landings(feed_files: DataFrame) -> DataFrame:
    """One row per distinct (path, landed_at); copies of a landing are identical."""
    return feed_files.dropDuplicates(["path", "landed_at"])


def parse_pages(landed: DataFrame) -> DataFrame:
    """Add the parsed page header, the raw record texts and a validity flag.

    The body is parsed as the first element of a JSON array and an end mark as the second,
    so white space around the object is fine and anything else after it is not. The parse stands in an explode of
    one element: filters on its result can't be pushed below it, which would parse each
    body once for every field they name.
    """
    end = F.lit(f',{{"vulnerabilities":["{END_MARK}"]}}]')
    parsed = F.from_json(F.concat(F.lit("["), "body", end), T.ArrayType(PAGE), PARSE_OPTIONS)
    page = F.get("_pages", F.lit(0))
    whole = (F.size("_pages") == 2) & (
        F.get("_pages", F.lit(1))["vulnerabilities"] == F.array(F.lit(END_MARK)))
    return (landed.select("path", "crawl_id", "landed_at", "body",
                          F.explode(F.array(parsed)).alias("_pages"))
            .select("path", "crawl_id", "landed_at", "body",
                    F.coalesce(whole & page["startIndex"].isNotNull()
                               & page["vulnerabilities"].isNotNull(), F.lit(False)).alias("valid"),
                    page["startIndex"].alias("start_index"),
                    page["resultsPerPage"].alias("results_per_page"),
                    page["totalResults"].alias("total_results"),
                    page["vulnerabilities"].alias("records")))


def scan_feed_pages(feed_files: DataFrame) -> DataFrame:
    """Header of every valid landing."""
    return (parse_pages(landings(feed_files))
            .where("valid")
            .select("path", "crawl_id", "landed_at", "start_index", "results_per_page",
                    "total_results", F.size("records").alias("n_records")))


def bad_landings(feed_files: DataFrame) -> DataFrame:
    """Every landing whose body is not a valid page, with its body.

    Copies are taken out last, so that only the bodies of bad pages are shuffled.
    """
    return (landings(parse_pages(feed_files).where(~F.col("valid")))
            .select("path", "crawl_id", "landed_at", "body"))


def bad_pages(feed_files: DataFrame) -> DataFrame:
    return bad_landings(feed_files).select(
        "path", "crawl_id", "landed_at", F.length("body").cast("int").alias("body_length"))


def write_quarantine(df: DataFrame, location: str) -> None:
    """Write quarantined rows (bad landings or rejected records) as JSON lines."""
    df.write.mode("overwrite").json(location)


def expected_offsets(valid_headers: DataFrame) -> DataFrame:
    """Per crawl, every page offset the crawl should have landed.

    Page size and total come from the crawl's valid landing with startIndex 0,
    else the one with the smallest startIndex (earliest landing breaks ties).
    A missing, zero or negative size or total gives no offsets.
    """
    head = (valid_headers
            .groupBy("crawl_id")
            .agg(F.min(F.struct(F.col("start_index") != 0, "start_index", "landed_at",
                                "results_per_page", "total_results")).alias("h"))
            .select("crawl_id", F.col("h.results_per_page").cast("bigint").alias("size"),
                    F.col("h.total_results").alias("total"))
            .where((F.col("size") > 0) & (F.col("total") > 0)))
    n_pages = F.ceil(F.col("total") / F.col("size"))
    return head.select(
        "crawl_id",
        F.explode(F.sequence(F.lit(0).cast("bigint"), (n_pages - 1) * F.col("size"),
                             F.col("size"))).alias("start_index"))


def page_coverage(feed_files: DataFrame) -> DataFrame:
    """Per crawl, the expected page offsets with no valid landing."""
    valid = scan_feed_pages(feed_files)
    return missing_offsets(valid)


def missing_offsets(valid_headers: DataFrame) -> DataFrame:
    landed = valid_headers.select("crawl_id", "start_index").distinct()
    return expected_offsets(valid_headers).join(landed, ["crawl_id", "start_index"], "left_anti")
