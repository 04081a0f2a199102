"""Graph and similarity reports: affected-together products, shared criteria, near copies.

All three are connected components over a bipartite graph (see
``operators.graph``), so none of them enumerates pairs inside a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cpe import has_product, report_product, report_vendor
from ..functions.text import strip_unicode
from ..operators.graph import bipartite_components
from ..operators.similarity import jaccard, similar_groups
from ..session import cut_lineage, job
from ..sources.tables import read_table


def product_components(cpe: DataFrame) -> DataFrame:
    """Products linked when one CVE names both; component named by its smallest
    'vendor:product' text. The CVE is the hub, so a CVE naming thousands of
    models adds one hub, not millions of product pairs."""
    nodes = (cpe.where(has_product(F.col("cpe23_uri")))
             .select("cve_id", report_vendor(F.col("cpe23_uri")).alias("vendor"),
                     report_product(F.col("cpe23_uri")).alias("product")))
    keyed = nodes.select(F.concat_ws(":", "vendor", "product").alias("node"),
                         F.col("cve_id").alias("hub"), "vendor", "product")
    comps = bipartite_components(keyed, "node", "hub")
    names = keyed.select("node", "vendor", "product").distinct()
    return names.join(comps, "node").select("vendor", "product", "component", "size")


def cve_criteria_components(cpe: DataFrame) -> DataFrame:
    """CVEs linked when they share an exact match criterion."""
    comps = bipartite_components(cpe.select(F.col("cve_id").alias("node"),
                                            F.col("match_criteria_id").alias("hub")),
                                 "node", "hub")
    return comps.select(F.col("node").alias("cve_id"), "component", "size")


SHINGLE_WORDS = 5


def word_shingles(text: Column) -> Column:
    """Hashes of a text's different runs of five words, in lower case; a shorter text is one run.

    Words are runs of letters and digits. In a text without white space, as in scripts that
    don't use it, each letter or digit is a word.
    """
    lower = F.lower(text)
    words = F.filter(F.when(text.rlike(r"\s"), F.split(lower, r"[^\p{L}\p{N}]+"))
                     .otherwise(F.split(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", ""), "")), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(F.array_join(F.slice(w, i, F.lit(SHINGLE_WORDS)), " ")))))[0]


def near_duplicate_descriptions(desc: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Groups of CVEs whose English descriptions are near copies.

    Texts are sets of runs of five words. Two texts whose sets have a Jaccard similarity of at least
    ``min_similarity`` are linked, and groups are the connected components; exact copies
    count as one text. Each member reports its similarity to the group's first CVE, which can be
    lower, and whether its text is an exact copy of it. Texts without letters or digits
    are left out. Only groups with at least one inexact copy are kept, so plain duplicates
    stay with ``duplicate_descriptions``.
    """
    en = cut_lineage(desc.where(F.col("lang") == "en")
                     .select("cve_id", strip_unicode(F.col("value")).alias("text"))
                     .where(F.col("text").rlike(r"[\p{L}\p{N}]"))
                     .groupBy("cve_id").agg(F.min("text").alias("text")))
    texts = cut_lineage(en.groupBy("text").agg(F.min("cve_id").alias("id"))
                        .select("text", "id", word_shingles(F.col("text")).alias("tokens")))
    groups = similar_groups(texts.select("id", "tokens"), min_similarity)
    # A component is named by its smallest CVE, as each text is.
    linked = texts.join(groups, F.col("id") == F.col("node")).select("text", "tokens", F.col("component").alias("group_id"))
    anchor = texts.select(F.col("id").alias("group_id"), F.col("tokens").alias("first"), F.col("text").alias("first_text"))
    rated = linked.join(anchor, "group_id").select(
        "text", "group_id", jaccard(F.col("tokens"), F.col("first")).alias("similarity"),
        (F.col("text") == F.col("first_text")).alias("exact_copy"))
    members = cut_lineage(en.join(rated, "text").select("group_id", "cve_id", "similarity", "exact_copy"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    return members.join(sizes, "group_id").select("group_id", "cve_id", "n_members", "similarity", "exact_copy")


@job
def run_product_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of products affected by common CVEs."""
    return product_components(read_table(spark, root, "cve_cpe"))


@job
def run_cve_criteria_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of CVEs sharing CPE match criteria."""
    return cve_criteria_components(read_table(spark, root, "cve_cpe"))


@job
def run_near_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of CVEs whose English descriptions are near copies."""
    return near_duplicate_descriptions(read_table(spark, root, "cve_description"))
