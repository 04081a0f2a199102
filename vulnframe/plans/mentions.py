"""Products that a description names, for CVEs whose affected software isn't listed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.cpe import report_product
from ..session import job
from ..sources.tables import read_table


def plain_words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case, with one space between them."""
    return F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def name_unlisted_products(desc: DataFrame, cpe: DataFrame) -> DataFrame:
    """Known products in the English descriptions of CVEs without CPE rows, and how often each occurs.

    A product occurs where all words of its name follow one another. An occurrence within a
    longer one of another product doesn't count: "Acme Mail Server" doesn't name "mail_server".

    Every run of as many words as some product has is joined with the distinct names, so the
    work grows with the descriptions' length, not with descriptions times products. Only
    the lengths of names, in words, are brought to the driver.
    """
    names = (cpe.select(report_product(F.col("cpe23_uri")).alias("product")).distinct()
             .select(plain_words(F.col("product")).alias("name")).where("name != ''").distinct())
    lengths = sorted(r.n for r in names.select(F.size(F.split("name", " ")).alias("n")).distinct().collect())
    texts = (desc.where(F.col("lang") == "en").join(cpe.select("cve_id"), "cve_id", "left_anti")
             .select("cve_id", F.split(plain_words(F.col("value")), " ").alias("words")))
    ahead = F.transform("words", lambda _, i: F.slice("words", i + 1, F.lit(max(lengths, default=1))))
    runs = (texts.select("cve_id", F.posexplode(ahead).alias("start", "ahead"))
            .select("cve_id", "start", "ahead", F.explode(F.lit(lengths).cast("array<int>")).alias("n"))
            .where(F.col("n") <= F.size("ahead"))
            .select("cve_id", "start", (F.col("start") + F.col("n")).alias("end"),
                    F.array_join(F.slice("ahead", F.lit(1), F.col("n")), " ").alias("name")))
    earlier = (Window.partitionBy("cve_id").orderBy("start", F.desc("end"))
               .rowsBetween(Window.unboundedPreceding, -1))
    return (runs.join(names, "name").withColumn("reach", F.max("end").over(earlier))
            .where(F.col("reach").isNull() | (F.col("reach") < F.col("end")))
            .groupBy("cve_id", F.replace("name", F.lit(" "), F.lit("_")).alias("product"))
            .agg(F.count(F.lit(1)).alias("n_mentions")))


NAME_UNLISTED_PRODUCTS_SQL = r"""
WITH names AS (
  SELECT DISTINCT lower(trim(regexp_replace(split_part(cpe23_uri, ':', 5), '[^\p{L}\p{N}]+', ' ', 'g'))) AS name
  FROM cve_cpe),
texts AS (
  SELECT cve_id, string_split(lower(trim(regexp_replace(value, '[^\p{L}\p{N}]+', ' ', 'g'))), ' ') AS words
  FROM cve_description WHERE lang = 'en' AND cve_id NOT IN (SELECT cve_id FROM cve_cpe)),
starts AS (SELECT cve_id, words, unnest(range(1, len(words) + 1)) AS first FROM texts),
runs AS (
  SELECT cve_id, first, first + n - 1 AS last, array_to_string(words[first:first + n - 1], ' ') AS name
  FROM starts, (SELECT DISTINCT len(string_split(name, ' ')) AS n FROM names WHERE name <> '')
  WHERE first + n - 1 <= len(words)),
hits AS (SELECT r.* FROM runs r JOIN names USING (name) WHERE name <> '')
SELECT cve_id, replace(name, ' ', '_') AS product, count(*) AS n_mentions
FROM hits h
WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.cve_id = h.cve_id AND o.first <= h.first
                  AND o.last >= h.last AND o.last - o.first > h.last - h.first)
GROUP BY ALL
"""


@job
def run_name_unlisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Products named by the descriptions of CVEs without CPE rows."""
    return name_unlisted_products(read_table(spark, root, "cve_description"), read_table(spark, root, "cve_cpe"))
