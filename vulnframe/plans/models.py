"""Learned estimates: severity from description text, CVSS v3 score from a v2 row.

Both are Spark ML pipelines (JVM-side feature hashing, distributed training
and scoring). Labelled CVEs whose id ends in the digit 7 are held out from
training so the estimates can be checked against known answers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, NGram, OneHotEncoder, RegexTokenizer,
                                SQLTransformer, StringIndexer, VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SEVERITY
from ..session import job
from ..sources.tables import read_table
from .profiles import VECTOR_LETTERS, _vector_value
from .ranking import newest_version, rated_severity


def held_out(cve_id) -> F.Column:
    return cve_id.endswith("7")


def severity_from_description(cves: DataFrame, impact: DataFrame, desc: DataFrame,
                              num_features: int = 1 << 16) -> DataFrame:
    """Predict a severity for every CVE with an English description.

    Labels are the severity of each CVE's newest version that has one. The
    model is a multinomial logistic regression on TF-IDF of words and word
    pairs; predictions depend on the text alone.
    """
    en = (desc.where(F.col("lang") == "en")
          .groupBy("cve_id").agg(F.min("value").alias("text"))
          .join(cves.select(F.col("id").alias("cve_id")), "cve_id", "left_semi"))
    labels = rated_severity(impact).select("cve_id", "severity")
    data = en.join(labels, "cve_id", "left").withColumn(
        "label", (F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), F.col("severity"))
                  - 1).cast("double"))
    train = data.where(F.col("label") >= 0).where(~held_out(F.col("cve_id")))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60,
                           regParam=0.01, elasticNetParam=0.0, family="multinomial"),
    ])
    model = pipeline.fit(train)
    scored = model.transform(data)
    names = F.array(*[F.lit(s) for s in SEVERITY])
    return scored.select("cve_id", F.col("severity").isNotNull().alias("labelled"),
                         F.element_at(names, F.col("prediction").cast("int") + 1)
                         .alias("predicted_severity"))


V2_LETTER_FIELDS = {"AV": "AV", "AC": "AC", "Au": "Au", "C": "CIA", "I": "CIA", "A": "CIA"}


def v3_score_from_v2(impact: DataFrame) -> DataFrame:
    """Estimate a v3 base score for every CVE with a v2 row.

    Features: the v2 vector's letters (one-hot), base, exploitability and
    impact scores and the v2 flags. Target: the base score of the CVE's highest
    version above 2.0. A gradient-boosted tree regressor; estimates are clipped
    to 0-10.
    """
    v2_rows = impact.where(F.col("version") == F.lit(2.0).cast("decimal(3,1)"))
    pairs = F.split(F.col("vector_string"), "/")
    feats = v2_rows.select(
        "cve_id",
        *[F.coalesce(_vector_value(pairs, k, VECTOR_LETTERS[m]), F.lit("?")).alias(f"v_{k}")
          for k, m in V2_LETTER_FIELDS.items()],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
          for c in ["base_score", "exploitability_score", "impact_score"]],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
          for c in ["ac_insuf_info", "obtain_all_privilege", "obtain_user_privilege",
                    "obtain_other_privilege", "user_interaction_required"]])
    above = newest_version(impact.where(F.col("version") > F.lit(2.0).cast("decimal(3,1)")),
                           ["version", "base_score"])
    target = above.select("cve_id", F.lit(True).alias("has_v3"),
                          F.col("base_score").cast("double").alias("label"))
    data = feats.join(target, "cve_id", "left")
    train = data.where(F.col("label").isNotNull() & ~held_out(F.col("cve_id")))
    cats = [f"v_{k}" for k in V2_LETTER_FIELDS]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_o" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[c + "_o" for c in cats] + [
            "base_score", "exploitability_score", "impact_score", "ac_insuf_info",
            "obtain_all_privilege", "obtain_user_privilege", "obtain_other_privilege",
            "user_interaction_required"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5,
                     stepSize=0.1, seed=7),
    ])
    model = pipeline.fit(train)
    return model.transform(data).select(
        "cve_id", F.coalesce("has_v3", F.lit(False)).alias("has_v3"),
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
        .alias("predicted_v3_score"))


@job
def run_severity_from_description(spark: SparkSession, root: str) -> DataFrame:
    """Severity predicted from English descriptions for every described CVE."""
    return severity_from_description(read_table(spark, root, "cves"),
                                     read_table(spark, root, "cve_impact"),
                                     read_table(spark, root, "cve_description"))


@job
def run_v3_score_from_v2(spark: SparkSession, root: str) -> DataFrame:
    """v3 base score estimated for every CVE scored in v2."""
    return v3_score_from_v2(read_table(spark, root, "cve_impact"))
