"""Learned estimates reach their quality bars on held-out CVEs (ids ending in 7)."""

from pyspark.sql import functions as F

from conftest import sf
from vulnframe.plans import models
from vulnframe.plans.ranking import newest_version, rated_severity
from vulnframe.sources.tables import read_table


def test_severity_from_description_accuracy(spark):
    root = sf("sf0.01")
    pred = models.run_severity_from_description(spark, root)
    truth = rated_severity(read_table(spark, root, "cve_impact"))
    held = pred.join(truth, "cve_id").where(F.col("cve_id").endswith("7"))
    acc = held.agg(F.avg((F.col("predicted_severity") == F.col("severity")).cast("double"))).first()[0]
    assert acc >= 0.8
    assert pred.where(F.col("predicted_severity").isNull()).count() == 0


def test_v3_score_from_v2_error(spark):
    root = sf("sf0.01")
    impact = read_table(spark, root, "cve_impact")
    pred = models.run_v3_score_from_v2(spark, root)
    target = newest_version(impact.where(F.col("version") > 2.0), ["version", "base_score"])
    held = pred.join(target, "cve_id").where(F.col("cve_id").endswith("7"))
    mae = held.agg(F.avg(F.abs(F.col("predicted_v3_score") - F.col("base_score")))).first()[0]
    assert mae <= 1.0
    assert pred.where((F.col("predicted_v3_score") < 0) | (F.col("predicted_v3_score") > 10)).count() == 0
