"""A learned collocation-quality score from hand votes (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.session import cut_lineage

PAIR = ["decade", "w1", "w2"]
HOLDOUT_SHARE = 0.2
SEED = 17
MAX_ITER = 200
REG_PARAM = 0.1

FEATURES = [
    "in_stats", "is_scored", "log_c12", "log_c1", "log_c2", "log_n", "npmi_or_zero", "pmi_or_zero",
    "exclusive", "decades_seen", "log_total_c12", "decades_scored", "len1", "len2", "upper1",
    "upper2", "alpha1", "alpha2", "same_word",
]


def _log(c):
    return F.coalesce(F.log1p(F.col(c).cast("double")), F.lit(0.0))


def pair_features(keys: DataFrame, stats: DataFrame, scored: DataFrame) -> DataFrame:
    """Numeric features of each (decade, w1, w2) in ``keys``: counts, score, absence and word shape."""
    s = stats.select(*PAIR, "c12", "c1", "c2", "n")
    sc = scored.select(*PAIR, "npmi", "pmi")
    across = (stats.groupBy("w1", "w2")
              .agg(F.count("*").alias("decades_seen"), F.sum("c12").alias("total_c12")))
    across_scored = scored.groupBy("w1", "w2").agg(F.count("*").alias("decades_scored"))
    f = (keys.join(s, PAIR, "left").join(sc, PAIR, "left")
         .join(across, ["w1", "w2"], "left").join(across_scored, ["w1", "w2"], "left"))
    return f.select(
        *PAIR,
        F.col("c12").isNotNull().cast("double").alias("in_stats"),
        F.col("npmi").isNotNull().cast("double").alias("is_scored"),
        _log("c12").alias("log_c12"), _log("c1").alias("log_c1"), _log("c2").alias("log_c2"),
        _log("n").alias("log_n"),
        F.coalesce("npmi", F.lit(0.0)).alias("npmi_or_zero"),
        F.coalesce("pmi", F.lit(0.0)).alias("pmi_or_zero"),
        F.coalesce(((F.col("c12") == F.col("c1")) & (F.col("c12") == F.col("c2"))).cast("double"),
                   F.lit(0.0)).alias("exclusive"),
        F.coalesce("decades_seen", F.lit(0)).cast("double").alias("decades_seen"),
        _log("total_c12").alias("log_total_c12"),
        F.coalesce("decades_scored", F.lit(0)).cast("double").alias("decades_scored"),
        F.length("w1").cast("double").alias("len1"), F.length("w2").cast("double").alias("len2"),
        F.col("w1").rlike("^[A-Z]").cast("double").alias("upper1"),
        F.col("w2").rlike("^[A-Z]").cast("double").alias("upper2"),
        F.col("w1").rlike(r"\A[a-zA-Z]+\z").cast("double").alias("alpha1"),
        F.col("w2").rlike(r"\A[a-zA-Z]+\z").cast("double").alias("alpha2"),
        (F.col("w1") == F.col("w2")).cast("double").alias("same_word"))


def holdout_flag(seed: int = SEED, share: float = HOLDOUT_SHARE):
    """True for a pseudo-random ``share`` of pairs, fixed by the pair's key and ``seed``."""
    h = F.xxhash64(F.lit(seed), *PAIR)
    return F.pmod(h, F.lit(10_000)) < int(share * 10_000)


def train_quality_model(votes: DataFrame, stats: DataFrame, scored: DataFrame,
                        seed: int = SEED) -> tuple[PipelineModel, float | None, DataFrame]:
    """Fit on 80% of voted pairs; return the model, held-out AUC and p_good of all pairs.

    ``votes`` has (decade, w1, w2, good); each vote is one training row.  The
    rows scored are the scored pairs and every voted pair.  AUC is None when
    the held-out votes lack one of the classes.
    """
    voted_keys = votes.select(*PAIR).distinct()
    keys = scored.select(*PAIR).unionByName(voted_keys).distinct()
    # Features feed the fit, the evaluation and the final scoring: computed once.
    feats = cut_lineage(pair_features(keys, stats, scored))
    labelled = (votes.select(*PAIR, F.col("good").cast("double").alias("label"))
                .join(feats, PAIR).withColumn("_holdout", holdout_flag(seed)))
    labelled = cut_lineage(labelled)
    train = labelled.where(~F.col("_holdout"))
    test = labelled.where(F.col("_holdout"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    classifier = LogisticRegression(labelCol="label", featuresCol="features", maxIter=MAX_ITER,
                                    regParam=REG_PARAM, elasticNetParam=0.0)
    model = Pipeline(stages=[assembler, scaler, classifier]).fit(train)
    if model.stages[-1].summary.totalIterations >= MAX_ITER:
        raise RuntimeError(f"the quality model did not converge in {MAX_ITER} iterations")
    auc = None
    classes = test.agg(F.count_distinct("label")).first()[0]
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(model.transform(test))
    scored_all = (model.transform(feats)
                  .select(*PAIR, vector_to_array("probability")[1].alias("p_good")))
    return model, auc, scored_all


def save_quality_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline; refuses an existing path."""
    model.write().save(path)
