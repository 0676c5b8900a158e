"""Learning which checks are likely to fail, and scoring audit rows without labels.

Both models are built from DataFrame aggregations plus Spark ML, so training
data is never collected to the driver. The company is encoded by its smoothed
failure rate on the training rows (a grouped aggregation joined back), not by
a one-hot index whose vocabulary would have to pass through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.audit_log import keyed_log

FEATURES = ["_company_rate", "_log_cost", "_credit", "_hour", "_weekday"]
# Weight of the overall failure rate in a company's smoothed rate, in rows.
PRIOR_ROWS = 20.0
# Deviations of the log cost below this count as this much.
LEAST_DEVIATION = 1e-3


def labelled_checks(log: DataFrame) -> DataFrame:
    """Distinct rows with every column needed to learn or score, and the failure label."""
    return keyed_log(log).where(
        F.col("date_of_check").isNotNull()
        & F.col("total_cost").isNotNull()
        & F.col("validation_success").isNotNull()
    ).select(
        "company_key", "date_of_check", "total_cost", (~F.col("validation_success")).alias("failure")
    ).distinct()


def company_encoding(train: DataFrame, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Each company's failure rate on the training rows, shrunk towards the overall rate.

    The overall rate is one number, fetched with a single small aggregation and
    carried on every encoding row so that scoring can use it for new companies.
    """
    overall = train.agg(F.avg(F.col("failure").cast("double"))).first()[0] or 0.0
    per = train.groupBy("company_key").agg(
        F.sum(F.col("failure").cast("double")).alias("_f"), F.count(F.lit(1)).alias("_n")
    )
    rate = (F.col("_f") + F.lit(prior_rows * overall)) / (F.col("_n") + F.lit(prior_rows))
    return per.select("company_key", rate.alias("_company_rate"), F.lit(overall).alias("_prior"))


def _features(rows: DataFrame, encoding: DataFrame) -> DataFrame:
    prior = encoding.agg(F.first("_prior")).first()[0] or 0.0
    x = F.col("total_cost").cast("double")
    return (
        rows.join(encoding.drop("_prior"), "company_key", "left")
        .withColumns({
            "_company_rate": F.coalesce("_company_rate", F.lit(prior)),
            "_log_cost": F.signum(x) * F.log1p(F.abs(x)),
            "_credit": (x < 0).cast("double"),
            "_hour": F.hour("date_of_check").cast("double"),
            "_weekday": F.dayofweek("date_of_check").cast("double"),
            "label": F.col("failure").cast("double"),
        })
    )


def fit_failure_model(train: DataFrame) -> tuple[PipelineModel, DataFrame]:
    encoding = company_encoding(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    return pipeline.fit(_features(train, encoding)), encoding


def score_failures(model: PipelineModel, encoding: DataFrame, rows: DataFrame) -> DataFrame:
    scored = model.transform(_features(rows, encoding))
    return scored.select(
        "company_key", "date_of_check", "total_cost", "failure",
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def train_and_score(
    spark: SparkSession, log: DataFrame, model_dir: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Train on checks before ``cutoff``, save the model, and score checks from ``cutoff`` on."""
    rows = labelled_checks(log)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    model, encoding = fit_failure_model(rows.where(F.col("date_of_check") < cut))
    # A model folder is never replaced: a run that finds one already there fails.
    model.write().save(f"{model_dir}/model")
    encoding.write.mode("errorifexists").parquet(f"{model_dir}/company_encoding")
    saved = PipelineModel.load(f"{model_dir}/model")
    stored = spark.read.parquet(f"{model_dir}/company_encoding")
    return score_failures(saved, stored, rows.where(F.col("date_of_check") >= cut))


def anomaly_scores(log: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """How unusual each audit row is for its company, without labels.

    ``cost_score`` is the robust z-score of the log cost (median and median
    absolute deviation per company, from quantile sketches; the deviation is
    shrunk towards that of all companies, so a company with a few equal costs
    does not make its next one an outlier); ``time_score`` is
    the surprise, -log(share), of the row's hour of day among the company's
    checks. ``anomaly_score`` adds the two. Rows with null company, time or
    cost are left out; repeated rows appear once.
    """
    x = F.col("total_cost").cast("double")
    rows = keyed_log(log).withColumns({"_lx": F.signum(x) * F.log1p(F.abs(x)), "_h": F.hour("date_of_check")})
    # Every null filter is stated once here, so the branches that read ``rows``
    # share one plan and the de-duplication shuffle is reused between them.
    rows = rows.where(
        F.col("date_of_check").isNotNull() & F.col("total_cost").isNotNull() & F.col("company_key").isNotNull()
        & F.col("_lx").isNotNull() & F.col("_h").isNotNull()
    )
    med = rows.groupBy("company_key").agg(
        F.percentile_approx("_lx", 0.5, accuracy).alias("_med"), F.count(F.lit(1)).alias("_n")
    )
    with_med = rows.join(med, "company_key")
    mad = with_med.groupBy("company_key").agg(
        F.percentile_approx(F.abs(F.col("_lx") - F.col("_med")), 0.5, accuracy).alias("_mad")
    )
    deviation = F.percentile_approx(F.abs(F.col("_lx") - F.col("_med")), 0.5, accuracy)
    overall = with_med.agg(deviation).first()[0] or 0.0
    hours = rows.groupBy("company_key", "_h").agg(F.count(F.lit(1)).alias("_hn"))
    scored = with_med.join(mad, "company_key").join(hours, ["company_key", "_h"])
    spread = (F.col("_n") * F.col("_mad") + F.lit(PRIOR_ROWS * overall)) / (F.col("_n") + F.lit(PRIOR_ROWS))
    cost_score = F.abs(F.lit(0.6745) * (F.col("_lx") - F.col("_med")) / F.greatest(spread, F.lit(LEAST_DEVIATION)))
    time_score = -F.log(F.col("_hn") / F.col("_n"))
    return scored.select(
        "company_key", "date_of_check", "total_cost", "validation_success",
        cost_score.alias("cost_score"), time_score.alias("time_score"),
        (cost_score + time_score).alias("anomaly_score"),
    ).distinct()
