"""How likely a pending order is to be cancelled, learned from completed and cancelled orders.

Features use only the order's amount, currency, order date and customer, plus
counts over the labelled training orders: the customer's smoothed cancellation
rate (leave-one-out on the training rows themselves) and how many labelled
orders the customer has. A logistic regression is fitted on a random 80% of the
labelled orders, the area under the ROC curve is measured on the other 20%, and
the fitted model scores every pending order. The model and its metrics are
stored with the run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import normalize
from lakeshore.operators.latest import latest_orders
from lakeshore.sources import raw, storage

SMOOTHING = 5.0
NUMERIC = ["log_amount", "amount_missing", "amount_negative", "customer_rate", "customer_orders", "month", "weekday"]


def labelled_orders(orders: DataFrame) -> DataFrame:
    st = normalize.status("status")
    return orders.withColumn("st", st)


def _features(df: DataFrame, stats: DataFrame, prior: float, leave_one_out: bool) -> DataFrame:
    j = df.join(stats, "customer_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    c = F.coalesce(F.col("_c"), F.lit(0))
    if leave_one_out:
        own = F.col("customer_id").isNotNull()
        n = n - F.when(own, F.lit(1)).otherwise(F.lit(0))
        c = c - F.when(own, F.col("label")).otherwise(F.lit(0.0))
    rate = (c + F.lit(SMOOTHING * prior)) / (n + F.lit(SMOOTHING))
    amount = F.col("amount")
    return j.select(
        "order_id",
        *(["label"] if "label" in df.columns else []),
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.coalesce(amount < 0, F.lit(False)).cast("double").alias("amount_negative"),
        rate.cast("double").alias("customer_rate"),
        F.log1p(n.cast("double")).alias("customer_orders"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek("order_date"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.upper(F.trim("currency")), F.lit("NONE")).alias("currency_code"),
    )


def fit_and_score(orders: DataFrame, seed: int = 42) -> tuple[DataFrame, float, object]:
    """(scores of pending orders, held-out AUC, fitted pipeline model).

    The orders are read by several passes (split, encoding statistics, fitting,
    evaluation, scoring); persist them first when they are expensive to compute.
    """
    o = labelled_orders(orders)
    lab = o.where(F.col("st").isin("completed", "cancelled")).withColumn(
        "label", (F.col("st") == "cancelled").cast("double")
    )
    train, test = lab.randomSplit([0.8, 0.2], seed=seed)
    stats = train.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_c")
    )
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="currency_code", outputCol="currency_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="currency_index", outputCol="currency_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC + ["currency_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
        ]
    )
    model = pipe.fit(_features(train, stats, prior, leave_one_out=True))
    scored_test = model.transform(_features(test, stats, prior, leave_one_out=False))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored_test)
    pending = o.where(F.col("st") == "pending").drop("st")
    scored = model.transform(_features(pending, stats, prior, leave_one_out=False))
    out = scored.select("order_id", vector_to_array("probability")[1].alias("cancel_probability"))
    return out, auc, model


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability of every pending current order; model, AUC and scores stored with the run."""
    current = latest_orders(raw.raw_orders(spark, folder)).persist()
    try:
        scores, auc, model = fit_and_score(current)
        path = f"{storage.lakehouse_root(spark)}/models/cancellation_risk/{storage.new_version()}"
        model.write().save(f"{path}/model")
        spark.createDataFrame([(float(auc),)], "holdout_auc double").write.parquet(f"{path}/metrics")
        scores.write.parquet(f"{path}/scores")
    finally:
        current.unpersist()
    return spark.read.parquet(f"{path}/scores")
