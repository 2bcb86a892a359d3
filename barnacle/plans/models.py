"""Learned views of the price history, trained with Spark ML on the cluster.

* Volatility regimes: companies clustered (k-means on standardised features)
  by mean range, mean absolute percent change, mean return and return
  dispersion; clusters are numbered from calmest to most volatile.
* Next-day direction: logistic regression on each bar's recent returns,
  range and volume change, trained on the earlier part of the history and
  scored on the later part, so the reported accuracy is held-out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barnacle.functions.numeric import exact_mean
from barnacle.plans.star import Star, star_facts
from barnacle.session import ensure_checkpoint_dir

REGIME_FEATURES = ["avg_daily_range", "avg_abs_change_pct", "avg_daily_return_pct", "return_dispersion"]
DIRECTION_FEATURES = ["ret_1", "ret_2", "ret_3", "ret_4", "ret_5", "range_pct", "volume_change", "vol_5"]


def volatility_clusters(star: Star, k: int = 3, seed: int = 7) -> DataFrame:
    """One row per company with facts: its regime features and cluster (0 = calmest); no rows without facts."""
    pct = F.col("daily_change_pct")
    per_company = star_facts(star, with_dates=False).groupBy("symbol", "company_name").agg(
        exact_mean(F.col("daily_range"), 2, 2).alias("avg_daily_range"),
        exact_mean(F.abs(pct), 2, 2).alias("avg_abs_change_pct"),
        exact_mean(pct, 3, 2).alias("avg_daily_return_pct"),
        F.stddev_samp(pct).alias("return_dispersion"),
    ).na.drop(subset=REGIME_FEATURES)
    # Fitting reads the features many times.
    ensure_checkpoint_dir(per_company.sparkSession)
    per_company = per_company.checkpoint()
    if per_company.isEmpty():
        return per_company.withColumn("cluster", F.lit(0))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=REGIME_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ])
    scored = pipeline.fit(per_company).transform(per_company)
    # Number clusters by their mean absolute change so labels are stable across runs.
    order = scored.groupBy("_cluster").agg(F.avg("avg_abs_change_pct").alias("_level"))
    ranked = order.withColumn("cluster", (F.rank().over(Window.orderBy("_level", "_cluster")) - 1).cast("int"))
    return scored.join(F.broadcast(ranked.select("_cluster", "cluster")), "_cluster").select(
        "symbol", "company_name", *REGIME_FEATURES, "cluster"
    ).orderBy("cluster", "symbol")


def direction_features(history: DataFrame) -> DataFrame:
    """Per bar: recent close-to-close returns, range, volume change and the next-day label."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    close = F.col("close")
    prev = F.lag("close").over(by_date)
    ret = F.try_divide(close - prev, prev) * 100.0
    rows = history.where(close > 0).select(
        "symbol", "date", "close", "high", "low", "volume", ret.alias("ret_1"),
        F.lead("close").over(by_date).alias("_next_close"),
        F.lead("date").over(by_date).alias("_label_date"),
        F.lag("volume").over(by_date).alias("_prev_volume"),
    )
    lagged = rows.select(
        "*",
        *[F.lag("ret_1", i - 1).over(by_date).alias(f"ret_{i}") for i in range(2, 6)],
        F.stddev_samp("ret_1").over(by_date.rowsBetween(-4, 0)).alias("vol_5"),
    )
    return lagged.select(
        "symbol", "date", *[f"ret_{i}" for i in range(1, 6)],
        (F.try_divide(F.col("high") - F.col("low"), close) * 100.0).alias("range_pct"),
        F.try_divide(F.col("volume") - F.col("_prev_volume"), F.col("_prev_volume")).alias("volume_change"),
        "vol_5", "_label_date",
        F.when(F.col("_next_close").isNotNull(), (F.col("_next_close") > close).cast("double")).alias("label"),
    ).na.drop(subset=DIRECTION_FEATURES + ["label"])


def next_day_direction_model(history: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> DataFrame:
    """Held-out predictions: symbol, date, prob_up, predicted_up, actual_up, for bars after the split date.

    The split date is the approximate ``train_fraction`` quantile of bar dates,
    so the model never sees the period it is scored on.
    """
    rows = direction_features(history)
    split_day = rows.select(F.percentile_approx(F.unix_date("date"), train_fraction, 10_000)).first()[0]
    if split_day is None:
        return rows.select("symbol", "date").limit(0).withColumns({
            "prob_up": F.lit(None).cast("double"), "predicted_up": F.lit(None).cast("boolean"),
            "actual_up": F.lit(None).cast("boolean")})
    # The label of a bar is known on its next date, which must not lie in the scored period.
    train = rows.where(F.unix_date("_label_date") <= split_day).drop("_label_date")
    test = rows.where(F.unix_date("date") > split_day).drop("_label_date")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    scored = pipeline.fit(train).transform(test)
    return scored.select(
        "symbol", "date",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )
