"""Predictions from the flat transaction batches: customers who leave, and merchants' turnover.

Both learn only from days before a cut-off. What came after it serves to judge the predictions.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import iso_date
from lakeshelf.plans.history import batch_rows, conformed, passed
from lakeshelf.sources.readers import read_table
from lakeshelf.workspace import new_workspace, written

log = logging.getLogger(__name__)

ACTIVITY = ("often", "recent", "active", "lately")


def activity(rows: DataFrame, cutoff: str) -> DataFrame:
    """Per person, what the ``rows (person_id, batch_day)`` before the cut-off say about them.

    The columns of ``ACTIVITY``: number of rows, days since the last one, active days and rows of
    the last 30 days, as logarithms. Rows are reduced to one per person and day first.
    """
    since = F.datediff(F.lit(cutoff).cast("date"), iso_date("batch_day"))
    daily = rows.where((F.col("batch_day") < cutoff) & F.col("person_id").isNotNull()).groupBy("person_id", "batch_day")
    daily = daily.agg(F.count("*").alias("n")).withColumn("since", since)
    return daily.groupBy("person_id").agg(
        F.log1p(F.sum("n")).alias("often"),
        F.log1p(F.coalesce(F.min("since"), F.lit(9999))).alias("recent"),
        F.log1p(F.count("*")).alias("active"),
        F.log1p(F.sum(F.when(F.col("since") <= 30, F.col("n")).otherwise(0))).alias("lately"),
    )


def with_churn(people: DataFrame, rows: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """``people`` with ``churned``: whether they have no row from ``start`` up to ``end``."""
    later = rows.where((F.col("batch_day") >= start) & (F.lit(True) if end is None else F.col("batch_day") < end))
    still = later.select(F.col("person_id").alias("still")).distinct()
    return people.join(still, F.col("person_id") == F.col("still"), "left").select(
        *people.columns, F.col("still").isNull().alias("churned")
    )


def score_churn(rows: DataFrame, cutoff: str, window_days: int = 60) -> DataFrame:
    """``person_id, score``: the chance that a person makes no payment from the cut-off on.

    A logistic regression learns from an earlier cut-off, ``window_days`` before, who made none up
    to the real one. Where that leaves only one kind of person to learn from, the score is
    ``1 / (1 + rows)``.
    """
    earlier = (dt.date.fromisoformat(cutoff) - dt.timedelta(days=window_days)).isoformat()
    features = VectorAssembler(inputCols=list(ACTIVITY), outputCol="features")
    past = written(with_churn(activity(rows, earlier), rows, earlier, cutoff), "churn-training")
    people = activity(rows, cutoff)
    if past.select("churned").distinct().count() < 2:
        return people.select("person_id", (1 / (1 + F.expm1("often"))).alias("score"))
    examples = features.transform(past).select("features", F.col("churned").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-3).fit(examples)
    scored = model.transform(features.transform(people))
    return scored.select("person_id", F.round(vector_to_array("probability")[1], 9).alias("score"))


def churn_scores(spark: SparkSession, data_dir: str, cutoff: str = "2024-05-01") -> DataFrame:
    """Each paying person's chance of making no further payment, and whether it came so.

    The area under the ROC curve is logged and written beside the scores.
    """
    rows = written(read_table(spark, data_dir, "daily_batches").distinct().select("person_id", "batch_day"), "churn-rows")
    root = new_workspace(spark, "churn")
    with_churn(score_churn(rows, cutoff), rows, cutoff).write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    judged = scores.select(F.col("score").alias("rawPrediction"), F.col("churned").cast("double").alias("label"))
    area = BinaryClassificationEvaluator().evaluate(judged) if not scores.isEmpty() else None
    log.info("churn scores: area under the ROC curve %s", area)
    spark.createDataFrame([(cutoff, area)], "cutoff string, area_under_roc double").write.parquet(f"{root}/report")
    return scores


def forecast_days(totals: np.ndarray, horizon: int, weekday: int) -> np.ndarray:
    """Forecast of the ``horizon`` days after a daily series that begins on ``weekday``.

    Several simple forecasts compete: means, medians and weekday means over different spans. The
    one with the least absolute error over the last ``horizon`` days wins, forecast from before.
    """

    def candidates(series: np.ndarray):
        after = (weekday + len(series) + np.arange(horizon)) % 7
        of_week = (weekday + np.arange(len(series))) % 7
        for span in (28, 56, len(series)):
            recent, names = series[-span:], of_week[-span:]
            yield np.full(horizon, np.median(recent))
            yield np.full(horizon, recent.mean())
            for middle in (np.median, np.mean):
                yield np.array([middle(recent[names == day]) if (names == day).any() else recent.mean() for day in after])

    if len(totals) <= 2 * horizon:
        return np.full(horizon, np.median(totals))
    errors = []
    for back in range(1, 4):
        if len(totals) > (back + 1) * horizon:
            held = totals[len(totals) - back * horizon :][:horizon]
            errors.append([np.abs(held - guess).sum() for guess in candidates(totals[: -back * horizon])])
    return list(candidates(totals))[int(np.sum(errors, axis=0).argmin())]


def forecast_totals(daily: DataFrame, cutoff: str, horizon: int) -> DataFrame:
    """``company_id, txn_day, forecast`` for each merchant with a total before the cut-off.

    ``daily (company_id, txn_day, total)`` has one row per merchant and day, so a merchant's series
    is as long as the calendar, however many payments it took.
    """
    start = dt.date.fromisoformat(cutoff)
    days = [start + dt.timedelta(days=i) for i in range(horizon)]

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        at = np.array([(start - day).days for day in rows["txn_day"]])
        series = np.zeros(at.max())
        series[len(series) - at] = rows["total"]
        values = forecast_days(series, horizon, (start - dt.timedelta(days=len(series))).weekday())
        return pd.DataFrame({"company_id": rows["company_id"].iloc[0], "txn_day": days, "forecast": np.maximum(values, 0.0)})

    before = daily.where(F.col("txn_day") < F.lit(cutoff).cast("date"))
    return before.groupBy("company_id").applyInPandas(forecast, "company_id string, txn_day date, forecast double")


def merchant_total_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-17", horizon: int = 14
) -> DataFrame:
    """Each merchant's daily turnover for the two weeks from the cut-off, beside what it was.

    The absolute errors of the forecast, and of repeating the last week, are logged and written
    beside the result.
    """
    rows = passed(conformed(batch_rows(spark, data_dir)))
    daily = written(rows.groupBy("company_id", "txn_day").agg(F.round(F.sum("amount"), 6).alias("total")), "turnover")
    keys = ["company_id", "txn_day"]
    actual = daily.withColumnRenamed("total", "actual")
    last_week = daily.where(F.datediff(F.lit(cutoff).cast("date"), "txn_day").between(1, 7)).select(
        "company_id", F.explode(F.array(*[F.date_add("txn_day", 7 * k) for k in range(1, horizon // 7 + 2)])).alias("txn_day"),
        F.col("total").alias("repeated"),
    )
    root = new_workspace(spark, "turnover-forecast")
    (
        forecast_totals(daily, cutoff, horizon).join(actual, keys, "left").join(last_week, keys, "left")
        .na.fill(0.0, ["actual", "repeated"]).write.parquet(f"{root}/forecast")
    )
    result = spark.read.parquet(f"{root}/forecast")
    errors = result.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("repeated") - F.col("actual"))).alias("last_week_error"),
    )
    errors.write.parquet(f"{root}/report")
    log.info("turnover forecast: %s", spark.read.parquet(f"{root}/report").head())
    return result.select(*keys, "forecast", "actual")
