"""Predict which customers order again within a year.

The model learns from the past alone: the year before the day of prediction stands in for the year after it. What a
customer had ordered before that year is compared with whether they ordered in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import ntz_literal
from starlayer.operators.latest import latest_orders
from starlayer.plans.sales_source import read
from starlayer.sources.scratch import Scratch
from starlayer.sources.storage import new_work_dir

PREDICTION_DAY = dt.datetime(2025, 7, 1)
FEATURES = ["recency", "frequency", "last_year", "tenure"]


def _a_year(day: dt.datetime, years: int) -> dt.datetime:
    return day.replace(year=day.year + years)


def order_history(orders: DataFrame, day: dt.datetime) -> DataFrame:
    """``CustomerID``, ``FEATURES`` from orders before ``day``, and ``returned``: an order within the year from ``day`` on."""
    placed, at = F.col("OrderDate"), ntz_literal(day)
    before, days_ago = placed < at, F.date_diff(F.lit(day.date()), placed)
    past = orders.where(placed < ntz_literal(_a_year(day, 1))).groupBy("CustomerID").agg(
        F.min(F.when(before, days_ago)).alias("least"), F.max(F.when(before, days_ago)).alias("most"), F.count_if(before).alias("n"),
        F.count_if(before & (placed >= ntz_literal(_a_year(day, -1)))).alias("recent"),
        F.coalesce(F.bool_or(~before), F.lit(False)).alias("returned"))
    return past.where("n > 0").select(
        "CustomerID", F.log1p("least").alias("recency"), F.log1p("n").alias("frequency"), F.log1p("recent").alias("last_year"),
        F.log1p("most").alias("tenure"), "returned")


def train(history: DataFrame, path: str) -> bool:
    """Fit a logistic regression to ``history`` and store it at ``path``; False, and no model, without customers."""
    if history.isEmpty():
        return False
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
              LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.001)]
    Pipeline(stages=stages).fit(history.withColumn("label", F.col("returned").cast("double"))).write().overwrite().save(path)
    return True


def predict(history: DataFrame, path: str) -> DataFrame:
    """``history`` with the stored model's ``score``, from 0 to 1."""
    return PipelineModel.load(path).transform(history).withColumn("score", vector_to_array("probability")[1])


def predict_returns(orders: DataFrame, day: dt.datetime, path: str) -> DataFrame:
    """``CustomerID, returned, score`` of all customers with an order before ``day``, by a model stored at ``path``.

    Orders from ``day`` on decide ``returned`` and nothing else. Without customers to learn from every score is a half.
    """
    history = order_history(orders, day)
    known = orders.where(F.col("OrderDate") < ntz_literal(day))
    scored = predict(history, path) if train(order_history(known, _a_year(day, -1)), path) else history.withColumn("score", F.lit(0.5))
    return scored.select("CustomerID", "returned", "score")


def customer_return_prediction(spark: SparkSession, source_dir: str, day: dt.datetime = PREDICTION_DAY) -> DataFrame:
    """The chance that each earlier customer orders within the year from ``day`` on, and whether they did."""
    orders = Scratch(spark, "order-dates").save(latest_orders(read(spark, source_dir, "order_header"), columns=["CustomerID", "OrderDate"]))
    return predict_returns(orders, day, new_work_dir(spark, "return-model"))
