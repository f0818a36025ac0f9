"""Generated calendar: a day spine and the Spanish-labelled date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.columns import month_name_es, weekday_name_es

CALENDAR_START = "2008-01-01"


def _as_date(value) -> dt.date:
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_count(start, end=None) -> int:
    """Days from ``start`` to ``end`` inclusive (``end`` defaults to today)."""
    n = (_as_date(end) - _as_date(start)).days + 1
    if n < 1:
        raise ValueError(f"calendar end {end} is before its start {start}")
    return n


def date_spine(spark: SparkSession, start=CALENDAR_START, end=None) -> DataFrame:
    """One row per day, both ends included: ``(day_no, Fecha)`` with ``day_no`` from 0.

    Built from ``spark.range`` so it is generated in parallel with no
    driver-side list of dates.
    """
    first = _as_date(start)
    return spark.range(day_count(start, end)).select(
        F.col("id").alias("day_no"),
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("Fecha"),
    )


def dim_date(spark: SparkSession, start=CALENDAR_START, end=None) -> DataFrame:
    """The ``dim_tiempo`` calendar: key = day offset from ``start``, date parts, Spanish names."""
    spine = date_spine(spark, start, end)
    return spine.select(
        F.col("day_no").cast("bigint").alias("Pk_Tiempo"),
        "Fecha",
        F.year("Fecha").alias("Ano"),
        F.month("Fecha").alias("Mes"),
        F.dayofmonth("Fecha").alias("Dia"),
        month_name_es("Fecha").alias("Nombre_Mes"),
        weekday_name_es("Fecha").alias("Nombre_Dia_Semana"),
    )
