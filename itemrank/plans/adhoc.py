"""Run ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemrank.functions.times import register_year_month


def run_sql(spark: SparkSession, text: str, /, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temp views and run a SQL query, which may call ``year_month(seconds)``.

    The views and the function stay registered in the session for later statements.
    """
    register_year_month(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
