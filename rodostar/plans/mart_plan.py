"""The star schema as a set of DataFrames, built from raw rows or read from a saved mart."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rodostar import domain
from rodostar.operators.cleanse import accepted_rows
from rodostar.operators.mart import dim_calendar, dim_location, dim_role, fact_incidents


@dataclass(frozen=True)
class Mart:
    """The four mart tables."""

    calendar: DataFrame
    location: DataFrame
    role: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            domain.DIM_CALENDAR: self.calendar,
            domain.DIM_LOCATION: self.location,
            domain.DIM_ROLE: self.role,
            domain.FACT_TABLE: self.fact,
        }


def mart_from_accepted(
    spark: SparkSession,
    accepted: DataFrame,
    start: dt.date = domain.CALENDAR_START,
    end: dt.date = domain.CALENDAR_END,
) -> Mart:
    """Dimensions and fact as lazy plans over accepted rows; the fact keeps each row's state."""
    return Mart(
        calendar=dim_calendar(spark, start, end),
        location=dim_location(accepted),
        role=dim_role(accepted),
        fact=fact_incidents(accepted, keep=("uf",)),
    )


def mart_from_raw(spark: SparkSession, raw: DataFrame) -> Mart:
    """Dimensions and fact as lazy plans over raw rows, cleansed on the way."""
    return mart_from_accepted(spark, accepted_rows(raw))


def load_mart(spark: SparkSession, folder: str) -> Mart:
    """Read a mart saved by the mart build.

    The fact keeps its year partition column, so year filters prune folders.
    """

    def read(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(folder, name))

    return Mart(
        calendar=read(domain.DIM_CALENDAR),
        location=read(domain.DIM_LOCATION),
        role=read(domain.DIM_ROLE),
        fact=read(domain.FACT_TABLE),
    )


def register_views(mart: Mart) -> None:
    """Register the four mart tables as temporary views under their table names."""
    for name, table in mart.tables().items():
        table.createOrReplaceTempView(name)
