"""Expected accidents per state and month of the coming year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.session import STATES_MAX_ROWS, bounded_broadcast

SCHEMA = "uf string, ano int, mes int, esperado double, margem double"


def month_design(months: np.ndarray) -> np.ndarray:
    """Constant, years since the first month, and calendar month of each numbered month."""
    return np.column_stack([np.ones(len(months)), months / 12, *(months % 12 == k for k in range(12))]).astype(float)


def fit_counts(counts: np.ndarray) -> np.ndarray:
    """Weights of a log-linear Poisson model with a trend and calendar months, all but the constant drawn towards 0.

    Newton's method; a step is halved until the loss falls, so it always ends at the one minimum.
    """
    design = month_design(np.arange(len(counts)))
    penalty = np.append(0.0, np.ones(design.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(np.sum(np.exp(design @ weights) - counts * (design @ weights)) + 0.5 * np.sum(penalty * weights**2))

    weights = np.zeros(design.shape[1])
    weights[0] = np.log(counts.mean())
    for _ in range(100):
        expected = np.exp(design @ weights)
        slope = design.T @ (expected - counts) + penalty * weights
        step = np.linalg.solve(design.T @ (design * expected[:, None]) + np.diag(penalty), slope)
        size = 1.0
        most = loss(weights)
        while loss(weights - size * step) > most + 1e-9 * abs(most) and size > 1e-12:
            size /= 2
        weights = weights - size * step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def forecast_state(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected counts of the next twelve months, and how far a month may lie from them in 19 of 20 cases."""
    if not counts.any():
        return np.zeros(12), np.zeros(12)
    weights = fit_counts(counts)
    fitted = np.exp(month_design(np.arange(len(counts))) @ weights)
    ahead = np.exp(month_design(len(counts) + np.arange(12)) @ weights)
    # Counts vary more than chance alone; free are the months less the constant, the trend and eleven months.
    spread = max(1.0, float(np.sum((counts - fitted) ** 2 / fitted)) / (len(counts) - 13))
    return ahead, 1.96 * np.sqrt(spread * ahead)


def monthly_counts(accidents: DataFrame, first_year: int, years: int) -> DataFrame:
    """Accidents (``count``) per ``uf`` and ``month``, numbered from 0 in January of the first year; none without accidents."""
    month = (F.year("data") - first_year) * 12 + F.month("data") - 1
    return accidents.select("uf", month.alias("month")).where(F.col("month").between(0, 12 * years - 1)).groupBy("uf", "month").count()


def monthly_forecast(accidents: DataFrame, states: DataFrame, first_year: int = 2021, years: int = 5) -> DataFrame:
    """Expected accidents of each state in each month of the year after the given ones, with a margin.

    Accidents are counted per state and month first, so each state's model gets
    one short row of counts, however many accidents there were.
    """
    counted = monthly_counts(accidents, first_year, years)
    series = counted.groupBy("uf").agg(F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("counts"))
    every = bounded_broadcast(states.select("uf").distinct(), STATES_MAX_ROWS).join(series, "uf", "left")

    def forecast(batches):
        for batch in batches:
            for uf, counts in zip(batch["uf"], batch["counts"]):
                known = dict(counts) if counts is not None else {}
                expected, margin = forecast_state(np.array([known.get(k, 0) for k in range(12 * years)], float))
                yield pd.DataFrame({"uf": uf, "ano": first_year + years, "mes": range(1, 13), "esperado": expected, "margem": margin})

    return every.mapInPandas(forecast, SCHEMA)
