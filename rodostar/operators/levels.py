"""Months in which a state's number of accidents changed for good."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodostar.operators.forecast import monthly_counts

SCHEMA = "uf string, ano int, mes int, antes double, depois double"
CHI_SQUARE_MEDIAN = 0.4549  # of one degree of freedom


def extra_spread(counts: np.ndarray, usual: np.ndarray) -> float:
    """How much more neighbouring months differ than counts do by chance, at least 1; a few changes of level don't matter."""
    now, before, usual_now, usual_before = counts[1:], counts[:-1], usual[1:], usual[:-1]
    some = now + before > 0
    if not some.any():
        return 1.0
    gaps = (now * usual_before - before * usual_now)[some] ** 2 / (usual_now * usual_before * (now + before))[some]
    return max(1.0, float(np.median(gaps)) / CHI_SQUARE_MEDIAN)


def change_months(counts: np.ndarray, usual: np.ndarray, shortest: int, price: float) -> list[int]:
    """Starts of all levels but the first, in the division of the months that explains the counts best.

    A level lasts at least ``shortest`` months and has one rate, times what is ``usual``
    for each month.  Every change must improve twice the log-likelihood by ``price``.
    """
    total, expected = (np.append(0.0, np.cumsum(x)) for x in (counts, usual))
    lowest = np.full(len(counts) + 1, np.inf)
    lowest[0] = -price
    start = np.zeros(len(counts) + 1, int)
    for end in range(shortest, len(counts) + 1):
        starts = np.arange(end - shortest + 1)
        inside, share = total[end] - total[starts], expected[end] - expected[starts]
        misfit = -2 * inside * np.log(np.where(inside > 0, inside, 1) / share)
        costs = lowest[starts] + price + misfit
        start[end] = np.argmin(costs)
        lowest[end] = costs[start[end]]
    found, end = [], len(counts)
    while start[end]:
        end = int(start[end])
        found.insert(0, end)
    return found


def volume_breaks(
    accidents: DataFrame, stage: Callable[[DataFrame, str], DataFrame], first_year: int = 2021, years: int = 5, shortest: int = 6
) -> DataFrame:
    """Each state's months from which on it has more or fewer accidents, with the level before and after.

    A level lasts ``shortest`` months or more and is given as accidents in an average
    month.  What is usual for each calendar month comes from the whole country, so
    holidays and seasons are no changes.  Accidents without a state count for that only.

    Accidents are counted per state and month first, and ``stage`` writes these few
    rows (for example :func:`rodostar.session.materialize`).
    """
    counted = stage(monthly_counts(accidents, first_year, years), "monthly_counts")
    country = counted.groupBy(F.floor(F.col("month") / 12).alias("year"), (F.col("month") % 12).alias("k")).agg(F.sum("count").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("year"))
    of_year = {r.k: r.share for r in country.select("k", share.alias("share")).groupBy("k").agg(F.avg("share").alias("share")).collect()}
    usual = np.tile([max(of_year.get(k, 0.0), 1e-9) for k in range(12)], years)
    usual /= usual.mean()

    def changes(batches):
        for batch in batches:
            for uf, known in zip(batch["uf"], batch["counts"]):
                known = dict(known)
                counts = np.array([known.get(k, 0) for k in range(12 * years)], float)
                price = 3 * np.log(len(counts)) * extra_spread(counts, usual)
                edges = [0, *change_months(counts, usual, shortest, price), len(counts)]
                level = [counts[a:b].sum() / usual[a:b].sum() for a, b in zip(edges, edges[1:])]
                months = np.array(edges[1:-1], int)
                yield pd.DataFrame(
                    {"uf": uf, "ano": first_year + months // 12, "mes": months % 12 + 1, "antes": level[:-1], "depois": level[1:]}
                )

    series = counted.where("uf IS NOT NULL").groupBy("uf").agg(F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("counts"))
    change = F.when(F.col("antes") > 0, F.round(100 * (F.col("depois") / F.col("antes") - 1), 1))
    return series.mapInPandas(changes, SCHEMA).withColumn("variacao_pct", change)
