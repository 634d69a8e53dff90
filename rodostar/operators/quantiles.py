"""Quartiles, fences and outliers of per-accident metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.operators.profile import ACCIDENT_ROLLUP_SQL, SEVERITY_RATIOS_SQL, has_victim, severity_ratio_columns

ROLLUP_METRICS = ("pessoas", "veiculos")
RATIO_METRICS = ("mortos_por_leves", "mortos_por_graves", "graves_por_leves")


def metric_values(rollup: DataFrame, metrics: tuple[str, ...] = ROLLUP_METRICS + RATIO_METRICS) -> DataFrame:
    """Long (metrica, valor) rows: people and vehicles of every accident, ratios where defined.

    All metrics come from one pass over the per-accident rollup.
    """
    wide = rollup.select(*(F.col(m).cast("double") for m in ROLLUP_METRICS), has_victim().alias("_victim"), *severity_ratio_columns())
    values = [F.when(F.col("_victim"), F.col(m)) if m in RATIO_METRICS else F.col(m) for m in metrics]
    pairs = F.array(*(F.struct(F.lit(m).alias("metrica"), v.alias("valor")) for m, v in zip(metrics, values)))
    return wide.select(F.explode(pairs).alias("m")).select("m.*").where(F.col("valor").isNotNull())


def _all_metrics(values: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """One row per metric name, so a metric without values still gets its row."""
    spark = values.sparkSession
    return spark.createDataFrame([(m,) for m in metrics], "metrica string")


def iqr_outliers(values: DataFrame, k: float = 3.0, metrics: tuple[str, ...] = ROLLUP_METRICS + RATIO_METRICS) -> DataFrame:
    """Exact quartiles, upper fence q3 + k*IQR and the count of values strictly above it.

    Quartiles come from Spark's exact ``percentile`` (linear interpolation),
    whose state holds one entry per distinct value; the fences are a row per
    metric, joined back to count the outliers.
    """
    quart = values.groupBy("metrica").agg(F.percentile("valor", [0.25, 0.75]).alias("_q"))
    fences = quart.select(
        "metrica",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
    ).withColumn("limite", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    # One fence row per metric name: a handful of rows, whatever the data size.
    counted = values.join(F.broadcast(fences.select("metrica", "limite")), "metrica").groupBy("metrica").agg(
        F.count_if(F.col("valor") > F.col("limite")).alias("outliers")
    )
    out = _all_metrics(values, metrics).join(fences, "metrica", "left").join(counted, "metrica", "left")
    return out.select("metrica", "q1", "q3", "limite", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def boxplot_stats(values: DataFrame, whisker: float = 1.5, metrics: tuple[str, ...] = ROLLUP_METRICS + RATIO_METRICS) -> DataFrame:
    """Exact quartiles and whisker ends: the extreme values within ``whisker`` IQRs of the box."""
    quart = values.groupBy("metrica").agg(F.percentile("valor", [0.25, 0.5, 0.75]).alias("_q"))
    box = quart.select("metrica", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("q3"))
    reach = box.select(
        "metrica",
        (F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    whiskers = values.join(F.broadcast(reach), "metrica").groupBy("metrica").agg(
        F.min(F.when(F.col("valor") >= F.col("_lo"), F.col("valor"))).alias("bigode_inferior"),
        F.max(F.when(F.col("valor") <= F.col("_hi"), F.col("valor"))).alias("bigode_superior"),
    )
    out = _all_metrics(values, metrics).join(box, "metrica", "left").join(whiskers, "metrica", "left")
    return out.select("metrica", "q1", "mediana", "q3", "bigode_inferior", "bigode_superior")


def approx_iqr_fences(values: DataFrame, k: float = 3.0, accuracy: int = 10_000, metrics: tuple[str, ...] = ROLLUP_METRICS) -> DataFrame:
    """Quartiles from mergeable quantile sketches (rank error at most n/accuracy), then exact outliers.

    The returned quartiles are values of the column, and the outliers are
    counted exactly against the fence built from them.
    """
    quart = values.groupBy("metrica").agg(F.percentile_approx("valor", [0.25, 0.75], accuracy).alias("_q"))
    fences = quart.select("metrica", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")).withColumn(
        "limite", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    )
    counted = values.join(F.broadcast(fences.select("metrica", "limite")), "metrica").groupBy("metrica").agg(
        F.count_if(F.col("valor") > F.col("limite")).alias("outliers")
    )
    out = _all_metrics(values, metrics).join(fences, "metrica", "left").join(counted, "metrica", "left")
    return out.select("metrica", "q1", "q3", "limite", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


# --- SQL restatements (DuckDB) ---------------------------------------------


METRIC_VALUES_SQL = f"""
WITH r AS ({ACCIDENT_ROLLUP_SQL}), s AS ({SEVERITY_RATIOS_SQL}),
v AS (
  SELECT 'pessoas' AS metrica, CAST(pessoas AS DOUBLE) AS valor FROM r
  UNION ALL SELECT 'veiculos', CAST(veiculos AS DOUBLE) FROM r
  UNION ALL SELECT 'mortos_por_leves', mortos_por_leves FROM s WHERE mortos_por_leves IS NOT NULL
  UNION ALL SELECT 'mortos_por_graves', mortos_por_graves FROM s WHERE mortos_por_graves IS NOT NULL
  UNION ALL SELECT 'graves_por_leves', graves_por_leves FROM s WHERE graves_por_leves IS NOT NULL
),
m AS (SELECT * FROM (VALUES ('pessoas'), ('veiculos'), ('mortos_por_leves'), ('mortos_por_graves'), ('graves_por_leves')) t(metrica))
"""

IQR_OUTLIERS_SQL = METRIC_VALUES_SQL + """
, q AS (SELECT metrica, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.75) AS q3 FROM v GROUP BY metrica),
f AS (SELECT metrica, q1, q3, q3 + 3 * (q3 - q1) AS limite FROM q)
SELECT m.metrica, f.q1, f.q3, f.limite,
       (SELECT count(*) FROM v WHERE v.metrica = m.metrica AND v.valor > f.limite) AS outliers
FROM m LEFT JOIN f ON m.metrica = f.metrica
"""

BOXPLOT_STATS_SQL = METRIC_VALUES_SQL + """
, q AS (SELECT metrica, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana,
               quantile_cont(valor, 0.75) AS q3 FROM v GROUP BY metrica)
SELECT m.metrica, q.q1, q.mediana, q.q3,
       (SELECT min(valor) FROM v WHERE v.metrica = m.metrica AND v.valor >= q.q1 - 1.5 * (q.q3 - q.q1)) AS bigode_inferior,
       (SELECT max(valor) FROM v WHERE v.metrica = m.metrica AND v.valor <= q.q3 + 1.5 * (q.q3 - q.q1)) AS bigode_superior
FROM m LEFT JOIN q ON m.metrica = q.metrica
"""
