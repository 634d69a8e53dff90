"""Whole-fact figures of the executive report and the modelling notebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.session import CALENDAR_MAX_ROWS, bounded_broadcast
from rodostar.operators import sql_parts as _sql
from rodostar.functions import capitalize_first, pct_half_up, ratio_half_up
from rodostar.operators.mart import sums_by_state

ACC = "id_acidente_original"
PEOPLE = "qtd_registros_envolvidos"


def national_state_share(fact: DataFrame, location: DataFrame, k: int = 10) -> DataFrame:
    """Top-k upper-cased states by people over the whole fact, with their national share.

    Invalid codes, empty and NULL states are groups too; the share is of all
    fact rows.
    """
    per_state = sums_by_state(fact, location, F.sum(PEOPLE).alias("_people"))
    grouped = per_state.groupBy(F.upper("uf").alias("uf")).agg(
        F.sum("_people").cast("bigint").alias("envolvidos")
    )
    total = F.sum("envolvidos").over(Window.partitionBy(F.lit(0)))
    shared = grouped.withColumn("share_pct", pct_half_up(F.col("envolvidos"), total, 2))
    return shared.orderBy(F.desc("envolvidos"), F.asc_nulls_last("uf")).limit(k)


def monthly_accidents(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct accidents per calendar month, joining the calendar only (no state filter)."""
    months = bounded_broadcast(calendar.select("id_data", "ano", "mes", "mes_ano"), CALENDAR_MAX_ROWS)
    grouped = fact.join(months, "id_data", "inner").groupBy("ano", "mes", "mes_ano").agg(
        F.countDistinct(ACC).alias("total_acidentes")
    )
    return grouped.orderBy("ano", "mes")


def avg_vehicles_by_role(fact: DataFrame, role: DataFrame) -> DataFrame:
    """Row-weighted mean of vehicles per accident for each role, highest first."""
    per_role = fact.groupBy("id_envolvido").agg(
        F.sum("total_veiculos_no_acidente").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    grouped = per_role.join(role, "id_envolvido", "inner").groupBy("tipo_envolvido").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )
    return grouped.select(
        "tipo_envolvido",
        ratio_half_up(F.col("_sum"), F.col("_n"), 2).alias("media_veiculos_por_acidente"),
    ).orderBy(F.desc("media_veiculos_por_acidente"), "tipo_envolvido")


def segment_vs_national(
    fact: DataFrame,
    location: DataFrame,
    uf: str = domain.SEGMENT_STATE,
    label: str = domain.SEGMENT_LABEL,
) -> DataFrame:
    """Per-person lethality of one state and of the whole country, as two rows from one pass."""
    fatal = F.sum(F.when(F.col("is_fatal") == 1, F.col(PEOPLE))).alias("_fatal")
    located = sums_by_state(fact, location, F.sum(PEOPLE).alias("_people"), fatal)
    in_state = F.lower(F.col("uf")) == F.lit(uf.lower())

    def total(column, cond):
        return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0)).cast("bigint")

    sums = located.agg(
        total("_people", in_state).alias("seg_people"),
        total("_fatal", in_state).alias("seg_fatal"),
        total("_people", F.lit(True)).alias("all_people"),
        total("_fatal", F.lit(True)).alias("all_fatal"),
    )
    rows = sums.selectExpr(
        f"stack(2, '{label}', seg_people, seg_fatal, '{domain.NATIONAL_LABEL}', all_people, all_fatal)"
        " as (recorte, envolvidos, fatais)"
    )
    return rows.withColumn("letalidade_pct", pct_half_up(F.col("fatais"), F.col("envolvidos"), 2))


def fatality_by_role(fact: DataFrame, role: DataFrame) -> DataFrame:
    """Fatal people / people per role, unknown roles and witnesses left out, lowest first."""
    per_role = fact.groupBy("id_envolvido").agg(
        F.sum(PEOPLE).alias("_people"), F.sum(F.when(F.col("is_fatal") == 1, F.col(PEOPLE))).alias("_fatal")
    )
    joined = per_role.join(role, "id_envolvido", "inner").where(
        ~F.col("tipo_envolvido").isin(domain.UNKNOWN_ROLE, domain.WITNESS_ROLE)
    )
    grouped = joined.groupBy("tipo_envolvido").agg(
        F.sum("_people").cast("bigint").alias("total"),
        F.coalesce(F.sum("_fatal"), F.lit(0)).cast("bigint").alias("fatais"),
    )
    return grouped.select(
        capitalize_first(F.col("tipo_envolvido")).alias("papel"),
        "total",
        "fatais",
        pct_half_up(F.col("fatais"), F.col("total"), 2).alias("pct_fatal"),
    ).orderBy("pct_fatal", "papel")


# --- SQL restatements (DuckDB) ---------------------------------------------

NATIONAL_STATE_SHARE_SQL = f"""
WITH {_sql.MART_CTES},
g AS (
  SELECT upper(l.uf) AS uf, CAST(sum(f.qtd_registros_envolvidos) AS BIGINT) AS envolvidos
  FROM fact f JOIN location l ON f.id_localidade = l.id_localidade GROUP BY upper(l.uf)
),
t AS (SELECT sum(qtd_registros_envolvidos) AS total FROM fact)
SELECT g.uf, g.envolvidos, {_sql.pct_sql('g.envolvidos', 't.total', 2)} AS share_pct
FROM g, t ORDER BY g.envolvidos DESC, g.uf NULLS LAST LIMIT 10
"""

MONTHLY_ACCIDENTS_SQL = f"""
WITH {_sql.MART_CTES}
SELECT c.ano, c.mes, c.mes_ano, count(DISTINCT f.id_acidente_original) AS total_acidentes
FROM fact f JOIN calendar c ON f.id_data = c.id_data GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

AVG_VEHICLES_BY_ROLE_SQL = f"""
WITH {_sql.MART_CTES}
SELECT r.tipo_envolvido, {_sql.ratio_sql('sum(f.total_veiculos_no_acidente)', 'count(*)', 2)} AS media_veiculos_por_acidente
FROM fact f JOIN role r ON f.id_envolvido = r.id_envolvido GROUP BY r.tipo_envolvido
ORDER BY media_veiculos_por_acidente DESC, r.tipo_envolvido
"""

SEGMENT_VS_NATIONAL_SQL = f"""
WITH {_sql.MART_CTES},
lf AS (SELECT f.*, l.uf FROM fact f JOIN location l ON f.id_localidade = l.id_localidade),
r AS (
  SELECT '{domain.SEGMENT_LABEL}' AS recorte,
         CAST(coalesce(sum(qtd_registros_envolvidos) FILTER (WHERE lower(uf) = '{domain.SEGMENT_STATE}'), 0) AS BIGINT) AS envolvidos,
         CAST(coalesce(sum(qtd_registros_envolvidos) FILTER (WHERE lower(uf) = '{domain.SEGMENT_STATE}' AND is_fatal = 1), 0) AS BIGINT) AS fatais
  FROM lf
  UNION ALL
  SELECT '{domain.NATIONAL_LABEL}', CAST(coalesce(sum(qtd_registros_envolvidos), 0) AS BIGINT),
         CAST(coalesce(sum(qtd_registros_envolvidos) FILTER (WHERE is_fatal = 1), 0) AS BIGINT)
  FROM lf
)
SELECT *, {_sql.pct_sql('fatais', 'envolvidos', 2)} AS letalidade_pct FROM r
"""

FATALITY_BY_ROLE_SQL = f"""
WITH {_sql.MART_CTES},
g AS (
  SELECT r.tipo_envolvido, CAST(sum(f.qtd_registros_envolvidos) AS BIGINT) AS total,
         CAST(coalesce(sum(f.qtd_registros_envolvidos) FILTER (WHERE f.is_fatal = 1), 0) AS BIGINT) AS fatais
  FROM fact f JOIN role r ON f.id_envolvido = r.id_envolvido
  WHERE r.tipo_envolvido NOT IN ('{domain.UNKNOWN_ROLE}', '{domain.WITNESS_ROLE}') GROUP BY r.tipo_envolvido
)
SELECT upper(substr(tipo_envolvido, 1, 1)) || lower(substr(tipo_envolvido, 2)) AS papel, total, fatais,
       {_sql.pct_sql('fatais', 'total', 2)} AS pct_fatal
FROM g ORDER BY pct_fatal, papel
"""
