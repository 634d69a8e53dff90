"""Panels of the dashboard, each a plan over the star slice.

Distinct accident counts are taken from a per-accident pre-aggregation:
rows are first combined by (group, accident) map-side, so a state or a
pile-up holding a large share of the rows never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.session import CALENDAR_MAX_ROWS, STATES_MAX_ROWS, bounded_broadcast
from rodostar.operators import sql_parts as _sql
from rodostar.functions import capitalize_first, pct_half_up, road_label

ACC = "id_acidente_original"
PEOPLE = "qtd_registros_envolvidos"


def _per_accident(star: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, accident): fatal flag, people and rows."""
    return star.groupBy(*keys, ACC).agg(
        F.max("is_fatal").alias("_fatal"),
        F.sum(PEOPLE).alias("_people"),
        F.count(F.lit(1)).alias("_rows"),
    )


def kpi_summary(star: DataFrame) -> DataFrame:
    """Accidents, fatal accidents, people, rows and per-accident lethality; zeros on an empty slice."""
    per = _per_accident(star)
    totals = per.agg(
        F.count(F.lit(1)).alias("total_acidentes"),
        F.coalesce(F.sum("_fatal"), F.lit(0)).cast("bigint").alias("acidentes_fatais"),
        F.coalesce(F.sum("_people"), F.lit(0)).cast("bigint").alias("total_envolvidos"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("registros_veiculo"),
    )
    return totals.select(
        F.col("total_acidentes").cast("bigint"),
        "acidentes_fatais",
        "total_envolvidos",
        "registros_veiculo",
        F.coalesce(pct_half_up(F.col("acidentes_fatais"), F.col("total_acidentes"), 1), F.lit(0.0)).alias("letalidade_pct"),
    )


def _share_of_groups(grouped: DataFrame, value: str, share: str, digits: int) -> DataFrame:
    """Add each group's percentage of the total over all groups (grouped rows are few)."""
    total = F.sum(value).over(Window.partitionBy(F.lit(0)))
    return grouped.withColumn(share, F.coalesce(pct_half_up(F.col(value), total, digits), F.lit(0.0)))


def top_states_share(star: DataFrame, k: int = 10) -> DataFrame:
    """Top-k states by people, upper-cased, with their share of the whole slice."""
    grouped = star.groupBy("uf").agg(F.sum(PEOPLE).cast("bigint").alias("total_envolvidos"))
    shared = _share_of_groups(grouped, "total_envolvidos", "share_percentual", 2)
    top = shared.orderBy(F.desc("total_envolvidos"), F.asc_nulls_last("uf")).limit(k)
    return top.select(F.upper("uf").alias("uf"), "total_envolvidos", "share_percentual")


def accident_points(star: DataFrame) -> DataFrame:
    """Distinct accidents per map point, state and highway; NULL or zero coordinates left out."""
    located = star.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    )
    keyed = located.select(
        "latitude",
        "longitude",
        F.upper("uf").alias("estado"),
        road_label(F.col("rodovia_original")).alias("rodovia"),
        ACC,
    )
    return keyed.groupBy("latitude", "longitude", "estado", "rodovia").agg(
        F.countDistinct(ACC).alias("numero_acidentes")
    )


def top_roads(star: DataFrame, k: int = 5) -> DataFrame:
    """Top-k highways by distinct accidents, with the sorted states they cross."""
    roads = star.where(F.col("rodovia_original").isNotNull() & ~F.col("rodovia_original").isin("", "0"))
    accidents = roads.groupBy("rodovia_original").agg(F.countDistinct(ACC).alias("valor_indicador"))
    # Distinct states first, so each highway's list holds at most one entry per state.
    crossed = (
        roads.select("rodovia_original", F.upper("uf").alias("_uf"))
        .where(F.col("_uf").isNotNull())
        .distinct()
        .groupBy("rodovia_original")
        .agg(F.array_join(F.array_sort(F.collect_list("_uf")), ", ").alias("estados"))
    )
    grouped = accidents.join(crossed, "rodovia_original", "left")
    top = grouped.orderBy(F.desc("valor_indicador"), F.asc("rodovia_original")).limit(k)
    return top.select(road_label(F.col("rodovia_original")).alias("rodovia"), "estados", "valor_indicador")


def severity_by_role(star: DataFrame, role: DataFrame) -> DataFrame:
    """People per role and severity with the percentage within the role, largest first."""
    per_role = star.groupBy("id_envolvido", "is_fatal").agg(F.sum(PEOPLE).alias("_people"))
    joined = per_role.join(role, "id_envolvido", "inner").where(F.col("tipo_envolvido") != domain.UNKNOWN_ROLE)
    labelled = joined.select(
        capitalize_first(F.col("tipo_envolvido")).alias("papel_envolvido"),
        F.when(F.col("is_fatal") == 1, F.lit(domain.SEVERITY_FATAL)).otherwise(F.lit(domain.SEVERITY_NON_FATAL)).alias("severidade"),
        "_people",
    )
    grouped = labelled.groupBy("papel_envolvido", "severidade").agg(F.sum("_people").cast("bigint").alias("total_pessoas"))
    role_total = F.sum("total_pessoas").over(Window.partitionBy("papel_envolvido"))
    return grouped.withColumn("percentual_papel", pct_half_up(F.col("total_pessoas"), role_total, 1)).orderBy(
        F.desc("total_pessoas"), "papel_envolvido", "severidade"
    )


def fatal_density(star: DataFrame) -> DataFrame:
    """Fatal person rows per map point and state; zero coordinates kept."""
    fatal = star.where((F.col("is_fatal") == 1) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return fatal.groupBy("latitude", "longitude", "uf").agg(F.count(F.lit(1)).alias("total_acidentes"))


def top_fatal_roads(star: DataFrame, k: int = 5) -> DataFrame:
    """Top-k highways by fatal person rows; the placeholder ``'0'`` ranks like any highway."""
    fatal = star.where(F.col("is_fatal") == 1)
    grouped = fatal.groupBy("br").agg(F.count(F.lit(1)).alias("acidentes_fatais"))
    top = grouped.orderBy(F.desc("acidentes_fatais"), F.asc_nulls_last("br")).limit(k)
    return top.select(F.col("br").alias("rodovia"), "acidentes_fatais")


def lethality_by_state(star: DataFrame) -> DataFrame:
    """Fatal rows / rows per state, with the mean coordinates of the state's rows."""
    grouped = star.groupBy("uf").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count_if(F.col("is_fatal") == 1).alias("acidentes_fatais"),
        F.count(F.lit(1)).alias("total_acidentes"),
    )
    return grouped.select(
        F.col("uf").alias("estado"),
        "latitude",
        "longitude",
        "acidentes_fatais",
        "total_acidentes",
        pct_half_up(F.col("acidentes_fatais"), F.col("total_acidentes"), 2).alias("percentual_fatal"),
    ).orderBy(F.desc("percentual_fatal"), F.asc_nulls_last("estado"))


def overall_fatality_rate(by_state: DataFrame) -> DataFrame:
    """Ratio of summed fatal rows to summed rows over the per-state table; 0 when empty."""
    totals = by_state.agg(
        F.coalesce(F.sum("acidentes_fatais"), F.lit(0)).cast("bigint").alias("acidentes_fatais"),
        F.coalesce(F.sum("total_acidentes"), F.lit(0)).cast("bigint").alias("total_acidentes"),
    )
    return totals.withColumn(
        "percentual_fatal",
        F.coalesce(pct_half_up(F.col("acidentes_fatais"), F.col("total_acidentes"), 2), F.lit(0.0)),
    )


def monthly_seasonality(star: DataFrame) -> DataFrame:
    """Distinct accidents per year and month of the real accident date, in time order."""
    dated = star.select(F.year("id_data").alias("_ano"), F.month("id_data").alias("mes"), ACC)
    grouped = dated.groupBy("_ano", "mes").agg(F.countDistinct(ACC).alias("total_acidentes"))
    names = F.array(*[F.lit(n) for n in domain.MONTH_NAMES])
    return grouped.orderBy("_ano", "mes").select(
        F.col("_ano").cast("string").alias("ano"),
        F.col("mes").cast("int"),
        F.element_at(names, F.col("mes")).alias("nome_mes"),
        "total_acidentes",
    )


def region_summary(star: DataFrame, states: DataFrame) -> DataFrame:
    """Slice figures per region: accidents, fatal accidents, people and per-accident lethality."""
    regions = bounded_broadcast(states.select("uf", "regiao").distinct(), STATES_MAX_ROWS)
    per = _per_accident(star.join(regions, "uf", "inner"), "regiao")
    grouped = per.groupBy("regiao").agg(
        F.count(F.lit(1)).alias("total_acidentes"),
        F.sum("_fatal").cast("bigint").alias("acidentes_fatais"),
        F.sum("_people").cast("bigint").alias("total_envolvidos"),
    )
    return grouped.withColumn(
        "letalidade_pct", F.coalesce(pct_half_up(F.col("acidentes_fatais"), F.col("total_acidentes"), 1), F.lit(0.0))
    ).orderBy("regiao")


def accidents_by_weekday(star: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accidents, people and fatal rows per weekday of the calendar (Sunday = 0)."""
    days = bounded_broadcast(calendar.select("id_data", "dia_da_semana", "nome_dia_semana"), CALENDAR_MAX_ROWS)
    per = star.join(days, "id_data", "inner").groupBy("dia_da_semana", "nome_dia_semana", ACC).agg(
        F.sum(PEOPLE).alias("_people"), F.count_if(F.col("is_fatal") == 1).alias("_fatal_rows")
    )
    return (
        per.groupBy("dia_da_semana", "nome_dia_semana")
        .agg(
            F.count(F.lit(1)).alias("total_acidentes"),
            F.sum("_people").cast("bigint").alias("total_envolvidos"),
            F.sum("_fatal_rows").cast("bigint").alias("registros_fatais"),
        )
        .orderBy("dia_da_semana")
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

KPI_SUMMARY_SQL = f"""
WITH {_sql.MART_CTES},
t AS (
  SELECT count(DISTINCT id_acidente_original) AS total_acidentes,
         count(DISTINCT id_acidente_original) FILTER (WHERE is_fatal = 1) AS acidentes_fatais,
         CAST(coalesce(sum(qtd_registros_envolvidos), 0) AS BIGINT) AS total_envolvidos,
         count(*) AS registros_veiculo
  FROM star
)
SELECT total_acidentes, acidentes_fatais, total_envolvidos, registros_veiculo,
       coalesce({_sql.pct_sql('acidentes_fatais', 'total_acidentes', 1)}, 0.0) AS letalidade_pct
FROM t
"""

TOP_STATES_SHARE_SQL = f"""
WITH {_sql.MART_CTES},
g AS (SELECT uf, CAST(sum(qtd_registros_envolvidos) AS BIGINT) AS total_envolvidos FROM star GROUP BY uf),
t AS (SELECT sum(total_envolvidos) AS total FROM g)
SELECT upper(g.uf) AS uf, g.total_envolvidos, {_sql.pct_sql('g.total_envolvidos', 't.total', 2)} AS share_percentual
FROM g, t ORDER BY g.total_envolvidos DESC, g.uf LIMIT 10
"""

ACCIDENT_POINTS_SQL = f"""
WITH {_sql.MART_CTES}
SELECT latitude, longitude, upper(uf) AS estado, 'BR-' || lpad(rodovia_original, 3, '0') AS rodovia,
       count(DISTINCT id_acidente_original) AS numero_acidentes
FROM star WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
GROUP BY 1, 2, 3, 4
"""

TOP_ROADS_SQL = f"""
WITH {_sql.MART_CTES}
SELECT 'BR-' || lpad(rodovia_original, 3, '0') AS rodovia,
       array_to_string(list_sort(list_distinct(list(upper(uf)))), ', ') AS estados,
       count(DISTINCT id_acidente_original) AS valor_indicador
FROM star WHERE rodovia_original IS NOT NULL AND rodovia_original NOT IN ('', '0')
GROUP BY rodovia_original ORDER BY valor_indicador DESC, rodovia_original LIMIT 5
"""

SEVERITY_BY_ROLE_SQL = f"""
WITH {_sql.MART_CTES},
g AS (
  SELECT upper(substr(r.tipo_envolvido, 1, 1)) || lower(substr(r.tipo_envolvido, 2)) AS papel_envolvido,
         CASE WHEN s.is_fatal = 1 THEN '{domain.SEVERITY_FATAL}' ELSE '{domain.SEVERITY_NON_FATAL}' END AS severidade,
         CAST(sum(s.qtd_registros_envolvidos) AS BIGINT) AS total_pessoas
  FROM star s JOIN role r ON s.id_envolvido = r.id_envolvido
  WHERE r.tipo_envolvido <> '{domain.UNKNOWN_ROLE}' GROUP BY 1, 2
)
SELECT papel_envolvido, severidade, total_pessoas,
       {_sql.pct_sql('total_pessoas', 'sum(total_pessoas) OVER (PARTITION BY papel_envolvido)', 1)} AS percentual_papel
FROM g ORDER BY total_pessoas DESC, papel_envolvido, severidade
"""

FATAL_DENSITY_SQL = f"""
WITH {_sql.MART_CTES}
SELECT latitude, longitude, uf, count(*) AS total_acidentes FROM star
WHERE is_fatal = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_FATAL_ROADS_SQL = f"""
WITH {_sql.MART_CTES}
SELECT br AS rodovia, count(*) AS acidentes_fatais FROM star WHERE is_fatal = 1
GROUP BY br ORDER BY acidentes_fatais DESC, br LIMIT 5
"""

LETHALITY_BY_STATE_SQL = f"""
WITH {_sql.MART_CTES},
g AS (
  SELECT uf AS estado, avg(latitude) AS latitude, avg(longitude) AS longitude,
         count(*) FILTER (WHERE is_fatal = 1) AS acidentes_fatais, count(*) AS total_acidentes
  FROM star GROUP BY uf
)
SELECT *, {_sql.pct_sql('acidentes_fatais', 'total_acidentes', 2)} AS percentual_fatal FROM g
ORDER BY percentual_fatal DESC, estado
"""

OVERALL_FATALITY_RATE_SQL = f"""
WITH {_sql.MART_CTES},
t AS (SELECT count(*) FILTER (WHERE is_fatal = 1) AS acidentes_fatais, count(*) AS total_acidentes FROM star)
SELECT acidentes_fatais, total_acidentes, coalesce({_sql.pct_sql('acidentes_fatais', 'total_acidentes', 2)}, 0.0) AS percentual_fatal FROM t
"""

MONTHLY_SEASONALITY_SQL = f"""
WITH {_sql.MART_CTES}
SELECT CAST(year(id_data) AS VARCHAR) AS ano, CAST(month(id_data) AS INTEGER) AS mes,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month(id_data)] AS nome_mes,
       count(DISTINCT id_acidente_original) AS total_acidentes
FROM star GROUP BY year(id_data), month(id_data) ORDER BY year(id_data), month(id_data)
"""

REGION_SUMMARY_SQL = f"""
WITH {_sql.MART_CTES},
g AS (
  SELECT u.regiao, count(DISTINCT s.id_acidente_original) AS total_acidentes,
         count(DISTINCT s.id_acidente_original) FILTER (WHERE s.is_fatal = 1) AS acidentes_fatais,
         CAST(sum(s.qtd_registros_envolvidos) AS BIGINT) AS total_envolvidos
  FROM star s JOIN unidades_federativas u ON s.uf = u.uf GROUP BY u.regiao
)
SELECT *, coalesce({_sql.pct_sql('acidentes_fatais', 'total_acidentes', 1)}, 0.0) AS letalidade_pct FROM g ORDER BY regiao
"""

ACCIDENTS_BY_WEEKDAY_SQL = f"""
WITH {_sql.MART_CTES}
SELECT c.dia_da_semana, c.nome_dia_semana, count(DISTINCT s.id_acidente_original) AS total_acidentes,
       CAST(sum(s.qtd_registros_envolvidos) AS BIGINT) AS total_envolvidos,
       count(*) FILTER (WHERE s.is_fatal = 1) AS registros_fatais
FROM star s JOIN calendar c ON s.id_data = c.id_data GROUP BY 1, 2 ORDER BY 1
"""
