"""Star schema: calendar, location and role dimensions and the incident fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.operators import sql_parts as _sql
from rodostar.functions import location_key, role_key
from rodostar.functions.keys import normalize_zero

# Lines per numbering bucket of the cyclic date: bounds each window partition.
NUMBERING_BUCKET = 1 << 16
# Copies of one line expanded by one task before the work is spread out.
COPY_CHUNK = 1 << 12


def dim_calendar(
    spark: SparkSession,
    start: dt.date = domain.CALENDAR_START,
    end: dt.date = domain.CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Days are generated from a distributed range, so the size follows the
    span given, not the data.  Weekdays count from Sunday = 0.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    weekday = F.dayofweek(F.col("id_data")) - 1
    names = F.array(*[F.lit(n) for n in domain.WEEKDAY_NAMES])
    return (
        spark.range(0, max(days, 0))
        .select(d.alias("id_data"))
        .select(
            "id_data",
            F.col("id_data").cast("timestamp_ntz").alias("data_completa"),
            F.year("id_data").alias("ano"),
            F.month("id_data").alias("mes"),
            F.concat(F.lpad(F.month("id_data").cast("string"), 2, "0"), F.lit("/"), F.year("id_data").cast("string")).alias("mes_ano"),
            F.quarter("id_data").alias("trimestre"),
            weekday.alias("dia_da_semana"),
            F.element_at(names, weekday + 1).alias("nome_dia_semana"),
        )
    )


def dim_location(accepted: DataFrame) -> DataFrame:
    """Distinct (uf, latitude, longitude) of the accepted rows with their hashed key.

    NULLs are values here, and -0.0 is stored as 0.0 so that it is one point.
    """
    points = accepted.select(
        "uf",
        normalize_zero(F.col("latitude")).alias("latitude"),
        normalize_zero(F.col("longitude")).alias("longitude"),
    ).distinct()
    return points.select(
        location_key(F.col("uf"), F.col("latitude"), F.col("longitude")).alias("id_localidade"),
        "uf",
        "latitude",
        "longitude",
    )


def dim_role(accepted: DataFrame) -> DataFrame:
    """Distinct cleaned roles of the accepted rows with their hashed key."""
    roles = accepted.select("tipo_envolvido").distinct()
    return roles.select(role_key(F.col("tipo_envolvido")).alias("id_envolvido"), "tipo_envolvido")


def vehicles_per_accident(accepted: DataFrame) -> DataFrame:
    """(id, total_veiculos_no_acidente): distinct vehicle ids per accident, placeholder included.

    An aggregation rather than a distinct-count window, so a pile-up holding
    many rows is combined map-side instead of landing in one window task.
    """
    return accepted.groupBy("id").agg(F.countDistinct("id_veiculo").alias("total_veiculos_no_acidente"))


def fact_incidents(accepted: DataFrame, keep: tuple[str, ...] = (), vehicles: DataFrame | None = None) -> DataFrame:
    """One fact row per accepted row, with dimension keys, fatal flag and vehicles per accident.

    Keys are computed from the row's own values by the dimension's key
    function; the only join is with the per-accident vehicle count.  Every id
    has one, and a left join lets Spark leave it out where the count is not used.
    ``vehicles`` gives the counts where they need not be taken from ``accepted``.
    """
    vehicles = vehicles_per_accident(accepted) if vehicles is None else vehicles
    with_vehicles = accepted.join(vehicles, "id", "left")
    return with_vehicles.select(
        F.col("id").alias("id_acidente_original"),
        F.col("id_veiculo").alias("id_veiculo_original"),
        F.col("br"),
        F.col("br").alias("rodovia_original"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("data_inversa").alias("id_data"),
        location_key(F.col("uf"), F.col("latitude"), F.col("longitude")).alias("id_localidade"),
        role_key(F.col("tipo_envolvido")).alias("id_envolvido"),
        F.lit(1).cast("int").alias("qtd_registros_envolvidos"),
        F.when(F.lower(F.col("estado_fisico")).isin(*domain.FATAL_OUTCOMES), 1).otherwise(0).cast("int").alias("is_fatal"),
        F.col("total_veiculos_no_acidente").cast("bigint"),
        *[F.col(k) for k in keep],
    )


def _exclusive_running_sum(value: str, window) -> F.Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def number_lines(lines: DataFrame, file_col: str, line_col: str, copies_col: str) -> DataFrame:
    """Add ``_first_position``: the 1-based position of each line's first copy in (file, line) order.

    Lines must be distinct on (file, line) and carry their number of copies.
    Positions are built from three small running sums (over files, over
    fixed-width line buckets within a file, and over lines within a bucket),
    so no window ever holds more than one bucket of lines and the result
    does not depend on how the data is partitioned.
    """
    bucketed = lines.withColumn("_bucket", F.floor(F.col(line_col) / F.lit(NUMBERING_BUCKET)))
    buckets = bucketed.groupBy(file_col, "_bucket").agg(F.sum(copies_col).alias("_bucket_rows"))
    files = buckets.groupBy(file_col).agg(F.sum("_bucket_rows").alias("_file_rows"))
    file_offsets = files.select(
        file_col, _exclusive_running_sum("_file_rows", Window.orderBy(file_col)).alias("_file_offset")
    )
    bucket_offsets = buckets.select(
        file_col,
        "_bucket",
        _exclusive_running_sum("_bucket_rows", Window.partitionBy(file_col).orderBy("_bucket")).alias("_bucket_offset"),
    ).join(file_offsets, file_col)
    in_bucket = bucketed.withColumn(
        "_line_offset",
        _exclusive_running_sum(copies_col, Window.partitionBy(file_col, "_bucket").orderBy(line_col)),
    )
    numbered = in_bucket.join(bucket_offsets, [file_col, "_bucket"])
    return numbered.withColumn(
        "_first_position", F.col("_file_offset") + F.col("_bucket_offset") + F.col("_line_offset") + F.lit(1)
    ).drop("_bucket", "_file_offset", "_bucket_offset", "_line_offset")


def expand_copies(lines: DataFrame, copies_col: str, first_col: str, out_col: str) -> DataFrame:
    """One row per copy of each line, ``out_col`` running from the first position upwards.

    Copies are cut into chunks that are spread over tasks, so a line repeated
    very often is not expanded in one place.
    """
    chunks = lines.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(copies_col) - 1, F.lit(COPY_CHUNK).cast("bigint")))
    ).repartition("_chunk", first_col)
    first = F.col(first_col) + F.col("_chunk")
    last = F.col(first_col) + F.least(F.col("_chunk") + COPY_CHUNK, F.col(copies_col)) - 1
    return chunks.withColumn(out_col, F.explode(F.sequence(first, last))).drop("_chunk")


def cyclic_date_fact(
    accepted_with_source: DataFrame,
    start: dt.date = domain.CYCLIC_DATE_START,
    period: int = domain.CYCLIC_DATE_PERIOD,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """The fact with the legacy synthetic date: ``start + (n mod period)`` for row number n.

    Rows are numbered from 1 in (arquivo, num_linha) order.  Rows equal in
    those are copies of one line, so lines are counted and numbered by their file
    and position alone, and the rows join the result once, before the long dimension
    keys are added; only lines with copies are reduced to one row and expanded
    again.  ``stage``, when given,
    writes an intermediate table and returns it (for example
    :func:`rodostar.session.materialize`).
    """
    stage = stage or (lambda df, _label: df)
    line = [domain.SOURCE_FILE, domain.SOURCE_LINE]
    copies = accepted_with_source.groupBy(*line).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = stage(number_lines(stage(copies, "line_copies"), *line, "_copies"), "line_positions")
    placed = accepted_with_source.join(numbered, line)
    repeated = placed.where(F.col("_copies") > 1).dropDuplicates(line)
    once = placed.where(F.col("_copies") == 1).withColumn("_n", F.col("_first_position"))
    rows = once.unionByName(expand_copies(repeated, "_copies", "_first_position", "_n"))
    fact = fact_incidents(rows, keep=("_n",), vehicles=vehicles_per_accident(accepted_with_source))
    dated = fact.withColumn("id_data", F.date_add(F.lit(start), F.pmod(F.col("_n"), F.lit(period)).cast("int")))
    return dated.select(*domain.FACT_COLUMNS)


def sums_by_state(fact: DataFrame, location: DataFrame, *sums: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """``sums`` over fact rows with their ``uf``; a state may have several rows, to be added up.

    A fact that carries each row's state is grouped by it.  One that does not is
    first reduced to its locations, so that few rows join the location dimension.
    """
    if "uf" in fact.columns:
        return fact.groupBy("uf", *by).agg(*sums)
    return fact.groupBy("id_localidade", *by).agg(*sums).join(location.select("id_localidade", "uf"), "id_localidade")


def kpi_by_state(fact: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct accidents and people per cleaned state over the whole fact; NULL state is a group.

    Rows are first reduced to one per accident and state, so a state with many
    rows is combined before anything is shuffled.
    """
    people = F.sum("qtd_registros_envolvidos").alias("_people")
    return sums_by_state(fact, location, people, by=("id_acidente_original",)).groupBy("uf").agg(
        F.countDistinct("id_acidente_original").alias("total_acidentes"),
        F.sum("_people").cast("bigint").alias("total_envolvidos_afetados"),
    )


# Groups whose estimate is below this are counted exactly: far above any
# count an estimate with 1% standard error could report for under 100 ids.
EXACT_BELOW = 1000


def approx_accidents_by_state(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-state accident counts from HyperLogLog sketches, exact for small states.

    Accepted rows go straight into one sketch per state, merged map-side, so what
    is shuffled does not grow with the number of accidents.  States whose
    estimate is small are recounted exactly, which shuffles only their own rows.
    """
    approx = accepted.groupBy("uf").agg(
        F.approx_count_distinct("id", rsd).alias("_approx"), F.count(F.lit(1)).alias("total_envolvidos_afetados")
    )
    small = approx.filter(F.col("_approx") < EXACT_BELOW).select(F.col("uf").alias("_small_uf"))
    exact = (
        accepted.join(small, F.col("uf").eqNullSafe(F.col("_small_uf")), "left_semi")
        .groupBy(F.col("uf").alias("_exact_uf"))
        .agg(F.countDistinct("id").alias("_exact"))
    )
    return approx.join(exact, F.col("uf").eqNullSafe(F.col("_exact_uf")), "left").select(
        "uf",
        F.coalesce("_exact", "_approx").cast("bigint").alias("total_acidentes_aprox"),
        "total_envolvidos_afetados",
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

_FACT_COLUMNS = ", ".join(domain.FACT_COLUMNS)

DIM_LOCATION_SQL = f"WITH {_sql.MART_CTES} SELECT * FROM location"

DIM_ROLE_SQL = f"WITH {_sql.MART_CTES} SELECT * FROM role"

FACT_INCIDENTS_SQL = f"WITH {_sql.MART_CTES} SELECT {_FACT_COLUMNS} FROM fact"

KPI_BY_STATE_SQL = f"""
WITH {_sql.MART_CTES}
SELECT l.uf, count(DISTINCT f.id_acidente_original) AS total_acidentes,
       CAST(sum(f.qtd_registros_envolvidos) AS BIGINT) AS total_envolvidos_afetados
FROM fact f JOIN location l ON f.id_localidade = l.id_localidade GROUP BY l.uf
"""

CYCLIC_DATE_FACT_SQL = f"""
WITH {_sql.MART_CTES},
numbered AS (
  SELECT a.*, row_number() OVER (ORDER BY a.arquivo, a.num_linha) AS n FROM accepted a
)
SELECT f.id_acidente_original, f.id_veiculo_original, f.br, f.rodovia_original, f.latitude, f.longitude,
       CAST(DATE '2021-01-01' + CAST(n % 1825 AS INTEGER) AS DATE) AS id_data,
       f.id_localidade, f.id_envolvido, f.qtd_registros_envolvidos, f.is_fatal, f.total_veiculos_no_acidente
FROM (
  SELECT n.n, n.id AS id_acidente_original, n.id_veiculo AS id_veiculo_original, n.br, n.br AS rodovia_original,
         n.latitude, n.longitude,
         {_sql.location_key_sql('n.uf', 'n.latitude', 'n.longitude')} AS id_localidade,
         md5(coalesce(n.tipo_envolvido, 'NI')) AS id_envolvido,
         CAST(1 AS INTEGER) AS qtd_registros_envolvidos,
         CAST(CASE WHEN lower(n.estado_fisico) IN ('morto', 'óbito', 'obito') THEN 1 ELSE 0 END AS INTEGER) AS is_fatal,
         CAST(v.total_veiculos_no_acidente AS BIGINT) AS total_veiculos_no_acidente
  FROM numbered n JOIN vehicles v ON n.id = v.id
) f
"""

BUILD_STAR_MART_SQL = f"""
WITH {_sql.MART_CTES}
SELECT 'dim_calendario' AS tabela, count(*) AS linhas FROM calendar
UNION ALL SELECT 'dim_localidade', count(*) FROM location
UNION ALL SELECT 'dim_envolvido', count(*) FROM role
UNION ALL SELECT 'fato_acidentes_veiculos', count(*) FROM fact
"""
