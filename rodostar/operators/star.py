"""The dashboard's filters and the star slice every panel starts from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.operators import sql_parts as _sql
from rodostar.session import CALENDAR_MAX_ROWS, STATES_MAX_ROWS, bounded_broadcast


def resolve_states(
    states: DataFrame,
    location: DataFrame,
    regions: Sequence[str] | None = None,
    selected: Sequence[str] | None = None,
) -> DataFrame:
    """State codes that filter the dashboard, from selected regions and states.

    ``regions=None`` selects every region of the states table; an empty
    selection allows every state present in the location dimension.
    Offered states are the location's states that are allowed; with no
    explicit state selection every offered state is returned.
    """
    present = location.select("uf").where(F.col("uf").isNotNull()).distinct()
    if regions is None or len(regions) > 0:
        allowed = states
        if regions is not None:
            allowed = allowed.where(F.col("regiao").isin(*regions))
        offered = present.join(allowed.select("uf").distinct(), "uf", "left_semi")
    else:
        offered = present
    if selected:
        offered = offered.where(F.col("uf").isin(*selected))
    return offered.select("uf")


def filter_options(calendar: DataFrame, offered_states: DataFrame) -> DataFrame:
    """(dimensao, valor) rows: the years of the calendar and the offered states."""
    years = calendar.select(F.lit("ano").alias("dimensao"), F.col("ano").cast("string").alias("valor")).distinct()
    ufs = offered_states.select(F.lit("uf").alias("dimensao"), F.col("uf").alias("valor")).distinct()
    return years.unionByName(ufs).where(F.col("valor").isNotNull())


def slice_star(
    fact: DataFrame,
    location: DataFrame,
    calendar: DataFrame,
    offered_states: DataFrame,
    years: Sequence[int] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fact rows joined to location and calendar, kept where state and year are selected.

    ``carry`` names further columns of the fact to keep.

    The calendar and the offered states are small and are broadcast once their
    row counts are checked.  A fact that carries its state (``uf``) is filtered on
    it; otherwise the state comes from the location dimension, which grows with
    the data, through a join that is left to Spark.
    """
    if years is not None and len(years) == 0:
        raise ValueError("select at least one year")
    cal = calendar.select("id_data", "ano", "mes")
    if years is not None:
        chosen = sorted(int(y) for y in years)
        cal = cal.where(F.col("ano").isin(*chosen))
        # Implied by the calendar join; stated on the fact so it reaches the Parquet scan
        # and skips row groups of a fact stored in date order.
        first, last = dt.date(chosen[0], 1, 1), dt.date(chosen[-1], 12, 31)
        fact = fact.where(F.col("id_data").between(F.lit(first), F.lit(last)))
        if domain.FACT_YEAR_PARTITION in fact.columns:
            fact = fact.where(F.col(domain.FACT_YEAR_PARTITION).isin(*chosen))
    if "uf" not in fact.columns:
        fact = fact.join(location.select("id_localidade", "uf"), "id_localidade")
    offered = bounded_broadcast(offered_states.select("uf").distinct(), STATES_MAX_ROWS)
    star = fact.join(offered, "uf", "left_semi").join(bounded_broadcast(cal, CALENDAR_MAX_ROWS), "id_data")
    return star.select(
        "id_acidente_original",
        "id_veiculo_original",
        "br",
        "rodovia_original",
        "latitude",
        "longitude",
        "id_data",
        "id_localidade",
        "id_envolvido",
        "qtd_registros_envolvidos",
        "is_fatal",
        "total_veiculos_no_acidente",
        "uf",
        "ano",
        "mes",
        *carry,
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

RESOLVE_STATES_SQL = f"WITH {_sql.MART_CTES} SELECT uf FROM offered"

FILTER_OPTIONS_SQL = f"""
WITH {_sql.MART_CTES}
SELECT DISTINCT 'ano' AS dimensao, CAST(ano AS VARCHAR) AS valor FROM calendar
UNION ALL SELECT 'uf', uf FROM offered
"""

SLICE_STAR_SQL = f"WITH {_sql.MART_CTES} SELECT * FROM star"
