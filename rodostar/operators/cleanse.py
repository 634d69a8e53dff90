"""Raw person rows to the typed trusted table, with a quarantine and a data contract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.session import STATES_MAX_ROWS, bounded_broadcast
from rodostar.operators import sql_parts as _sql
from rodostar.functions import (
    col_or_null,
    normalize_category,
    normalize_code,
    normalize_identifier,
    normalize_numeric_code,
    parse_counter,
    parse_date,
    parse_decimal_comma,
    parse_id,
)

ACCEPTED = "_aceita"


def weather(df: DataFrame) -> Column:
    """The weather text of a row: the older spelling when present, else the newer one."""
    return F.coalesce(*[col_or_null(df, name) for name in domain.WEATHER_SPELLINGS])


def clean_columns(df: DataFrame) -> list[Column]:
    """The 21 trusted columns as expressions over raw text; absent raw columns read as NULL."""

    def raw(name: str) -> Column:
        return col_or_null(df, name)

    cols: dict[str, Column] = {
        "id": parse_id(raw("id")),
        "id_veiculo": normalize_identifier(raw("id_veiculo")),
        "pesid": normalize_identifier(raw("pesid")),
        "data_inversa": parse_date(raw("data_inversa")),
        "uf": normalize_code(raw("uf")),
        "br": normalize_numeric_code(raw("br")),
        "latitude": parse_decimal_comma(raw("latitude")),
        "longitude": parse_decimal_comma(raw("longitude")),
    }
    for name in domain.CATEGORY_COLUMNS:
        source = weather(df) if name == "condicao_meteorologica" else raw(name)
        cols[name] = normalize_category(source)
    for name in domain.COUNTER_COLUMNS:
        cols[name] = parse_counter(raw(name))
    return [cols[name].cast(dtype).alias(name) for name, dtype in domain.TRUSTED_COLUMNS]


def clean_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean every raw row into the 21 trusted columns (one projection, no row dropped).

    ``keep`` carries extra raw columns through, such as the source file and
    line, for jobs that need to order or trace rows.
    """
    return raw.select(*clean_columns(raw), *[F.col(k) for k in keep])


def is_accepted(cleaned: DataFrame) -> Column:
    """A cleaned row is accepted when both its accident id and its date parsed."""
    return F.col("id").isNotNull() & F.col("data_inversa").isNotNull()


def accepted_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows whose id and date parsed, repeats kept."""
    cleaned = clean_records(raw, keep)
    return cleaned.filter(is_accepted(cleaned))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows whose id or date failed to parse, with the fixed quarantine reason."""
    cleaned = clean_records(raw)
    return cleaned.filter(~is_accepted(cleaned)).withColumn(
        domain.QUARANTINE_REASON_COLUMN, F.lit(domain.QUARANTINE_REASON)
    )


def run_stats_columns(accepted_flag: Column) -> list[Column]:
    """Aggregates of a cleansing run: read, accepted, quarantined and parse failures."""
    rejected = F.count_if(~accepted_flag)
    return [
        F.count(F.lit(1)).alias("total_lidos"),
        F.count_if(accepted_flag).alias("total_aprovados"),
        rejected.alias("total_quarentena"),
        rejected.alias("quarentena_temporalidade"),
    ]


def run_stats(raw: DataFrame) -> DataFrame:
    """One row with the counts of a cleansing run; read = accepted + quarantined."""
    cleaned = clean_records(raw)
    return cleaned.agg(*run_stats_columns(is_accepted(cleaned)))


# --- data contract ---------------------------------------------------------

KNOWN_STATE = "_uf_conhecida"


@dataclass(frozen=True)
class Check:
    """One contract rule on one column, as a predicate that is true on a failing row."""

    column: str
    rule: str
    fails: Column


def contract_checks() -> list[Check]:
    """The 26 checks of the trusted contract, in column order.

    The state check reads the flag ``_uf_conhecida`` set by
    :func:`with_known_state`, so the 27 codes come from the states table.
    """
    checks: list[Check] = []
    for name, _ in domain.TRUSTED_COLUMNS:
        if name not in domain.NULLABLE_TRUSTED:
            checks.append(Check(name, "not_null", F.col(name).isNull()))
        if name == "uf":
            checks.append(Check(name, "in_states", ~F.coalesce(F.col(KNOWN_STATE), F.lit(False))))
        if name in domain.COUNTER_COLUMNS:
            checks.append(Check(name, "non_negative", F.coalesce(F.col(name) < 0, F.lit(False))))
    return checks


def with_known_state(cleaned: DataFrame, states: DataFrame) -> DataFrame:
    """Flag rows whose cleaned state is one of the codes of the states table.

    The states table is the fixed list of federative units, so it is
    broadcast; the flag comes from a left join and never drops a row.
    """
    codes = states.select(F.col("uf").alias("_uf_code")).distinct().withColumn(KNOWN_STATE, F.lit(True))
    joined = cleaned.join(bounded_broadcast(codes, STATES_MAX_ROWS), cleaned["uf"] == codes["_uf_code"], "left")
    return joined.drop("_uf_code")


def check_columns(checks: list[Check]) -> list[Column]:
    """One failure count per check, named ``<column>|<rule>``."""
    return [F.count_if(c.fails).alias(f"{c.column}|{c.rule}") for c in checks]


def unpivot_checks(wide: DataFrame, checks: list[Check]) -> DataFrame:
    """Turn one row of ``<column>|<rule>`` counts into (coluna, regra, falhas) rows."""
    pairs = ", ".join(f"'{c.column}', '{c.rule}', `{c.column}|{c.rule}`" for c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {pairs}) as (coluna, regra, falhas)").select(
        "coluna", "regra", F.col("falhas").cast("bigint")
    )


def validate_contract(accepted: DataFrame, states: DataFrame) -> DataFrame:
    """Failures per (coluna, regra) of the accepted rows: always all 26 rows, zeros included.

    The column set and types are checked first, from the schema alone.
    """
    problems = schema_problems(accepted)
    if problems:
        raise ValueError("accepted rows do not have the trusted columns: " + "; ".join(problems))
    checks = contract_checks()
    flagged = with_known_state(accepted, states)
    return unpivot_checks(flagged.agg(*check_columns(checks)), checks)


def schema_problems(df: DataFrame) -> list[str]:
    """Columns of the trusted contract that are absent or of another type."""
    actual = dict(df.dtypes)
    problems = []
    for name, dtype in domain.TRUSTED_COLUMNS:
        if name not in actual:
            problems.append(f"{name}: missing")
        elif actual[name] != dtype:
            problems.append(f"{name}: {actual[name]} instead of {dtype}")
    return problems


# --- SQL restatements (DuckDB) ---------------------------------------------


ACCEPTED_ROWS_SQL = f"WITH cleaned AS ({_sql.CLEANED_SELECT}) SELECT {_sql.TRUSTED_LIST} FROM cleaned WHERE id IS NOT NULL AND data_inversa IS NOT NULL"

QUARANTINE_ROWS_SQL = (
    f"WITH cleaned AS ({_sql.CLEANED_SELECT}) SELECT {_sql.TRUSTED_LIST}, "
    f"'{domain.QUARANTINE_REASON}' AS {domain.QUARANTINE_REASON_COLUMN} "
    "FROM cleaned WHERE id IS NULL OR data_inversa IS NULL"
)

RUN_STATS_SQL = f"""
WITH cleaned AS ({_sql.CLEANED_SELECT})
SELECT count(*) AS total_lidos,
       count(*) FILTER (WHERE id IS NOT NULL AND data_inversa IS NOT NULL) AS total_aprovados,
       count(*) FILTER (WHERE id IS NULL OR data_inversa IS NULL) AS total_quarentena,
       count(*) FILTER (WHERE id IS NULL OR data_inversa IS NULL) AS quarentena_temporalidade
FROM cleaned
"""


def _contract_sql() -> str:
    parts = []
    for name, _ in domain.TRUSTED_COLUMNS:
        if name not in domain.NULLABLE_TRUSTED:
            parts.append(f"SELECT '{name}' AS coluna, 'not_null' AS regra, count(*) FILTER (WHERE {name} IS NULL) AS falhas FROM accepted")
        if name == "uf":
            parts.append(
                "SELECT 'uf', 'in_states', count(*) FILTER (WHERE uf IS NULL OR uf NOT IN (SELECT uf FROM unidades_federativas)) FROM accepted"
            )
        if name in domain.COUNTER_COLUMNS:
            parts.append(f"SELECT '{name}', 'non_negative', count(*) FILTER (WHERE {name} < 0) FROM accepted")
    union = "\nUNION ALL ".join(parts)
    return (
        f"WITH cleaned AS ({_sql.CLEANED_SELECT}), accepted AS (SELECT * FROM cleaned WHERE id IS NOT NULL AND data_inversa IS NOT NULL) "
        f"SELECT coluna, regra, CAST(falhas AS BIGINT) AS falhas FROM ({union})"
    )


CONTRACT_FAILURES_SQL = _contract_sql()
