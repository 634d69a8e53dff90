"""Data-quality profiling of raw records: completeness, consistency, accuracy, timeliness.

Everything here reads raw text before cleansing.  Wherever several figures
come from the same rows they are computed as columns of one aggregation,
so one pass over the raw records serves them all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.session import STATES_MAX_ROWS, bounded_broadcast
from rodostar.operators import sql_parts as _sql
from rodostar.functions import (
    col_or_null,
    is_missing_raw,
    normalize_code,
    parse_count,
    parse_date,
    parse_decimal_comma,
    pct_half_up,
    trim_blank,
)

FILE = domain.SOURCE_FILE


# --- grain and keys --------------------------------------------------------


def key_cardinality(raw: DataFrame) -> DataFrame:
    """Distinct raw accident ids and vehicle ids (exact text, NULL left out) and rows."""
    return raw.agg(
        F.countDistinct("id").alias("acidentes_distintos"),
        F.countDistinct("id_veiculo").alias("veiculos_distintos"),
        F.count(F.lit(1)).alias("total_registros"),
    )


def approx_key_cardinality(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct raw accident and vehicle ids; exact row count."""
    return raw.agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("acidentes_distintos_aprox"),
        F.approx_count_distinct("id_veiculo", rsd).cast("bigint").alias("veiculos_distintos_aprox"),
        F.count(F.lit(1)).alias("total_registros"),
    )


def person_column(raw: DataFrame) -> str | None:
    """The column that holds the person id, under either of its names."""
    return next((c for c in ("pesid", "id_envolvido") if c in raw.columns), None)


def person_repetition_by_layout(files: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, and mean and largest rows per person, of every named file, each with columns of its own.

    Ids are compared as exact text, NULL being one of them.  In a file without a
    person id every row counts as a person of its own.
    """
    persons = [
        rows.select(
            F.lit(name).alias(FILE),
            F.lit(person_column(rows)).cast("string").alias("coluna_pessoa"),
            (F.col(person_column(rows)) if person_column(rows) else F.lit(None)).cast("string").alias("_pessoa"),
        )
        for name, rows in files.items()
    ]
    sizes = reduce(DataFrame.union, persons).groupBy(FILE, "coluna_pessoa", "_pessoa").agg(F.count(F.lit(1)).alias("n"))
    repeated = sizes.groupBy(FILE, "coluna_pessoa").agg(F.sum("n").alias("linhas"), F.avg("n").alias("_media"), F.max("n").alias("_maximo"))
    named = F.col("coluna_pessoa").isNotNull()
    return repeated.select(
        FILE,
        "linhas",
        "coluna_pessoa",
        F.when(named, F.col("_media")).otherwise(1.0).alias("media"),
        F.when(named, F.col("_maximo")).otherwise(1).alias("maximo"),
    )


def key_repetition(raw: DataFrame) -> DataFrame:
    """Mean and largest rows per accident id, vehicle id and person id.

    Group sizes are counted with map-side combining, so a placeholder key
    held by a large share of the rows costs no more than any other key.
    Vehicles leave out NULL and ``'0'``; NULL is a group for the others.  Some
    files name the person id ``id_envolvido``; without either column every row
    counts as a person of its own.
    """
    person = person_column(raw)
    keyed = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("acidente").alias("chave"), F.col("id").alias("valor"), F.lit(True).alias("ok")),
                F.struct(
                    F.lit("veiculo").alias("chave"),
                    F.col("id_veiculo").alias("valor"),
                    (F.col("id_veiculo").isNotNull() & (F.col("id_veiculo") != "0")).alias("ok"),
                ),
                F.struct(
                    F.lit("pessoa").alias("chave"),
                    (F.col(person) if person else F.lit(None).cast("string")).alias("valor"),
                    F.lit(person is not None).alias("ok"),
                ),
            )
        ).alias("k")
    ).select("k.*").where("ok")
    sizes = keyed.groupBy("chave", "valor").agg(F.count(F.lit(1)).alias("n"))
    repetition = sizes.groupBy("chave").agg(F.avg("n").alias("media"), F.max("n").alias("maximo"))
    if person:
        return repetition
    alone = raw.sparkSession.createDataFrame([("pessoa", 1.0, 1)], repetition.schema)
    return repetition.union(alone)


# --- completeness ----------------------------------------------------------


def _missing_counts(raw: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.count_if(is_missing_raw(col_or_null(raw, c))).alias(c) for c in columns]


def completeness(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing count and percentage of every raw text column, worst first.

    Missing is NULL, ``''`` or exactly ``'NA'``, untrimmed.  One aggregation
    counts every column; the wide row is then unpivoted.
    """
    cols = list(columns) if columns is not None else [*domain.RAW_TEXT_COLUMNS, FILE]
    return _worst_first(raw.agg(F.count(F.lit(1)).alias("_rows"), *_missing_counts(raw, cols)), cols)


def _worst_first(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = wide.unpivot(["_rows"], list(columns), "coluna", "ausentes")
    return long.select(
        "coluna",
        F.col("ausentes").cast("bigint"),
        F.coalesce(pct_half_up(F.col("ausentes"), F.col("_rows"), 2), F.lit(0.0)).alias("percentual"),
    ).orderBy(F.desc("ausentes"), "coluna")


def missing_by_file(raw: DataFrame, columns: Sequence[str] = domain.RAW_TEXT_COLUMNS) -> DataFrame:
    """Rows (``_rows``) and missing values of every column, one wide row per source file.

    Saved once, it answers both completeness panels without reading the raw records again.
    """
    return raw.groupBy(FILE).agg(F.count(F.lit(1)).alias("_rows"), *_missing_counts(raw, columns))


def completeness_of_files(counts: DataFrame) -> DataFrame:
    """:func:`completeness` of all files together, from their :func:`missing_by_file`."""
    columns = [c for c in counts.columns if c not in (FILE, "_rows")] + [FILE]
    unnamed = F.when(is_missing_raw(F.col(FILE)), F.col("_rows")).otherwise(0)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_rows", *columns)]
    return _worst_first(counts.withColumn(FILE, unnamed).agg(*totals), columns)


def most_missing_column(completeness_rows: DataFrame, exclude: Sequence[str] = ("id", "id_veiculo", "pesid")) -> DataFrame:
    """The column with the most missing values, identifiers excluded; no row if none is missing."""
    kept = completeness_rows.where(~F.col("coluna").isin(*exclude) & (F.col("ausentes") > 0))
    return kept.orderBy(F.desc("ausentes"), "coluna").limit(1)


def completeness_by_batch(raw: DataFrame, columns: Sequence[str] = domain.RAW_TEXT_COLUMNS) -> DataFrame:
    """Missing count and percentage per source file and raw column, zero rows included."""
    return completeness_per_file(missing_by_file(raw, columns))


def completeness_per_file(counts: DataFrame) -> DataFrame:
    """:func:`completeness_by_batch` from :func:`missing_by_file`."""
    columns = [c for c in counts.columns if c not in (FILE, "_rows")]
    long = counts.unpivot([FILE, "_rows"], columns, "coluna", "ausentes")
    return long.select(
        FILE,
        "coluna",
        F.col("ausentes").cast("bigint"),
        pct_half_up(F.col("ausentes"), F.col("_rows"), 2).alias("percentual"),
    )


def missing_by_year(raw: DataFrame, column: str = "idade") -> DataFrame:
    """Percentage of rows missing ``column`` per parsed accident year; unparsable dates as NULL year."""
    year = F.date_format(parse_date(F.col("data_inversa")), "yyyy")
    grouped = raw.groupBy(year.alias("ano_analise")).agg(
        F.count_if(is_missing_raw(col_or_null(raw, column))).alias("_missing"), F.count(F.lit(1)).alias("_rows")
    )
    return grouped.select("ano_analise", pct_half_up(F.col("_missing"), F.col("_rows"), 2).alias("percentual_nulo")).orderBy(
        F.asc_nulls_last("ano_analise")
    )


def missing_by_group(raw: DataFrame, column: str = "idade", by: str = "uf") -> DataFrame:
    """Percentage of rows missing ``column`` per raw value of ``by`` (exact text), worst first."""
    grouped = raw.groupBy(by).agg(
        F.count_if(is_missing_raw(col_or_null(raw, column))).alias("_missing"), F.count(F.lit(1)).alias("_rows")
    )
    return grouped.select(by, pct_half_up(F.col("_missing"), F.col("_rows"), 2).alias("percentual_nulo")).orderBy(
        F.desc("percentual_nulo"), F.asc_nulls_last(by)
    )


def completeness_trend_by_state(raw: DataFrame, column: str = "idade") -> DataFrame:
    """Missing percentage of ``column`` per cleaned state and accident year, and its change from the year before.

    The change is taken from the state's nearest earlier year with rows.  Rows
    without a readable date form a year of their own, which has no change.
    """
    grouped = raw.groupBy(normalize_code(F.col("uf")).alias("uf"), F.year(parse_date(F.col("data_inversa"))).alias("ano")).agg(
        F.count(F.lit(1)).alias("linhas"), F.count_if(is_missing_raw(col_or_null(raw, column))).alias("ausentes")
    )
    rated = grouped.withColumn("percentual_nulo", pct_half_up(F.col("ausentes"), F.col("linhas"), 2))
    before = F.lag("percentual_nulo").over(Window.partitionBy("uf", F.col("ano").isNull()).orderBy("ano"))
    return rated.withColumn("variacao", F.round(F.col("percentual_nulo") - before, 2))


# --- consistency -----------------------------------------------------------

CONSISTENCY_RULES = (
    "contadores_negativos",
    "vitima_sem_veiculo",
    "soma_feridos",
    "soma_pessoas",
    "morta_sem_mortos",
    "sem_vitima_com_vitima",
    "coordenada_fora",
)


AUDIT_COUNTERS = ("mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados", "pessoas", "feridos")


def audit_projection(raw: DataFrame) -> DataFrame:
    """Raw rows plus the parsed columns the consistency rules read.

    Adds ``_classificacao`` (lower-cased label), ``_veiculo`` (trimmed vehicle
    id), ``_latitude`` and ``_longitude`` (parsed as in cleansing) and one
    ``_<counter>`` per outcome counter (a number, 0 when absent or
    unparsable).
    """
    extra = {
        "_classificacao": F.lower(col_or_null(raw, "classificacao_acidente")),
        "_veiculo": trim_blank(col_or_null(raw, "id_veiculo")),
        "_latitude": parse_decimal_comma(col_or_null(raw, "latitude")),
        "_longitude": parse_decimal_comma(col_or_null(raw, "longitude")),
    }
    for name in AUDIT_COUNTERS:
        extra[f"_{name}"] = parse_count(col_or_null(raw, name))
    return raw.withColumns(extra)


def consistency_rules(raw: DataFrame) -> DataFrame:
    """Rows breaking each of seven cross-column rules, all counted in one aggregation.

    A rule whose source column is missing from the input reports NULL.
    """
    present = set(raw.columns)
    audit = audit_projection(raw)
    # Wide enough to add any 64-bit counters.
    c = {name: F.col(f"_{name}").cast("decimal(20,0)") for name in AUDIT_COUNTERS}
    mortos, leves, graves = c["mortos"], c["feridos_leves"], c["feridos_graves"]
    ilesos, ignorados, pessoas, feridos = c["ilesos"], c["ignorados"], c["pessoas"], c["feridos"]
    victims = mortos + leves + graves
    label, vehicle = F.col("_classificacao"), F.col("_veiculo")
    lat, lon = F.col("_latitude"), F.col("_longitude")
    lat_lo, lat_hi = domain.LATITUDE_RANGE
    lon_lo, lon_hi = domain.LONGITUDE_RANGE

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    rules: dict[str, tuple[Column, tuple[str, ...]]] = {
        "contadores_negativos": (
            F.least(mortos, leves, graves, ilesos, ignorados, pessoas) < 0,
            ("mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados", "pessoas"),
        ),
        "vitima_sem_veiculo": ((vehicle.isNull() | vehicle.isin("", "NA", "0")) & (victims > 0), ("id_veiculo", "mortos", "feridos_leves", "feridos_graves")),
        "soma_feridos": (leves + graves != feridos, ("feridos_leves", "feridos_graves", "feridos")),
        "soma_pessoas": (mortos + leves + graves + ilesos + ignorados != pessoas, ("mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados", "pessoas")),
        "morta_sem_mortos": (label.contains("morta") & (mortos == 0), ("classificacao_acidente", "mortos")),
        "sem_vitima_com_vitima": (
            (label.contains("sem vít") | label.contains("sem vit")) & (victims > 0),
            ("classificacao_acidente", "mortos", "feridos_leves", "feridos_graves"),
        ),
        "coordenada_fora": (
            flag(lat == 0) | flag(lon == 0) | flag(~lat.between(lat_lo, lat_hi)) | flag(~lon.between(lon_lo, lon_hi)),
            ("latitude", "longitude"),
        ),
    }
    aggs = []
    for name in CONSISTENCY_RULES:
        cond, sources = rules[name]
        if all(s in present for s in sources):
            aggs.append(F.count_if(flag(cond)).cast("bigint").alias(name))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(name))
    wide = audit.agg(*aggs)
    return wide.unpivot([], list(CONSISTENCY_RULES), "regra", "violacoes")


# --- accuracy --------------------------------------------------------------


def domain_violations(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Raw state values that are not a state code once trimmed and upper-cased, with row counts."""
    codes = bounded_broadcast(states.select(F.upper("uf").alias("_code")).distinct(), STATES_MAX_ROWS)
    candidates = raw.select("uf").where(F.col("uf").isNotNull())
    bad = candidates.join(codes, F.upper(trim_blank(candidates["uf"])) == codes["_code"], "left_anti")
    return bad.groupBy(F.col("uf").alias("valor")).agg(F.count(F.lit(1)).alias("linhas"))


CATEGORY_AUDIT = ("causa_acidente", "condicao_meteorologica", "fase_dia", "classificacao_acidente")


def category_cardinality(raw: DataFrame) -> DataFrame:
    """Distinct raw spellings (exact text, NULL left out) of four categorical columns."""
    from rodostar.operators.cleanse import weather

    values = {
        "causa_acidente": col_or_null(raw, "causa_acidente"),
        "condicao_meteorologica": weather(raw),
        "fase_dia": col_or_null(raw, "fase_dia"),
        "classificacao_acidente": col_or_null(raw, "classificacao_acidente"),
    }
    wide = raw.agg(*[F.countDistinct(values[c]).alias(c) for c in CATEGORY_AUDIT])
    return wide.unpivot([], list(CATEGORY_AUDIT), "coluna", "distintos")


def accident_rollup(raw: DataFrame) -> DataFrame:
    """Per raw accident id: distinct people, distinct vehicles, summed dead and injured (NULL past 64 bits).

    The person id may have either of its names; without one no people are counted.
    """
    return raw.groupBy("id").agg(
        F.countDistinct(F.col(person_column(raw)) if person_column(raw) else F.lit(None)).alias("pessoas"),
        F.countDistinct("id_veiculo").alias("veiculos"),
        F.sum(parse_count(F.col("mortos")).cast("decimal(20,0)")).try_cast("bigint").alias("mortos"),
        F.sum(parse_count(F.col("feridos_graves")).cast("decimal(20,0)")).try_cast("bigint").alias("feridos_graves"),
        F.sum(parse_count(F.col("feridos_leves")).cast("decimal(20,0)")).try_cast("bigint").alias("feridos_leves"),
    )


def has_victim() -> Column:
    return F.col("mortos") + F.col("feridos_graves") + F.col("feridos_leves") > 0


def severity_ratio_columns() -> list[Column]:
    """Dead/slight, dead/serious and serious/slight of a rollup row; NULL on a zero divisor."""

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))

    return [
        ratio("mortos", "feridos_leves").alias("mortos_por_leves"),
        ratio("mortos", "feridos_graves").alias("mortos_por_graves"),
        ratio("feridos_graves", "feridos_leves").alias("graves_por_leves"),
    ]


def severity_ratios(rollup: DataFrame) -> DataFrame:
    """The severity ratios of every accident with a victim."""
    return rollup.where(has_victim()).select("id", *severity_ratio_columns())


# --- timeliness ------------------------------------------------------------


def invalid_dates(raw: DataFrame) -> DataFrame:
    """Rows whose date is missing or not a real date in an accepted layout, and all rows."""
    d = parse_date(F.col("data_inversa"))
    return raw.agg(F.count_if(d.isNull()).alias("invalidas"), F.count(F.lit(1)).alias("total"))


def date_coverage(raw: DataFrame) -> DataFrame:
    """Earliest and latest parsed date."""
    d = parse_date(F.col("data_inversa"))
    return raw.agg(F.min(d).alias("primeira"), F.max(d).alias("ultima"))


def future_dates(raw: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Raw date texts parsed after ``as_of``, with their row counts."""
    d = parse_date(F.col("data_inversa"))
    return raw.where(d > F.lit(as_of)).groupBy("data_inversa").agg(F.count(F.lit(1)).alias("linhas"))


# Days of one generated chunk when enumerating a date span.
DAY_CHUNK = 4096


def calendar_gaps(raw: DataFrame) -> DataFrame:
    """Days between the first and last parsed date on which no raw row exists.

    The span is enumerated in chunks spread over tasks, so a typed year far
    in the future stretches the work without piling it on one task.
    """
    dates = raw.select(parse_date(F.col("data_inversa")).alias("dia")).where(F.col("dia").isNotNull())
    present = dates.distinct()
    bounds = present.agg(F.min("dia").alias("_lo"), F.max("dia").alias("_hi")).where(F.col("_lo") < F.col("_hi"))
    span = bounds.select("_lo", F.datediff("_hi", "_lo").alias("_n"))
    chunks = span.select(
        "_lo", "_n", F.explode(F.sequence(F.lit(0), F.col("_n"), F.lit(DAY_CHUNK))).alias("_start")
    ).repartition("_start")
    days = chunks.select(
        F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + DAY_CHUNK - 1, F.col("_n")))).alias("_k"), "_lo"
    ).select(F.date_add(F.col("_lo"), F.col("_k")).alias("dia"))
    return days.join(present, "dia", "left_anti")


def monthly_volume(raw: DataFrame) -> DataFrame:
    """Rows per 'yyyy-MM' of the parsed date, unparsable dates left out, in time order."""
    d = parse_date(F.col("data_inversa"))
    return (
        raw.where(d.isNotNull())
        .groupBy(F.date_format(d, "yyyy-MM").alias("ano_mes"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .orderBy("ano_mes")
    )


# --- per source file -------------------------------------------------------


def batch_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per source file plus a total row with a NULL file name."""
    return raw.rollup(FILE).agg(F.count(F.lit(1)).alias("linhas")).orderBy(F.asc_nulls_last(FILE))


def schema_drift_by_batch(raw: DataFrame) -> DataFrame:
    """Per file: which weather spelling and which optional counters the file carries."""
    old, new = domain.WEATHER_SPELLINGS
    grouped = raw.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(col_or_null(raw, old)).alias("com_metereologica"),
        F.count(col_or_null(raw, new)).alias("com_meteorologica"),
        F.count(col_or_null(raw, "pessoas")).alias("com_pessoas"),
        F.count(col_or_null(raw, "feridos")).alias("com_feridos"),
    )
    return grouped.withColumn(
        "coluna_clima",
        F.when(F.col("com_metereologica") > 0, F.lit(old)).when(F.col("com_meteorologica") > 0, F.lit(new)),
    ).orderBy(FILE)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row, each written with its length in front; equal rows alone share it."""

    def part(name: str, kind: str) -> Column:
        text = (F.unix_micros(name) if kind == "timestamp" else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(part(*column) for column in df.dtypes)), 256))


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows (every column, NULLs equal) and repeated rows.

    Rows are compared by their digests, so no more than those is shuffled.
    """
    copies = raw.select(FILE, row_digest(raw).alias("_row")).groupBy(FILE, "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy(FILE).agg(
        F.sum("_n").cast("bigint").alias("linhas"), F.count(F.lit(1)).alias("linhas_distintas")
    )
    return per_file.withColumn("repetidas", F.col("linhas") - F.col("linhas_distintas")).orderBy(FILE)


def late_records_by_batch(raw: DataFrame) -> DataFrame:
    """Per file: rows dated in an earlier or later year than the file's own, and unparsable dates."""
    file_year = F.regexp_extract(F.col(FILE), r"(\d{4})\.csv$", 1).try_cast("int")
    d = parse_date(F.col("data_inversa"))
    tagged = raw.select(FILE, file_year.alias("ano_arquivo"), F.year(d).alias("_ano"))
    return (
        tagged.groupBy(FILE, "ano_arquivo")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(F.col("_ano") < F.col("ano_arquivo")).alias("atrasadas"),
            F.count_if(F.col("_ano") > F.col("ano_arquivo")).alias("adiantadas"),
            F.count_if(F.col("_ano").isNull()).alias("sem_data"),
        )
        .orderBy(FILE)
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

KEY_CARDINALITY_SQL = """
SELECT count(DISTINCT id) AS acidentes_distintos, count(DISTINCT id_veiculo) AS veiculos_distintos,
       count(*) AS total_registros
FROM envolvidos_brutos
"""

KEY_REPETITION_SQL = """
WITH sizes AS (
  SELECT 'acidente' AS chave, id AS valor, count(*) AS n FROM envolvidos_brutos GROUP BY id
  UNION ALL
  SELECT 'veiculo', id_veiculo, count(*) FROM envolvidos_brutos
  WHERE id_veiculo IS NOT NULL AND id_veiculo <> '0' GROUP BY id_veiculo
  UNION ALL
  SELECT 'pessoa', pesid, count(*) FROM envolvidos_brutos GROUP BY pesid
)
SELECT chave, avg(n) AS media, max(n) AS maximo FROM sizes GROUP BY chave
"""


def _missing(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('', 'NA'))"


COMPLETENESS_SQL = (
    "SELECT coluna, CAST(ausentes AS BIGINT) AS ausentes, "
    + _sql.pct_sql("ausentes", "linhas", 2)
    + " AS percentual FROM ("
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS coluna, {_missing(c)} AS ausentes, count(*) AS linhas FROM envolvidos_brutos"
        for c in (*domain.RAW_TEXT_COLUMNS, FILE)
    )
    + ") ORDER BY ausentes DESC, coluna"
)

MOST_MISSING_COLUMN_SQL = (
    f"SELECT * FROM ({COMPLETENESS_SQL}) WHERE coluna NOT IN ('id', 'id_veiculo', 'pesid') AND ausentes > 0 "
    "ORDER BY ausentes DESC, coluna LIMIT 1"
)

COMPLETENESS_BY_BATCH_SQL = (
    f"SELECT {FILE}, coluna, CAST(ausentes AS BIGINT) AS ausentes, "
    + _sql.pct_sql("ausentes", "linhas", 2)
    + " AS percentual FROM ("
    + "\nUNION ALL ".join(
        f"SELECT {FILE}, '{c}' AS coluna, {_missing(c)} AS ausentes, count(*) AS linhas FROM envolvidos_brutos GROUP BY {FILE}"
        for c in domain.RAW_TEXT_COLUMNS
    )
    + ")"
)

MISSING_BY_YEAR_SQL = f"""
SELECT ano_analise, {_sql.pct_sql('m', 'n', 2)} AS percentual_nulo FROM (
  SELECT strftime({_sql.date_sql('data_inversa')}, '%Y') AS ano_analise, {_missing('idade')} AS m, count(*) AS n
  FROM envolvidos_brutos GROUP BY 1
) ORDER BY ano_analise NULLS LAST
"""

MISSING_BY_GROUP_SQL = f"""
SELECT uf, {_sql.pct_sql('m', 'n', 2)} AS percentual_nulo FROM (
  SELECT uf, {_missing('idade')} AS m, count(*) AS n FROM envolvidos_brutos GROUP BY uf
) ORDER BY percentual_nulo DESC, uf NULLS LAST
"""

CONSISTENCY_RULES_SQL = f"""
WITH c AS (
  SELECT {_sql.count_sql('mortos')} AS mortos, {_sql.count_sql('feridos_leves')} AS leves,
         {_sql.count_sql('feridos_graves')} AS graves, {_sql.count_sql('ilesos')} AS ilesos,
         {_sql.count_sql('ignorados')} AS ignorados, {_sql.count_sql('pessoas')} AS pessoas,
         {_sql.count_sql('feridos')} AS feridos, lower(classificacao_acidente) AS cls,
         {_sql.trim_sql('id_veiculo')} AS veiculo,
         {_sql.coordinate_sql('latitude')} AS lat, {_sql.coordinate_sql('longitude')} AS lon
  FROM envolvidos_brutos
), v AS (SELECT *, mortos + leves + graves AS vitimas FROM c)
SELECT regra, CAST(violacoes AS BIGINT) AS violacoes FROM (
  SELECT 'contadores_negativos' AS regra, count(*) FILTER (WHERE least(mortos, leves, graves, ilesos, ignorados, pessoas) < 0) AS violacoes FROM v
  UNION ALL SELECT 'vitima_sem_veiculo', count(*) FILTER (WHERE (veiculo IS NULL OR veiculo IN ('', 'NA', '0')) AND vitimas > 0) FROM v
  UNION ALL SELECT 'soma_feridos', count(*) FILTER (WHERE leves + graves <> feridos) FROM v
  UNION ALL SELECT 'soma_pessoas', count(*) FILTER (WHERE mortos + leves + graves + ilesos + ignorados <> pessoas) FROM v
  UNION ALL SELECT 'morta_sem_mortos', count(*) FILTER (WHERE cls LIKE '%morta%' AND mortos = 0) FROM v
  UNION ALL SELECT 'sem_vitima_com_vitima', count(*) FILTER (WHERE (cls LIKE '%sem vít%' OR cls LIKE '%sem vit%') AND vitimas > 0) FROM v
  UNION ALL SELECT 'coordenada_fora', count(*) FILTER (WHERE coalesce(lat = 0, false) OR coalesce(lon = 0, false)
      OR coalesce(lat NOT BETWEEN -34 AND 6, false) OR coalesce(lon NOT BETWEEN -74 AND -34, false)) FROM v
)
"""

DOMAIN_VIOLATIONS_SQL = f"""
SELECT uf AS valor, count(*) AS linhas FROM envolvidos_brutos
WHERE uf IS NOT NULL AND upper({_sql.trim_sql('uf')}) NOT IN (SELECT upper(uf) FROM unidades_federativas)
GROUP BY uf
"""

CATEGORY_CARDINALITY_SQL = """
SELECT 'causa_acidente' AS coluna, count(DISTINCT causa_acidente) AS distintos FROM envolvidos_brutos
UNION ALL SELECT 'condicao_meteorologica', count(DISTINCT coalesce(condicao_metereologica, condicao_meteorologica)) FROM envolvidos_brutos
UNION ALL SELECT 'fase_dia', count(DISTINCT fase_dia) FROM envolvidos_brutos
UNION ALL SELECT 'classificacao_acidente', count(DISTINCT classificacao_acidente) FROM envolvidos_brutos
"""

ACCIDENT_ROLLUP_SQL = f"""
SELECT id, count(DISTINCT pesid) AS pessoas, count(DISTINCT id_veiculo) AS veiculos,
       CAST(sum({_sql.count_sql('mortos')}) AS BIGINT) AS mortos,
       CAST(sum({_sql.count_sql('feridos_graves')}) AS BIGINT) AS feridos_graves,
       CAST(sum({_sql.count_sql('feridos_leves')}) AS BIGINT) AS feridos_leves
FROM envolvidos_brutos GROUP BY id
"""

SEVERITY_RATIOS_SQL = f"""
SELECT id,
  CASE WHEN feridos_leves > 0 THEN CAST(mortos AS DOUBLE) / feridos_leves END AS mortos_por_leves,
  CASE WHEN feridos_graves > 0 THEN CAST(mortos AS DOUBLE) / feridos_graves END AS mortos_por_graves,
  CASE WHEN feridos_leves > 0 THEN CAST(feridos_graves AS DOUBLE) / feridos_leves END AS graves_por_leves
FROM ({ACCIDENT_ROLLUP_SQL}) WHERE mortos + feridos_graves + feridos_leves > 0
"""

INVALID_DATES_SQL = f"""
SELECT count(*) FILTER (WHERE {_sql.date_sql('data_inversa')} IS NULL) AS invalidas, count(*) AS total FROM envolvidos_brutos
"""

DATE_COVERAGE_SQL = f"""
SELECT min({_sql.date_sql('data_inversa')}) AS primeira, max({_sql.date_sql('data_inversa')}) AS ultima FROM envolvidos_brutos
"""

FUTURE_DATES_SQL = f"""
SELECT data_inversa, count(*) AS linhas FROM envolvidos_brutos
WHERE {_sql.date_sql('data_inversa')} > DATE '2026-01-01' GROUP BY data_inversa
"""

CALENDAR_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {_sql.date_sql('data_inversa')} AS dia FROM envolvidos_brutos WHERE {_sql.date_sql('data_inversa')} IS NOT NULL),
b AS (SELECT min(dia) AS lo, max(dia) AS hi FROM d)
SELECT CAST(g AS DATE) AS dia FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g)
WHERE b.lo < b.hi AND CAST(g AS DATE) NOT IN (SELECT dia FROM d)
"""

MONTHLY_VOLUME_SQL = f"""
SELECT strftime({_sql.date_sql('data_inversa')}, '%Y-%m') AS ano_mes, count(*) AS linhas FROM envolvidos_brutos
WHERE {_sql.date_sql('data_inversa')} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

BATCH_ROW_COUNTS_SQL = f"""
SELECT {FILE}, count(*) AS linhas FROM envolvidos_brutos GROUP BY {FILE}
UNION ALL SELECT NULL, count(*) FROM envolvidos_brutos
"""

SCHEMA_DRIFT_BY_BATCH_SQL = f"""
SELECT {FILE}, count(*) AS linhas, count(condicao_metereologica) AS com_metereologica,
       count(condicao_meteorologica) AS com_meteorologica, count(pessoas) AS com_pessoas, count(feridos) AS com_feridos,
       CASE WHEN count(condicao_metereologica) > 0 THEN 'condicao_metereologica'
            WHEN count(condicao_meteorologica) > 0 THEN 'condicao_meteorologica' END AS coluna_clima
FROM envolvidos_brutos GROUP BY {FILE} ORDER BY {FILE}
"""

DUPLICATE_RAW_ROWS_SQL = f"""
SELECT {FILE}, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS linhas_distintas, CAST(sum(n) - count(*) AS BIGINT) AS repetidas
FROM (SELECT *, count(*) AS n FROM envolvidos_brutos GROUP BY ALL) GROUP BY {FILE} ORDER BY {FILE}
"""

LATE_RECORDS_BY_BATCH_SQL = f"""
WITH t AS (
  SELECT {FILE}, TRY_CAST(regexp_extract({FILE}, '(\\d{{4}})\\.csv$', 1) AS INTEGER) AS ano_arquivo,
         year({_sql.date_sql('data_inversa')}) AS ano FROM envolvidos_brutos
)
SELECT {FILE}, ano_arquivo, count(*) AS linhas, count(*) FILTER (WHERE ano < ano_arquivo) AS atrasadas,
       count(*) FILTER (WHERE ano > ano_arquivo) AS adiantadas, count(*) FILTER (WHERE ano IS NULL) AS sem_data
FROM t GROUP BY {FILE}, ano_arquivo ORDER BY {FILE}
"""
