"""Building blocks of the SQL restatements (DuckDB dialect) of the cleansing rules.

They restate, expression by expression, what :mod:`rodostar.functions`
computes, so a query can be checked against an engine that shares no code
with Spark.  The tables are read under their own names.
"""

from __future__ import annotations

from rodostar import domain

BLANKS = "' ' || chr(160)"
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PLAIN_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def trim_sql(x: str) -> str:
    return f"trim({x}, {BLANKS})"


def missing_raw_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ('', 'NA'))"


def missing_to_null_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN {t} NOT IN ('', 'NA') THEN {t} END)"


def integer_sql(x: str, to_type: str = "BIGINT") -> str:
    t = trim_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 0) AS {to_type}) END)"
    )


def counter_sql(x: str) -> str:
    return f"CAST(coalesce({integer_sql(x, 'INTEGER')}, 0) AS BIGINT)"


def count_sql(x: str) -> str:
    return f"coalesce({integer_sql(x, 'BIGINT')}, 0)"


def coordinate_sql(x: str) -> str:
    t = f"replace({missing_to_null_sql(x)}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def category_sql(x: str) -> str:
    return f"lower({trim_sql(f'(CASE WHEN {missing_raw_sql(x)} THEN ' + repr(domain.CATEGORY_PLACEHOLDER) + f' ELSE {x} END)')})"


def date_sql(x: str) -> str:
    return (
        f"CAST(coalesce(try_strptime({x}, '%Y-%m-%d'), try_strptime({x}, '%Y/%m/%d'), "
        f"try_strptime({x}, '%d/%m/%Y')) AS DATE)"
    )


def identifier_sql(x: str) -> str:
    return f"coalesce({missing_to_null_sql(x)}, '0')"


def pct_sql(num: str, den: str, digits: int) -> str:
    """num * 100 / den rounded half up in integer arithmetic; NULL when den is 0."""
    scale = 10**digits
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST((2 * abs({n}) * {100 * scale} + {d}) // (2 * {d}) AS DOUBLE) "
        f"* sign({n}) / {float(scale)} END)"
    )


def ratio_sql(num: str, den: str, digits: int) -> str:
    scale = 10**digits
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return f"(CASE WHEN {d} <> 0 THEN CAST((2 * {n} * {scale} + {d}) // (2 * {d}) AS DOUBLE) / {float(scale)} END)"


def double_text_sql(x: str) -> str:
    return f"CAST((CASE WHEN {x} = 0 THEN 0.0 ELSE {x} END) AS VARCHAR)"


def location_key_sql(uf: str, lat: str, lon: str) -> str:
    return (
        f"md5(concat_ws('_', coalesce({uf}, 'NI'), coalesce({double_text_sql(lat)}, '0'), "
        f"coalesce({double_text_sql(lon)}, '0')))"
    )


CLEANED_SELECT = f"""
SELECT
  {integer_sql('id')} AS id,
  {identifier_sql('id_veiculo')} AS id_veiculo,
  {identifier_sql('pesid')} AS pesid,
  {date_sql('data_inversa')} AS data_inversa,
  lower({trim_sql('uf')}) AS uf,
  coalesce(CAST({integer_sql('br')} AS VARCHAR), '0') AS br,
  {coordinate_sql('latitude')} AS latitude,
  {coordinate_sql('longitude')} AS longitude,
  {category_sql('causa_acidente')} AS causa_acidente,
  {category_sql('classificacao_acidente')} AS classificacao_acidente,
  {category_sql('coalesce(condicao_metereologica, condicao_meteorologica)')} AS condicao_meteorologica,
  {category_sql('fase_dia')} AS fase_dia,
  {category_sql('sexo')} AS sexo,
  {category_sql('estado_fisico')} AS estado_fisico,
  {category_sql('tipo_envolvido')} AS tipo_envolvido,
  {counter_sql('idade')} AS idade,
  {counter_sql('mortos')} AS mortos,
  {counter_sql('feridos_leves')} AS feridos_leves,
  {counter_sql('feridos_graves')} AS feridos_graves,
  {counter_sql('ilesos')} AS ilesos,
  {counter_sql('ignorados')} AS ignorados,
  arquivo, num_linha
FROM envolvidos_brutos
"""

TRUSTED_LIST = ", ".join(domain.TRUSTED_NAMES)

# CTEs shared by the mart and dashboard restatements: cleaned, accepted,
# fact, location, role, calendar, offered states and the default star.
MART_CTES = f"""
cleaned AS ({CLEANED_SELECT}),
accepted AS (SELECT * FROM cleaned WHERE id IS NOT NULL AND data_inversa IS NOT NULL),
vehicles AS (SELECT id, count(DISTINCT id_veiculo) AS total_veiculos_no_acidente FROM accepted GROUP BY id),
fact AS (
  SELECT a.id AS id_acidente_original, a.id_veiculo AS id_veiculo_original, a.br, a.br AS rodovia_original,
         a.latitude, a.longitude, a.data_inversa AS id_data,
         {location_key_sql('a.uf', 'a.latitude', 'a.longitude')} AS id_localidade,
         md5(coalesce(a.tipo_envolvido, 'NI')) AS id_envolvido,
         CAST(1 AS INTEGER) AS qtd_registros_envolvidos,
         CAST(CASE WHEN lower(a.estado_fisico) IN ('morto', 'óbito', 'obito') THEN 1 ELSE 0 END AS INTEGER) AS is_fatal,
         CAST(v.total_veiculos_no_acidente AS BIGINT) AS total_veiculos_no_acidente
  FROM accepted a JOIN vehicles v ON a.id = v.id
),
location AS (
  SELECT {location_key_sql('uf', 'latitude', 'longitude')} AS id_localidade, uf, latitude, longitude
  FROM (SELECT DISTINCT uf, CASE WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
               CASE WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude FROM accepted)
),
role AS (SELECT md5(coalesce(tipo_envolvido, 'NI')) AS id_envolvido, tipo_envolvido FROM (SELECT DISTINCT tipo_envolvido FROM accepted)),
calendar AS (
  SELECT CAST(d AS DATE) AS id_data, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
         lpad(CAST(month(d) AS VARCHAR), 2, '0') || '/' || CAST(year(d) AS VARCHAR) AS mes_ano,
         CAST(dayofweek(d) AS INTEGER) AS dia_da_semana,
         ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1] AS nome_dia_semana
  FROM generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
),
offered AS (
  SELECT DISTINCT uf FROM location WHERE uf IN (SELECT uf FROM unidades_federativas)
),
star AS (
  SELECT f.*, l.uf, c.ano, c.mes
  FROM fact f JOIN location l ON f.id_localidade = l.id_localidade JOIN calendar c ON f.id_data = c.id_data
  WHERE l.uf IN (SELECT uf FROM offered)
)
"""
