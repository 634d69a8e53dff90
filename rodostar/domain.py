"""Fixed vocabulary of the road-incident domain.

Values here must match the published feed and the reports built on it;
they are stated once and used by every job.
"""

from __future__ import annotations

import datetime as dt

# Table names as landed next to each other in one folder.
RAW_TABLE = "envolvidos_brutos"
ARCHIVE_TABLE = "arquivos_zip"
STATE_TABLE = "unidades_federativas"

# Text that stands for "no value" in the raw files (besides SQL NULL).
MISSING_TOKENS = ("", "NA")

# Characters removed at both ends when trimming raw text: space and no-break space.
TRIM_CHARS = " \u00a0"

# Placeholder written for missing vehicle and person ids.
ID_PLACEHOLDER = "0"

# Placeholder written for missing categories.
CATEGORY_PLACEHOLDER = "nao_informado"

# Reason attached to every quarantined row.
QUARANTINE_REASON = "Falha critica de parsing: ID ou Data ausentes/corrompidos"

# Accepted date layouts, tried in this order.
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "d/M/yyyy")

# Cleaned physical outcomes that mean the person died.
FATAL_OUTCOMES = ("morto", "óbito", "obito")

# Calendar covered by the mart.
CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Period of the legacy synthetic date: 2021-01-01 plus (row number mod 1825) days.
CYCLIC_DATE_START = dt.date(2021, 1, 1)
CYCLIC_DATE_PERIOD = 1825

# Weekday names from Sunday (0) to Saturday (6).
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)

# Month abbreviations from January to December.
MONTH_NAMES = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Severity labels of the dashboard.
SEVERITY_FATAL = "Fatal (Óbito)"
SEVERITY_NON_FATAL = "Não Fatal (Ferido/Ileso)"

# Roles left out of the per-role fatality figures.
UNKNOWN_ROLE = "nao_informado"
WITNESS_ROLE = "testemunha"

# Bounding box of Brazil used by the coordinate rule: latitude and longitude ranges.
LATITUDE_RANGE = (-34.0, 6.0)
LONGITUDE_RANGE = (-74.0, -34.0)

# Default state compared with the whole country in the executive report.
SEGMENT_STATE = "ma"
SEGMENT_LABEL = "Maranhão"
NATIONAL_LABEL = "Brasil (média nacional)"

# Raw text columns from id to uop, in file order.
RAW_TEXT_COLUMNS = (
    "id", "pesid", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia", "sentido_via",
    "condicao_metereologica", "condicao_meteorologica", "tipo_pista", "tracado_via", "uso_solo",
    "id_veiculo", "tipo_veiculo", "marca", "ano_fabricacao_veiculo", "tipo_envolvido",
    "estado_fisico", "idade", "sexo", "ilesos", "feridos_leves", "feridos_graves", "mortos",
    "ignorados", "pessoas", "feridos", "latitude", "longitude", "regional", "delegacia", "uop",
)

# Source bookkeeping columns of the raw table.
SOURCE_FILE = "arquivo"
SOURCE_LINE = "num_linha"
RECEIVED_AT = "recebido_em"

# The two spellings of the weather column, in order of preference.
WEATHER_SPELLINGS = ("condicao_metereologica", "condicao_meteorologica")

# Categorical columns of the trusted table.
CATEGORY_COLUMNS = (
    "causa_acidente", "classificacao_acidente", "condicao_meteorologica", "fase_dia",
    "sexo", "estado_fisico", "tipo_envolvido",
)

# Integer counters of the trusted table.
COUNTER_COLUMNS = ("idade", "mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados")

# Trusted table: column names and Spark SQL types, in order.
TRUSTED_COLUMNS = (
    ("id", "bigint"),
    ("id_veiculo", "string"),
    ("pesid", "string"),
    ("data_inversa", "date"),
    ("uf", "string"),
    ("br", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("causa_acidente", "string"),
    ("classificacao_acidente", "string"),
    ("condicao_meteorologica", "string"),
    ("fase_dia", "string"),
    ("sexo", "string"),
    ("estado_fisico", "string"),
    ("tipo_envolvido", "string"),
    ("idade", "bigint"),
    ("mortos", "bigint"),
    ("feridos_leves", "bigint"),
    ("feridos_graves", "bigint"),
    ("ilesos", "bigint"),
    ("ignorados", "bigint"),
)
TRUSTED_NAMES = tuple(name for name, _ in TRUSTED_COLUMNS)
NULLABLE_TRUSTED = ("latitude", "longitude")
QUARANTINE_REASON_COLUMN = "motivo_quarentena"

# Fact table columns, in order.
FACT_COLUMNS = (
    "id_acidente_original", "id_veiculo_original", "br", "rodovia_original", "latitude",
    "longitude", "id_data", "id_localidade", "id_envolvido", "qtd_registros_envolvidos",
    "is_fatal", "total_veiculos_no_acidente",
)

# Directory partition of the saved fact: the accident year.
FACT_YEAR_PARTITION = "ano_fato"

# Mart table names.
DIM_CALENDAR = "dim_calendario"
DIM_LOCATION = "dim_localidade"
DIM_ROLE = "dim_envolvido"
FACT_TABLE = "fato_acidentes_veiculos"
