"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="rodostar-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rodostar-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir(), "sf0.001")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="rodostar-case-")


RAW_SCHEMA = ", ".join(
    f"{c} string"
    for c in (
        "id", "pesid", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
        "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia", "sentido_via",
        "condicao_metereologica", "condicao_meteorologica", "tipo_pista", "tracado_via", "uso_solo",
        "id_veiculo", "tipo_veiculo", "marca", "ano_fabricacao_veiculo", "tipo_envolvido",
        "estado_fisico", "idade", "sexo", "ilesos", "feridos_leves", "feridos_graves", "mortos",
        "ignorados", "pessoas", "feridos", "latitude", "longitude", "regional", "delegacia", "uop",
        "arquivo",
    )
) + ", num_linha bigint"


def raw_rows(spark, rows: list[dict]):
    """Raw person rows from dicts; unspecified columns are NULL, and num_linha counts from 2."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(RAW_SCHEMA)
    names = [f.name for f in schema.fields]
    data = []
    for i, r in enumerate(rows):
        values = {"arquivo": "ocorrencias_pessoas_2021.csv", "num_linha": i + 2, **r}
        data.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(data, schema)


def states_table(spark):
    """The 27 federative units with their regions."""
    regions = {
        "Norte": "ac am ap pa ro rr to",
        "Nordeste": "al ba ce ma pb pe pi rn se",
        "Centro-Oeste": "df go ms mt",
        "Sudeste": "es mg rj sp",
        "Sul": "pr rs sc",
    }
    rows = [(uf, uf.upper(), region) for region, ufs in regions.items() for uf in ufs.split()]
    return spark.createDataFrame(rows, "uf string, nome_uf string, regiao string")
