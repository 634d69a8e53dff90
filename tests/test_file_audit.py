"""The audit of single files on a few rows worked out by hand."""

from __future__ import annotations

from rodostar.operators import file_audit
from tests.conftest import raw_rows


def test_audit_of_files_with_other_columns(spark):
    # Made-up rows: accident 1 has a death without a vehicle and a wrong sum of injured, 2 is dated a year early.
    rows = [
        {"id": "1", "pesid": "7", "data_inversa": "2021-03-01", "mortos": "1", "feridos": "2", "pessoas": "1", "uf": "NA"},
        {"id": "1", "pesid": "8", "data_inversa": "31/02/2021", "mortos": "0", "feridos": "0", "pessoas": "-1", "uf": "sp"},
        {"id": "2", "pesid": "7", "data_inversa": "2020-12-31", "mortos": "0", "feridos": "0", "pessoas": "0", "uf": ""},
    ]
    whole = raw_rows(spark, rows).select("id", "pesid", "data_inversa", "mortos", "feridos", "pessoas", "uf", "arquivo", "num_linha")
    files = {
        "whole": whole,
        "renamed": whole.withColumnRenamed("pesid", "id_envolvido"),
        "short": whole.drop("pesid", "feridos", "pessoas"),
    }
    found = {}
    for row in file_audit.audit_by_file(files).collect():
        found.setdefault(row.arquivo, {})[row.medida] = row.valor
    assert found["whole"] == found["renamed"] == {
        "linhas": 3, "acidentes": 2, "valores_ausentes": 2, "datas_invalidas": 1, "fora_do_ano": 1, "pessoas_fora": 0, "veiculos_fora": 0,
        "contadores_negativos": 1, "vitima_sem_veiculo": 1, "soma_feridos": 1, "soma_pessoas": 1, "morta_sem_mortos": 0,
        "sem_vitima_com_vitima": 0, "coordenada_fora": 0,
    }
    untold = dict.fromkeys(["soma_feridos", "soma_pessoas", "pessoas_fora"])
    assert found["short"] == found["whole"] | untold | {"contadores_negativos": 0}
