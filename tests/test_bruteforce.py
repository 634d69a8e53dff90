"""Queries without a SQL restatement, checked against straightforward local computations."""

from __future__ import annotations

import csv as pycsv
import io
import json
import zipfile

import pyarrow.parquet as pq
import pytest

from rodostar import domain
from rodostar.plans import queries


def _decode_locally(folder: str) -> tuple[dict, dict]:
    """Rows and statuses of every archive, decoded with zipfile and csv on the local machine."""
    rows, status = {}, {}
    for rec in pq.read_table(f"{folder}/arquivos_zip.parquet").to_pylist():
        path = rec["caminho"]
        try:
            zf = zipfile.ZipFile(io.BytesIO(rec["conteudo"]))
            members = [i.filename for i in zf.infolist() if i.filename.lower().endswith(".csv")]
            if not members:
                status[path] = ("sem_csv", None)
                continue
            text = zf.read(members[0]).decode("latin-1")
        except zipfile.BadZipFile:
            status[path] = ("corrompido", None)
            continue
        lines = list(pycsv.reader(io.StringIO(text, newline=""), delimiter=";"))
        header, data = lines[0], [r for r in lines[1:] if r]
        for n, record in enumerate(data, start=2):
            values = dict(zip(header, record))
            rows[(path, n)] = tuple(values.get(c) or None for c in domain.RAW_TEXT_COLUMNS)
        status[path] = ("lido", len(data))
    return rows, status


@pytest.fixture(scope="module")
def local_archives(small_dir):
    return _decode_locally(small_dir)


def test_ingest_matches_local_decoding(spark, small_dir, local_archives):
    rows, _ = local_archives
    got = {(r.arquivo, r.num_linha): tuple(r[c] for c in domain.RAW_TEXT_COLUMNS) for r in queries.ingest_yearly_archives(spark, small_dir).collect()}
    assert got == rows


def test_archive_report_and_latest(spark, small_dir, local_archives):
    _, status = local_archives
    got = {r.arquivo: (r.situacao, r.linhas) for r in queries.ingest_archive_report(spark, small_dir).collect()}
    assert got == status
    table = pq.read_table(f"{small_dir}/arquivos_zip.parquet").to_pylist()
    newest = max(table, key=lambda r: (r["modificado_em"], r["caminho"]))
    latest = queries.scan_latest_snapshot(spark, small_dir).first()
    assert latest.caminho == newest["caminho"]
    assert latest.linhas == (status[newest["caminho"]][1] if status[newest["caminho"]][0] == "lido" else None)


def test_bundles_hold_the_panels(spark, small_dir):
    long = queries.dashboard_refresh(spark, small_dir)
    panels = {}
    for r in long.collect():
        panels.setdefault(r.painel, []).append(json.loads(r.linha))
    kpi = queries.kpi_summary(spark, small_dir).first().asDict()
    assert panels["kpi_summary"] == [kpi]
    top = [r.asDict() for r in queries.top_states_share(spark, small_dir).collect()]
    assert sorted(panels["top_states_share"], key=lambda d: d["uf"]) == sorted(top, key=lambda d: d["uf"])
    report = queries.executive_report(spark, small_dir)
    names = {r.painel for r in report.select("painel").distinct().collect()}
    assert names == {"national_state_share", "segment_vs_national", "fatality_by_role"}
    audit = queries.quality_audit(spark, small_dir)
    assert audit.where("painel = 'consistency_rules'").count() == 7
