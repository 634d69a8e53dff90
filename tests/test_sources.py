"""File round trips: CSV snapshots and ZIP archives, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest

from rodostar.sources import archives, csv, storage

# Made-up values for the test: accents, separators and quotes inside fields.
TRICKY = [
    ("1", "São João d'Oeste", 'Outras; ver "boletim"', " NA ", "linha\nquebrada"),
    ("2", "ÁGUA BOA", "", None, "ok"),
    ("3", "  espaços  ", "Céu Claro", " x ", ";"),
]


def test_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, "id string, municipio string, causa_acidente string, uf string, marca string").repartition(2)
    path = csv.write_raw_snapshot(df, scratch_dir, dt.date(2025, 1, 2))
    assert path.endswith("envolvidos_brutos_20250102")
    back = csv.read_csv_strings(spark, path)
    assert back.columns == df.columns
    got = sorted(tuple(r) for r in back.collect())
    expected = sorted(tuple(None if v == "" else v for v in row) for row in TRICKY)
    assert got == expected
    raw_bytes = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "São".encode("latin-1") in raw_bytes


def test_snapshot_rerun_writes_nothing(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, "id string, municipio string, causa_acidente string, uf string, marca string")
    first = csv.write_raw_snapshot(df, scratch_dir, dt.date(2025, 1, 2))
    assert first is not None
    assert csv.write_raw_snapshot(df.limit(1), scratch_dir, dt.date(2025, 2, 3)) is None
    assert csv.read_csv_strings(spark, first).count() == len(TRICKY)


def test_inferred_types_listing(spark, scratch_dir):
    df = spark.createDataFrame([("1", "2,5", "x"), ("2", "3,5", "y")], "id string, km string, uf string")
    path = csv.write_raw_snapshot(df, scratch_dir, dt.date(2025, 1, 2))
    listing = {r.column_name: r.column_type for r in csv.inferred_types(csv.read_csv_inferred(spark, path)).collect()}
    assert listing == {"id": "int", "km": "string", "uf": "string"}


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    header_a = "id;pesid;data_inversa;uf;causa_acidente;condicao_metereologica"
    member_a = (header_a + '\r\n1;10;2021-01-01;SP;"a;b ""c""";Chuva\r\n2;;2021-01-02;RJ;x;\r\n').encode("latin-1")
    header_b = "uf;id;condicao_meteorologica;pessoas"
    member_b = (header_b + "\r\nmg;3;Sol;1\r\n").encode("latin-1")
    rows = [
        ("land/2021/a.zip", dt.datetime(2026, 1, 1), _zip([("LEIAME.txt", b"x"), ("A.CSV", member_a), ("b.csv", member_b)])),
        ("land/2024/b.zip", dt.datetime(2026, 1, 2), _zip([("dados.csv", member_b)])),
        ("land/2022/c.zip", dt.datetime(2026, 1, 2), _zip([("nota.txt", b"nada")])),
        ("land/2023/d.zip", dt.datetime(2025, 1, 1), _zip([("x.csv", member_a)])[:40]),
    ]
    data = [(p, t, len(c), bytearray(c)) for p, t, c in rows]
    return spark.createDataFrame(data, "caminho string, modificado_em timestamp, tamanho bigint, conteudo binary")


def test_archives_decode_by_header_name(spark):
    decoded = archives.decode_archives(_archives(spark))
    rows = {(r.arquivo, r.num_linha): r for r in archives.archive_rows(decoded).collect()}
    assert set(rows) == {("land/2021/a.zip", 2), ("land/2021/a.zip", 3), ("land/2024/b.zip", 2)}
    first = rows[("land/2021/a.zip", 2)]
    assert (first.causa_acidente, first.condicao_metereologica, first.condicao_meteorologica) == ('a;b "c"', "Chuva", None)
    assert rows[("land/2021/a.zip", 3)].pesid is None
    moved = rows[("land/2024/b.zip", 2)]
    assert (moved.uf, moved.id, moved.condicao_meteorologica, moved.pessoas) == ("mg", "3", "Sol", "1")
    status = {r.arquivo: (r.situacao, r.linhas) for r in archives.archive_status(decoded).collect()}
    assert status == {
        "land/2021/a.zip": ("lido", 2),
        "land/2024/b.zip": ("lido", 1),
        "land/2022/c.zip": ("sem_csv", None),
        "land/2023/d.zip": ("corrompido", None),
    }


def test_members_are_parsed_as_a_stream():
    """Ten times the lines take no more memory, and every line still arrives."""

    def peak(lines: int) -> int:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf, zf.open("dados.csv", "w") as member:
            member.write(b"id;uf\r\n")
            for start in range(0, lines, 1000):
                member.write(b"".join(b"%d;sp\r\n" % i for i in range(start, start + 1000)))
        tracemalloc.start()
        with zipfile.ZipFile(buffer) as zf, zf.open("dados.csv") as member:
            assert sum(len(numbers) for numbers, _ in archives.parse_member(member, rows=500)) == lines
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(100_000) < 1.5 * peak(10_000)


def test_latest_archive_breaks_ties_by_path(spark):
    row = archives.latest_archive(_archives(spark)).first()
    assert (row.caminho, row.linhas) == ("land/2024/b.zip", 1)
    empty = _archives(spark).limit(0)
    with pytest.raises(ValueError):
        archives.latest_archive(empty)


def test_storage_report(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY * 50, "id string, municipio string, causa_acidente string, uf string, marca string")
    csv_path = csv.write_raw_snapshot(df, os.path.join(scratch_dir, "csv"), dt.date(2025, 1, 2))
    pq_path = os.path.join(scratch_dir, "pq")
    df.write.parquet(pq_path)
    row = storage.storage_report(spark, csv_path, pq_path).first()
    csv_bytes = sum(os.path.getsize(os.path.join(csv_path, f)) for f in os.listdir(csv_path) if f.endswith(".csv"))
    assert row.csv_mb == round(csv_bytes / 1048576, 2)
    assert row.parquet_mb > 0


def test_latest_snapshot_and_batches(spark, scratch_dir):
    import time

    a = spark.createDataFrame([("1", "x")], "id string, condicao_metereologica string")
    b = spark.createDataFrame([("y", "2", "1")], "condicao_meteorologica string, id string, pessoas string")
    first = csv.write_raw_snapshot(a, os.path.join(scratch_dir, "one"), dt.date(2025, 1, 1))
    time.sleep(1.1)
    second = csv.write_raw_snapshot(b, os.path.join(scratch_dir, "two"), dt.date(2024, 1, 1))
    assert csv.latest_snapshot(spark, os.path.join(scratch_dir, "one")).endswith(os.path.basename(first))
    stacked = csv.consolidate_batches([csv.read_csv_strings(spark, first), csv.read_csv_strings(spark, second)])
    got = sorted(tuple(r) for r in stacked.select("id", "condicao_metereologica", "condicao_meteorologica", "pessoas").collect())
    assert got == [("1", "x", None, None), ("2", None, "y", "1")]
    with pytest.raises(FileNotFoundError):
        csv.latest_snapshot(spark, os.path.join(scratch_dir, "none"))


def test_snapshot_files_stay_small(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    path = csv.write_raw_snapshot(spark.range(95).coalesce(1), scratch_dir)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 10
    assert sorted(int(r.id) for r in csv.read_csv_strings(spark, path).collect()) == list(range(95))


def test_types_are_inferred_from_all_small_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    numbers = spark.range(45).selectExpr("CASE WHEN id = 44 THEN '4,4' ELSE CAST(id AS STRING) END AS km", "id")
    rows = csv.read_csv_inferred(spark, csv.write_raw_snapshot(numbers.coalesce(1), scratch_dir))
    assert len(rows.inputFiles()) == 5 and rows.dtypes == [("km", "string"), ("id", "int")]
