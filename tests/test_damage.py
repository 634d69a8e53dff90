"""Archives and numbers that are damaged or unusual (all contents are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rodostar.functions.numbers import parse_decimal_comma, parse_id
from rodostar.operators import cleanse, profile
from rodostar.plans import jobs, queries
from rodostar.sources.archives import decode_archives

from .conftest import raw_rows


def archive(rows: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("dados.csv", "id;uf;causa_acidente\r\n" + "".join(r + "\r\n" for r in rows))
    return out.getvalue()


def test_damaged_archives_do_not_stop_the_others(spark):
    healthy = archive(["1;sp;a", "2;ba;b"])
    start = healthy.index(b"dados.csv") + len("dados.csv")
    damaged = healthy[:start] + bytes(255 - b for b in healthy[start : start + 12]) + healthy[start + 12 :]
    encrypted = bytearray(healthy)
    encrypted[6] |= 1  # the flag that says a member is encrypted, in both of its headers
    encrypted[encrypted.index(b"PK\x01\x02") + 8] |= 1
    long_field = archive(["3;rj;" + "x" * 200_000])
    table = spark.createDataFrame(
        [("a", healthy), ("b", damaged), ("c", bytes(encrypted)), ("d", long_field)], "caminho string, conteudo binary"
    )
    rows = decode_archives(table).collect()
    assert sorted((r.arquivo, r.id) for r in rows if r["_tipo"] == "linha") == [("a", "1"), ("a", "2"), ("d", "3")]
    assert {r.arquivo: r.situacao for r in rows if r["_tipo"] == "arquivo"} == {"a": "lido", "b": "corrompido", "c": "corrompido", "d": "lido"}
    assert max(len(r.causa_acidente or "") for r in rows) == 200_000


def test_control_characters_are_not_part_of_numbers(spark):
    texts = ["12", " 12.0 ", "12\t", "12\n", "\t12", "-2,5", "-2,5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_id(F.col("t")), parse_decimal_comma(F.col("t"))).collect()
    assert [r[0] for r in rows[:5]] == [12, 12, None, None, None]
    assert [r[1] for r in rows[5:]] == [-2.5, None]


def test_huge_counters_are_added(spark):
    raw = raw_rows(spark, [{"id": "1", "mortos": "9223372036854775807", "feridos_leves": "1", "feridos": "0", "pessoas": "1"}])
    broken = {r.regra: r.violacoes for r in profile.consistency_rules(raw).collect()}
    assert broken["soma_pessoas"] == broken["soma_feridos"] == 1
    assert profile.accident_rollup(raw.union(raw)).first().mortos is None


def test_headline_figures_join_only_states_and_calendar(spark, small_dir):
    plan = queries.kpi_summary(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "total_veiculos" not in plan and "md5" not in plan


def test_saved_fact_is_in_date_order(spark, scratch_dir, small_dir):
    accepted = cleanse.accepted_rows(spark.read.parquet(os.path.join(small_dir, "envolvidos_brutos.parquet")))
    jobs.build_star_mart(spark, accepted, scratch_dir)
    files = glob.glob(os.path.join(scratch_dir, "fato_acidentes_veiculos", "*", "*.parquet"))
    assert 0 < len(files) <= 5 + 4  # years, and one more file for each boundary between tasks
    for file in files:
        days = pq.ParquetFile(file).read(["id_data"])["id_data"].to_pylist()
        assert days == sorted(days) and isinstance(days[0], dt.date)
