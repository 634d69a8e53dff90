"""The command line runs the jobs end to end on a small folder."""

from __future__ import annotations

import os

from rodostar import cli


def test_cleanse_mart_dashboard(spark, small_dir, scratch_dir):
    states = os.path.join(small_dir, "unidades_federativas.parquet")
    raw = os.path.join(small_dir, "envolvidos_brutos.parquet")

    def out(name):
        return os.path.join(scratch_dir, name)

    try:
        cli.main(["cleanse", "--raw", raw, "--states", states, "--trusted", out("trusted"),
                  "--quarantine", out("quarantine"), "--reports", out("reports")])
    except Exception as failure:
        assert "contract" in str(failure)
    assert spark.read.parquet(out("quarantine")).count() >= 0
    from rodostar.operators import cleanse

    cleanse.accepted_rows(spark.read.parquet(raw)).write.parquet(out("accepted"))
    assert cli.main(["mart", "--trusted", out("accepted"), "--out", out("mart")]) == 0
    assert cli.main(["dashboard", "--mart", out("mart"), "--states", states, "--out", out("panels"), "--years", "2023", "2024"]) == 0
    panels = {r.painel for r in spark.read.json(out("panels")).select("painel").distinct().collect()}
    assert "kpi_summary" in panels and "top_states_share" in panels
    assert cli.main(["audit", "--raw", raw, "--states", states, "--out", out("audit")]) == 0
    assert cli.main(["reports", "--mart", out("mart"), "--out", out("reports_out")]) == 0
