"""Session helpers: size-checked broadcasts, staged copies."""

from __future__ import annotations

from rodostar.session import bounded_broadcast, materialize, work_dir


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in bounded_broadcast(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert bounded_broadcast(big, 10) is big


def test_materialize_writes_under_the_checkpoint_folder(spark):
    root = work_dir(spark)
    staged = materialize(spark.range(7), "probe")
    assert staged.count() == 7
    assert staged.inputFiles() and all(root in f for f in staged.inputFiles())
