import pytest
from pyspark.sql import functions as F

from salescast.operators import weekly
from salescast.sources import tables
from salescast.streaming import incremental
from tests.compare import assert_same, spark_rows

COLS = incremental.STORE_COLUMNS


def test_each_load_matches_rollup_so_far_and_reapply_is_a_no_op(spark, small_dir, tmp_path):
    daily = tables.daily_sales(spark, small_dir).cache()
    days = incremental.load_days(daily)
    store = str(tmp_path / "store")
    cut = days[len(days) // 2]
    incremental.apply_loads(spark, daily, store, [d for d in days if d <= cut])
    so_far = daily.where(F.to_date("loaded_at") <= F.lit(cut))
    assert_same(spark_rows(incremental.read_store(spark, store)),
                spark_rows(weekly.sku_weekly_rollup(so_far).select(*COLS)), rel=1e-9)
    nxt = [d for d in days if d > cut][:2]
    for d in nxt:
        incremental.apply_loads(spark, daily, store, [d])
        so_far = daily.where(F.to_date("loaded_at") <= F.lit(d))
        assert_same(spark_rows(incremental.read_store(spark, store)),
                    spark_rows(weekly.sku_weekly_rollup(so_far).select(*COLS)), rel=1e-9)
    before = spark_rows(incremental.read_store(spark, store))
    assert incremental.apply_loads(spark, daily, store, nxt) == []
    assert_same(spark_rows(incremental.read_store(spark, store)), before, rel=0)
    incremental.apply_loads(spark, daily, store, [d for d in days if d > nxt[-1]])
    assert_same(spark_rows(incremental.read_store(spark, store)),
                spark_rows(weekly.sku_weekly_rollup(daily).select(*COLS)), rel=1e-9)
    assert {r[0] for r in incremental.applied_loads(spark, store).collect()} == set(days)


def test_table_after_any_load_and_after_a_crash(spark, small_dir, tmp_path, monkeypatch):
    daily, store = tables.daily_sales(spark, small_dir).cache(), str(tmp_path / "store")
    days, append = incremental.load_days(daily), incremental._append_log

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_append_log", stopped)  # partial state is written but never committed
    with pytest.raises(RuntimeError):
        incremental.apply_loads(spark, daily, store, days[:200])
    monkeypatch.setattr(incremental, "_append_log", lambda s, p, rows: append(s, p, rows) if rows[0][2] == "committed" else stopped())
    with pytest.raises(RuntimeError):  # committed, but the stored table isn't rebuilt
        incremental.apply_loads(spark, daily, store, days[:300])
    monkeypatch.setattr(incremental, "_append_log", append)
    assert_same(spark_rows(incremental.refresh(spark, daily, store)), spark_rows(weekly.sku_weekly_rollup(daily).select(*COLS)), rel=1e-9)
    for day in (days[0], days[1], days[299], days[-2]):
        so_far = daily.where(F.to_date("loaded_at") <= F.lit(day))
        assert_same(spark_rows(incremental.read_store(spark, store, after=day)), spark_rows(weekly.sku_weekly_rollup(so_far).select(*COLS)), rel=1e-9)
