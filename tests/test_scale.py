"""Scale paths: hot-key buckets, dense sequences, and the shape of the plans."""

import math
import random

from pyspark.sql import functions as F

from compare import normalize
from thermoflow.operators import rolling
from thermoflow.operators.ordering import dense_sequence
from thermoflow.operators.routing import select_tags
from thermoflow.plans import rolling as rolling_plans

SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, n + 1):
        key = "hot" if rnd.random() < 0.6 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 20)}")
        t = rnd.choice([None, math.nan, -0.0, 0.0, 30.0, float(rnd.randint(-20, 60))])
        rows.append((seq * 3, key, rnd.randint(0, 10**6) if rnd.random() > 0.05 else None, t))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_hot_key_buckets_match_plain_window(spark):
    df = _skewed(spark)
    for op in (rolling.rolling_max_latest, rolling.rolling_max, rolling.rolling_max_by):
        plain = op(df)
        bucketed = op(df, rows_per_bucket=50)
        assert normalize(map(tuple, plain.collect())) == normalize(map(tuple, bucketed.collect()))


def test_hot_key_running_sum(spark):
    df = _skewed(spark).withColumn("delta", (F.col("ts_ms") % 100 - 50).cast("decimal(18,2)"))
    plain = rolling.running_sum(df, ["sensor_id"], "seq", "delta")
    bucketed = rolling.running_sum(df, ["sensor_id"], "seq", "delta", rows_per_bucket=40)
    assert normalize(map(tuple, plain.collect())) == normalize(map(tuple, bucketed.collect()))


def test_dense_sequence_small_buckets(spark):
    rows = [(f"f{i % 3}", ln) for i in range(300) for ln in [i * 2 + 1]]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint")
    got = sorted((r["seq"], r["file_name"], r["line_no"]) for r in dense_sequence(df, ["file_name", "line_no"], bucket_width=16).collect())
    exp = [(i + 1, f, ln) for i, (f, ln) in enumerate(sorted(rows))]
    assert got == exp


def test_select_pushes_filter_to_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    plan = select_tags(df, ["high"])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(temperature,30.0)" in plan


def test_rolling_plan_stays_in_jvm(spark, sf001):
    plan = rolling_plans.rolling_max_latest_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan


def test_hot_key_buckets_with_two_order_columns(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(2500):
        part = rnd.randint(0, 2)
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}"
        t = rnd.choice([None, math.nan, 0.0, -0.0, float(rnd.randint(-5, 50))])
        rows.append((part, i, key, i * 7, t))
    df = spark.createDataFrame(rows, "partition int, offset bigint, sensor_id string, ts_ms bigint, temperature double")
    order = ["partition", "offset"]
    for op in (rolling.rolling_max_latest, rolling.rolling_max, rolling.rolling_max_by):
        plain = op(df, order=order)
        bucketed = op(df, order=order, rows_per_bucket=30)
        assert normalize(map(tuple, plain.collect())) == normalize(map(tuple, bucketed.collect()))
    # The same running maximum from the plain Python statement of it.
    got = {(r["partition"], r["offset"]): r["temperature"] for r in rolling.rolling_max_latest(df, order=order, rows_per_bucket=30).collect()}
    best = {}
    for part, off, key, _, t in sorted(rows, key=lambda r: (r[0], r[1])):
        cur = best.get(key)
        if t is not None and (cur is None or math.isnan(t) or (not math.isnan(cur) and t > cur)):
            best[key] = t
        exp = best.get(key)
        val = got[(part, off)]
        assert (val is None and exp is None) or (math.isnan(exp) and math.isnan(val)) or val == exp


def test_carried_state_equals_whole_input(spark):
    from thermoflow.streaming.operators import continue_rolling

    df = _skewed(spark, 1500)
    for kind in ("max_latest", "max", "max_by"):
        whole, _ = continue_rolling(kind, df, None)
        expected = normalize(map(tuple, whole.collect()))
        for bucket in (40, 10**9):
            first, state = continue_rolling(kind, df.where("seq <= 2200"), None)
            state = spark.createDataFrame(state.collect(), state.schema)
            ops = {"max_latest": rolling.rolling_max_latest, "max": rolling.rolling_max, "max_by": rolling.rolling_max_by}
            second = ops[kind](df.where("seq > 2200"), rows_per_bucket=bucket, initial=state)
            got = normalize(map(tuple, first.collect())) + normalize(map(tuple, second.collect()))
            assert got == expected, (kind, bucket)


def test_hot_key_late_rows(spark):
    df = _skewed(spark)
    plain = rolling.late_rows(df)
    bucketed = rolling.late_rows(df, rows_per_bucket=50)
    got = normalize(map(tuple, bucketed.collect()))
    assert got == normalize(map(tuple, plain.collect())) and len(got) > 100


def test_hot_key_tables_past_broadcast_limit(spark, monkeypatch):
    df = _skewed(spark)
    plain = normalize(map(tuple, rolling.rolling_max_by(df).collect()))
    monkeypatch.setattr(rolling, "MAX_BROADCAST_ROWS", 0)
    bucketed = rolling.rolling_max_by(df, rows_per_bucket=50)
    assert normalize(map(tuple, bucketed.collect())) == plain


def test_late_readings_plan_prunes_columns(spark, sf001):
    plan = rolling_plans.late_readings_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Window" in plan
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,ts_ms:bigint>" in plan


def test_hot_key_is_cut_by_rows_not_by_range(spark):
    # One early reading, then a dense burst: equal ranges of seq would leave the burst in one bucket.
    df = spark.range(20_000).select(
        F.when(F.col("id") == 0, 0).otherwise(F.col("id") + 10**12).alias("seq"),
        F.lit("hot").alias("sensor_id"),
        F.col("id").alias("ts_ms"),
        (F.col("id") * 7919 % 1000).cast("double").alias("temperature"),
    )
    found = rolling.hot_keys(df, ["sensor_id"], "seq", 500)
    assert len(found) == 1 and len(found[0]["_cuts"]) == 39
    rows = rolling.assign_buckets(df, ["sensor_id"], ["seq"], "seq", found).groupBy("_bucket").count().collect()
    assert len(rows) >= 38 and max(r["count"] for r in rows) <= 1000
    plain, split = rolling.rolling_max_by(df), rolling.rolling_max_by(df, rows_per_bucket=500)
    assert plain.exceptAll(split).count() == 0 and split.count() == 20_000
