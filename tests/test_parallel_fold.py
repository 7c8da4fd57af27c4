"""Folds of hot keys in parallel stretches equal the fold in one go."""

from compare import normalize
from pyspark.sql import functions as F

from thermoflow.operators.fold import highest_temperature_latest, lowest_temperature, rolling_reduce


def rows(df):
    return normalize(map(tuple, df.collect()))


def readings(spark):
    """Made-up readings: a hot sensor, a hot null sensor, a few rare ones, nulls and NaN."""
    return spark.range(3000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 2, F.concat(F.lit("k"), F.col("id") % 7)).alias("sensor_id"),
        (F.col("id") * 37 % 1000).alias("ts_ms"),
        F.when(F.col("id") == 2400, float("nan")).when(F.col("id") % 11 > 0, (F.col("id") * 7919 % 5000).cast("double")).alias("temperature"),
    )


def test_hot_keys_are_folded_in_stretches(spark):
    def add_up(acc, nxt):
        return {**acc, "temperature": acc["temperature"] + nxt["temperature"]}

    df = readings(spark)
    for fold in (lowest_temperature, highest_temperature_latest):
        assert rows(rolling_reduce(df, fold)) == rows(rolling_reduce(df, fold, combine=fold, rows_per_bucket=70))
    ones = df.withColumn("temperature", F.lit(1.0))
    assert rows(rolling_reduce(ones, add_up)) == rows(rolling_reduce(ones, add_up, combine=add_up, rows_per_bucket=70))


def test_stretches_go_on_from_a_carried_accumulator(spark):
    df = readings(spark)
    first = [("hot", "hot", -5, -1.0), (None, None, -6, 3.0), ("k1", "k1", -7, None), ("new", "new", -8, 0.0)]
    carried = spark.createDataFrame(first, "_k0 string, sensor_id string, ts_ms long, temperature double")
    plain = rolling_reduce(df, lowest_temperature, initial=carried)
    split = rolling_reduce(df, lowest_temperature, initial=carried, combine=lowest_temperature, rows_per_bucket=70)
    assert rows(plain) == rows(split)
    assert plain.where("seq = 0").first()["temperature"] == -1.0
