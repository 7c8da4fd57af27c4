"""Rolling reduce with any user function over whole readings.

``rolling_reduce`` folds ``f(acc, next) -> acc`` over each key's rows in order
and emits the accumulator after every row; the key's first row is emitted as
it is.  An arbitrary function cannot be split into independent pieces the way
a maximum can, so each key is folded sequentially by one task:

* rows are hash-partitioned by key and sorted by ``(key, order)``; the sort
  spills to disk as needed;
* ``mapInArrow`` streams each sorted partition through the fold in Arrow
  batches, holding only the current accumulator.

Memory per task is therefore one Arrow batch plus one accumulator, whatever
the size of a key; the time for a very hot key is that of one task reading all
its rows.

A fold whose stretches can be merged needs no such wait: given ``combine``,
which joins the accumulators of two adjacent stretches, a hot key is cut into
stretches that are folded side by side (:func:`rolling_reduce`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from thermoflow.operators.rolling import DEFAULT_ROWS_PER_BUCKET, assign_buckets, hot_keys

Reading = dict
Fold = Callable[[Reading, Reading], Reading]


def lowest_temperature(acc: Reading, nxt: Reading) -> Reading:
    """Example fold: keep acc's id, take the new timestamp, keep the lower temperature.

    A null side is skipped (null if both are null) and NaN wins.
    """
    a, b = acc["temperature"], nxt["temperature"]
    if a is None:
        t = b
    elif b is None:
        t = a
    elif math.isnan(a) or math.isnan(b):
        t = math.nan
    else:
        t = min(a, b)
    return {"sensor_id": acc["sensor_id"], "ts_ms": nxt["ts_ms"], "temperature": t}


def _rank(t: float) -> tuple:
    """Sorts doubles as the JVM compares them: NaN above all numbers, 0.0 above -0.0."""
    return (True, 0.0, 0.0) if math.isnan(t) else (False, t, math.copysign(1.0, t))


def _higher(a: float | None, b: float | None) -> float | None:
    """The higher temperature; a null side is skipped."""
    if a is None or b is None:
        return b if a is None else a
    return b if _rank(b) > _rank(a) else a


def highest_temperature_latest(acc: Reading, nxt: Reading) -> Reading:
    """The highest temperature so far with the new reading's timestamp."""
    return {**nxt, "sensor_id": acc["sensor_id"], "temperature": _higher(acc["temperature"], nxt["temperature"])}


def highest_temperature_first(acc: Reading, nxt: Reading) -> Reading:
    """The highest temperature so far with the first reading's other fields."""
    return {**acc, "temperature": _higher(acc["temperature"], nxt["temperature"])}


def hottest_reading(acc: Reading, nxt: Reading) -> Reading:
    """The whole reading with the highest temperature so far; the earlier one wins ties, equal zeros included."""
    a, b = acc["temperature"], nxt["temperature"]
    if b is None:
        return acc
    return nxt if a is None or _rank(b)[:2] > _rank(a)[:2] else acc


def _fold_partition(fold: Fold, n_keys: int, order: str, fields: list[str], out_schema):
    import pyarrow as pa

    arrow_schema = None

    def run(batches):
        nonlocal arrow_schema
        current = object()
        acc = None
        for batch in batches:
            cols = batch.to_pydict()
            keys = list(zip(*[cols[f"_k{i}"] for i in range(n_keys)]))
            seeds = cols["_seed"]
            orders = cols[order]
            values = [cols[f] for f in fields]
            out = {**{f"_k{j}": [] for j in range(n_keys)}, order: [], **{f: [] for f in fields}}
            for i in range(batch.num_rows):
                if keys[i] != current:
                    current, acc = keys[i], None
                row = {f: v[i] for f, v in zip(fields, values)}
                if seeds[i]:
                    acc = row
                    continue
                acc = row if acc is None else fold(acc, row)
                for j in range(n_keys):
                    out[f"_k{j}"].append(keys[i][j])
                out[order].append(orders[i])
                for f in fields:
                    out[f].append(acc.get(f))
            if arrow_schema is None:
                from pyspark.sql.pandas.types import to_arrow_schema

                arrow_schema = to_arrow_schema(out_schema)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def fold_with_keys(
    df: DataFrame,
    fold: Fold,
    keys: Sequence[str] = ("sensor_id",),
    order: str = "seq",
    fields: Sequence[str] = ("sensor_id", "ts_ms", "temperature"),
    initial: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fold each key and keep its key columns as ``_k0, _k1, ...``.

    ``initial`` (columns ``_k0, ...`` then ``fields``, as returned by
    :func:`last_accumulators`) seeds a key's accumulator, which is how a
    stream continues a key across micro-batches.
    """
    from thermoflow.shipping import ship_executor_code

    ship_executor_code()
    keys, fields = list(keys), list(fields)
    key_cols = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    rows = df.select(*key_cols, F.col(order), *[F.col(f) for f in fields], F.lit(False).alias("_seed"))
    if initial is not None:
        seeds = initial.select(
            *[F.col(f"_k{i}") for i in range(len(keys))],
            F.lit(None).cast(df.schema[order].dataType).alias(order),
            *[F.col(f) for f in fields],
            F.lit(True).alias("_seed"),
        )
        rows = rows.unionByName(seeds)
    key_names = [f"_k{i}" for i in range(len(keys))]
    # Without an explicit count, adaptive execution sizes the shuffle.
    by_key = rows.repartition(num_partitions, *key_names) if num_partitions else rows.repartition(*key_names)
    ordered = by_key.sortWithinPartitions(*key_names, F.col("_seed").desc(), order)
    key_fields = [StructField(f"_k{i}", df.schema[k].dataType) for i, k in enumerate(keys)]
    out_schema = StructType(key_fields + [df.schema[order]] + [df.schema[f] for f in fields])
    run = _fold_partition(fold, len(keys), order, fields, out_schema)
    return ordered.mapInArrow(run, out_schema)


def rolling_reduce(
    df: DataFrame,
    fold: Fold,
    keys: Sequence[str] = ("sensor_id",),
    order: str = "seq",
    fields: Sequence[str] = ("sensor_id", "ts_ms", "temperature"),
    initial: DataFrame | None = None,
    num_partitions: int | None = None,
    combine: Fold | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Emit ``order`` and the accumulated ``fields`` after every row of each key.

    The key's first row is emitted as it is; each later row emits
    ``acc = fold(acc, row)``, with rows as dicts of ``fields``.  ``initial``
    (columns: ``_k0, ...`` then ``fields``) seeds a key's accumulator, which is
    how a stream continues a key across micro-batches.

    ``combine(a, b)`` merges the accumulators of two stretches of a key's rows,
    ``b`` following ``a``, and must give what folding all their rows gives.
    With it, keys of more than ``rows_per_bucket`` rows are spread over tasks;
    ``order`` must then be a whole number.
    """
    keys, fields = list(keys), list(fields)
    hot = hot_keys(df, keys, order, rows_per_bucket) if combine else []
    if not hot:
        return fold_with_keys(df, fold, keys, order, fields, initial, num_partitions).select(order, *fields)
    cut = assign_buckets(df, keys, [order], order, hot).withColumn("_part", F.col("_bucket.b")).drop("_bucket")
    seeds = _carried(cut.where("_hot"), fold, combine, keys, order, fields, initial)
    return fold_with_keys(cut, fold, [*keys, "_part"], order, fields, seeds, num_partitions).select(order, *fields)


def _carried(hot_rows: DataFrame, fold: Fold, combine: Fold, keys, order, fields, initial) -> DataFrame:
    """The accumulator with which each part of a key starts: that of all parts before it.

    Every part is folded by itself; only its last accumulator, one row a part,
    goes through the scan with ``combine``.
    """
    names, part = [f"_k{i}" for i in range(len(keys))], f"_k{len(keys)}"
    ends = last_accumulators(fold_with_keys(hot_rows, fold, [*keys, "_part"], order, fields), [*keys, "_part"], order, fields)
    # The key's own columns may be among the fields, so the scan runs under names of its own.
    held = ends.select(*[F.col(n).alias(f"_s{n}") for n in names], F.col(part).alias("_through"), *fields)
    through = fold_with_keys(held, combine, [f"_s{n}" for n in names], "_through", fields, initial)
    seeds = through.select(*names, (F.col("_through") + 1).alias(part), *fields)
    if initial is None:
        return seeds
    return seeds.unionByName(initial.select(*names, F.lit(0).cast("bigint").alias(part), *fields))


def last_accumulators(
    folded: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str = "seq",
    fields: Sequence[str] = ("sensor_id", "ts_ms", "temperature"),
) -> DataFrame:
    """Per key, the accumulator after its last row: the state a stream carries on.

    ``folded`` is the output of :func:`fold_with_keys`; the result has the
    key columns ``_k0, ...`` then the ``fields``.
    """
    fields = list(fields)
    key_names = [f"_k{i}" for i in range(len(keys))]
    last = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(order)).alias("_acc")
    agg = folded.groupBy(*key_names).agg(last)
    return agg.select(*key_names, *[F.col("_acc")[f].alias(f) for f in fields])
