"""Per-key running aggregates that emit one row for every input row.

A keyed stream folds each arriving record into its key's state and emits the
state after every record.  For maxima, sums and "first"/"holder" records the
fold is associative, so it becomes a running window in Spark:
``agg(x) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)``.

A plain window puts a whole key into one task, and a few sensors are far
busier than the rest.  ``running_accumulate`` therefore splits every key
holding more than ``rows_per_bucket`` rows into buckets of contiguous ``seq``
ranges, cut at percentiles so that each holds about as many rows however
unevenly ``seq`` is spread:

1. a count per key (partially aggregated before the shuffle) finds the hot
   keys; there are at most ``rows / rows_per_bucket`` of them, so the table is
   brought to the driver and broadcast back; with none, the plan is a single
   running window;
2. the window runs per ``(key, bucket)``, so a hot key spreads over many
   tasks;
3. each hot bucket is summarised to one row from a scan filtered to the hot
   keys, and a window over that small summary gives the carry from all
   earlier buckets of the key;
4. the carry is merged into the bucket-local running value.

The same machinery takes an ``initial`` state per key (bucket -1), which is
how a stream continues a key across micro-batches.

Each accumulator is a commutative merge (``max``, ``min`` or ``sum``) over a
per-row unit value; a null unit contributes nothing.  Spark orders NaN above
every number, so a NaN, once seen, stays the maximum; it treats -0.0 as equal
to 0.0, so the maximum of a field runs beside a "0.0 seen" flag that ranks
0.0 above -0.0 as the JVM does (``max_accumulators``).  Structs compare field by field, which gives "first row by seq" as
``min(struct(seq, ...))`` and "earliest holder of the maximum" as
``max(struct(value, -seq, ...))``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

DEFAULT_ROWS_PER_BUCKET = 2_000_000


# Rows that one task sorts or groups in memory, about half a kilobyte each.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, keys: Sequence[str], total: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys`` to enough tasks, so that a task's memory doesn't grow with the input.

    There is a task for every ``ROWS_PER_TASK`` of ``total`` rows (by default ``rows`` are counted
    for it), and otherwise as many as Spark chooses.
    """
    needed = -(-(rows.count() if total is None else total) // ROWS_PER_TASK)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(needed, *keys) if needed > cores else rows.repartition(*keys)


@dataclass(frozen=True)
class Accumulator:
    """A running aggregate: ``kind`` is ``'max'``, ``'min'`` or ``'sum'``."""

    name: str
    unit: Column
    kind: str


_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _agg(kind: str, c) -> Column:
    return _AGG[kind](c)


def _merge(kind: str, a: Column, b: Column) -> Column:
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _keys_equal(left: Sequence[str], right: Sequence[str]) -> Column:
    """Null-safe equality: a null key is one key of its own."""
    return reduce(lambda x, y: x & y, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def key_by(df: DataFrame, *names: str, **computed: Column) -> tuple[DataFrame, list[str]]:
    """Scope later aggregation to a key and return the key column names.

    ``names`` are existing columns; each keyword adds a computed key column,
    such as ``sensor_key=F.lower(F.trim("sensor_id"))``.
    """
    out = df
    for name, expr in computed.items():
        out = out.withColumn(name, expr)
    return out, [*names, *computed]


def _order_list(order) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


class RowCounts(NamedTuple):
    """The number of rows in ``total``, and ``large``: the keys that need more than one bucket, each with its ``_buckets``."""

    total: int
    large: list


def _buckets_per_key(df: DataFrame, keys: Sequence[str], rows_per_bucket: int) -> DataFrame:
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*keys, "_n", F.ceil(F.col("_n") / rows_per_bucket).cast("int").alias("_buckets"))


def count_rows(df: DataFrame, keys: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> RowCounts:
    """Count ``df`` in all and find its large keys, reading it once."""
    large = F.when(F.col("_buckets") > 1, F.struct(*keys, "_buckets"))
    counts = _buckets_per_key(df, keys, rows_per_bucket).agg(F.sum("_n").alias("total"), F.collect_list(large).alias("large"))
    found = counts.first()
    return RowCounts(found["total"] or 0, found["large"])


def hot_keys(df: DataFrame, keys: list[str], cut: str, rows_per_bucket: int, counts: RowCounts | None = None) -> list:
    """Keys holding more than ``rows_per_bucket`` rows, with where to cut them.

    Each row has the keys, ``_buckets`` (how many buckets the key needs) and
    ``_cuts``, that many less one values of the column ``cut`` with about equal
    numbers of rows between them.  Counts are partially aggregated before
    their shuffle and percentiles are sketches of the hot keys' rows alone.
    All cuts together number at most ``rows / rows_per_bucket``, which makes
    them safe to hold on the driver.  ``counts`` are those of ``df``, if it was
    counted before.
    """
    large = _buckets_per_key(df, keys, rows_per_bucket).where(F.col("_buckets") > 1).drop("_n")
    found = large.collect() if counts is None else counts.large
    if not found:
        return []
    most = max(r["_buckets"] for r in found)
    shares = [i / most for i in range(1, most)]
    hot = df.sparkSession.createDataFrame(found, large.schema)
    named = hot.select(*[F.col(k).alias(f"_hk{i}") for i, k in enumerate(keys)], "_buckets")
    scan_filter = _hot_filter(found, keys)
    rows = df if scan_filter is None else df.where(scan_filter)
    rows = rows.join(_maybe_broadcast(named, len(found)), _keys_equal(keys, [f"_hk{i}" for i in range(len(keys))]))
    cuts = rows.groupBy(*keys).agg(
        F.first("_buckets").alias("_buckets"),
        F.percentile_approx(cut, shares, max(10_000, 8 * most)).cast("array<bigint>").alias("_all"),
    )
    chosen = F.transform(
        F.sequence(F.lit(1), F.col("_buckets") - 1),
        lambda i: F.get("_all", F.floor(i * most / F.col("_buckets")).cast("int") - 1),
    )
    return cuts.select(*keys, "_buckets", chosen.alias("_cuts")).collect()


MAX_LITERAL_KEYS = 1000

# Largest hot-key or carry table (rows) joined by broadcast; beyond it the
# planner picks the join (adaptive execution may still broadcast).
MAX_BROADCAST_ROWS = 1_000_000


def _maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    """Hint a broadcast only when the table's row count is known and small enough."""
    return F.broadcast(df) if rows is not None and rows <= MAX_BROADCAST_ROWS else df


def _hot_filter(hot_rows: list, keys: list[str]) -> Column | None:
    """A scan-level filter selecting the hot keys' rows.

    Only for one key column and a modest number of hot keys, where an ``IN``
    list reaches the Parquet reader; otherwise the caller joins instead.
    """
    if len(keys) != 1 or len(hot_rows) > MAX_LITERAL_KEYS:
        return None
    key = keys[0]
    values = [r[key] for r in hot_rows if r[key] is not None]
    cond = F.col(key).isin(values) if values else F.lit(False)
    if any(r[key] is None for r in hot_rows):
        cond = cond | F.col(key).isNull()
    return cond


def _cuts_below(value: Column, cuts: Column, most: int) -> Column:
    """How many of the sorted ``cuts`` (at most ``most``) lie below ``value``, by binary search; 0 for null."""
    steps = [1 << i for i in reversed(range(most.bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda below, step: F.when(F.get(cuts, below + step - 1) < value, below + step).otherwise(below),
    )


def assign_buckets(df: DataFrame, keys: list[str], order: list[str], cut: str, hot_rows: list) -> DataFrame:
    """Add ``_bucket``, a struct that sorts like the order, and ``_hot``.

    Ordinary keys get one bucket; a hot key is cut by ranges of the column
    ``cut`` (within each value of the order columns before it), so its
    buckets are contiguous stretches of its rows in order.
    """
    key_fields = [df.schema[k] for k in keys]
    hot_schema = StructType([*key_fields, StructField("_buckets", IntegerType()), StructField("_cuts", ArrayType(LongType()))])
    hot = df.sparkSession.createDataFrame(hot_rows, hot_schema)
    prefix = order[: order.index(cut)]
    names = [f"_hk{i}" for i in range(len(keys))]
    renamed = hot.select(*[F.col(k).alias(h) for k, h in zip(keys, names)], "_cuts")
    joined = df.join(_maybe_broadcast(renamed, len(hot_rows)), _keys_equal(keys, names), "left")
    is_hot = F.col("_cuts").isNotNull()
    slice_no = _cuts_below(F.col(cut), F.col("_cuts"), max(len(r["_cuts"]) for r in hot_rows))
    fields = [F.when(is_hot, F.col(p)).alias(f"p{i}") for i, p in enumerate(prefix)]
    bucket = F.struct(*fields, F.when(is_hot, slice_no).otherwise(0).cast("bigint").alias("b"))
    return joined.withColumn("_bucket", bucket).withColumn("_hot", is_hot).drop(*names, "_cuts")


def _seed_bucket(prefix: list[str], df: DataFrame) -> Column:
    """A bucket that sorts before every real one: null leading fields, slice -1."""
    fields = [F.lit(None).cast(df.schema[p].dataType).alias(f"p{i}") for i, p in enumerate(prefix)]
    return F.struct(*fields, F.lit(-1).cast("bigint").alias("b"))


def running_accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order,
    accumulators: Sequence[Accumulator],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
    cut: str | None = None,
    before: bool = False,
    source: DataFrame | None = None,
    counts: RowCounts | None = None,
) -> DataFrame:
    """Add one column per accumulator: its running value through this row.

    ``order`` is a column name or a list of them, together unique within each
    key.  Hot keys are cut by ranges of the order column ``cut`` (by default
    the last), an integer column; rows equal in it and all columns before it
    stay together.  With ``before``, a row's own unit is left out of its value.  ``initial``,
    when given, holds one row per key with the accumulators' values before
    ``df`` (columns: the keys and the accumulator names).  ``source``, when
    given, holds the rows from which ``df`` was made, with the keys and the
    column ``cut``: hot keys and the number of tasks are then found from it, so
    ``df`` isn't computed once more for them.  ``counts``, when given, are those
    of ``source`` by the keys; ``df`` must then be dealt out by the keys, unless
    there are large ones, and isn't dealt out again.

    The hot-key statistics run first (a small job).  With no hot key the
    result is one running window (a single shuffle), plus a join of the
    initial state when there is one.
    """
    keys, order = list(keys), _order_list(order)
    base_cols = df.columns
    units = df.select(*base_cols, *[a.unit.alias(f"_u_{a.name}") for a in accumulators])
    cut = cut or order[-1]
    prefix = order[: order.index(cut)]
    dealt_by_keys = counts is not None
    if source is None:
        hot_rows = hot_keys(units, keys, cut, rows_per_bucket)
    else:
        counts = counts or count_rows(source, keys, rows_per_bucket)
        hot_rows = hot_keys(source, keys, cut, rows_per_bucket, counts)
    last = -1 if before else Window.currentRow

    if not hot_rows:
        if source is not None and not dealt_by_keys:
            units = spread(units, keys, counts.total)
        running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
        local = units.select(
            *base_cols, *[_agg(a.kind, F.col(f"_u_{a.name}")).over(running).alias(f"_l_{a.name}") for a in accumulators]
        )
        if initial is None:
            return local.select(*base_cols, *[F.col(f"_l_{a.name}").alias(a.name) for a in accumulators])
        # One carried row per key: merge it into every running value of that key.
        seed_keys = [f"_ck{i}" for i in range(len(keys))]
        seeds = initial.select(
            *[F.col(k).alias(c) for k, c in zip(keys, seed_keys)], *[F.col(a.name).alias(f"_c_{a.name}") for a in accumulators]
        )
        joined = local.join(seeds, _keys_equal(keys, seed_keys), "left")
        return joined.select(
            *base_cols,
            *[_merge(a.kind, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name) for a in accumulators],
        )

    # Sizes known on the driver: one row per hot key and, with no order column
    # before the cut one, at most ``_buckets`` carry rows per hot key.  Leading
    # columns multiply the buckets by their values, so the count is unknown.
    bucket_count = None if prefix else sum(r["_buckets"] for r in hot_rows)
    bucketed = assign_buckets(units, keys, order, cut, hot_rows)
    dealt = bucketed if source is None else spread(bucketed, [*keys, "_bucket"], counts.total)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    local = dealt.select(
        *base_cols,
        "_bucket",
        *[_agg(a.kind, F.col(f"_u_{a.name}")).over(within).alias(f"_l_{a.name}") for a in accumulators],
    )

    if initial is not None:
        summary_src = bucketed
    else:
        scan_filter = _hot_filter(hot_rows, keys)
        narrowed = units.where(scan_filter) if scan_filter is not None else units
        # The bucket join keeps only hot keys' rows here (its right side is the hot table).
        summary_src = assign_buckets(narrowed, keys, order, cut, hot_rows).where(F.col("_hot"))
    summary = summary_src.groupBy(*keys, "_bucket").agg(
        *[_agg(a.kind, F.col(f"_u_{a.name}")).alias(f"_s_{a.name}") for a in accumulators]
    )
    if initial is not None:
        seeds = initial.select(
            *keys, _seed_bucket(prefix, df).alias("_bucket"), *[F.col(a.name).alias(f"_s_{a.name}") for a in accumulators]
        )
        summary = summary.unionByName(seeds)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    position = Window.partitionBy(*keys).orderBy("_bucket")
    carry_keys = [f"_ck{i}" for i in range(len(keys))]
    carry = summary.select(
        *[F.col(k).alias(c) for k, c in zip(keys, carry_keys)],
        F.col("_bucket").alias("_cb"),
        F.row_number().over(position).alias("_pos"),
        *[_agg(a.kind, F.col(f"_s_{a.name}")).over(earlier).alias(f"_c_{a.name}") for a in accumulators],
    )
    if initial is None:
        # Only the buckets after a hot key's first carry anything: at most one row per hot bucket.
        carry = _maybe_broadcast(carry.where(F.col("_pos") > 1), bucket_count)
    else:
        carry = carry.where(F.col("_cb.b") >= 0)

    cond = _keys_equal(keys, carry_keys) & F.col("_bucket").eqNullSafe(F.col("_cb"))
    joined = local.join(carry, cond, "left")
    return joined.select(
        *base_cols,
        *[_merge(a.kind, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name) for a in accumulators],
    )


def final_state(
    df: DataFrame,
    keys: Sequence[str],
    accumulators: Sequence[Accumulator],
    initial: DataFrame | None = None,
) -> DataFrame:
    """One row per key with every accumulator over all of ``df`` (and ``initial``)."""
    keys = list(keys)
    state = df.groupBy(*keys).agg(*[_agg(a.kind, a.unit).alias(a.name) for a in accumulators])
    if initial is None:
        return state
    both = state.unionByName(initial.select(*keys, *[a.name for a in accumulators]))
    return both.groupBy(*keys).agg(*[_agg(a.kind, F.col(a.name)).alias(a.name) for a in accumulators])


# ---------------------------------------------------------------------------
# The rolling operators of a keyed reading stream.


def positive_zero(field: str) -> Column:
    """True where ``field`` is 0.0 (not -0.0); null where ``field`` is null."""
    v = F.col(field)
    # Only a zero is cast to text: the sign of a zero shows nowhere else.
    return F.when(v == 0, v.cast("string") == "0.0").when(v.isNotNull(), F.lit(False))


def max_accumulators(field: str) -> list[Accumulator]:
    """A running maximum as two plain columns: the maximum and "0.0 seen".

    Spark treats -0.0 and 0.0 as equal, so a plain ``max`` keeps whichever
    zero came first.  The JVM's double comparison puts 0.0 above -0.0, so the
    printed maximum must not depend on the order in which equal zeros arrive;
    ``max_value`` picks 0.0 whenever the maximum is a zero and a 0.0 was seen.
    Both parts are primitive aggregates, which keeps the window in generated
    code.
    """
    return [Accumulator("_max", F.col(field), "max"), Accumulator("_pz", positive_zero(field), "max")]


def max_value(max_col: str = "_max", pz_col: str = "_pz") -> Column:
    """The running maximum from the two parts of ``max_accumulators``."""
    m = F.col(max_col)
    return F.when((m == 0) & F.col(pz_col), F.lit(0.0)).otherwise(m)


def rolling_max_latest(
    df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str | Sequence[str] = "seq",
    field: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Running maximum of ``field``; every other column is the row's own.

    This is the keyed ``reduce`` that keeps the larger temperature and the
    timestamp of the record that just arrived.
    """
    out = running_accumulate(df, keys, order, max_accumulators(field), rows_per_bucket, initial)
    return out.withColumn(field, max_value()).drop("_max", "_pz")


def first_row_accumulators(df: DataFrame, keys: Sequence[str], order, field: str) -> list[Accumulator]:
    order = _order_list(order)
    others = [c for c in df.columns if c not in (*keys, *order, field)]
    first = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    return [*max_accumulators(field), Accumulator("_first", first, "min")]


def rolling_max(
    df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str | Sequence[str] = "seq",
    field: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Running maximum of ``field``; other fields stay those of the key's first row.

    The key and order columns are the row's own; every remaining column is
    taken from the key's first row by ``order``, nulls included.
    """
    accs = first_row_accumulators(df, keys, order, field)
    out = running_accumulate(df, keys, order, accs, rows_per_bucket, initial)
    others = [c for c in df.columns if c not in (*keys, *_order_list(order), field)]
    cols = []
    for c in df.columns:
        if c == field:
            cols.append(max_value().alias(c))
        elif c in others:
            cols.append(F.col("_first")[c].alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def holder_accumulators(df: DataFrame, order, field: str) -> list[Accumulator]:
    """The holder struct: value first, then the order negated so the earlier row wins ties.

    Order columns must be numeric here, since they are negated.
    """
    value = F.col(field)
    negated = [(-F.col(o)).alias(f"_neg{i}") for i, o in enumerate(_order_list(order))]
    holder = F.when(value.isNotNull(), F.struct(value.alias("v"), *negated, *[F.col(c) for c in df.columns]))
    return [Accumulator("_holder", holder, "max")]


def rolling_max_by(
    df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str | Sequence[str] = "seq",
    field: str = "temperature",
    holder_order: str = "max_seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """The whole row holding the running maximum of ``field``; the earlier row wins ties.

    The key and order columns are the row's own; every other column comes
    from the holder, and ``holder_order`` is the holder's order value.  All
    are null while the key has seen no non-null value.
    """
    accs = holder_accumulators(df, order, field)
    out = running_accumulate(df, keys, order, accs, rows_per_bucket, initial)
    order = _order_list(order)
    cols = [F.col(c) if c in (*keys, *order) else F.col("_holder")[c].alias(c) for c in df.columns]
    holder_cols = [F.col("_holder")[o].alias(holder_order if len(order) == 1 else f"{holder_order}_{o}") for o in order]
    return out.select(*cols, *holder_cols)


def late_rows(
    df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str | Sequence[str] = "seq",
    time_col: str = "ts_ms",
    latest_col: str = "latest_ts_ms",
    lateness_col: str = "lateness_ms",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Rows whose time goes back against their key's arrival order.

    A row is late when its ``time_col`` is below the latest time of an
    earlier row of its key (nulls skipped; an equal time is not late).  Each
    late row keeps its own columns and gains ``latest_col``, that earlier
    latest time, and ``lateness_col``, how far back it goes.  The running
    latest time includes the row itself, which changes nothing for a late row
    and lets the skew-safe running maximum do the work.  ``initial`` carries
    the latest time per key from earlier input (column ``_latest``).
    """
    accs = [Accumulator("_latest", F.col(time_col), "max")]
    out = running_accumulate(df, keys, order, accs, rows_per_bucket, initial)
    late = out.where(F.col(time_col) < F.col("_latest"))
    return late.select(
        *df.columns,
        F.col("_latest").alias(latest_col),
        (F.col("_latest") - F.col(time_col)).alias(lateness_col),
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str | Sequence[str] = "seq",
    field: str = "delta",
    out_col: str = "running_sum",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Exact running sum of ``field`` per key (decimal stays decimal); nulls add nothing."""
    accs = [Accumulator("_sum", F.col(field), "sum")]
    out = running_accumulate(df, keys, order, accs, rows_per_bucket, initial)
    return out.withColumnRenamed("_sum", out_col)


def attach_start_level(changes: DataFrame, baselines: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Add ``start_level`` from the baseline table by exact key (null when absent).

    The baseline table has one row per sensor, but that is not a proven small
    bound, so the join strategy is left to the planner: adaptive execution
    broadcasts it when it turns out small and otherwise splits skewed keys.
    """
    starts = baselines.select(F.col(key).alias("_bk"), F.col("start_level"))
    return changes.join(starts, F.col(key) == F.col("_bk"), "left").drop("_bk")


def running_level(
    changes: DataFrame,
    baselines: DataFrame,
    key: str = "sensor_id",
    order: str | Sequence[str] = "seq",
    delta: str = "delta",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Each change's level: the key's start level plus the exact sum of its changes so far.

    The sum is exact (decimal), then added to the double start level; a key
    with no baseline row, or a null start level, has a null level.  The
    running sum runs on the changes alone and the start level is joined once,
    onto its result.
    """
    summed = running_sum(changes, [key], order, delta, "_sum", rows_per_bucket, initial)
    with_start = attach_start_level(summed, baselines, key)
    level = F.col("start_level") + F.coalesce(F.col("_sum"), F.lit(0)).cast("double")
    return with_start.select(*changes.columns, level.alias("level"))
