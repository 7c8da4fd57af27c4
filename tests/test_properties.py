"""Property tests: rolling operators against a plain sequential fold, on shuffled input."""

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from thermoflow.operators import rolling
from thermoflow.operators.state import merge_latest_state

SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"

temps = st.one_of(st.none(), st.just(math.nan), st.just(-0.0), st.just(0.0), st.just(30.0), st.integers(-40, 60).map(float))
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "A", " a", None, "b"]), st.one_of(st.none(), st.integers(0, 50)), temps),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows, parts):
    data = [(i * 3 + 1, k, ts, t) for i, (k, ts, t) in enumerate(rows)]
    return data, spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(parts)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def _jvm_max(t, cur):
    """The larger of two non-null doubles as the JVM orders them: NaN on top, 0.0 above -0.0."""
    if cur is None or math.isnan(t):
        return t
    if math.isnan(cur):
        return cur
    if t == cur == 0:
        return 0.0 if math.copysign(1, t) > 0 or math.copysign(1, cur) > 0 else -0.0
    return max(t, cur)


def _same_signed(a, b):
    """Equal, NaN equal to NaN, and the sign of zero compared too."""
    if not _same(a, b):
        return False
    return a is None or math.isnan(a) or math.copysign(1, a) == math.copysign(1, b)


def _greater(t, cur):
    """A strictly greater value: NaN beats numbers but ties with NaN."""
    if cur is None:
        return True
    if math.isnan(cur):
        return False
    return math.isnan(t) or t > cur


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(rows=rows_strategy, parts=st.integers(1, 5), bucket=st.integers(2, 20))
def test_rolling_operators_equal_sequential_fold(spark, rows, parts, bucket):
    data, df = _frame(spark, rows, parts)
    latest = {r["seq"]: r for r in rolling.rolling_max_latest(df, rows_per_bucket=bucket).collect()}
    first = {r["seq"]: r for r in rolling.rolling_max(df, rows_per_bucket=bucket).collect()}
    holder = {r["seq"]: r for r in rolling.rolling_max_by(df, rows_per_bucket=bucket).collect()}
    state = {}
    for seq, key, ts, t in data:
        s = state.setdefault(key, {"max": None, "first_ts": ts, "holder": None})
        if t is not None and _greater(t, s["max"]):
            s["holder"] = (seq, ts, t)
        if t is not None:
            s["max"] = _jvm_max(t, s["max"])
        assert _same_signed(latest[seq]["temperature"], s["max"]) and latest[seq]["ts_ms"] == ts
        assert _same_signed(first[seq]["temperature"], s["max"]) and first[seq]["ts_ms"] == s["first_ts"]
        h = holder[seq]
        if s["holder"] is None:
            assert h["max_seq"] is None and h["temperature"] is None
        else:
            assert h["max_seq"] == s["holder"][0] and h["ts_ms"] == s["holder"][1]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(rows=rows_strategy, cut=st.integers(0, 60))
def test_state_merge_in_batches_is_idempotent(spark, rows, cut):
    data, df = _frame(spark, rows, 2)
    cut = min(cut, len(data)) * 3
    early, late = df.where(f"seq <= {cut}"), df.where(f"seq > {cut}")
    once = merge_latest_state(None, df)
    stepwise = merge_latest_state(merge_latest_state(None, early), late)
    again = merge_latest_state(stepwise, late)

    def as_set(frame):
        # repr tells -0.0 from 0.0 and gives NaN one spelling.
        return {(r["sensor_id"], r["last_seq"], r["ts_ms"], repr(r["max_temperature"])) for r in frame.collect()}

    assert as_set(once) == as_set(stepwise) == as_set(again)
    maxima = {}
    for _, key, _, t in data:
        if key is not None and t is not None:
            maxima[key] = _jvm_max(t, maxima.get(key))
    assert {r[0]: r[3] for r in as_set(once)} == {k: repr(maxima.get(k)) for k in {r[1] for r in data if r[1] is not None}}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(rows=rows_strategy, parts=st.integers(1, 5), bucket=st.integers(2, 20))
def test_late_rows_equal_sequential_scan(spark, rows, parts, bucket):
    data, df = _frame(spark, rows, parts)
    got = {tuple(r) for r in rolling.late_rows(df, rows_per_bucket=bucket).select("seq", "latest_ts_ms", "lateness_ms").collect()}
    latest, expected = {}, set()
    for seq, key, ts, _ in data:
        before = latest.get(key)
        if ts is not None and before is not None and ts < before:
            expected.add((seq, before, before - ts))
        if ts is not None:
            latest[key] = ts if before is None else max(before, ts)
    assert got == expected
