"""Property tests: the distributed operators against brute-force Python on random, made-up event lists."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parasol.operators.lookback import Spec, lookback
from parasol.operators.trust import fold_scores

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
HOUR = 3_600_000_000

events = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 24 * 20), st.sampled_from([-25, -15, -5, 2, 5, 10])),
    min_size=1, max_size=40,
)
starts = st.lists(st.one_of(st.none(), st.integers(0, 100)), min_size=3, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, start=starts)
def test_fold_equals_stepwise_clamp(spark, evs, start):
    rows = [(u, BASE + timedelta(hours=h), i, c) for i, (u, h, c) in enumerate(evs)]
    df = spark.createDataFrame(rows, "user_id long, at timestamp, claim_id long, change int")
    st_df = spark.createDataFrame([(u + 1, s if s is not None else 50) for u, s in enumerate(start)],
                                  "user_id long, start long")
    _, final = fold_scores(st_df, df, ["at", "claim_id"])
    got = {r.user_id: r.new_score for r in final.collect()}
    want = {}
    for u in {r[0] for r in rows}:
        score = start[u - 1] if start[u - 1] is not None else 50
        for _, _, _, c in sorted((r for r in rows if r[0] == u), key=lambda r: (r[1], r[2])):
            score = min(100, max(0, score + c))
        want[u] = score
    assert got == want


claims = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 24 * 30), st.sampled_from(["a", "b"])),
                  min_size=1, max_size=50)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cs=claims, bucket_days=st.sampled_from([None, 1, 3]))
def test_lookback_equals_brute_force(spark, cs, bucket_days):
    rows = [(i, u, BASE + timedelta(hours=h), t) for i, (u, h, t) in enumerate(cs)]
    df = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp, trigger_type string")
    specs = [Spec("n7", 7 * 24 * HOUR), Spec("n6", 6 * HOUR, same=("trigger_type",))]
    out = lookback(df, "user_id", "created_at", "id", specs,
                   bucket_us=None if bucket_days is None else bucket_days * 24 * HOUR)
    got = {r.id: (r.n7, r.n6) for r in out.collect()}
    want = {}
    for i, u, t, k in rows:
        earlier = [r for r in rows if r[1] == u and (r[2], r[0]) < (t, i)]
        n7 = sum(1 for r in earlier if r[2] > t - timedelta(days=7))
        n6 = sum(1 for r in earlier if r[3] == k and r[2] > t - timedelta(hours=6))
        want[i] = (n7, n6)
    assert got == want


readings_st = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 24 * 6), st.integers(0, 72), st.integers(0, 99)),
                       min_size=0, max_size=40)
facts_st = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 24 * 7)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rd=readings_st, fc=facts_st)
def test_asof_join_equals_brute_force(spark, rd, fc):
    from parasol.operators.asof import asof_join

    rrows = [(i, z, BASE + timedelta(hours=h), BASE + timedelta(hours=h + lag), v) for i, (z, h, lag, v) in enumerate(rd)]
    frows = [(j, z, BASE + timedelta(hours=h)) for j, (z, h) in enumerate(fc)]
    readings = spark.createDataFrame(rrows, "id long, zone_id long, recorded_at timestamp, created_at timestamp, v long")
    facts = spark.createDataFrame(frows, "fact_id long, zone_id long, at timestamp")
    out = asof_join(facts, readings, "zone_id", "at", ["v"])
    got = {r.fact_id: r.r_id for r in out.collect()}
    want = {}
    for j, z, t in frows:
        seen = [r for r in rrows if r[1] == z and r[2] <= t and r[3] <= t]
        want[j] = max(seen, key=lambda r: (r[2], r[0]))[0] if seen else None
    assert got == want
