"""Streams equal their batch twins under file splits and a restart from the checkpoint."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from oracle import diff, rows_of_spark, sql_text
from parasol.functions.expressions import micros
from parasol.plans import streams
from parasol.sources.tables import Tables
from parasol.streaming import triggers
from parasol.streaming import trust as trust_stream


def span(*tables, time="recorded_at"):
    """First and last instant in the tables."""
    ends = [r for df in tables for r in df.agg(F.min(micros(time)), F.max(micros(time))).first()]
    return tuple(datetime.fromtimestamp(us / 1_000_000, tz=timezone.utc) for us in (min(ends), max(ends)))


def land_in_parts(df, folder, order, parts):
    """Write ``df`` as ``parts`` files in ``order`` into ``folder`` (one landing per file)."""
    rows = df.orderBy(order).withColumn("_n", F.monotonically_increasing_id())
    total = df.count()
    step = max(1, total // parts + 1)
    paths = []
    for i in range(parts):
        part = rows.filter((F.col("_n") >= i * step) & (F.col("_n") < (i + 1) * step)).drop("_n")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return paths


def test_trigger_stream_split_equals_batch(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tb = Tables(spark, root)
    w_dir, v_dir = tmp_path / "w", tmp_path / "v"
    land_in_parts(tb.weather_readings, str(w_dir), "created_at", 3)
    land_in_parts(tb.volume_readings, str(v_dir), "created_at", 3)
    w = spark.readStream.schema(tb.weather_readings.schema).option("maxFilesPerTrigger", 1).parquet(f"{w_dir}/*/*.parquet")
    v = spark.readStream.schema(tb.volume_readings.schema).option("maxFilesPerTrigger", 1).parquet(f"{v_dir}/*/*.parquet")
    work, (first, last) = str(tmp_path / "work"), span(tb.weather_readings, tb.volume_readings)
    triggers.start_trigger_stream(w, v, tb.zones, work, first).awaitTermination()
    triggers.end_input(spark, work, last)
    triggers.start_trigger_stream(w, v, tb.zones, work, first).awaitTermination()
    assert diff(triggers.written_ticks(spark, work), sql_text("trigger_stream"), root) is None


def test_trust_stream_equals_batch(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tb = Tables(spark, root)
    c_dir = tmp_path / "c"
    land_in_parts(tb.claims, str(c_dir), "created_at", 4)
    src = spark.readStream.schema(tb.claims.schema).option("maxFilesPerTrigger", 1).parquet(f"{c_dir}/*/*.parquet")
    work, (first, last) = str(tmp_path / "work"), span(tb.claims, time="created_at")
    trust_stream.start_trust_stream(src, tb.riders, tb.policies, work, first).awaitTermination()
    trust_stream.end_input(spark, work, last)
    trust_stream.start_trust_stream(src, tb.riders, tb.policies, work, first).awaitTermination()
    assert diff(trust_stream.final_scores(spark, work), sql_text("trust_stream"), root) is None


def _move(paths, folder, prefix):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        os.rename(p, os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_trigger_stream_restart_from_checkpoint(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tb = Tables(spark, root)
    w_parts = land_in_parts(tb.weather_readings, str(tmp_path / "ws"), "created_at", 4)
    v_parts = land_in_parts(tb.volume_readings, str(tmp_path / "vs"), "created_at", 4)
    w_dir, v_dir = str(tmp_path / "w"), str(tmp_path / "v")

    work, (first, last) = str(tmp_path / "work"), span(tb.weather_readings, tb.volume_readings)

    def run():
        w = spark.readStream.schema(tb.weather_readings.schema).option("maxFilesPerTrigger", 1).parquet(w_dir)
        v = spark.readStream.schema(tb.volume_readings.schema).option("maxFilesPerTrigger", 1).parquet(v_dir)
        triggers.start_trigger_stream(w, v, tb.zones, work, first).awaitTermination()

    _move(w_parts[:2], w_dir, "a")
    _move(v_parts[:2], v_dir, "a")
    run()
    _move(w_parts[2:], w_dir, "b")
    _move(v_parts[2:], v_dir, "b")
    run()
    triggers.end_input(spark, work, last)
    run()
    out = triggers.written_ticks(spark, work)
    assert out.count() == out.select("zone_id", "tick").distinct().count()
    assert diff(out, sql_text("trigger_stream"), root) is None


def test_trust_stream_restart_from_checkpoint(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tb = Tables(spark, root)
    parts = land_in_parts(tb.claims, str(tmp_path / "cs"), "created_at", 4)
    c_dir = str(tmp_path / "c")
    work, (first, last) = str(tmp_path / "work"), span(tb.claims, time="created_at")

    def run():
        src = spark.readStream.schema(tb.claims.schema).option("maxFilesPerTrigger", 1).parquet(c_dir)
        trust_stream.start_trust_stream(src, tb.riders, tb.policies, work, first).awaitTermination()

    _move(parts[:2], c_dir, "a")
    run()
    _move(parts[2:], c_dir, "b")
    run()
    trust_stream.end_input(spark, work, last)
    run()
    assert diff(trust_stream.final_scores(spark, work), sql_text("trust_stream"), root) is None
    history = spark.read.parquet(f"{work}/history")
    assert history.count() == history.select("user_id", "number").distinct().count()


def test_streams_go_on_after_a_finished_run(spark, tmp_path):
    """Three runs to the end, with a gap of more than three days, end where one run over everything does."""
    from tiny import claim, reading, rider, utc, volume, write_tables, zone

    day = utc(2024, 2, 1)
    weather = [reading(i, 1, day + timedelta(days=n), rain) for i, (n, rain) in enumerate([(0, "80"), (1, "0"), (6, "5")])]
    orders = [volume(i, 1, day + timedelta(days=n), 200) for i, n in enumerate([0, 1, 6])]
    held = [claim(i, 1, day + timedelta(days=n), status="fraud_hold", score="8.00") for i, n in enumerate([0, 1, 6])]
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1, trust=60)], weather_readings=weather, volume_readings=orders,
                      claims=held)
    folders = {n: str(tmp_path / n) for n in ("weather_readings", "volume_readings", "claims")}
    source = lambda n: spark.readStream.schema(tb.table(n).schema).parquet(folders[n])
    t_work, s_work = str(tmp_path / "t"), str(tmp_path / "s")

    def run():
        triggers.start_trigger_stream(source("weather_readings"), source("volume_readings"), tb.zones, t_work, day).awaitTermination()
        trust_stream.start_trust_stream(source("claims"), tb.riders, tb.policies, s_work, day).awaitTermination()

    for i, n in enumerate([0, 1, 6]):
        for name, folder in folders.items():
            tb.table(name).filter(F.col("id") == i).write.mode("append").parquet(folder)
        run()
        triggers.end_input(spark, t_work, day + timedelta(days=n))
        trust_stream.end_input(spark, s_work, day + timedelta(days=n))
        run()
    rain = {r.tick: r.trigger_type for r in triggers.written_ticks(spark, t_work).collect()}
    assert len(rain) == 6 * 48 + 1
    assert {str(t)[:10] for t, kind in rain.items() if kind != "none"} == {"2024-02-01"}
    # three claims held for fraud, 25 points each, and no weekly reward without cover
    assert {r.user_id: (r.new_score, r.events) for r in trust_stream.final_scores(spark, s_work).collect()} == {1: (0, 3)}


def test_streams_read_tables_that_are_folders_of_files(spark, data_dir, tmp_path):
    whole, root = Tables(spark, f"{data_dir}/sf0.001"), str(tmp_path / "tables")
    for name in ("zones", "riders", "policies", "claims", "weather_feed"):
        whole.table(name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    landed = streams.weather_feed_stream(spark, root)
    assert landed.count() > 0
    assert rows_of_spark(landed) == rows_of_spark(streams.weather_feed_stream(spark, whole.root))
    assert diff(streams.trust_stream(spark, root), sql_text("trust_stream"), whole.root) is None


def test_feed_without_messages_gives_no_readings(spark, tmp_path):
    from tiny import write_tables, zone

    tb = write_tables(spark, zones=[zone(1)])
    for name in ("zones", "weather_feed"):
        tb.table(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert streams.weather_feed_stream(spark, str(tmp_path)).isEmpty()


def test_a_rider_takes_few_calls_to_the_state_store_and_one_timer():
    from pyspark.sql import Row

    class Store:
        """Holds one rider's value and timers, and notes every call."""

        def __init__(self):
            self.calls, self.value, self.timers = [], None, set()

        def getValueState(self, name, schema):
            return self

        def get(self):
            self.calls.append("get")
            return self.value

        def update(self, value):
            self.calls.append("update")
            self.value = value

        def registerTimer(self, at):
            self.calls.append("register")
            self.timers.add(at)

        def deleteTimer(self, at):
            self.calls.append("delete")
            self.timers.remove(at)

    monday = trust_stream.first_monday(1_706_745_600_000_000)
    known = {"score": 50, "monday": monday, "starts": [0], "stops": [monday + 1], "renewals": []}
    row = lambda at=None, claim_id=None, known=None: Row(at=at, claim_id=claim_id, change=-25, reason="fraud_hold", known=known)
    store, rider = Store(), trust_stream.RiderTrust()
    rider.init(store)
    list(rider.handleInputRows((1,), iter([row(monday + 5_000_000, 7), row(known=known)]), None))
    assert store.calls == ["register", "update"] and store.timers == {monday // 1000 + 1}
    list(rider.handleInputRows((1,), iter([row(monday - 5_000_000, 8)]), None))  # due before the Monday
    assert store.calls[2:] == ["get", "delete", "register", "update"] and store.timers == {monday // 1000 - 4999}
    list(rider.handleInputRows((1,), iter([row(monday + 9_000_000, 9)]), None))
    assert store.calls[6:] == ["get", "update"] and len(store.timers) == 1
