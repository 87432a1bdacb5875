"""Order-dependent operators split into ranges, against whole-group Python
versions; small range sizes force the cross-range paths."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from framekit.operators.history import validity_runs
from framekit.operators.topk import top_k_per_group
from framekit.plans import monitoring, tables as tbl
from framekit.sources import table_path

UTC = dt.timezone.utc


def _naive(v):
    """Timestamps as Spark hands them to Python here: UTC wall time, no zone."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def _arch(base, name, cols):
    rows = pq.read_table(table_path(base, name), columns=cols).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


def _brute_runs(events):
    by = {}
    for e in events:
        by.setdefault(e["customer_id"], []).append(e)
    runs = []
    for cid, es in by.items():
        es.sort(key=lambda e: (e["timestamp"], e["partition"], e["offset"]))
        cur = None
        for e in es:
            sig = (e["first_name"], e["last_name"], e["tier"])
            if cur is None or cur["sig"] != sig:
                if cur is not None:
                    cur["valid_to"] = e["timestamp"]
                    runs.append(cur)
                cur = {"cid": cid, "sig": sig, "valid_from": e["timestamp"], "valid_to": None, "events": 0}
            cur["events"] += 1
        runs.append(cur)
    return [(r["cid"], *r["sig"], r["valid_from"], r["valid_to"], r["events"]) for r in runs]


@pytest.mark.parametrize("slice_seconds", [1, 60, 86400 * 30])
def test_validity_runs(spark, slice_seconds):
    rnd = random.Random(slice_seconds)
    base = dt.datetime(2026, 3, 2)
    events = []
    for i in range(600):
        cid = 7 if i % 3 else rnd.randrange(5)
        events.append({
            "customer_id": cid, "timestamp": base + dt.timedelta(seconds=rnd.randrange(300)),
            "partition": rnd.randrange(3), "offset": i,
            "first_name": rnd.choice(["A", "B"]), "last_name": "L", "tier": rnd.choice([None, "gold"]),
        })
    df = spark.createDataFrame(events, "customer_id int, timestamp timestamp, partition int, offset long, first_name string, last_name string, tier string")
    out = validity_runs(df, "customer_id", "timestamp", ["timestamp", "partition", "offset"], ["first_name", "last_name", "tier"], slice_seconds)
    got = sorted(((r.customer_id, r.first_name, r.last_name, r.tier, r.valid_from, r.valid_to, r.events) for r in out.collect()), key=repr)
    assert got == sorted(_brute_runs(events), key=repr)


HISTORY = "customer_id int, timestamp timestamp, partition int, offset long, tier string"


def _tier_runs(spark, events):
    start = dt.datetime(2026, 3, 2)
    rows = [(cid, None if s is None else start + dt.timedelta(seconds=s), 0, offset, tier) for offset, (cid, s, tier) in enumerate(events)]
    df = spark.createDataFrame(rows, HISTORY)
    return validity_runs(df, "customer_id", "timestamp", ["timestamp", "partition", "offset"], ["tier"])


def _in_seconds(runs):
    since = lambda t: t and (t - dt.datetime(2026, 3, 2)).total_seconds()
    return sorted(((r.customer_id, since(r.valid_from), since(r.valid_to), r.tier, r.events) for r in runs.collect()), key=repr)


def test_validity_runs_across_cells(spark):
    # Equal first and last tiers of a minute with another between them, then two
    # whole minutes in which the last one goes on.
    events = [(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (1, 65, "a"), (1, 66, "a"), (1, 130, "a"), (1, 131, None), (1, 200, None)]
    assert _in_seconds(_tier_runs(spark, events)) == [
        (1, 0.0, 1.0, "a", 1), (1, 1.0, 2.0, "b", 1), (1, 131.0, None, None, 2), (1, 2.0, 131.0, "a", 4)]


def test_validity_runs_leave_out_events_without_key_or_time(spark):
    assert _in_seconds(_tier_runs(spark, [(None, 0, "a"), (None, 1, "b"), (2, 5, None), (3, None, "a")])) == [(2, 5.0, None, None, 1)]
    assert _in_seconds(_tier_runs(spark, [])) == []


def test_customer_history_counts_every_event(spark, tables):
    hist = tbl.customer_history(spark, tables)
    decoded = monitoring.decoded_ingested(spark, tables, distinct=True).filter("value is not null and error is null")
    assert hist.agg(F.sum("events")).first()[0] == decoded.count()


def test_top_k_per_group(spark):
    rnd = random.Random(3)
    rows = [(g, bytes([rnd.randrange(4), rnd.randrange(256)]), rnd.randrange(20)) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, key binary, n long").dropDuplicates(["g", "key"])
    got = sorted((r.g, r.rank, bytes(r.key), r.n) for r in top_k_per_group(df, "g", [F.col("n").desc(), F.col("key").asc()], 10, "key", shards=4).collect())
    want = []
    for g in ("a", "b"):
        sub = sorted(((bytes(r.key), r.n) for r in df.filter(F.col("g") == g).collect()), key=lambda x: (-x[1], x[0]))
        want += [(g, i + 1, k, n) for i, (k, n) in enumerate(sub[:10])]
    assert got == sorted(want)


def test_partition_assignment_check(spark, tables):
    from tests.brute import murmur2

    got = {(r.topic, r.partition): (r.keyed, r.misplaced) for r in monitoring.partition_assignment_check(spark, tables).collect()}
    seen = {}
    for r in _arch(tables, "avro_topic", ["topic", "partition", "offset", "key"]) + _arch(tables, "json_topic", ["topic", "partition", "offset", "key"]):
        if r["key"] is not None:
            seen[(r["topic"], r["partition"], r["offset"])] = r["key"]
    want = {}
    for (t, p, _), k in seen.items():
        keyed, bad = want.get((t, p), (0, 0))
        want[(t, p)] = (keyed + 1, bad + int((murmur2(k) & 0x7FFFFFFF) % 3 != p))
    assert got == want


def test_frequent_items_bounds(spark):
    from framekit.operators.sketches import frequent_items

    rnd = random.Random(5)
    keys = [b"hot"] * 3000 + [b"warm"] * 400 + [bytes([rnd.randrange(256), rnd.randrange(256)]) for _ in range(6000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([("t", k) for k in keys], "g string, key binary").repartition(5)
    k = 50
    got = {bytes(r.key): r.count_est for r in frequent_items(df, "g", "key", k).collect()}
    exact = {}
    for key in keys:
        exact[key] = exact.get(key, 0) + 1
    bound = len(keys) / (k + 1)
    for key, c in exact.items():
        est = got.get(key, 0)
        assert c - bound <= est <= c
    assert b"hot" in got and b"warm" in got


def test_approx_hot_keys_meets_bounds(spark, tables):
    got = {(r.topic, bytes(r.key)): r.records_est for r in monitoring.approx_hot_keys(spark, tables).collect()}
    recs = {}
    for t in ("avro_topic", "json_topic"):
        for r in _arch(tables, t, ["topic", "partition", "offset", "key"]):
            recs[(r["topic"], r["partition"], r["offset"])] = r["key"]
    n, counts = {}, {}
    for (topic, _, _), key in recs.items():
        n[topic] = n.get(topic, 0) + 1
        if key is not None:
            counts[(topic, key)] = counts.get((topic, key), 0) + 1
    for (topic, key), c in counts.items():
        if c >= 0.011 * n[topic]:
            assert (topic, key) in got
        if c < 0.009 * n[topic]:
            assert (topic, key) not in got
    for (topic, key), est in got.items():
        assert abs(est - counts[(topic, key)]) <= 0.001 * n[topic]
