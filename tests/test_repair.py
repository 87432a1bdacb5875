"""As-of joins and repairs of the transcoded topic against plain Python over the decoded rows."""

import os
import random
from framekit.operators.asof import latest_before
from framekit.plans import common as C
from framekit.plans import decoding, repair
from pyspark.sql import functions as F


def _decoded(spark, base, decoded, topic):
    """Decoded values by record, with each record's time."""
    rows = {(r.partition, r.offset): r for r in decoded.collect()}
    times = {(r.partition, r.offset): (r.timestamp, r.value) for r in topic.select("partition", "offset", "timestamp", "value").collect()}
    return [(times[k][0], *k, r) for k, r in rows.items() if times[k][1] is not None and r.error is None]


def test_latest_before_equals_a_search(spark):
    rng = random.Random(1)
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    time = lambda: rng.choice([None, *range(12)])
    events = [(k, key(), time(), "x") for k in range(200)]
    states = [(key(), time(), rng.randrange(5), rng.choice([None, "p", "q"])) for _ in range(60)]
    states += states[:10]
    seconds = F.timestamp_seconds("at").alias("at")
    left = spark.createDataFrame(events, "id int, k string, at long, place string").select("id", "k", seconds, "place")
    right = spark.createDataFrame(states, "k string, at long, place int, tier string").select("k", seconds, "place", F.struct("place", "tier").alias("found"))
    for width in (1, 5, 1000):
        rows = latest_before(left, right, "k", "at", ["place", "found"], ["found"], slice_seconds=width).collect()
        assert len(rows) == len(events)
        got = {r.id: tuple(r.found) if r.found else None for r in rows}
        for k, name, at, _ in events:
            known = [(t, p, tier is not None, tier) for n, t, p, tier in states if None not in (n, t, at) and n == name and t <= at]
            assert got[k] == (max(known)[1], max(known)[3]) if known else got[k] is None
    assert latest_before(left, right.limit(0), "k", "at", ["place"], ["found"]).where("found is not null").count() == 0


def test_tiers_of_transcoded_records(spark, tables):
    profiles = {}
    for at, partition, offset, r in _decoded(spark, tables, decoding.decode_avro_values(spark, tables), C.avro_topic(spark, tables)):
        profiles.setdefault(r.customer_id, []).append((at, partition, offset, r.tier))
    want = {}
    for at, partition, offset, r in _decoded(spark, tables, decoding.decode_json_values(spark, tables), C.json_topic(spark, tables)):
        if r.customer_id is not None:
            found = max((p[:3] + (p[3] or "", p[3]) for p in profiles.get(r.customer_id, []) if p[0] <= at), default=None)
            want[partition, offset] = (at, r.first_name, r.last_name, r.customer_id, found and found[4], found and found[0])
    rows = repair.add_tier_to_transcoded(spark, tables).collect()
    assert len(rows) == len(want) and {(r.partition, r.offset): tuple(r[2:]) for r in rows} == want
