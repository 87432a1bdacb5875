"""Deliveries by consumer group, against a plain count of every read."""

import random
from datetime import datetime, timedelta

import pytest

from framekit.operators.deliveries import SLICE, hourly_deliveries
from framekit.plans import monitoring
from framekit.sources import table_path

START = datetime(2024, 3, 1, 22, 30)


def by_hand(records, commits):
    logs, reads = {}, {}
    for topic, partition, offset, at in set(records):
        logs.setdefault(topic, {})[partition, offset] = at
    last = {}
    for group, topic, partition, offset, at in sorted(commits, key=lambda c: (c[4], c[3])):
        for o in range(last.get((group, topic, partition), offset), offset):
            reads.setdefault((group, topic), {}).setdefault((partition, o), []).append(at)
        last[group, topic, partition] = offset
    rows = {}
    for group, topic in {c[:2] for c in commits}:
        for place, made in logs.get(topic, {}).items():
            row = rows.setdefault((group, topic, made.replace(minute=0, second=0, microsecond=0)), [0, 0, 0, []])
            times = reads.get((group, topic), {}).get(place, [])
            row[0] += 1
            row[1] += bool(times)
            row[2] += len(times)
            row[3] += [(min(times) - made).total_seconds()] if times else []
    return {k: (*r[:3], sum(r[3]) / len(r[3]) if r[3] else None, max(r[3], default=None)) for k, r in rows.items()}


def check(found, want):
    rows = found.collect()
    got = {(r.group_id, r.topic, r.hour): tuple(r[3:]) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][:3] == values[:3]
        for a, b in zip(got[key][3:], values[3:]):
            assert a == b if b is None else a == pytest.approx(b, abs=1e-5)


def test_deliveries_with_resets_and_gaps(spark):
    """Made-up commits that go back, repeat, start late and cross slices and days."""
    rng = random.Random(7)
    places = list(range(0, 40)) + list(range(SLICE - 20, SLICE + 20)) + [3 * SLICE, 3 * SLICE + 1]
    records = [("a", p, o, START + timedelta(seconds=o % 97 * 100, microseconds=o)) for p in (0, 1, 2) for o in places]
    records += [("b", 0, 5, START)] + records[:9]
    stops = [0, 3, 17, 30, SLICE - 5, SLICE, SLICE + 7, 3 * SLICE + 1]
    commits = [(g, "a", p, rng.choice(stops), START + timedelta(hours=rng.randrange(60))) for g in ("x", "y", "z") for p in (0, 1) for _ in range(9)]
    commits += [("x", "c", 0, 5, START), ("w", "b", 0, 6, START), *commits[:5]]
    found = hourly_deliveries(
        spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp"),
        spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"))
    check(found, by_hand(records, commits))


def test_reads_across_wide_gaps(spark):
    """A read may span any number of offsets, however few of them are records."""
    last = 2**61
    records = [("a", 0, o, START) for o in (5, 2**40 + 7, last)]
    commits = [("x", "a", 0, o, START + timedelta(seconds=s)) for s, o in enumerate((3, 2**40, last + 1, 6, last))]
    found = hourly_deliveries(
        spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp"),
        spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"))
    assert [tuple(r)[3:] for r in found.collect()] == [(3, 3, 4, pytest.approx(5 / 3), 2.0)]


def test_deliveries_of_the_archives(spark, tables):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(table_path(tables, name)).select(*columns).collect()]
    records = [r for t in ("avro_topic", "json_topic") for r in read(t, "topic", "partition", "offset", "timestamp")]
    commits = read("offset_commits", "group_id", "topic", "partition", "committed_offset", "committed_at")
    check(monitoring.monitor_deliveries(spark, tables), by_hand(records, commits))
