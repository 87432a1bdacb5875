"""Streaming jobs over file streams: several micro-batches, a restart, and
the same result as the batch job."""

import os

import pyarrow.parquet as pq
import pytest

from framekit.plans import decoding
from framekit.sources import table_path


def _split(base, table, folder, parts, order=None):
    """Write ``table`` into ``folder`` as ``parts`` files; returns their paths."""
    t = pq.read_table(table_path(base, table))
    if order is not None:
        t = t.take(order(t))
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _assert_log(topic):
    """Offsets of each partition run from 0 without gaps or repeats."""
    found = {}
    for r in topic.select("partition", "offset").collect():
        found.setdefault(r.partition, []).append(r.offset)
    assert found and all(sorted(x) == list(range(len(x))) for x in found.values())


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_writers(spark, tables, scratch):
    from framekit.sinks.tables import write_deduplicated, write_json_lines, write_quarantine

    first, second = os.path.join(scratch, "dedup1"), os.path.join(scratch, "dedup2")
    write_deduplicated(spark.read.parquet(table_path(tables, "avro_topic")), first)
    write_deduplicated(spark.read.parquet(first), second)
    cols = ["topic", "partition", "offset", "key", "value"]
    assert _rows(spark.read.parquet(first), cols) == _rows(spark.read.parquet(second), cols)
    q = decoding.quarantine_undecodable(spark, tables)
    write_quarantine(q, os.path.join(scratch, "q"))
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == q.count()
    if q.count():
        with pytest.raises(Exception, match=r"undecodable (key|value) of topic ingested at partition \d"):
            write_quarantine(q, os.path.join(scratch, "q2"), fail_fast=True)
    lines = decoding.export_decoded_json_lines(spark, tables)
    write_json_lines(lines, q, os.path.join(scratch, "export"))
    assert spark.read.text(os.path.join(scratch, "export", "lines")).count() == lines.count()
