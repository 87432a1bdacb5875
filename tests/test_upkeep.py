"""Strict reading, erasure and restore jobs against plain Python over the decoded rows."""

import os

from framekit.plans import decoding, monitoring, tables as tbl, upkeep
from framekit.plans import common as C


def _by_record(df):
    return {(r.partition, r.offset): r for r in df.collect()}


def test_first_failures(spark, tables):
    want = {}
    for r in decoding.quarantine_undecodable(spark, tables).collect():
        want[r.partition] = min(want.get(r.partition, (r.offset, r.side, r.reason)), (r.offset, r.side, r.reason))
    assert {r.partition: (r.offset, r.side, r.reason) for r in upkeep.first_failures(spark, tables).collect()} == want


def test_erasure_leaves_nothing_of_a_customer(spark, tables, scratch):
    ids = [r.customer_id for r in tbl.upsert_customer_profiles(spark, tables).orderBy("customer_id").limit(3).collect()]
    names = {str(i) for i in ids}
    values, keys = _by_record(decoding.decode_avro_values(spark, tables)), _by_record(decoding.decode_string_keys(spark, tables))
    pairs = _by_record(decoding.decode_key_value_pairs(spark, tables))
    want = {("ingested", *k) for k, r in values.items() if r.customer_id in ids or names & {keys[k].raw_text, keys[k].avro_text}}
    want |= {("transcoded", *k) for k, r in pairs.items() if {r.customer_id, r.clientID} & set(ids)}
    for r in C.both_topics(spark, tables).select("topic", "partition", "offset", "headers").collect():
        if any(h.key == "recKey" and h.value is not None and bytes(h.value).decode("utf-8", "replace") in names for h in r.headers or []):
            want.add((r.topic, r.partition, r.offset))
    assert want and {tuple(r) for r in upkeep.erased_records(spark, tables, ids).collect()} == want
    upkeep.write_without(spark, tables, scratch, ids)
    os.symlink(os.path.join(tables, "schema_catalog.parquet"), os.path.join(scratch, "schema_catalog.parquet"))
    assert upkeep.erased_records(spark, scratch, ids).count() == 0


def test_restored_topics_start_at_zero(spark, tables):
    archive = {(r.topic, r.partition, r.offset): r for r in C.both_topics(spark, tables).collect()}
    logs = {}
    for topic, partition, offset in sorted(archive):
        logs.setdefault((topic, partition), []).append(offset)

    def renamed(b):
        old = int.from_bytes(b[1:5], "big") if b is not None and len(b) >= 5 and b[0] == 0 else None
        return bytes(b[:1]) + (old - 100).to_bytes(4, "big") + bytes(b[5:]) if old in upkeep.DEFAULT_NEW_IDS else b

    rows = upkeep.restored_records(spark, tables).collect()
    assert len(rows) == len(archive)
    for r in rows:
        source = archive[r.topic, r.partition, r.offset]
        assert logs[r.topic, r.partition][r.new_offset] == r.offset
        assert (r.key, r.value) == (renamed(source.key), renamed(source.value))
    positions = {(r.group_id, r.topic, r.partition): r.position for r in upkeep.restored_positions(spark, tables).collect()}
    for r in monitoring.resume_positions(spark, tables).collect():
        assert positions[r.group_id, r.topic, r.partition] == sum(o < r.committed_offset for o in logs.get((r.topic, r.partition), []))
