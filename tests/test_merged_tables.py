"""Tables and logs that streams keep: merged runs, and entries written once."""

import os
import random
from framekit.plans.tables import latest_per_key_winners, live_values
from framekit.streaming.merged import live_runs, merge_batch, read_merged


def test_runs_cover_every_batch_once():
    covered = {}  # what each batch's run holds
    for n in range(200):
        taken_in = set(live_runs(n)) - set(live_runs(n + 1))
        covered[n] = sorted(b for run in taken_in for b in covered[run]) + [n]
        live = live_runs(n + 1)
        assert sorted(b for run in live for b in covered[run]) == list(range(n + 1))
        assert len(live) == (n + 1).bit_count()


def test_merged_table_equals_rebuild_after_each_batch(spark, scratch):
    rng, rows = random.Random(4), []
    schema = "partition int, key binary, offset long, value binary, timestamp timestamp"
    for offset in range(60):
        value = None if rng.random() < 0.3 else bytes([offset])
        rows.append((offset % 2, rng.choice([None, b"", b"a", b"b", b"c"]), offset, value, None))
    rng.shuffle(rows)  # older records arrive after newer ones
    batches = [[]] + [rows[i:i + 12] for i in range(0, 60, 12)] + [[], rows[:5]]
    everything = lambda df: sorted(df.collect(), key=repr)
    for n, batch in enumerate(batches):
        for _ in range(2 if n % 3 == 2 else 1):  # some batches are replayed
            merge_batch(spark.createDataFrame(batch, schema), scratch, n, latest_per_key_winners)
        table = read_merged(spark, scratch, latest_per_key_winners)
        seen = spark.createDataFrame([r for b in batches[:n + 1] for r in b], schema)
        assert everything(table) == everything(latest_per_key_winners(seen))
        folders = {f.split("batch_id=")[1].split("/")[0] for f in read_merged(spark, scratch, lambda df: df).inputFiles()}
        assert len(folders) <= (n + 1).bit_count()
    want = {}
    for partition, key, offset, value, _ in sorted(rows, key=lambda r: r[2]):
        if key is not None:
            want[partition, key] = (offset, value)
    found = {(r.partition, bytes(r.key)): (r.offset, bytes(r.value)) for r in live_values(table).collect()}
    assert found == {k: v for k, v in want.items() if v[1] is not None}
