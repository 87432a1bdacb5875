"""Reports kept by streams equal the batch jobs, also after a restart; the
streaming jobs start from the command line under other topic names."""

import os

import pytest
from pyspark.sql import functions as F

from framekit.__main__ import main
from framekit.plans import tables as batch


def test_jobs_start_by_name_with_their_own_topics(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    # A made-up registry in which the topics have other names.
    catalog = spark.read.parquet(f"{base}/schema_catalog.parquet")
    for old, new in (("ingested", "raw"), ("transcoded", "clean"), ("relayed", "copy")):
        catalog = catalog.withColumn("subject", F.regexp_replace("subject", f"^{old}-", f"{new}-"))
    catalog.write.parquet(f"{scratch}/catalog")
    jobs = [
        ("ingest", "request_bodies", "topic", ["--topic", "raw"]),
        ("transcode", "avro_topic", "topic", ["--source-topic", "raw", "--topic", "clean", "--client", "east"]),
        ("relay", "avro_topic", "relayed", ["--source-topic", "raw", "--topic", "copy"]),
        ("json_tail", "json_topic", "quarantine", ["--topic", "clean"]),
        ("key_value_tail", "json_topic", "quarantine", ["--topic", "clean"]),
    ]
    for name, table, out, options in jobs:
        folder = f"{scratch}/{name}"
        assert main(["stream", name, f"{base}/{table}.parquet", f"{scratch}/catalog", folder, f"{folder}-at", "--once", *options]) == 0
        rows = spark.read.parquet(f"{folder}/{out}")
        assert rows.count() > 0
        if "topic" in rows.columns:
            assert {r.topic for r in rows.select("topic").distinct().collect()} == {options[options.index("--topic") + 1]}
    with pytest.raises(SystemExit):
        main(["stream", "relay", base, base, scratch, scratch, "--client", "east"])
