"""Command line: ``python -m framekit list``,
``python -m framekit run NAME TABLES_DIR OUT_DIR [--format parquet|json|text]`` or
``python -m framekit stream NAME SOURCE CATALOG OUT_DIR CHECKPOINT_DIR [options]``.

``run`` applies one batch job to a folder of ``<name>.parquet`` tables and writes
its result. ``stream`` keeps one streaming job running over a folder in which
files arrive; started again with the same checkpoint folder, it goes on where it
stopped. The Spark session comes from the environment (spark-submit or a local
default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import catalog_checks, contract_draft, decoding, dry_run, encoding, monitoring, publishing, repair, requests, tables, upkeep, user
from .plans.common import DEFAULT_CLIENT
from .streaming.topic_jobs import TOPIC_JOBS

# Job name -> function of (spark, tables_dir), one per batch job.
JOBS = {
    "split_frames": decoding.split_frames_job,
    "decode_avro_values": decoding.decode_avro_values,
    "decode_evolved_values": decoding.decode_evolved_values,
    "decode_avro_keys": decoding.decode_avro_keys,
    "decode_json_values": decoding.decode_json_values,
    "decode_key_value_pairs": decoding.decode_key_value_pairs,
    "decode_string_keys": decoding.decode_string_keys,
    "quarantine_undecodable": decoding.quarantine_undecodable,
    "decodable_records": decoding.decodable_records,
    "quarantine_fail_fast": upkeep.first_failures,
    "erase_customer_records": upkeep.erased_records,
    "restore_archived_topics": upkeep.restored_records,
    "add_tier_to_transcoded": repair.add_tier_to_transcoded,
    "repair_transcoded_topic": repair.repair_transcoded_topic,
    "check_json_contract": decoding.check_json_contract,
    "archive_topic_to_table": decoding.archive_topic_table,
    "archive_json_topic_to_table": decoding.archive_json_topic_table,
    "render_avro_text": decoding.render_avro_text,
    "promote_header_key": decoding.promote_header_key,
    "export_decoded_json_lines": decoding.export_decoded_json_lines,
    "encode_avro_values": encoding.encode_avro_values,
    "encode_avro_keys": encoding.encode_avro_keys,
    "encode_json_values": encoding.encode_json_values,
    "reencode_to_latest_schema": encoding.reencode_to_latest_schema,
    "json_topic_to_avro_topic": encoding.json_topic_to_avro_topic,
    "transcode_to_json_topic": encoding.transcode_to_json_topic,
    "relay_avro_topic": encoding.relay_avro_topic,
    "assign_key_partitions": encoding.assign_key_partitions,
    "publish_tables_as_topics": publishing.publish_tables,
    "bind_request_defaults": requests.bind_request_defaults,
    "number_requests": requests.number_requests,
    "renumber_customer_ids": requests.renumber_customer_ids,
    "normalize_request_json": requests.normalize_request_json,
    "ingest_requests": requests.ingest_requests,
    "requests_end_to_end": requests.requests_end_to_end,
    "duplicate_request_report": requests.duplicate_request_report,
    "draft_request_contract": contract_draft.draft_request_contract,
    "request_rejection_summary": requests.request_rejection_summary,
    "drop_replayed_records": tables.drop_replayed_records,
    "latest_value_per_key": tables.latest_value_per_key,
    "upsert_customer_profiles": tables.upsert_customer_profiles,
    "customer_history": tables.customer_history,
    "replay_offset_range": tables.replay_offset_range,
    "start_at_latest_offsets": tables.start_at_latest_offsets,
    "read_topic_envelope": tables.read_topic_envelope,
    "topic_partition_metrics": monitoring.topic_partition_metrics,
    "offset_gap_report": monitoring.offset_gap_report,
    "schema_version_usage": monitoring.schema_version_usage,
    "decode_error_summary": monitoring.decode_error_summary,
    "contract_violation_summary": monitoring.contract_violation_summary,
    "hot_key_report": monitoring.hot_key_report,
    "approx_hot_keys": monitoring.approx_hot_keys,
    "approx_distinct_keys": monitoring.approx_distinct_keys,
    "approx_value_size_quantiles": monitoring.approx_value_size_quantiles,
    "sample_topic_records": monitoring.sample_topic_records,
    "throughput_per_minute": monitoring.throughput_per_minute,
    "flag_late_records": monitoring.flag_late_records,
    "resume_positions": monitoring.resume_positions,
    "consumer_lag": monitoring.consumer_lag,
    "monitor_deliveries": monitoring.monitor_deliveries,
    "reconcile_topics": monitoring.reconcile_topics,
    "key_value_consistency_check": monitoring.key_value_consistency_check,
    "partition_assignment_check": monitoring.partition_assignment_check,
    "resolve_subject_ids": catalog_checks.resolve_subject_ids,
    "dry_run_schema_change": dry_run.dry_run_schema_change,
    "catalog_consistency_check": catalog_checks.catalog_consistency_check,
    "schema_compatibility_check": catalog_checks.schema_compatibility_check,
    "audit_topic_records": user.audit_topic_records,
    "tail_json_topic": user.tail_json_topic,
    "tail_key_value_topic": user.tail_key_value_topic,
    "apply_user_map": user.apply_user_map,
    "apply_user_decoder": user.apply_user_decoder,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="framekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "text"])
    stream = sub.add_parser("stream", help="start one streaming job")
    stream.add_argument("name", choices=sorted(TOPIC_JOBS))
    stream.add_argument("source", help="folder in which the requests or the topic's records arrive")
    stream.add_argument("catalog", help="the schema catalog table")
    stream.add_argument("out_dir")
    stream.add_argument("checkpoint_dir", help="the job's position; one folder for each job")
    stream.add_argument("--source-topic", help="topic whose subjects the source's values have")
    stream.add_argument("--topic", help="topic that is written, or printed; its subjects are TOPIC-key and TOPIC-value")
    stream.add_argument("--client", help=f"client named in the transcoder's keys (default {DEFAULT_CLIENT})")
    stream.add_argument("--group", help="consumer group for which the job commits its positions (OUT_DIR/commits)")
    stream.add_argument("--max-files", type=int, help="most files in a micro-batch")
    stream.add_argument("--once", action="store_true", help="stop when all that has arrived is done")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command == "stream":
        return _stream(parser, args)
    spark = SparkSession.builder.appName(f"framekit-{args.name}").getOrCreate()
    df = JOBS[args.name](spark, args.tables_dir)
    writer = df.write.mode("overwrite")
    if args.format == "text":
        if "line" not in df.columns:
            parser.error("--format text needs a job with a line column")
        df.select("line").write.mode("overwrite").text(args.out_dir)
    else:
        getattr(writer, args.format)(args.out_dir)
    return 0


def _stream(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    start, takes, _ = TOPIC_JOBS[args.name]
    named = {k: getattr(args, k) for k in ("source_topic", "topic", "client", "group") if getattr(args, k) is not None}
    if not set(named) <= set(takes):
        parser.error(f"{args.name} takes only: {', '.join(takes)}")
    spark = SparkSession.builder.appName(f"framekit-{args.name}").getOrCreate()
    query = start(spark, args.source, args.catalog, args.out_dir, args.checkpoint_dir, **named, available_now=args.once, max_files=args.max_files)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
