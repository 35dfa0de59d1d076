"""Command line for the lake's scheduled jobs.

    python -m triplake produce  --bronze DIR (--kafka SERVERS | --topic-folder DIR)
    python -m triplake consume  --start_date D --end_date D --silver DIR --checkpoint DIR
                                (--kafka SERVERS | --topic-folder DIR) [--run-date D]
                                [--compare text|date] [--continuous] [--format F]
    python -m triplake revenue  --year Y --month M --day D --silver DIR --gold DIR [--style calendar|iso] [--format F]
    python -m triplake backfill --silver DIR --gold DIR [--style calendar|iso] [--format F]

Object-store paths (``s3a://``) work when ``--s3-endpoint``, ``--s3-access-key``
and ``--s3-secret-key`` are given (or set in the cluster's configuration).
Each command prints one JSON line describing what it did.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from triplake.plans import jobs
from triplake.session import build_session
from triplake.sources.lake import object_store_conf
from triplake.sources.transport import Transport


def _transport(args: argparse.Namespace) -> Transport:
    if args.kafka:
        return Transport.kafka(args.kafka, args.topic)
    if args.topic_folder:
        return Transport.folder(args.topic_folder, args.topic)
    raise SystemExit("give --kafka or --topic-folder")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="triplake", description="Taxi-trip lake jobs on Spark.")
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    p.add_argument("--s3-endpoint")
    p.add_argument("--s3-access-key")
    p.add_argument("--s3-secret-key")
    sub = p.add_subparsers(dest="command", required=True)

    def format_arg(sp: argparse.ArgumentParser) -> None:
        sp.add_argument("--format", default="parquet", help="table format of silver and gold, such as parquet, orc or delta")

    def transport_args(sp: argparse.ArgumentParser) -> None:
        sp.add_argument("--kafka", help="Kafka bootstrap servers")
        sp.add_argument("--topic-folder", help="topic folder path, instead of Kafka")
        sp.add_argument("--topic", default="taxi-fares")

    produce = sub.add_parser("produce", help="publish the bronze CSV folder as ride events")
    produce.add_argument("--bronze", required=True)
    transport_args(produce)

    consume = sub.add_parser("consume", help="ingest ride events into silver for a pickup range")
    consume.add_argument("--start_date", required=True)
    consume.add_argument("--end_date", required=True)
    consume.add_argument("--silver", required=True)
    consume.add_argument("--checkpoint", required=True)
    consume.add_argument("--run-date", default=None, help="ingestion date to stamp; default today (UTC)")
    consume.add_argument("--compare", choices=["text", "date"], default="text")
    consume.add_argument("--max-per-trigger", type=int, help="most messages (or topic files) of one micro-batch")
    consume.add_argument("--continuous", action="store_true", help="run until stopped")
    transport_args(consume)
    format_arg(consume)

    revenue = sub.add_parser("revenue", help="weekly revenue report of one processing day")
    revenue.add_argument("--year", type=int, required=True)
    revenue.add_argument("--month", type=int, required=True)
    revenue.add_argument("--day", type=int, required=True)
    revenue.add_argument("--silver", required=True)
    revenue.add_argument("--gold", required=True)
    revenue.add_argument("--style", choices=["calendar", "iso"], default="calendar")
    format_arg(revenue)

    backfill = sub.add_parser("backfill", help="weekly revenue reports of every processing day")
    backfill.add_argument("--silver", required=True)
    backfill.add_argument("--gold", required=True)
    backfill.add_argument("--style", choices=["calendar", "iso"], default="calendar")
    format_arg(backfill)
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    conf = {}
    if args.s3_endpoint:
        conf.update(object_store_conf(args.s3_endpoint, args.s3_access_key or "", args.s3_secret_key or ""))
    spark = build_session(f"triplake-{args.command}", master=args.master, conf=conf)

    if args.command == "produce":
        report = jobs.bronze_to_events(spark, args.bronze, _transport(args))
        result = {"events_sent": report.events_sent, "bytes_sent": report.bytes_sent, "failed": report.failed}
    elif args.command == "consume":
        from triplake.streaming.ingest import start_events_to_silver

        query = start_events_to_silver(
            spark, _transport(args), args.silver, args.checkpoint, args.start_date, args.end_date,
            args.run_date, args.compare, "continuous" if args.continuous else None, args.max_per_trigger,
            args.format,
        )
        query.awaitTermination()
        result = {"silver": args.silver}
    elif args.command == "revenue":
        day = dt.date(args.year, args.month, args.day)
        result = {"gold_day": jobs.silver_to_gold(spark, args.silver, args.gold, day, args.style, args.format)}
    else:
        from triplake.sources.lake import read_silver

        jobs.gold_backfill(read_silver(spark, args.silver, args.format), args.gold, args.style, args.format)
        result = {"gold": args.gold}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
