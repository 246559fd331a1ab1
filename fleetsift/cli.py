"""Command-line interface for running fleetsift jobs.

Specify a topic as `kafka://SERVERS/NAME`, as `capture:PATH` for stored messages, or as a directory path.
Pass reader or writer options as a query string, as in `kafka://broker:9092/events?groupIdPrefix=soc`.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetsift.functions.indicators import DEFAULT_STATEMENT
from fleetsift.jobs.enrichment import OUTPUT_FORMATS, run_enrichment
from fleetsift.jobs.ingest import ScanTable
from fleetsift.jobs.publishing import (
    Redrive,
    publish_events,
    replicate_events,
    replay_alerts,
)
from fleetsift.jobs.upkeep import ROWS_PER_FILE, compact, purge_hosts
from fleetsift.learning.hash_screen import HashScreen
from fleetsift.learning.name_model import NameModel
from fleetsift.operators.events import DEFAULT_WINDOW, reported_time, time_key
from fleetsift.operators.inventory import retired_hosts
from fleetsift.operators.records import parse_records
from fleetsift.queries import catalog
from fleetsift.schemas import LINE_SCHEMA, MESSAGE_SCHEMA, UPLOADED_EVENT_SCHEMA
from fleetsift.session import build_session
from fleetsift.sources.stores import FileStore
from fleetsift.sources.text import read_lines, read_numbered_lines, stream_lines
from fleetsift.sources.topics import (
    EARLIEST,
    LATEST,
    StartingOffsets,
    open_destination,
    open_source,
    stream_parquet,
)
from fleetsift.streaming import (
    detection,
    hosts,
    landing,
    reloading,
    summaries,
    upserts,
    windows,
)
from fleetsift.streaming.filtering import run_filter
from fleetsift.streaming.journal import ProgressJournal
from fleetsift.streaming.runner import StreamJob, StreamRun


def _read_topic_stream(spark: SparkSession, address: str) -> DataFrame:
    return open_source(spark, address).stream()


def _read_uploads_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_parquet(spark, path, UPLOADED_EVENT_SCHEMA, {})


class StreamJobSpec(NamedTuple):
    """Factories for a streaming job, its `--source` stream and its optional `--using` dependency."""

    job: Callable[..., StreamJob]
    source: Callable[[SparkSession, str], DataFrame] = _read_topic_stream
    using: Callable[[SparkSession, str], object] | None = None


STREAM_JOBS = {
    "decode": StreamJobSpec(landing.DecodedEvents),
    "dead-letters": StreamJobSpec(landing.DeadLetters),
    "archive": StreamJobSpec(landing.TopicArchive),
    "route": StreamJobSpec(landing.TopicRouter),
    "window-counts": StreamJobSpec(windows.WindowCounts),
    "top-programs": StreamJobSpec(windows.TopPrograms),
    "alert-bursts": StreamJobSpec(windows.AlertBursts),
    "sessions": StreamJobSpec(hosts.HostSessions),
    "incidents": StreamJobSpec(hosts.AlertIncidents),
    "follow-ups": StreamJobSpec(hosts.AlertFollowUps),
    "daily-distinct": StreamJobSpec(summaries.DailyDistinctCounts),
    "heavy-hashes": StreamJobSpec(summaries.HeavyHitterHashes),
    "dedup": StreamJobSpec(landing.Deduplicator, using=open_destination),
    "match-rules": StreamJobSpec(
        detection.RuleMatches, using=lambda spark, path: spark.read.parquet(path)
    ),
    "match-watchlist": StreamJobSpec(reloading.LiveMatches, using=reloading.Watchlist),
    "place-alerts": StreamJobSpec(
        detection.EnrichedAlerts,
        using=lambda spark, path: parse_records(read_lines(spark, path)),
    ),
    "screen": StreamJobSpec(detection.ScreenedMessages, using=HashScreen),
    "score-names": StreamJobSpec(detection.ScoredNames, using=NameModel.load),
    "land-uploads": StreamJobSpec(landing.LandedUploads, _read_uploads_stream),
    "tag-windows": StreamJobSpec(landing.WindowedEvents, _read_uploads_stream),
    "file-catalog": StreamJobSpec(upserts.FileCatalog, _read_uploads_stream),
    "registry-state": StreamJobSpec(upserts.RegistryState, _read_uploads_stream),
    "enrich": StreamJobSpec(
        upserts.IncrementalEnrichment, stream_lines, using=read_numbered_lines
    ),
}

STORE_SCHEMAS = {
    "archive": landing.TopicArchive.SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "uploads": UPLOADED_EVENT_SCHEMA,
    "scan-lines": LINE_SCHEMA,
}


def parse_starting_offsets(text: str) -> StartingOffsets:
    if text in (EARLIEST, LATEST):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in (pair.split(":") for pair in text.split(","))
    }


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich each lookup record with the main records that share its join key."""
    report = run_enrichment(
        spark,
        args.main,
        args.lookup,
        args.output,
        output_format=args.format,
        chunk_size=args.chunk_size,
        skip_hidden=args.skip_hidden,
    )
    print(json.dumps(asdict(report)))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load main files into a typed table partitioned by date."""
    print(
        json.dumps(
            asdict(
                ScanTable(spark, args.table).load(read_numbered_lines(spark, args.main))
            )
        )
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of events to a topic."""
    key = time_key(reported_time()) if args.key_by_time else None
    events = replicate_events(spark.read.parquet(args.events), args.copies)
    report = publish_events(events, open_destination(spark, args.to), key, args.rejects)
    print(json.dumps(asdict(report)))


def _filter(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic through a SQL statement into another topic."""
    run_filter(
        open_source(spark, args.source, args.skip_expired),
        open_destination(spark, args.to),
        StreamRun(args.checkpoint, args.every),
        statement=args.sql,
        window=args.window,
        time_column=args.time_column,
        starting_offsets=args.starting_offsets,
        dead_letters=(
            landing.DeadLetters(spark, args.dead_letters) if args.dead_letters else None
        ),
        strict=args.strict,
        journal=ProgressJournal(spark, args.journal) if args.journal else None,
    )


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a filter's throughput, match rate and backlog per partition and period as Parquet."""
    ProgressJournal(spark, args.journal).metrics(args.period_seconds).write.parquet(
        args.output
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a historical time range of a topic through the alert filter."""
    replay_alerts(
        open_source(spark, args.source),
        open_destination(spark, args.to),
        args.start,
        args.end,
    )


def _redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and republish messages prefixed with a schema registry header."""
    Redrive(spark, args.folder).run(
        open_source(spark, args.source).read(), open_destination(spark, args.to)
    )


def _build_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    spec = STREAM_JOBS[args.job]
    if bool(spec.using) != bool(args.using):
        raise SystemExit(
            f"The job {args.job} {'needs' if spec.using else 'takes no'} --using"
        )
    return (
        spec.job(spark, args.folder, spec.using(spark, args.using))
        if spec.using
        else spec.job(spark, args.folder)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a topic, or on a directory of uploaded events or main files."""
    job = _build_job(spark, args)
    source_df = STREAM_JOBS[args.job].source(spark, args.source)
    if args.every:
        job.start(source_df, args.every).awaitTermination()
    else:
        job.catch_up(source_df)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a streaming job's current output as plain Parquet."""
    _build_job(spark, args).read().write.parquet(args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in a topic archive and list the superseded files that can be deleted."""
    store = FileStore(spark, args.archive, STORE_SCHEMAS["archive"])
    print(
        json.dumps(
            {
                **asdict(compact(store, args.max_rows)),
                "superseded": store.superseded_paths(),
            }
        )
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge hosts deleted by inventory patches and list the superseded files that must still be removed."""
    store = FileStore(spark, args.store, STORE_SCHEMAS[args.kind])
    deleted_hosts = retired_hosts(
        parse_records(read_numbered_lines(spark, args.patches))
    )
    purge_hosts(store, deleted_hosts).write.parquet(args.output)
    print(json.dumps({"superseded": store.superseded_paths()}))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    catalog()[args.name](spark, args.data).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("fleetsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_cmd(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        *required_options: str,
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in required_options:
            command.add_argument(option, required=True)
        return command

    every_help = "keep running and look for input this often, such as '5 seconds'; by default, stop when caught up"

    command = add_cmd("enrich", _enrich, "--main", "--lookup", "--output")
    command.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    command.add_argument(
        "--chunk-size",
        type=int,
        help="write one row per so many payloads, for keys of any size",
    )
    command.add_argument(
        "--skip-hidden",
        action="store_true",
        help="only warn of input files named _* or .*",
    )

    add_cmd("ingest", _ingest, "--main", "--table")

    command = add_cmd("publish", _publish, "--events", "--to")
    command.add_argument(
        "--key-by-time",
        action="store_true",
        help="key each message by its event's time",
    )
    command.add_argument(
        "--copies",
        type=int,
        default=1,
        help="publish each row this often, as a load test",
    )
    command.add_argument("--rejects", help="folder for the rows with a null field")

    command = add_cmd("filter", _filter, "--source", "--to", "--checkpoint")
    command.add_argument(
        "--sql", default=DEFAULT_STATEMENT, help="a query on the table `events`"
    )
    command.add_argument("--window", default=DEFAULT_WINDOW)
    command.add_argument(
        "--time-column",
        help="such as msg_time; by default windows are of processing time",
    )
    command.add_argument(
        "--starting-offsets",
        type=parse_starting_offsets,
        default=EARLIEST,
        help="earliest, latest or PARTITION:OFFSET,...",
    )
    command.add_argument(
        "--dead-letters",
        help="folder for the undecodable messages; by default in the checkpoint's",
    )
    command.add_argument(
        "--journal",
        help="folder in which to record progress, for metrics and expired offsets",
    )
    command.add_argument(
        "--skip-expired",
        action="store_true",
        help="go on if the saved offsets have expired",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on an undecodable message"
    )
    command.add_argument("--every", help=every_help)

    add_cmd("metrics", _metrics, "--journal", "--output").add_argument(
        "--period-seconds", type=int, default=5
    )

    command = add_cmd("replay", _replay, "--source", "--to")
    for option in ("--start", "--end"):
        command.add_argument(
            option,
            required=True,
            type=datetime.fromisoformat,
            help="an ISO time, UTC by default",
        )

    add_cmd("redrive", _redrive, "--source", "--to", "--folder")

    stream = add_cmd("stream", _stream, "--source", "--folder")
    export = add_cmd("export", _export, "--folder", "--output")
    stream.add_argument("--every", help=every_help)
    for command in (stream, export):
        command.add_argument("job", choices=STREAM_JOBS)
        command.add_argument(
            "--using",
            help="the job's output topic, rules, watchlist, lookup files, screen or model",
        )

    add_cmd("compact", _compact, "--archive").add_argument(
        "--max-rows", type=int, default=ROWS_PER_FILE
    )
    add_cmd("purge", _purge, "--store", "--patches", "--output").add_argument(
        "kind", choices=STORE_SCHEMAS
    )

    add_cmd("query", _query, "--data", "--output").add_argument(
        "name", choices=sorted(catalog())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.run(build_session(f"fleetsift {args.command}"), args)
