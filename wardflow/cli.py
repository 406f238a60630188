"""Command-line interface, with one subcommand per job run by a scheduler or an operator."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.functions.times import as_utc, utc_now
from wardflow.plans import erasure, kpis, recovery, silver_table, spellings, warehouse
from wardflow.plans.end_to_end import run_all_layers
from wardflow.plans.gold import refresh_star, upsert_facts
from wardflow.plans.star import Star
from wardflow.plans.star_audit import check_integrity
from wardflow.plans.star_repair import repair_facts
from wardflow.queries import QUERIES
from wardflow.schemas import BRONZE_EVENTS, BRONZE_MESSAGES
from wardflow.session import build_session
from wardflow.sources import topic
from wardflow.sources.table_folder import TableFolder, publish_table
from wardflow.sources.tables import stream_table
from wardflow.streaming import alerts, dashboard, feed_health, ingest, late_events

STREAMS = {
    "unique-payloads": ingest.start_deduplication,
    "payload-quality": feed_health.start_quality_monitor,
    "feed-sessions": feed_health.start_feed_sessions,
    "late-events": late_events.start_late_routing,
    "star": dashboard.start_star_upserts,
    "department-figures": dashboard.start_department_figures,
    "ward-inflow": dashboard.start_ward_inflow,
    "bed-board": dashboard.start_bed_board,
    "overstay-alerts": alerts.start_overstay_alerts,
    "readmission-alerts": alerts.start_readmission_alerts,
}

_FOLDER_HELP = {
    "root": "folder for all layers and their checkpoints",
    "bronze": "folder of the bronze table",
    "silver": "folder of the silver table",
    "gold": "folder of the star",
    "checkpoint": "folder in which the stream keeps its progress",
    "source": "folder of the table to read",
    "target": "folder of the tables to write",
    "requests": "Parquet table of the patients to erase, by patient_id",
    "schema": "schema of the Spark catalog to serve the star in",
    "data": "folder that holds the standard tables as <table>.parquet",
}

_OPTIONS = {
    "now": {
        "type": lambda text: as_utc(datetime.fromisoformat(text)),
        "help": "ISO-8601 time to take as the present; UTC unless it has an offset",
    },
    "format": {
        "default": "parquet",
        "help": "format of the layers' tables; default: parquet",
    },
    "files-per-batch": {
        "type": int,
        "help": "work off a backlog in steps of this many files",
    },
    "remember": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "help": "hours after which unique-payloads forgets a payload; default: never",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up once"
    },
    "database": {
        "help": "database of the Spark catalog to register the exported tables in"
    },
    "output": {
        "help": "new folder to write the result to; default: print its first rows"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
    else:
        arguments.job(build_session(f"wardflow {arguments.command}"), arguments)


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Process new messages through bronze, silver and gold, and show the department KPIs."""
    messages = _read_message_stream(spark, arguments)
    now = arguments.now or utc_now()
    star = run_all_layers(
        messages, arguments.root, now, arguments.format, arguments.files_per_batch
    )
    _write_or_show(kpis.department_figures(star), arguments)


def _bronze(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest the topic's messages into the bronze table."""
    messages = _read_message_stream(spark, arguments)
    ingest.start_bronze(
        messages,
        arguments.bronze,
        arguments.checkpoint,
        arguments.every,
        arguments.format,
    ).awaitTermination()


def _silver(spark: SparkSession, arguments: Namespace) -> None:
    """Stream bronze into typed, cleaned silver events."""
    ingest.start_silver(
        spark,
        arguments.bronze,
        arguments.silver,
        arguments.checkpoint,
        arguments.every,
        BRONZE_EVENTS if arguments.numbered else BRONZE_MESSAGES,
        StructType.fromDDL(arguments.add_fields) if arguments.add_fields else None,
        arguments.format,
        arguments.files_per_batch,
    ).awaitTermination()


def _gold(spark: SparkSession, arguments: Namespace) -> None:
    """Build or refresh the star schema from silver, and print its row counts."""
    now = arguments.now or utc_now()
    formats = (arguments.format, arguments.format)
    print(
        json.dumps(refresh_star(spark, arguments.silver, arguments.gold, now, *formats))
    )


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild a validated, deduplicated silver table from all of bronze."""
    bronze = silver_table.read_bronze(spark, arguments.bronze, arguments.format)
    silver_table.rebuild_validated(bronze, arguments.target)


def _quarantine(spark: SparkSession, arguments: Namespace) -> None:
    """Split bronze into valid and quarantined events, and recover the latter where possible."""
    bronze = silver_table.read_bronze(spark, arguments.bronze, arguments.format)
    tables = silver_table.split_quarantine(bronze, arguments.target)
    recovered = recovery.recover_events(tables.read(silver_table.QUARANTINE))
    publish_table(recovered, arguments.target, recovery.RECOVERED_EVENTS)


def _standardise(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite a silver table with standardised patient ID, gender and department values."""
    events = spellings.standardise(_read_silver_events(spark, arguments))
    publish_table(events, arguments.target, silver_table.EVENTS)


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact a silver table into a few files per admission day."""
    silver_table.compact(_read_silver_events(spark, arguments), arguments.target)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Stream updates to a live table from silver, or from bronze for the two payload streams."""
    start_stream = STREAMS[arguments.name]
    source_df = _read_source_stream(spark, arguments)
    options = _filter_job_options(
        start_stream, now=arguments.now, remember=arguments.remember
    )
    query = start_stream(
        source_df, arguments.target, arguments.checkpoint, arguments.every, **options
    )
    query.awaitTermination()


def _lookup(spark: SparkSession, arguments: Namespace) -> None:
    """Stream silver events into a table of their dimension keys from a published star schema."""
    events = _read_source_stream(spark, arguments)
    star = Star.from_gold(spark, arguments.gold)
    existing_events = silver_table.read_silver(
        spark, arguments.source, arguments.format
    )
    ingest.start_key_lookup(
        events,
        star,
        arguments.target,
        arguments.checkpoint,
        arguments.every,
        like=existing_events,
    ).awaitTermination()


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Export a published star schema and its views as plain Parquet for a warehouse or BI tool."""
    kpis.export_views(
        Star.from_gold(spark, arguments.gold), arguments.target, arguments.database
    )


def _serve(spark: SparkSession, arguments: Namespace) -> None:
    """Point persistent catalog tables and views at the latest star schema without copying data."""
    warehouse.serve(TableFolder(spark, arguments.gold), arguments.schema)


def _merge_facts(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert the latest admissions from a silver table into the fact table."""
    tables = TableFolder(spark, arguments.gold)
    upsert_facts(
        _read_silver_events(spark, arguments), tables, arguments.now or utc_now()
    )


def _repair(spark: SparkSession, arguments: Namespace) -> None:
    """Repair the fact table so it has one row per patient and no orphaned foreign keys."""
    repair_facts(TableFolder(spark, arguments.gold))


def _erase(spark: SparkSession, arguments: Namespace) -> None:
    """Copy all layers to a new folder without the requested patients, with an erasure receipt."""
    layers = erasure.LayerPaths(arguments.bronze, arguments.silver, arguments.gold)
    requests = spark.read.parquet(arguments.requests)
    erasure.erase_patients(requests, layers, arguments.target, arguments.format)


def _check(spark: SparkSession, arguments: Namespace) -> None:
    """Count the rows that violate each integrity rule in a published star schema."""
    _write_or_show(check_integrity(Star.from_gold(spark, arguments.gold)), arguments)


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL statement over a published star schema and its views."""
    kpis.publish_views(Star.from_gold(spark, arguments.gold))
    _write_or_show(spark.sql(arguments.statement), arguments)


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query over a folder of standard tables."""
    query = QUERIES[arguments.name]
    _write_or_show(
        query(spark, arguments.data, **_filter_job_options(query, now=arguments.now)),
        arguments,
    )


def _read_message_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.archive:
        return topic.replay(spark, arguments.archive, arguments.files_per_batch)
    options = (
        json.loads(arguments.connection.read_text()) if arguments.connection else {}
    )
    return topic.subscribe(spark, arguments.topic, options)


def _read_silver_events(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return silver_table.read_silver(spark, arguments.silver, arguments.format)


def _read_source_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return stream_table(
        spark, arguments.source, None, arguments.files_per_batch, arguments.format
    )


def _filter_job_options(job: Callable, **options: object) -> dict[str, object]:
    """Return the options that are set and that the job's signature accepts."""
    job_params = inspect.signature(job).parameters
    return {
        name: value for name, value in options.items() if value and name in job_params
    }


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(50, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardflow", description="Hospital patient flow on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, *flags: str) -> ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for flag in flags:
            kwargs = _OPTIONS.get(flag) or {
                "required": True,
                "help": _FOLDER_HELP[flag],
            }
            command.add_argument(f"--{flag}", **kwargs)
        return command

    common_flags = ["checkpoint", "every", "files-per-batch", "format"]
    _add_message_source_args(
        add_command("run", _run, "root", "now", "output", "files-per-batch", "format")
    )
    _add_message_source_args(add_command("bronze", _bronze, "bronze", *common_flags))
    silver = add_command("silver", _silver, "bronze", "silver", *common_flags)
    silver.add_argument(
        "--numbered", action="store_true", help="bronze has event ids, not offsets"
    )
    silver.add_argument(
        "--add-fields", help="further payload fields, such as 'triage_level int'"
    )
    add_command("gold", _gold, "silver", "gold", "now", "format")
    add_command("backfill", _backfill, "bronze", "target", "format")
    add_command("quarantine", _quarantine, "bronze", "target", "format")
    add_command("standardise", _standardise, "silver", "target", "format")
    add_command("compact", _compact, "silver", "target", "format")
    stream_flags = ["source", "target", *common_flags]
    add_command("stream", _stream, *stream_flags, "now", "remember").add_argument(
        "name", choices=STREAMS
    )
    add_command("lookup", _lookup, "gold", *stream_flags)
    add_command("export", _export, "gold", "target", "database")
    add_command("serve", _serve, "gold", "schema")
    add_command("merge-facts", _merge_facts, "silver", "gold", "now", "format")
    add_command("repair", _repair, "gold")
    add_command(
        "erase", _erase, "requests", "bronze", "silver", "gold", "target", "format"
    )
    add_command("check", _check, "gold", "output")
    add_command("sql", _sql, "gold", "output").add_argument("statement")
    query = add_command("query", _query, "data", "now", "output")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see 'wardflow list'"
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def _add_message_source_args(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic", help="live topic to subscribe to")
    source_group.add_argument("--archive", help="Parquet table of captured messages")
    command.add_argument(
        "--connection", type=Path, help="JSON file of Kafka options for --topic"
    )
