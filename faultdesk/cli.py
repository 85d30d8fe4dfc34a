"""Load, analyse and act on a network operations centre's fault tickets."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultdesk.plans import (
    alerting,
    incremental,
    refresh,
    reporting,
    telemetry,
    training,
)
from faultdesk.queries.index import get_all_queries
from faultdesk.session import create_session_builder
from faultdesk.sources import feeds
from faultdesk.sources.database import DatabaseTable
from faultdesk.sources.lakehouse import Lakehouse, Layout, TableNames
from faultdesk.sources.landing import MAX_CSV_FIELDS, stream_landing_csv
from faultdesk.sources.messaging import (
    MESSAGES_PER_SECOND,
    ChatGateway,
    DryRunMessenger,
)
from faultdesk.streaming import ingest, monitoring, tickets

Job = Callable[[Lakehouse, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command on the command line and show the start of its result."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    if args.command == "query":
        result = get_all_queries()[args.name](spark, args.data)
    else:
        result = args.job(_build_lakehouse(spark, args), args)
    if result is not None:
        result.show(args.rows, truncate=False)


def _build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    names = TableNames(*(getattr(args, field) for field in TableNames._fields))
    return Lakehouse(
        spark, args.root, names, args.mergeable, Layout(args.period, args.buckets)
    )


def _refresh(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Rebuild bronze, silver and gold from the CSV files in the landing folder."""
    export = lake.spark.read.parquet(args.export) if args.export else None
    return refresh.full_refresh(lake, args.landing, export, args.strict)


def _refresh_from_database(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Rebuild bronze, silver and gold from the operational database."""
    database = DatabaseTable(args.url, args.table, args.time_column, args.slices)
    refresh.ingest_database(lake, database)
    return refresh.refresh_from_bronze(lake)


def _merge(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Apply the change feed to layers that were built with --mergeable."""
    changes = feeds.CHANGES.read(lake.spark, args.data)
    incremental.merge_into_bronze(lake, changes)
    incremental.merge_into_silver_and_gold(lake, changes)
    return refresh.count_layers(lake)


def _history(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Add the change feed to the history of what was advised for each ticket."""
    return incremental.update_decision_history(
        lake, feeds.CHANGES.read(lake.spark, args.data)
    )


def _telemetry(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Store the clean readings of the backup supplies, and quarantine the others."""
    return telemetry.validate_readings(lake, feeds.READINGS.read(lake.spark, args.data))


def _quarantine(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Store the tickets that silver drops, with the reasons."""
    return refresh.quarantine_rejects(lake).groupBy("motivos").count()


def _catalog(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Describe the stored layers."""
    return refresh.describe_layers(lake)


def _dashboard(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Refresh the dashboard's tables."""
    return reporting.refresh_dashboard(lake)


def _report(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Store the tables of the descriptive analysis."""
    return reporting.write_descriptive_report(lake)


def _train(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Train, evaluate and save a new version of the action classifier."""
    return training.train_action_classifier(lake)


def _score(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Store a saved model's predictions for gold or, with --data, for the scoring requests."""
    if args.data:
        requests = feeds.REQUESTS.read(lake.spark, args.data)
        return training.write_scoring_responses(lake, requests, args.version)
    return training.write_ticket_scores(lake, args.version)


def _advise(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Store an action, a score and its justification for every open ticket."""
    if args.retrain:
        training.train_outcome_classifier(lake, lake.silver.read())
    return training.write_open_ticket_scores(lake, lake.bronze.read())


def _rehearse(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Summarise the alert queue and show its first messages, leaving the audit as it is."""
    return alerting.run_send_simulation(lake)


def _send(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Send the unsent alerts and audit every attempt. Simulated sends count as delivered."""
    directory = (
        feeds.CHAT_GROUPS.read(lake.spark, args.data).collect() if args.data else []
    )
    recipients = dict([*directory, *(pair.split("=", 1) for pair in args.recipients)])
    messenger = (
        DryRunMessenger()
        if args.simulate
        else ChatGateway(args.gateway, args.per_second, recipients)
    )
    attempts = alerting.deliver_alerts(lake, messenger, args.senders, args.retry_failed)
    return attempts.groupBy("status_envio").count()


def _stream_landing(lake: Lakehouse, args: Namespace) -> None:
    """Take new landing files into bronze and silver."""
    raw = stream_landing_csv(
        lake.spark, args.landing, args.fields, args.files_per_batch
    )
    to_bronze = ingest.stream_to_bronze(lake, raw, args.every)
    if not args.every:
        to_bronze.awaitTermination()
    _await_all([to_bronze, ingest.stream_to_silver(lake, args.every)])


def _stream_alerts(lake: Lakehouse, args: Namespace) -> None:
    """Audit a simulated send for each newly flagged ticket in gold."""
    tickets.stream_alerts(lake, args.every, args.files_per_batch).awaitTermination()


def _stream_operations(lake: Lakehouse, args: Namespace) -> None:
    """Keep sector statistics, the open backlog, power cuts and alarm matches current."""
    new_tickets, changes, readings, alarms = (
        feed.stream(lake.spark, args.data, args.files_per_batch)
        for feed in (feeds.TICKETS, feeds.CHANGES, feeds.READINGS, feeds.ALARMS)
    )
    snapshot = feeds.TICKETS.read(lake.spark, args.data)
    _await_all(
        [
            tickets.stream_sector_statistics(lake, new_tickets, args.every),
            tickets.stream_open_backlog(lake, snapshot, changes, args.every),
            monitoring.stream_power_cuts(lake, readings, args.every),
            monitoring.stream_alarm_matches(lake, new_tickets, alarms, args.every),
        ]
    )


def _await_all(streams: list[StreamingQuery]) -> None:
    """Wait until all have ended, and raise as soon as any of them fails."""
    while streams:
        streams = [
            stream for stream in streams if not stream.awaitTermination(timeout=1)
        ]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="faultdesk", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output = _output_options()
    lakehouse = _lakehouse_options()
    streaming = _streaming_options()

    def add(job: Job, *shared: ArgumentParser) -> ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            parents=[lakehouse, output, *shared],
        )
        command.set_defaults(job=job)
        return command

    data = _required_option("--data", "folder of the source tables")
    landing = _required_option("--landing", "folder of the landed CSV files")

    command = add(_refresh, landing)
    command.add_argument("--export", help="Parquet ticket export to land first")
    command.add_argument(
        "--strict", action="store_true", help="stop at an unreadable value"
    )

    command = add(_refresh_from_database)
    command.add_argument("--url", required=True, help="JDBC URL, without the login")
    command.add_argument("--table", required=True, help="the database's ticket table")
    command.add_argument("--time-column", default=DatabaseTable.time_column)
    command.add_argument(
        "--slices", type=int, default=DatabaseTable.slices, help="parallel reads"
    )

    for job in (_merge, _history, _telemetry):
        add(job, data)
    for job in (_quarantine, _catalog, _dashboard, _report, _train, _rehearse):
        add(job)

    command = add(_advise)
    command.add_argument(
        "--retrain", action="store_true", help="first save a new outcome model"
    )

    command = add(_score)
    command.add_argument("--data", help="folder of the source tables")
    command.add_argument(
        "--version", type=int, help="model version; by default the latest"
    )

    command = add(_send)
    channel = command.add_mutually_exclusive_group(required=True)
    channel.add_argument("--gateway", help="URL of the messaging service")
    channel.add_argument(
        "--simulate", action="store_true", help="audit, but send nothing"
    )
    command.add_argument(
        "--data", help="folder of the source tables, for the groups' ids"
    )
    command.add_argument("--recipients", nargs="+", default=[], metavar="GROUP=ID")
    command.add_argument("--per-second", type=float, default=MESSAGES_PER_SECOND)
    command.add_argument("--senders", type=int, help="tasks that send in parallel")
    command.add_argument(
        "--retry-failed", action="store_true", help="try failed tickets again"
    )

    command = add(_stream_landing, landing, streaming)
    command.add_argument(
        "--fields", type=int, default=MAX_CSV_FIELDS, help="fields to read of each line"
    )
    add(_stream_alerts, streaming)
    add(_stream_operations, data, streaming)

    command = commands.add_parser(
        "query", help="Run a ready-made query.", parents=[data, output]
    )
    command.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    return parser


def _required_option(flag: str, meaning: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(flag, required=True, help=meaning)
    return options


def _output_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    return options


def _lakehouse_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    options = parser.add_argument_group("lakehouse")
    layout = Layout()
    options.add_argument("--root", required=True, help="folder of the stored tables")
    for field, name in TableNames()._asdict().items():
        options.add_argument(
            f"--{field.replace('_', '-')}", default=name, help=f"default {name}"
        )
    options.add_argument(
        "--mergeable", action="store_true", help="partition the layers for merges"
    )
    options.add_argument(
        "--period", choices=["day", "week", "month"], default=layout.period
    )
    options.add_argument(
        "--buckets", type=int, default=layout.buckets, help="partitions by key"
    )
    return parser


def _streaming_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="most files to take at once"
    )
    return options
