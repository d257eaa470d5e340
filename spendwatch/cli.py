"""CLI to run the stream processor, publish to its topic, or run a job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendwatch import settings
from spendwatch.operators import ground_truth
from spendwatch.operators.messages import encode
from spendwatch.plans import defaults
from spendwatch.plans.catalog import discover_jobs
from spendwatch.plans.inputs import read_archived_events
from spendwatch.session import build_session
from spendwatch.sources.database import Database
from spendwatch.sources.folders import Folder
from spendwatch.sources.retention import RetentionPolicy
from spendwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from spendwatch.streaming import processor
from spendwatch.streaming.results import ResultTables
from spendwatch.streaming.runtime import QueryGroup, StreamSettings

_KAFKA_SCHEME = "kafka://"
_TOPIC_HELP = f"{_KAFKA_SCHEME}SERVERS/NAME, or a folder of message files"
_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``5m``, ``12h`` or ``7d``."""
    if text[-1:] not in _UNITS:
        raise ValueError(f"{text} does not end in one of {', '.join(_UNITS)}")
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def resolve_topic(spark: SparkSession, address: str) -> Topic:
    """Resolve a command-line address to a Kafka or file-based topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(Folder(spark, address))
    servers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, topic_name or KafkaTopic.name)


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = Folder(spark, args.output)
    database = Database.from_settings(spark)
    if database is None:
        tables = ResultTables.in_folder(folder)
    else:
        tables = ResultTables.in_database(database, folder)
    stream_settings = StreamSettings(
        checkpoints=folder / "checkpoints",
        trigger=None if args.once else args.trigger,
        windows=settings.SlidingWindowSpec(args.window, args.slide),
        lateness=args.lateness,
        threshold=args.threshold,
        expected_users=args.users,
    )
    start = processor.SCORING_MODES[args.scoring]
    messages = resolve_topic(spark, args.topic).stream()
    with QueryGroup(partial(start, messages, tables, stream_settings)) as query_group:
        query_group.wait()


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    retention = RetentionPolicy(args.now or datetime.now(UTC), args.keep)
    folder = Folder(spark, args.output)
    tables = ResultTables.found_in(folder)
    expired = [
        partition
        for table in vars(tables).values()
        for partition in retention.expire(table)
    ]
    for obsolete_folder in expired + processor.find_obsolete_state_folders(
        tables, StreamSettings(folder / "checkpoints")
    ):
        print(obsolete_folder.path)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    resolve_topic(spark, args.topic).publish(
        encode(read_archived_events(spark, args.data_dir))
    )


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = Folder(spark, args.data_dir)
    accounts = spark.range(args.users)
    profiles = ground_truth.generate_profiles(accounts, "id", args.seed).drop("id")
    (folder / "user_profiles").write_rows(profiles)
    transactions = ground_truth.generate_labelled_traffic(
        profiles,
        args.per_user,
        args.start,
        args.seed,
        args.spacing,
        args.outlier_spacing,
    )
    (folder / "transactions").write_rows(transactions)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> None:
    options = {name: getattr(args, name) for name in job.__kwdefaults__ or {}}
    result = job(spark, args.data_dir, **options)
    if args.save:
        Folder(spark, args.save).write_rows(result)
    else:
        result.show(truncate=40)


def _add_process(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_process)
    parser.add_argument("topic", help=_TOPIC_HELP)
    parser.add_argument("output", help="the folder for tables and checkpoints")
    parser.add_argument(
        "--once", action="store_true", help="take what is waiting, then end"
    )
    parser.add_argument(
        "--scoring", choices=processor.SCORING_MODES, default="newest-window"
    )
    parser.add_argument(
        "--users",
        type=int,
        default=StreamSettings.expected_users,
        help="sizes stateful scoring",
    )
    parser.add_argument("--trigger", type=duration, default=settings.TRIGGER_INTERVAL)
    parser.add_argument("--window", type=duration, default=settings.WINDOW_LENGTH)
    parser.add_argument("--slide", type=duration, default=settings.WINDOW_SLIDE)
    parser.add_argument("--lateness", type=duration, default=settings.ALLOWED_LATENESS)
    parser.add_argument("--threshold", type=float, default=settings.THRESHOLD)


def _add_expire(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_expire)
    parser.add_argument("output", help="the folder that the processor writes to")
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="default: the current time"
    )
    parser.add_argument("--keep", type=duration, default=settings.RETENTION)


def _add_publish(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_publish)
    parser.add_argument(
        "data_dir", help="the folder that holds the transaction archive"
    )
    parser.add_argument("topic", help=_TOPIC_HELP)


def _add_generate(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_generate)
    parser.add_argument(
        "data_dir", help="the folder to write profiles and transactions to"
    )
    parser.add_argument("--users", type=int, default=200)
    parser.add_argument(
        "--per-user", type=int, default=1_500, help="transactions, on average"
    )
    parser.add_argument(
        "--start", type=datetime.fromisoformat, default=defaults.TRAFFIC_START
    )
    parser.add_argument(
        "--spacing", type=duration, default=ground_truth.TRANSACTION_SPACING
    )
    parser.add_argument(
        "--outlier-spacing", type=duration, default=ground_truth.OUTLIER_SPACING
    )
    parser.add_argument("--seed", type=int, default=defaults.SEED)


def _add_job(parser: argparse.ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Expose each of the job's keyword arguments as an option, parsed based on its type hint."""
    parser.set_defaults(action=partial(_run_job, job))
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    converters = {datetime: datetime.fromisoformat, timedelta: duration}
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        arg_type = next(iter(typing.get_args(hints[name])), hints[name])
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converters.get(arg_type, arg_type),
            nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
            default=datetime.now(UTC) if default is defaults.NOW else default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, text: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(name, help=text.splitlines()[0], description=text)

    _add_process(
        add_command("process", "Keep window metrics and flag outliers on a live topic.")
    )
    _add_expire(
        add_command(
            "expire", "Retire the processor's old dates, and list what may be deleted."
        )
    )
    _add_publish(add_command("publish", "Send the archived transactions to a topic."))
    _add_generate(
        add_command("generate", "Draw labelled traffic to try the detector on.")
    )
    for name, job in discover_jobs().items():
        _add_job(add_command(name, inspect.getdoc(job)), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendwatch").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
