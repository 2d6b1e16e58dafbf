"""The command line: ``python -m cardsift``, or ``spark-submit cardsift/__main__.py`` on a cluster."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cardsift.plans.catalog import JOBS
from cardsift.session import build_session
from cardsift.sources.inputs import Inputs
from cardsift.streaming.playbook import LivePlaybook
from cardsift.streaming.runner import CATCH_UP, EVERY_MINUTE, table_stream
from cardsift.streaming.triage import start_upload_triage, triage_uploads
from cardsift.triage.export import DecisionExport
from cardsift.triage.warehouse import Warehouse


def triage(args: Namespace) -> None:
    """Load new uploads and carry them through to decisions, card blocks and escalations."""
    spark = _create_session(args)
    if args.history:
        Warehouse(spark, args.output).import_history(Inputs(spark, args.history))
    if args.watch:
        start_upload_triage(
            spark, args.landing, args.output, args.watch, args.max_bytes
        )
        spark.streams.awaitAnyTermination()
    else:
        print(
            triage_uploads(spark, args.landing, args.output, args.max_bytes).summary()
        )


def playbook(args: Namespace) -> None:
    """Apply the full written policy to arriving Parquet files of transactions and account events."""
    spark = _create_session(args)
    live = LivePlaybook(spark, args.output, Inputs(spark, args.data))
    tables = ("card_transactions", "account_events")
    streams = (
        table_stream(spark, f"{args.incoming}/{table}", table, args.max_bytes)
        for table in tables
    )
    live.start(*streams, args.watch or CATCH_UP).awaitTermination()
    live.desk.decisions().groupBy("decision").count().show()


def query(args: Namespace) -> None:
    """Run SQL on the stored tables and views."""
    spark = _create_session(args)
    Warehouse(spark, args.output).create_views()
    spark.sql(args.sql).show(args.rows, truncate=False)


def export(args: Namespace) -> None:
    """Write a CSV snapshot of all decisions and print its folder."""
    spark = _create_session(args)
    decisions = Warehouse(spark, args.output).desk.outcomes.decisions.read()
    print(DecisionExport(spark, f"{args.output}/export").write(decisions))


def compact(args: Namespace) -> None:
    """Rewrite each table without its superseded rows, for faster reads."""
    Warehouse(_create_session(args), args.output).compact()


def reset(args: Namespace) -> None:
    """Empty the decisions, card actions and outbox. The audit trail stays, and the next run fills them again."""
    Warehouse(_create_session(args), args.output).desk.outcomes.reset()


def rejudge(args: Namespace) -> None:
    """Rebuild the queue from the current features and judge all of it again."""
    print(Warehouse(_create_session(args), args.output).rejudge().summary())


def jobs(args: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__}")


def run(args: Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    job = JOBS[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} keeps no tables; use --save to store its result.")
    result = job(
        _create_session(args),
        args.data,
        **({"output": args.output} if args.output else {}),
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _create_session(args: Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="cardsift", description="Card-fraud screening and triage on Apache Spark."
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a setting",
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[Namespace], None], on_tables: bool = True
    ) -> ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if on_tables:
            options.add_argument(
                "--output", required=True, help="the folder of the stored tables"
            )
        return options

    def streaming_command(action: Callable[[Namespace], None]) -> ArgumentParser:
        options = command(action)
        options.add_argument(
            "--watch",
            nargs="?",
            const=EVERY_MINUTE,
            metavar="INTERVAL",
            help="keep running",
        )
        options.add_argument(
            "--max-bytes",
            type=int,
            help="leave files beyond this size to the next batch",
        )
        return options

    options = streaming_command(triage)
    options.add_argument(
        "--landing",
        required=True,
        help="the folder of uploads, with one subfolder per feed",
    )
    options.add_argument(
        "--history", help="a folder of already loaded tables to start from"
    )

    options = streaming_command(playbook)
    options.add_argument(
        "--incoming",
        required=True,
        help="a folder with card_transactions/ and account_events/",
    )
    options.add_argument(
        "--data",
        required=True,
        help="the folder of profile, time zone and address tables",
    )

    options = command(query)
    options.add_argument("sql")
    options.add_argument("--rows", type=int, default=20, help="how many rows to print")

    for action in (export, compact, reset, rejudge):
        command(action)
    command(jobs, on_tables=False)

    options = command(run, on_tables=False)
    options.add_argument("job", choices=JOBS, metavar="job")
    options.add_argument("--data", required=True, help="the folder of input tables")
    options.add_argument(
        "--output", help="where the job keeps its own tables, if it has any"
    )
    options.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    options.add_argument("--rows", type=int, default=20, help="how many rows to print")

    args = parser.parse_args(argv)
    args.action(args)
