"""Command-line interface for scheduled runs, backfills, streams and ad hoc jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from moodatlas.plans import inputs
from moodatlas.plans.catalog import Job, all_jobs
from moodatlas.plans.daily_runs import (
    DAYS_PER_STEP,
    Backfill,
    mirror_days,
    publish_late_days,
)
from moodatlas.plans.publishing import publish_day_folder, scheduled_daily_run
from moodatlas.scoring import Scorer
from moodatlas.scoring.learned import ModelScorer
from moodatlas.scoring.neural import OnnxScorer
from moodatlas.session import build_session
from moodatlas.sources.databases import open_configured_databases
from moodatlas.sources.document_store import DocumentStore
from moodatlas.sources.tables import load_texts
from moodatlas.streaming import jobs as streams
from moodatlas.streaming.base import InboxStream
from moodatlas.study import DEFAULT_STUDY, Study, day_before
from moodatlas.workspace import scratch_scope

_VALUE_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodatlas").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of input tables")
    common.add_argument("--master", help="Spark master; by default the launcher's")
    common.add_argument(
        "--study",
        type=_study_file,
        default=DEFAULT_STUDY,
        help="JSON file of study settings",
    )
    common.add_argument(
        "--scorer",
        help="lexicon (the default), annotations, mllib:<folder> or onnx:<folder>",
    )

    parser = argparse.ArgumentParser(prog="moodatlas", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=None)

    daily = commands.add_parser(
        "daily", parents=[common], help="publish yesterday's results"
    )
    daily.add_argument("--store", required=True, help="folder of the document store")
    daily.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    daily.add_argument(
        "--late", action="store_true", help="also redo days that got late posts"
    )
    daily.add_argument(
        "--mirror", action="store_true", help="then copy those days to databases"
    )
    daily.set_defaults(command=_run_daily)

    nightly = commands.add_parser(
        "nightly", parents=[common], help="publish yesterday's files"
    )
    nightly.add_argument("--files", required=True, help="folder of the collector sites")
    nightly.add_argument(
        "--output", required=True, help="folder of the raw table and the results"
    )
    nightly.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    nightly.set_defaults(command=_run_nightly)

    backfill = commands.add_parser(
        "backfill", parents=[common], help="publish unfinished days"
    )
    backfill.add_argument(
        "--output", required=True, help="folder of the results and the progress"
    )
    backfill.add_argument("--days-per-step", type=int, default=DAYS_PER_STEP)
    backfill.set_defaults(command=_run_backfill)

    stream = commands.add_parser(
        "stream", parents=[common], help="follow an inbox of files"
    )
    stream.add_argument(
        "kind", choices=("landing", "batches", "sentiment", "windows", "words")
    )
    stream.add_argument(
        "--output", required=True, help="folder of the results and the progress"
    )
    stream.add_argument(
        "--inbox", help="folder of Parquet files; by default <output>/inbox"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; by default, stop when caught up"
    )
    stream.add_argument("--max-files", type=int, help="most files in one micro-batch")
    stream.set_defaults(command=_run_stream)

    run = commands.add_parser("run", parents=[common], help="run any job")
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'moodatlas jobs'"
    )
    run.add_argument("--set", action="append", default=[], metavar="ARGUMENT=VALUE")
    run.add_argument(
        "--save", help="new Parquet folder for the result; by default it is shown"
    )
    run.set_defaults(command=_run_job)
    return parser


def _study_file(path: str) -> Study:
    try:
        return Study.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    match (args.scorer or "lexicon").split(":", maxsplit=1):
        case ["lexicon"]:
            return inputs.load_lexicon_scorer(spark, args.input, check=True)
        case ["annotations"]:
            return inputs.load_annotation_scorer(spark, args.input, check=True)
        case ["mllib", model_path]:
            return ModelScorer.load(model_path)
        case ["onnx", model_path]:
            return OnnxScorer(spark, model_path)
    raise SystemExit(f"unknown scorer {args.scorer!r}")


def _list_jobs() -> None:
    for name, job in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    databases = open_configured_databases(spark) if args.mirror else []
    run_date = args.run_date or datetime.now(UTC).date()
    scorer = _scorer(spark, args)
    scheduled_daily_run(
        spark,
        args.input,
        run_date=run_date,
        store=args.store,
        study=args.study,
        scorer=scorer,
    )
    store = DocumentStore(spark, args.store)
    days = [day_before(run_date)]
    if args.late:
        posts = load_texts(spark, args.input, "country_posts", check=True)
        days += publish_late_days(posts, store, run_date, scorer, args.study)
    if databases:
        mirror_days(store, databases, days, args.study)


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_day_folder(
        spark,
        args.input,
        run_date=args.run_date or datetime.now(UTC).date(),
        files=args.files,
        output=args.output,
        study=args.study,
        scorer=_scorer(spark, args),
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    posts = load_texts(spark, args.input, "country_posts", check=True)
    Backfill(posts, args.output, _scorer(spark, args), args.study).run(
        args.days_per_step
    )


def _create_stream(spark: SparkSession, args: argparse.Namespace) -> InboxStream:
    match args.kind:
        case "landing":
            return streams.LandingStream(spark, args.output)
        case "batches":
            return streams.CityBatchStream(spark, args.output)
        case "sentiment":
            return streams.SentimentStream(
                spark, args.output, _scorer(spark, args), args.study
            )
        case "windows":
            return streams.TopicWindowStream(
                spark, args.output, _scorer(spark, args), args.study
            )
        case _:
            stop_words = inputs.stop_words(spark, args.input)
            return streams.WordCloudStream(spark, args.output, stop_words, args.study)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = _create_stream(spark, args)
    inbox = args.inbox or f"{args.output}/inbox"
    stream.start(inbox, args.interval, args.max_files).awaitTermination()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    job_kwargs = dict(_parse_job_argument(job, assignment) for assignment in args.set)
    parameters = inspect.signature(job).parameters
    if args.scorer and "scorer" not in parameters:
        raise SystemExit(f"{args.job} does not take a scorer")
    if args.scorer:
        job_kwargs["scorer"] = _scorer(spark, args)
    if "study" in parameters:
        job_kwargs["study"] = args.study
    result = job(spark, args.input, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _parse_job_argument(job: Job, assignment: str) -> tuple[str, Any]:
    """Parse ``name=value`` using the job's type hints. An empty scalar value becomes ``None``."""
    name, _, raw_value = assignment.partition("=")
    type_hint = get_type_hints(job).get(name)
    value_types = [
        hint for hint in get_args(type_hint) or [type_hint] if hint in _VALUE_PARSERS
    ]
    if not value_types:
        raise SystemExit(f"{job.__name__} has no argument {name!r} that --set can give")
    parse = _VALUE_PARSERS[value_types[0]]
    try:
        if get_origin(type_hint) is Sequence:
            return name, [parse(item) for item in raw_value.split(",") if item]
        return name, parse(raw_value) if raw_value else None
    except ValueError:
        raise SystemExit(f"{raw_value!r} is no value for {name}") from None
