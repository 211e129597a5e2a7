"""The command line: check jobs, and run them from their configuration alone.

The master and all other cluster settings are left to ``spark-submit``.
"""

import argparse
import sys
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

from pyspark.sql import SparkSession

from millrace.plans.batch import run_batch, run_on_tables
from millrace.plans.job import Job, compile_job
from millrace.plans.spec import JobSpec, SpecError, split_topics
from millrace.plans.stored import (
    Outcome,
    Status,
    compile_stored_jobs,
    run_stored_jobs,
    split_compiled_jobs,
)
from millrace.quiz.catalog import catalog
from millrace.sinks.folders import JsonFolder, JsonSnapshotSink, OutputInUseError
from millrace.sources.base import Source
from millrace.sources.files import JsonLinesTopics, StoredTopics
from millrace.storage import (
    Folder,
    releasing_intermediates,
    create_run_folder,
    get_shared_folder,
)
from millrace.streaming.brokers import FileBroker, KafkaBroker, start_on_brokers
from millrace.streaming.drain import await_any_termination
from millrace.streaming.runner import run_archive, run_stream, start_live
from millrace.streaming.stored import replay_stored, start_stored, watch_stored

_TOPIC_FORMATS = {"parquet": StoredTopics, "json": JsonLinesTopics}


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command. The exit status is 1 if a job is refused or fails."""
    arguments = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("millrace").getOrCreate()
    try:
        return arguments.command(spark, arguments) or 0
    except (SpecError, OutputInUseError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1


def check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Say for each configuration whether it may start, without reading a message."""
    status = 0
    for file in arguments.jobs:
        try:
            _compile_job_file(spark, file)
            print(f"{file}: accepted")
        except SpecError as error:
            print(f"{file}: refused: {error}")
            status = 1
    return status


def relay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job between the broker topics that it names, until it is stopped."""
    job = _compile_job_file(spark, arguments.job)
    path = (
        arguments.folder
        or get_shared_folder(spark).named("job", job.spec.job_name).path
    )
    await_any_termination(job.session, start_on_brokers(job, Folder(spark, path)))


def follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job on topic files as they come in, going on from where it last stopped."""
    job = _compile_job_file(spark, arguments.job)
    route = _resolve_job_io(job, arguments)
    if arguments.once:
        run_stream(job, *route)
    else:
        await_any_termination(job.session, start_live(job, *route))


def replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream a finished archive through a job, in order of arrival if the job needs that."""
    job = _compile_job_file(spark, arguments.job)
    run_archive(job, *_resolve_job_io(job, arguments))


def backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job on a whole archive as one batch; the result replaces an earlier backfill's."""
    job = _compile_job_file(spark, arguments.job)
    sink = JsonSnapshotSink(Folder(spark, arguments.output))
    folder = create_run_folder(spark, "backfill")
    if job.spec.reads_only_tables:
        run_on_tables(job, sink, folder)
    else:
        run_batch(job, _source(arguments, job.spec.source_topic), sink, folder)
    print(f"records: {sink.current().path}\nside outputs: {folder.path}")


def stored(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run every job in a table of configurations over its whole topic, and report on each."""
    specs = spark.read.parquet(arguments.table)
    jobs, refused = split_compiled_jobs(
        compile_stored_jobs(specs, dict(arguments.topic))
    )
    folder = Folder(spark, arguments.output).fresh("run")
    return _report_outcomes(
        refused + run_stored_jobs(jobs, partial(_source, arguments), folder)
    )


def live(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run stored jobs on their brokers, or with --topic on files, each at its own interval."""
    specs = spark.read.parquet(arguments.table)
    topics = dict(arguments.topic)
    if arguments.names:
        specs = specs.filter(specs["job_name"].isin(arguments.names))
    compiled = compile_stored_jobs(specs, topics or None)
    if unknown := set(arguments.names) - set(compiled):
        raise SpecError(
            "option", f"no stored job is called {', '.join(sorted(unknown))}"
        )
    jobs, refused = split_compiled_jobs(compiled)
    folder = (
        Folder(spark, arguments.folder)
        if arguments.folder
        else get_shared_folder(spark)
    )
    broker = FileBroker(topics, folder / "published") if topics else KafkaBroker()
    if arguments.once:
        return _report_outcomes(refused + replay_stored(jobs, broker, folder))
    return _report_outcomes(
        chain(refused, watch_stored(start_stored(jobs, broker, folder)))
    )


def quiz(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the quiz service's jobs or reports."""
    with releasing_intermediates(spark):
        result = catalog()[arguments.name](spark, arguments.tables)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show()


def _report_outcomes(outcomes: Iterable[Outcome]) -> int:
    """Print each outcome as it becomes known; the exit status is 1 unless every job is done."""
    status = 0
    for outcome in outcomes:
        if outcome.status == Status.DONE:
            print(
                f"{outcome.job_name}: {outcome.output.folder.path if outcome.output else 'done'}"
            )
        else:
            print(
                f"{outcome.job_name}: {outcome.status}: {outcome.reason}",
                file=sys.stderr,
            )
            status = 1
    return status


def _compile_job_file(spark: SparkSession, file: Path) -> Job:
    return compile_job(spark, JobSpec.from_json(file.read_text(encoding="utf-8")))


def _resolve_job_io(
    job: Job, arguments: argparse.Namespace
) -> tuple[Source, JsonFolder, Folder]:
    """The source, the sink and the job's own folder, which readers of the output don't see."""
    output = Folder(job.session, arguments.output)
    return (
        _source(arguments, job.spec.source_topic),
        JsonFolder(output),
        output / "_job",
    )


def _source(arguments: argparse.Namespace, source_topic: str | None) -> Source:
    paths = dict(arguments.topic)
    names = split_topics(source_topic or "")
    if missing := [name for name in names if name not in paths]:
        raise SpecError("topic", f"no --topic is given for {', '.join(missing)}")
    return _TOPIC_FORMATS[arguments.format]({name: paths[name] for name in names})


def _topic_and_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=PATH")
    return name, path


def _parser() -> argparse.ArgumentParser:
    job = argparse.ArgumentParser(add_help=False)
    job.add_argument("job", type=Path, help="a JSON file with the job's configuration")

    topics = argparse.ArgumentParser(add_help=False)
    topics.add_argument(
        "--topic",
        action="append",
        default=[],
        type=_topic_and_path,
        metavar="NAME=PATH",
        help="where a topic's files lie; may be repeated",
    )
    files = argparse.ArgumentParser(add_help=False, parents=[topics])
    files.add_argument(
        "--format", choices=_TOPIC_FORMATS, default="parquet", help="of topic files"
    )
    files.add_argument(
        "--output", required=True, help="the folder for the JSON records"
    )

    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        text = command.__doc__
        added = commands.add_parser(
            command.__name__, parents=options, help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    add(check).add_argument("jobs", nargs="+", type=Path, help="JSON files")
    add(relay, job).add_argument(
        "--folder",
        help="for progress and side outputs; by default below spark.checkpoint.dir",
    )
    add(follow, job, files).add_argument(
        "--once", action="store_true", help="stop when all present files are processed"
    )
    add(replay, job, files)
    add(backfill, job, files)
    add(stored, files).add_argument(
        "table", help="a Parquet table with one job per row"
    )
    streams = add(live, topics)
    streams.add_argument("table", help="a Parquet table with one job per row")
    streams.add_argument("names", nargs="*", help="the jobs to start; by default all")
    streams.add_argument(
        "--folder", help="for progress; by default below spark.checkpoint.dir"
    )
    streams.add_argument(
        "--once", action="store_true", help="stop at the end of the topics"
    )
    by_name = add(quiz)
    by_name.add_argument(
        "name", choices=catalog(), metavar="NAME", help="one of %(choices)s"
    )
    by_name.add_argument(
        "--tables", required=True, help="the folder of the service's tables"
    )
    by_name.add_argument(
        "--output", help="a new Parquet folder; by default some rows are shown"
    )
    return parser
