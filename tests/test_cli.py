"""Tests for the CLI, using the example job configurations."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.cli import main
from millrace.sinks.folders import JsonFolder
from tests.topics import at, message, score, stored_jobs, topic, written

PROJECT_ROOT = Path(__file__).parents[1]
EXAMPLES_DIR = PROJECT_ROOT / "examples"


def _arguments(
    command: str, example: str, topic_name: str, tmp_path: Path
) -> list[str]:
    io_args = [
        "--topic",
        f"{topic_name}={tmp_path}/input",
        "--output",
        f"{tmp_path}/output",
    ]
    return [command, f"{EXAMPLES_DIR}/{example}.json", *io_args]


def test_check_accepts_examples_and_reports_invalid_spec(spark, tmp_path, capsys):
    assert main(["check", *map(str, EXAMPLES_DIR.glob("*.json"))]) == 0
    (tmp_path / "job.json").write_text('{"job_name": "unfinished"}')
    assert main(["check", str(tmp_path / "job.json")]) == 1
    assert "refused: topic" in capsys.readouterr().out


def test_follow_resumes_from_checkpoint(tmp_path, folder):
    follow_args = _arguments("follow", "widen_scores", "score_messages", tmp_path)
    for message_id, name in enumerate(["ann", "bo"]):
        topic(
            tmp_path, [message(message_id, score(name)), message(message_id + 10, None)]
        )
        assert main([*follow_args, "--once"]) == 0
    records = JsonFolder(folder / "output").read("newname STRING").collect()
    assert sorted(record.newname[:-1] for record in records) == ["ann", "bo"]
    assert pq.read_table(tmp_path / "output" / "_job" / "quarantine").num_rows == 2


def test_replay_closes_final_window(tmp_path, folder):
    payment = {"event_time": str(at(0)), "action": "pay", "amount": 2.5}
    topic(tmp_path, [message(1, payment), message(2, payment)])
    replay_args = _arguments("replay", "hourly_payments", "activity_messages", tmp_path)
    assert main(replay_args) == 0
    expected = {"hour": str(at(0)), "payments": 2, "amount": 5}
    assert written(JsonFolder(folder / "output")) == [expected]


def test_rejects_topic_without_input_path(spark, tmp_path, capsys):
    assert main(_arguments("backfill", "widen_scores", "another_topic", tmp_path)) == 1
    assert "no --topic is given for score_messages" in capsys.readouterr().err


def test_stored_runs_valid_jobs_and_exits_nonzero_on_invalid_specs(
    spark, odd_dir, tmp_path, capsys
):
    topic_args = ["--topic", f"score_messages={odd_dir}/score_messages.parquet"]
    assert (
        main(
            [
                "stored",
                f"{odd_dir}/job_specs.parquet",
                *topic_args,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    outputs = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    assert list(outputs) == ["glued", "sized/😀"]
    assert all(list(Path(path).glob("batch-*/part-*")) for path in outputs.values())


@pytest.mark.parametrize("command", ["stored", "live"])
def test_stored_job_failures_are_reported_and_isolated(
    spark, tmp_path, capsys, command
):
    topic(tmp_path, [message(1, score("ann"))])
    specs_path = stored_jobs(
        tmp_path,
        good="SELECT age AS v FROM source",
        raising="SELECT xpath_int(name, 'a') AS v FROM source",
        unfit="SELECT score AS v FROM source",
    )
    output_flags = ["--output"] if command == "stored" else ["--once", "--folder"]
    io_args = [
        "--topic",
        f"score_messages={tmp_path}/input",
        *output_flags,
        f"{tmp_path}/output",
    ]
    assert main([command, specs_path, *io_args]) == 1
    captured = capsys.readouterr()
    assert [line.partition(":")[0] for line in captured.out.splitlines()] == ["good"]
    assert "raising: failed" in captured.err and "unfit: failed" in captured.err
    if command == "live":
        assert main([command, specs_path, "good", *io_args]) == 0
        assert main([command, specs_path, "unknown", *io_args]) == 1


def test_quiz_writes_report(spark, odd_dir, tmp_path):
    output = str(tmp_path / "totals")
    assert (
        main(
            ["quiz", "score_topic_totals", "--tables", str(odd_dir), "--output", output]
        )
        == 0
    )
    assert pq.read_table(output).num_rows == 1


def test_backfill_subprocess_echo_matches_sink_output(tmp_path, folder):
    topic(tmp_path, [message(i, score(f"person {i}")) for i in range(20)])
    job = json.loads((EXAMPLES_DIR / "widen_scores.json").read_text()) | {"echo": True}
    (tmp_path / "job.json").write_text(json.dumps(job))
    command, _, *io_args = _arguments(
        "backfill", "widen_scores", "score_messages", tmp_path
    )
    conf_args = (
        f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path}/shared"
    )
    result = subprocess.run(
        [sys.executable, "-m", "millrace", command, "job.json", *io_args],
        cwd=tmp_path,
        env=os.environ
        | {
            "PYTHONPATH": str(PROJECT_ROOT),
            "PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell",
        },
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    lines = [
        line[line.find("{") :]
        for line in result.stderr.splitlines()
        if '{"newn' in line
    ]
    assert len(lines) == 20
    assert [json.loads(line) for line in sorted(lines)] == written(
        JsonFolder(folder / "output")
    )
