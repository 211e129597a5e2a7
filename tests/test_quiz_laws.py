"""Test jobs and reports with no SQL equivalent against Python reference code and invariants."""

import base64
import hashlib
import json
import math
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from millrace.quiz.jobs import configured, exports, relays, score_job, user_functions
from millrace.quiz.reports import documents, topic_health
from millrace.quiz.tables import ACTIVITY, PROFILES, SCORES, TOPIC_SCHEMAS, table_path
from tests.compare import assert_rows, collect_sorted
from tests.plain_decoder import decode_payload


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request, data_root, odd_dir, empty_dir):
    return str(
        {"sample": data_root / "sf0.01", "odd": odd_dir, "empty": empty_dir}[
            request.param
        ]
    )


def _read_table(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def _read_valid_messages(
    data_dir: str | Path, topic: str, schema: dict | None = None
) -> list[dict]:
    """Return the stored messages that have valid payloads, merged with their decoded fields."""
    schema = schema or TOPIC_SCHEMAS[topic]
    decoded = (
        (row, *decode_payload(row["payload"], schema))
        for row in _read_table(data_dir, topic)
    )
    return [row | fields for row, fields, reason, _ in decoded if reason is None]


def _write_forms_table(tmp_path: Path, column: str, values) -> str:
    forms_pdf = pd.DataFrame({"form_id": range(len(values)), column: list(values)})
    forms_pdf.to_parquet(table_path(tmp_path, "feedback_forms"))
    return str(tmp_path)


def _assert_enriched(records: list[dict], data_dir: str) -> None:
    expected = Counter(
        (r["name"], r["age"], tuple(r["score"]))
        for r in _read_valid_messages(data_dir, SCORES)
    )
    assert (
        Counter((r["newname"][:-1], r["age"], tuple(r["score"])) for r in records)
        == expected
    )
    assert all(record["city"] == "bj" + record["newname"][-1] for record in records)


def test_builtin_job_appends_uniformly_distributed_digit(spark, tables):
    records = [
        row.asDict() for row in score_job.builtin_score_job(spark, tables).collect()
    ]
    _assert_enriched(records, tables)
    if len(records) >= 10_000:
        city_counts = Counter(record["city"] for record in records)
        assert all(
            0.08 <= city_counts[f"bj{digit}"] / len(records) <= 0.12
            for digit in range(10)
        )
        assert len({r["city"] for r in records if r["newname"][:-1] == "guest"}) == 10


def test_live_relay_publishes_json_with_null_keys(spark, odd_dir):
    published = relays.broker_topic_relay(spark, str(odd_dir)).collect()
    assert {row.key for row in published} == {None}
    _assert_enriched([json.loads(row.value) for row in published], odd_dir)


def test_backfill_overwrites_previous_output(spark, data_root, odd_dir, tmp_path):
    score_job.builtin_score_backfill(spark, str(data_root / "sf0.001"), str(tmp_path))
    backfill_df = score_job.builtin_score_backfill(spark, str(odd_dir), str(tmp_path))
    _assert_enriched([row.asDict() for row in backfill_df.collect()], odd_dir)


def test_all_types_are_relayed_without_loss(spark, tables):
    def sort_entries(mapping):
        return None if mapping is None else sorted(mapping.items())

    def serialize(record):
        return json.dumps(
            [record[name] for name in relayed_df.columns], sort_keys=True, default=str
        )

    relayed_df = relays.all_types_relay(spark, tables)
    actual = [
        row.asDict() | {name: json.loads(row[name]) for name in ("settings", "extras")}
        for row in relayed_df.collect()
    ]
    expected = [
        record
        | {name: sort_entries(record[name]) for name in ("labels", "counters")}
        | {"devices": [sort_entries(device) for device in record["devices"]]}
        for record in _read_valid_messages(tables, PROFILES)
    ]
    assert Counter(map(serialize, actual)) == Counter(map(serialize, expected))


def test_udfs_are_isolated_between_stored_jobs(spark, odd_dir):
    accepted = [("glued", True, None), ("sized/😀", True, None)]
    rejected = [("without_f", False, "statement"), ("blank", False, "interval")]
    assert_rows(configured.job_spec_check(spark, str(odd_dir)), accepted + rejected)

    names = [
        record["name"]
        for record in _read_valid_messages(odd_dir, SCORES, {"name": "string"})
    ]
    values = [("glued", f"{name}|null") for name in names]
    values += {("sized/😀", str(len(name))) for name in names}
    expected = [
        (job, "out", f'{{"v":{json.dumps(v, ensure_ascii=False)}}}')
        for job, v in values
    ]
    assert_rows(configured.configured_jobs_run(spark, str(odd_dir)), expected)


def test_stored_jobs_with_output_match_accepted_jobs(spark, tables):
    accepted_df = (
        configured.job_spec_check(spark, tables).where("accepted").select("job_name")
    )
    output_jobs_df = (
        configured.configured_jobs_run(spark, tables).select("job_name").distinct()
    )
    assert_rows(output_jobs_df, accepted_df.collect())


def test_sample_jobs_write_expected_records(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    scores = _read_valid_messages(data_dir, SCORES)
    names = _read_valid_messages(data_dir, SCORES, {"name": "string"})
    events = _read_valid_messages(
        data_dir, ACTIVITY, {"course": "string", "action": "string"}
    )
    profile_fields = ("name", "joined", "active", "tags", "labels")
    profiles = _read_valid_messages(
        data_dir,
        PROFILES,
        {name: TOPIC_SCHEMAS[PROFILES][name] for name in profile_fields},
    )

    def format_max_score(record):
        return json.dumps(max({*record["score"]} - {None}, default=None))

    names_by_length = sorted(
        {record["name"] for record in names}, key=lambda name: (-len(name), name)
    )
    label_counts = Counter(f"{event['course']}|{event['action']}" for event in events)
    expected = {
        "maso": [(name, len(name)) for name in names_by_length[:20]],
        "meti": [(r["name"], r["age"]) for r in scores if r["age"] >= 60],
        "raku": [
            (age, len({r["name"] for r in scores if r["age"] == age}), count)
            for age, count in Counter(r["age"] for r in scores).items()
        ],
        "reme": [(r["name"] + "_new", r["age"], []) for r in scores if not r["score"]],
        "risi": [
            (r["name"], pos)
            for r in scores
            for pos, n in enumerate(r["score"])
            if n == 100
        ],
        "sive": [
            (f"{r['name']}|{r['age']}|{format_max_score(r)}",)
            for r in scores
            if 40 <= r["age"] <= 45
        ],
        "tika": [(label, count) for label, count in label_counts.items() if count > 1],
        "tosi": [
            (
                r["name"],
                str(r["joined"]),
                False,
                r["tags"],
                (r["labels"] or {}).get("team"),
            )
            for r in profiles
            if not r["active"]
        ],
    }
    actual = configured.configured_jobs_run(spark, data_dir).collect()
    assert Counter(
        (job, str([*json.loads(text).values()])) for job, _, text in actual
    ) == Counter(
        (f"{job}_feed", str([value for value in row if value is not None]))
        for job, rows in expected.items()
        for row in rows
    )


def test_clustered_export_numbers_rows_per_name_and_bucket(spark, tables):
    events = {
        (r["name"], r["event_time"], r["message_id"])
        for r in _read_valid_messages(tables, ACTIVITY)
    }
    exported_df = exports.clustered_activity_export(spark, tables)
    bucket_by_name = dict(exported_df.select("name", "bucket").collect())
    row_counts, expected = Counter(), []
    for name, time, message_id in sorted(events):
        row_counts.update([name, bucket := bucket_by_name[name]])
        expected.append(
            (message_id, name, time, row_counts[name], bucket, row_counts[bucket])
        )
    assert_rows(exported_df, expected)


def test_ten_percent_sample_is_unbiased_and_deterministic(spark, tables):
    sample_df = topic_health.message_sample(spark, tables)
    messages = {
        tuple(row[name] for name in sample_df.columns)
        for row in _read_table(tables, SCORES)
    }
    sampled_rows = collect_sorted(sample_df)
    assert sampled_rows == collect_sorted(topic_health.message_sample(spark, tables))
    assert len(messages.intersection(sampled_rows)) == len(sampled_rows)
    for key_func in (
        lambda row: 0,
        lambda row: row[1].date(),
        lambda row: row[2] == "guest",
    ):
        sample_counts = Counter(map(key_func, sampled_rows))
        for group, size in Counter(map(key_func, messages)).items():
            assert abs(sample_counts[group] - size / 10) <= 1.5 * math.sqrt(size) + 1


def test_digests_match_standard_library(spark, tables):
    expected = set()
    for row in _read_table(tables, SCORES):
        payload_digests = key_digests = (None, None)
        if row["payload"] is not None:
            payload = row["payload"].encode()
            payload_digests = (hashlib.sha256(payload).hexdigest(), zlib.crc32(payload))
        if row["msg_key"] is not None:
            key = row["msg_key"].encode()
            key_digests = (hashlib.md5(key).hexdigest(), base64.b64encode(key).decode())
        expected.add((row["message_id"], *payload_digests, *key_digests))
    assert_rows(topic_health.message_digests(spark, tables), expected)


def test_pass_model_scores_every_holdout_attempt(spark, tables):
    holdout_ids = [
        row["attempt_id"]
        for row in _read_table(tables, "attempts")
        if row["started_at"] and row["started_at"] >= datetime(2025, 3, 1)
    ]
    scored_df = user_functions.pass_model_scoring(spark, tables)
    assert_rows(
        scored_df.where("probability BETWEEN 0 AND 1").select("attempt_id"),
        zip(holdout_ids),
    )


def test_pass_model_holdout_auc_exceeds_mark_baseline(spark, data_root):
    def compute_auc(scores: pd.Series) -> float:
        passed = scored_pdf["passed"].astype(bool)
        ranks = scores.rank(na_option="top")[passed]
        return (ranks.mean() - (passed.sum() + 1) / 2) / (~passed).sum()

    data_dir = str(data_root / "sf0.1")
    attempts_pdf = pd.read_parquet(table_path(data_dir, "attempts")).dropna(
        subset="passed"
    )
    scored_pdf = (
        user_functions.pass_model_scoring(spark, data_dir)
        .toPandas()
        .merge(attempts_pdf)
    )
    assert compute_auc(scored_pdf["probability"]) > compute_auc(scored_pdf["mark"])


def test_pass_probability_defaults_to_half_without_training_data(spark, tmp_path):
    attempt_sql = "SELECT 1L attempt_id, TIMESTAMP_NTZ '2025-03-01' started_at, 90 mark, true passed"
    spark.sql(attempt_sql).write.parquet(table_path(tmp_path, "attempts"))
    assert_rows(user_functions.pass_model_scoring(spark, str(tmp_path)), [(1, 0.5)])


def test_extracts_url_parts(spark, tmp_path):
    # All URLs are synthetic test data.
    valid_urls = {
        "https://u:p@Quiz_1.example:80/%2F?xref=1&ref=a=b&ref=c#?d": (
            ("Quiz_1.example", "/%2F", "a=b", "?d")
        ),
        "http://quiz.example": ("quiz.example", "", None, None),
        "http://quiz.example:?ref=#": ("quiz.example", "", "", ""),
        "http://[::1]/a@b#ref=1": ("[::1]", "/a@b", None, "ref=1"),
    }
    invalid_urls = [
        None,
        "",
        "HTTP://a.example",
        "ftp://a.example",
        "http:///a",
        "http://[1::2::3]/",
    ]
    invalid_urls += [
        f"http://a.example{suffix}"
        for suffix in ("/a b", "/é", "/%2", "/\n", ":x", "#a#b")
    ]
    cases = valid_urls | dict.fromkeys(invalid_urls, (None,) * 4)
    parts_df = documents.feedback_url_parts(
        spark, _write_forms_table(tmp_path, "page_url", cases)
    )
    assert_rows(
        parts_df, [(form_id, *row) for form_id, row in enumerate(cases.values())]
    )


def test_extracts_client_xml_fields(spark, tmp_path):
    # All reports are synthetic test data; the invalid ones are intentionally malformed.
    valid_xml = {
        """<?xml version="1.0"?><client app="a&amp;b" build="007"><os> x </os><os>y</os>
           <error code="E">&lt;<![CDATA[&]]></error><error/><error code="E"/></client>""": (
            ("a&b", 7, " x ", ["E", "E"], "<&")
        ),
        '<client app="" build="1234567890"><a><os>deep</os></a><error/></client>': (
            (None, None, None, [], None)
        ),
    }
    invalid_xml = [
        None,
        "",
        "<Client/>",
        "<client>",
        "<client/><client/>",
        "<client>&x;</client>",
    ]
    invalid_xml.append('<!DOCTYPE client [<!ENTITY x "y">]><client>&x;</client>')
    cases = valid_xml | dict.fromkeys(invalid_xml, (None,) * 5)
    fields_df = documents.client_xml_fields(
        spark, _write_forms_table(tmp_path, "client_xml", cases)
    )
    assert_rows(
        fields_df, [(n, xml in valid_xml, *cases[xml]) for n, xml in enumerate(cases)]
    )
