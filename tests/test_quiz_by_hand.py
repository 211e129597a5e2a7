"""Test jobs and reports on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.quiz.catalog import catalog
from millrace.quiz.tables import ACTIVITY, PROFILES, SCORES, TABLE_SCHEMAS
from tests.compare import assert_rows
from tests.topics import at, message, score, write_messages

ECO, HIS = "ECO-101", "HIS-200"
JUST_AFTER_ONE_HOUR = at(3600.000001)

# Trailing columns omitted from a row default to null.
FILE_TABLES = {
    "attempts": [
        (
            1,
            "ann",
            ECO,
            "web",
            at(0),
            at(90.5),
            60,
            2.0,
            Decimal(10),
            [("t", 1, 2), None],
        ),
        (2, "ann", ECO, "app", at(3600), None, None, nan),
        (
            3,
            "ann",
            ECO,
            "Web",
            JUST_AFTER_ONE_HOUR,
            at(10),
            80,
            0.0,
            Decimal("-2.5"),
            [],
        ),
        (4, "bo", ECO, "paper", at(0), at(5), 60, None, Decimal(1)),
        (5, "guest", HIS, None, None, None, 50, 1.0),
        (6, None, None, "kiosk", at(0), at(0), 7),
    ],
    "learners": [
        (name, None, None, None, "free", None, None, None, inviter)
        for name, inviter in [("ann", "bo"), ("bo", "nobody"), ("cy", "cy")]
    ],
    "feedback_forms": [
        *[(1, 3, " 4.9 ", "1.005", "Yes", "31/01/2025")] * 2,
        (2, 1, "four", "1,5", "maybe", "2025-02-30"),
    ],
    "grade_bands": [
        (1, "s", "low", None, 60),
        (2, "s", "high", 60),
        (3, "s", "empty", 70, 70),
    ],
}


def event(event_id, name, action, offset_seconds, amount=0):
    fields = {
        "event_id": event_id,
        "name": name,
        "action": action,
        "course": ECO,
        "amount": amount,
    }
    return fields | {"event_time": str(at(offset_seconds))}


TOPICS = {
    SCORES: [
        *[message(1, score("ann", 20, 60, 70, None, 99), 0.1)] * 2,
        message(2, score("bo", 20), 0.5),
        message(5, score("Ann", 20, 5), 0.9),
        message(6, score("ann", 30, 99), 1),
        message(7, "no record", 1.5),
        message(9, score("ann", 30, 100), 2),
    ],
    ACTIVITY: [
        message(1, event(1, "ann", "start", 0), 0),
        message(2, event(1, "ann", "start", 0), 3),
        message(3, event(3, "ann", "hint", 90), 90),
        message(4, event(4, "ann", "pay", 1890, 5), 1890),
        message(5, event(5, "ann", "open", 3691), 3691),
        message(6, event(6, "bo", "pay", 6), 6),
        message(7, event(7, "bo", "open", 100), 701),
    ],
    PROFILES: [],
}

EXPECTED = {
    "attempt_computed_columns": [
        (1, "remote", 90, "high", 10, 30.0),
        (2, "remote", None, "unfinished", 0, None),
        (3, "other", None, "high", -2.5, None),
        (4, "on_site", 5, "high", 1, None),
        (5, "other", None, "unfinished", 0, 50.0),
        (6, "on_site", 0, "low", 0, None),
    ],
    "attempt_review_filter": [(1, "ann", ECO, "web", 60), (2, "ann", ECO, "app", None)],
    "above_course_mean": [(3, ECO, 80, 200 / 3)],
    "course_mark_ranking": [
        (3, ECO, 80, 1, 1, 1, 0.0, 1 / 3, 1),
        (1, ECO, 60, 2, 2, 2, 0.5, 1.0, 2),
        (4, ECO, 60, 3, 2, 2, 0.5, 1.0, 3),
        (5, HIS, 50, 1, 1, 1, 0.0, 1.0, 1),
    ],
    "attempt_progress": [
        (1, "ann", None, None, 60, 60, 10, 60.0),
        (2, "ann", 60, 80, 60, 60, 10, 60.0),
        (3, "ann", None, None, 60, 80, 7.5, 70.0),
        (4, "bo", None, None, 60, 60, 1, 60.0),
    ],
    "trailing_hour_load": [
        (1, ECO, at(0), 2, 11),
        (2, ECO, at(3600), 3, 11),
        (3, ECO, JUST_AFTER_ONE_HOUR, 2, -2.5),
        (4, ECO, at(0), 2, 11),
    ],
    "course_top_attempts": [
        (ECO, 1, 3, "ann", 80),
        (ECO, 2, 1, "ann", 60),
        (ECO, 3, 4, "bo", 60),
        (HIS, 1, 5, "guest", 50),
    ],
    "course_mark_percentiles": [
        (ECO, 3, 60.0, 60.0, 70.0, 78.0),
        (HIS, 1, *[50.0] * 4),
        (None, 1, *[7.0] * 4),
    ],
    "learner_course_history": [
        ("ann", ECO, [60, 80], ["Web", "app", "web"], 60, 80),
        ("bo", ECO, [60], ["paper"], 60, 60),
    ],
    "attempt_grade_bands": [
        *(
            (attempt_id, 2, mark, "s", "high")
            for attempt_id, mark in [(1, 60), (3, 80), (4, 60)]
        ),
        *((attempt_id, 1, mark, "s", "low") for attempt_id, mark in [(5, 50), (6, 7)]),
    ],
    "flatten_answers": [(1, 0, ECO, "t", 1, 2), (1, 1, ECO, None, None, None)],
    "trimmed_mean_function": [("ann", 2, 70.0), ("bo", 1, 60.0), ("guest", 1, 50.0)],
    "learner_attempt_coverage": [
        ("ann", "free", 3, 7.5, JUST_AFTER_ONE_HOUR, 2),
        ("bo", "free", 1, 1, at(0), 0),
        ("cy", "free", 0, None, None, 0),
    ],
    "invite_roots_feedback_loop": [
        ("ann", "bo", 1, False),
        ("bo", "bo", 0, False),
        ("cy", None, None, True),
    ],
    "feedback_typed_fields": [
        *[(1, 4, Decimal("1.01"), True, date(2025, 1, 31))] * 2,
        (2, None, None, None, None),
    ],
    "explode_scores": [
        *(
            (1, position, "ann", points)
            for position, points in enumerate([60, 70, None, 99])
        ),
        (2, None, "bo", None),
        (5, 0, "Ann", 5),
        (6, 0, "ann", 99),
        (9, 0, "ann", 100),
    ],
    "score_topic_totals": [(7, 6, 3, 20, 30, 9, 662, 662 / 9)],
    "global_leaderboard": [(1, "ann", 428, 3), (2, "Ann", 5, 1), (3, "bo", 0, 1)],
    "unknown_senders": [(5, at(0.9), "Ann", 20)],
    "delivery_audit": [
        (SCORES, 0, 7, 1, 1, 9, 2, 3, 2),
        (ACTIVITY, 0, 7, 0, 1, 7, 0, 0, 0),
    ],
    "score_runs_table_function": [
        (1, 0, 2, 130),
        (1, 3, 1, 99),
        (6, 0, 1, 99),
        (9, 0, 1, 100),
    ],
    "batch_peer_comparison": [
        (1, at(0), 229, 2, 2, 5),
        (2, at(0), 0, 2, 0, 229),
        (5, at(0), 5, 2, 1, 229),
        (6, at(1), 99, 0, 0, None),
        (9, at(2), 100, 0, 0, None),
    ],
    "batch_top_scores": [
        (at(0), 1, "ann", 20, 229),
        (at(0), 2, "ann", 20, 229),
        (at(0), 3, "Ann", 20, 5),
        (at(1), 1, "ann", 30, 99),
        (at(2), 1, "ann", 30, 100),
    ],
    "batch_age_totals": [
        (at(0), 20, 4, 463, 99),
        (at(1), 30, 1, 99, 99),
        (at(2), 30, 1, 100, 100),
    ],
    "strict_batch_gate": [
        (at(0), 4, 0, None, 4),
        (at(1), 2, 1, 7, 0),
        (at(2), 1, 0, None, 1),
    ],
    "stream_personal_bests": [
        (1, "ann", 99, None, 0),
        (5, "Ann", 5, None, 0),
        (9, "ann", 100, 99, 2),
    ],
    "activity_during_attempts": [(1, 3, 1, at(0), at(90))],
    "enrolment_intersection": [("ann", ECO, 2)],
    "enrolment_difference": [
        ("ann", ECO, 1, False),
        ("bo", ECO, 1, True),
        ("guest", HIS, 1, True),
        (None, None, 1, True),
    ],
    "paying_learners": [("ann", None, "free")],
    "stream_sessions": [
        ("ann", at(0), at(1890), 4, 5),
        ("ann", at(3691), at(3691), 1, 0),
        ("bo", at(6), at(6), 1, 0),
    ],
    "stream_drop_resends": [
        (1, at(0), 1, "ann", "start", ECO, 0),
        (3, at(90), 3, "ann", "hint", ECO, 0),
        (4, at(1890), 4, "ann", "pay", ECO, 5),
        (5, at(3691), 5, "ann", "open", ECO, 0),
        (6, at(6), 6, "bo", "pay", ECO, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by query name. Queries run concurrently; each is too small to use all cores."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    queries = catalog()
    for name, rows in FILE_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    for name, messages in TOPICS.items():
        write_messages(data_dir / f"{name}.parquet", messages)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(queries[name], spark, str(data_dir)) for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])
