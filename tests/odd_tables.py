"""Small synthetic quiz tables covering edge cases that are rare in real data.

The tables contain nulls, ties, extreme values and duplicate rows. Keys are skewed: a single name,
course, second and attempt each account for about a third of their table.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.quiz.tables import ACTIVITY, PROFILES, SCORES, TABLE_SCHEMAS
from tests.topics import at, message, score, write_messages

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
# The last two sort one way by code point and the other way in UTF-16.
NAMES = ["ann", "Ann", " ann", "", 'b"o\\', "null", "a__b ", "guest2", "É", "ｚ", "😀"]
COURSES = ["BIO-200", "alg-101", "HIS-300", "ALG-101\n", "", "NEW-999"]
CITIES = {
    "be": "Europe/Berlin",
    "ka": "Asia/Kathmandu",
    "xx": "Mars/Base",
    "of": "+02:00",
    "lc": "europe/berlin",
    "no": None,
}
ACTIONS = ["open", "start", "hint", "submit", "pay", "refund", "Pay", " open"]
INVALID_PAYLOADS = [
    None,
    "",
    " \n",
    "text",
    "[1]",
    '{"name":"cut',
    "{}",
    '{"name":"x","age":"old"}',
]


def write_tables(output_dir: Path, keep: slice = slice(None)) -> Path:
    """Write every table to ``output_dir`` as Parquet, limited to the rows in the ``keep`` slice."""
    generator = _EdgeCaseRowGenerator()
    for name, make_record in {
        SCORES: generator.score,
        ACTIVITY: generator.event,
        PROFILES: generator.profile,
    }.items():
        messages = generator.messages(make_record)[keep]
        for part in range(3):
            write_messages(
                output_dir / f"{name}.parquet" / f"{part}.parquet", messages[part::3]
            )
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in getattr(generator, name)()][
            keep
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


class _EdgeCaseRowGenerator(random.Random):
    def __init__(self):
        super().__init__(11)

    def one(self, *values):
        return self.choice(values)

    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def name(self, *extra_values):
        return self.skewed("guest", [*NAMES, "stranger", *extra_values])

    def course(self, *extra_values):
        return self.skewed("ALG-101", [*COURSES, *extra_values])

    def moment(self) -> float:
        """Return seconds since the start time, on a grid that favors ties and exact boundaries."""
        grid = [300 * step for step in range(40)] + [86_400, -7_200]
        return self.skewed(600, grid) + self.one(0, 0, 0, 0.000001, 0.999999)

    def messages(self, make_record) -> list[dict]:
        messages = []
        for message_id in self.sample(range(700), 600):
            seconds = self.moment()
            payload = (
                make_record(seconds)
                if self.random() < 0.9
                else self.skewed(None, INVALID_PAYLOADS)
            )
            position = {
                "partition_no": message_id % 2,
                "offset_no": message_id // 2 << self.one(0, 0, 21, 45),
            }
            msg = message(
                message_id,
                payload,
                seconds,
                msg_key=self.name(None, "k" * 90),
                **position,
            )
            messages += [msg] * self.one(1, 1, 1, 1, 2)
        return messages + messages[:1] * 100

    def score(self, seconds: float) -> dict:
        points = self.choices(
            [None, -1, 0, 59, 60, 100, INT_MAX], k=self.one(0, 1, 2, 6)
        )
        record = score(self.name(), self.one(9, 9, 30, "12", 3.7, -INT_MAX), *points)
        return (
            record if self.random() < 0.95 else {**record, "score": json.dumps(points)}
        )

    def event(self, seconds: float) -> dict:
        event_time = at(
            math.floor(seconds) + self.one(0, 0, 0, -300, -600, 600, -601, 601, -90_000)
        )
        return {
            "event_id": self.one(*range(20), LONG_MAX),
            "name": self.name(),
            "event_time": str(
                event_time if self.random() < 0.98 else datetime(1500, 1, 1, 0, 0, 1)
            ),
            "action": self.choice(ACTIONS),
            "course": self.course(),
            "amount": self.one(0, 0, 9.99, -5, "1.005", 99999999.99),
            "attrs": self.one(
                None, {}, {"os": None}, {"os": ""}, {"os": "lumo"}, {"OS": "x"}
            ),
        }

    def profile(self, seconds: float) -> dict:
        maps = [None, {}, {"os": "a", "team": None}, {"os": "b", "OS": "c", "": ""}]
        return {
            **self.score(seconds),
            "city": self.choice([*CITIES]),
            "points": self.one(0, 7, LONG_MAX, -LONG_MAX - 1),
            "rating": self.one(0, 2.9, "4.5"),
            "balance": self.one(0.1, -3, 1e200),
            "active": self.one(True, False, "true"),
            "joined": self.one("2024-02-29", "1582-10-10", "9999-12-31"),
            "settings": self.one("dark", 0, [], {"b": [1.5, None], "a": {}}),
            "tags": self.one([], [None, "é"], ["a", "a"]),
            "labels": self.choice(maps),
            "counters": self.one({}, {"b": None, "a": INT_MAX}),
            "extras": self.one({}, {"n": None, "o": {"p": LONG_MAX}}),
            "devices": self.choices(maps, k=self.one(0, 1, 3)),
        }

    def learners(self):
        chain = [f"link{i}" for i in range(40)]
        inviters = dict(zip(chain, ["stranger", *chain])) | {
            "self": "self",
            "x": "y",
            "y": "x",
        }
        for name in ["guest", *NAMES, *inviters]:
            yield (
                name,
                "be" if name == "guest" else self.one(*CITIES, "BE", None),
                self.one(date(2000, 1, 1), None),
                self.one(at(0), datetime(1, 1, 1), None),
                self.one("free", "", "school", None),
                self.one(0, -250, 150, 250, LONG_MAX, -LONG_MAX - 1, None),
                self.one(0, 241, -1, -LONG_MAX - 1, None),
                self.one(" Ann@Mail.example ", "a@b@c", "@x", "😀@y", "", None),
                inviters.get(name, self.skewed("link39", ["guest", "x", None])),
            )

    def attempts(self):
        answers = [None, {"topic": None, "points": 3}, {"topic": "", "seconds": -1}]
        for attempt_id in self.sample(range(1500), 1500):
            start = self.one(
                *[at(self.moment())] * 12, datetime(1969, 12, 31, 23), None
            )
            duration = timedelta(seconds=self.one(0, 0.5, 300, 3_600, 200_000, -1))
            yield (
                attempt_id,
                self.name(None),
                self.course(None) if attempt_id else "ONE-001",
                self.one("web", "paper", "Web ", "", None),
                start,
                self.one(*[(start or at(0)) + duration] * 5, None),
                self.skewed(
                    60, [0, 49, 50, 65, 66, 100, -5, INT_MAX, -INT_MAX - 1, None]
                ),
                self.one(0.0, 1.5, 2.25, 8.0, math.nan, math.inf, None),
                self.one(
                    Decimal("0.00"), Decimal("-4.50"), Decimal("99999999.99"), None
                ),
                self.one(None, [], self.choices(answers, k=3)),
                self.one(True, False, None),
            )

    def feedback_forms(self):
        numeric_strings = [
            "4",
            " -3.9 ",
            "+2",
            "4.",
            ".5",
            "1,5",
            "2.345",
            "99999999.995",
            "3000000000",
        ]
        dates = ["2024-02-29", " 31/12/2024", "30/02/2024", "2024-2-9", "", None]
        bodies = [
            "",
            ' a,"b"\r\nTK-0012x TK-123 \\',
            "Été été\tTK-99999TK-1234\r",
            "\n#",
            None,
        ]
        for _ in range(200):
            form = (
                self.randrange(120),
                self.skewed(7, [*range(100), 9999, None]),
                self.one(*numeric_strings, "", None),
                self.one(*numeric_strings, "1e2", None),
                self.one("YES", " f", "2", "", None),
                self.choice(dates),
                self.choice(bodies),
                self.one("https://quiz.example/a?ref=b#c", "quiz example", None),
                self.one("<client/>", "<client>", None),
            )
            yield from [form] * self.one(1, 1, 2)

    def lookup_replies(self):
        bodies = [
            '{"name":"é","city":{"a": [1]},"school":{"code":7,"rank":1},"badges":[null,"b"]}',
            '{"error":"","school":"none","badges":"[1]"}',
            *INVALID_PAYLOADS,
        ]
        for name, body in zip(["guest", *NAMES], bodies):
            yield name, 200 if name == "guest" else self.one(200, 500, None), body

    def courses(self):
        for course in ["ALG-101", *COURSES[:-1], "IDL-000"]:
            yield course, self.one("A title", "", None), self.one("maths", "art", None)

    def cities(self):
        for city, time_zone in CITIES.items():
            yield city, "Town", self.one("North", None), time_zone

    def grade_bands(self):
        bounds = [
            (None, None),
            (None, 50),
            (50, 66),
            (60, 61),
            (66, None),
            (70, 70),
            (90, 10),
        ]
        for band_id, (low, high) in enumerate(
            [*bounds, (-INT_MAX - 1, INT_MAX), (-5, 4000)]
        ):
            yield band_id, self.one("letters", None), self.one("A", None), low, high

    def job_specs(self):
        glue_udf_json = '[{"funcName":"f","mainClass":"fn.Glue","inParams":"a,b","returnType":"text"}]'
        size_udf_json = (
            '[{"funcName":"f","mainClass":"fn.Size","inParams":"a","returnType":"INT"}]'
        )
        jobs = {
            "glued": (glue_udf_json, "SELECT f(name, NULL) AS v FROM source"),
            "sized/😀": (
                size_udf_json,
                "SELECT DISTINCT f(name) AS v, 0 AS unwanted FROM source",
            ),
            "without_f": (None, "SELECT f(name) AS v FROM source"),
        }
        for name, job in jobs.items():
            yield name, 1, *[
                None
            ] * 3, SCORES, "out", '{"name":"string"}', '{"v":"string"}', *job
        yield ("blank",)
