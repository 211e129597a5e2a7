"""Test each category of SQL statement end to end, from message payloads to result rows."""

import random

import duckdb
import pyarrow as pa
import pytest

from millrace.operators.decode import select_valid_records
from millrace.operators.timestamps import floor_time
from millrace.plans.intervals import BATCH_START, run_per_interval
from millrace.plans.job import compile_job
from millrace.plans.statement import Statement
from millrace.sources.tables import FileTable
from millrace.storage import materialize
from tests.compare import assert_rows, get_physical_plan
from tests.topics import at, message, score, spec, topic

_RNG = random.Random(7)
# Second 2 has no messages.
ARRIVAL_SECONDS = (0, 1, 3)
RECORDS = [
    {
        "id": record_id,
        "second": _RNG.choice(ARRIVAL_SECONDS),
        **score(
            _RNG.choice(["guest", "guest", "ann", "Ann", "bo", ""]),
            _RNG.choice([-1, 9, 10, 30, 31]),
            *_RNG.choices([None, 0, 55, 100], k=_RNG.randrange(4)),
        ),
    }
    for record_id in range(45)
]
SCHEMA = {"id": "int", "name": "string", "age": "int", "score": "array<int>"}
YOUNG = "(SELECT * FROM source WHERE age < 10)"
OLD = "(SELECT * FROM source WHERE age > 30)"
ORDERED_WINDOW_PREFIX = "OVER (PARTITION BY name ORDER BY age, id"

# Statements with the same semantics in Spark and DuckDB that use a single plan for all intervals.
SINGLE_PLAN_STATEMENTS = {
    "projection": "SELECT CASE WHEN age > 9 THEN a.id * 2 END, CAST(age AS STRING) FROM source a",
    "distinct": "SELECT DISTINCT name, age FROM source",
    "predicates": """SELECT id FROM source WHERE age BETWEEN 0 AND 30 AND name IS NOT NULL
        AND (name LIKE '_nn' OR name IN ('bo', '')) AND age IS DISTINCT FROM 10""",
    "with": "WITH a AS (SELECT age AS n FROM source), b AS (SELECT n * 2 FROM a) SELECT * FROM b",
    "self join": "SELECT a.id, b.id FROM source a JOIN source b ON a.age = b.age AND a.id < b.id",
    "using": f"SELECT name, a.id, b.id FROM {YOUNG} a JOIN {OLD} b USING (name)",
    "overall aggregate": "SELECT count(*), count(DISTINCT name), max(age), avg(age) FROM source",
    "having": "SELECT name, sum(DISTINCT age) FROM source GROUP BY name HAVING count(*) > 2",
    "statistics": "SELECT name, var_pop(age), covar_pop(age, id) FROM source GROUP BY name",
    "two groupings": """SELECT n, count(*)
        FROM (SELECT count(*) AS n FROM source GROUP BY age) GROUP BY n""",
    "ranking": f"""SELECT id, row_number() {ORDERED_WINDOW_PREFIX}), ntile(2) {ORDERED_WINDOW_PREFIX}),
        dense_rank() OVER (ORDER BY age), cume_dist() OVER (ORDER BY age) FROM source""",
    "neighbours": f"SELECT id, lag(id) {ORDERED_WINDOW_PREFIX}), first_value(id) {ORDERED_WINDOW_PREFIX}) FROM source",
    "frames": f"""SELECT id, sum(age) {ORDERED_WINDOW_PREFIX} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
        count(*) OVER (ORDER BY age RANGE BETWEEN 1 PRECEDING AND CURRENT ROW) FROM source""",
    "top rows": "SELECT id FROM source ORDER BY nullif(age, 30) DESC NULLS FIRST, id LIMIT 4",
    "union": f"SELECT name FROM {YOUNG} UNION SELECT name FROM {OLD}",
    "union all": f"SELECT name FROM {YOUNG} UNION ALL SELECT name FROM {OLD}",
    "intersect": f"SELECT name FROM {YOUNG} INTERSECT SELECT name FROM {OLD}",
    "except": f"SELECT name FROM {YOUNG} EXCEPT SELECT name FROM {OLD}",
}

# Other statements with the same semantics in both engines.
OTHER_STATEMENTS = {
    "left join": f"SELECT a.id, b.id FROM {YOUNG} a LEFT JOIN {OLD} b ON a.name = b.name",
    "semi join": f"SELECT id FROM source a SEMI JOIN {OLD} b ON a.name = b.name",
    "anti join": f"SELECT id FROM source a ANTI JOIN {OLD} b ON a.name = b.name",
    "right join": f"SELECT a.id, b.id FROM {YOUNG} a RIGHT JOIN {OLD} b ON a.id = b.id + 1",
    "full join": f"SELECT a.id, b.id FROM {YOUNG} a FULL JOIN {OLD} b ON a.id = b.id + 1",
    "natural join": f"SELECT id FROM {OLD} NATURAL JOIN (SELECT DISTINCT name FROM {YOUNG})",
    "range join": """SELECT id, band FROM source
        JOIN (VALUES ('child', 0, 10), ('any', 0, 99)) t(band, a, b) ON age BETWEEN a AND b""",
    "scalar subquery": "SELECT id FROM source WHERE age > (SELECT avg(age) FROM source)",
    "in subquery": "SELECT id FROM source WHERE id IN (SELECT age FROM source)",
    "exists": "SELECT id FROM source a WHERE EXISTS (SELECT 1 FROM source b WHERE b.age = a.id)",
    "grouping sets": """SELECT name, age, count(*), grouping(age) FROM source
        GROUP BY GROUPING SETS ((name), (age))""",
    "cube": "SELECT name, age, count(*) FROM source GROUP BY CUBE (name, age) HAVING count(*) > 0",
    "rollup": "SELECT name, sum(age) FROM source GROUP BY ROLLUP (name) HAVING count(*) > 0",
    "intersect all": f"SELECT name FROM {YOUNG} INTERSECT ALL SELECT name FROM {OLD}",
    "except all": f"SELECT name FROM {YOUNG} EXCEPT ALL SELECT name FROM {OLD}",
    "range": "SELECT n, count(id) FROM range(8, 11) t(n) LEFT JOIN source ON age = n GROUP BY n",
}

# Spark-specific statements, each paired with its DuckDB equivalent.
DIALECT_SPECIFIC_STATEMENTS = {
    "explode": (
        "SELECT id, s FROM source LATERAL VIEW explode(score) t AS s",
        "SELECT id, unnest(score) FROM source",
    ),
    "outer explode": (
        "SELECT id, p, s FROM source LATERAL VIEW OUTER posexplode(score) t AS p, s",
        "SELECT id, unnest(range(len(score))), unnest(if(score = [], [NULL], score)) FROM source",
    ),
    "inline and stack": (
        """SELECT k, v FROM source LATERAL VIEW inline(array(struct(id, age))) s AS i, a
           LATERAL VIEW stack(2, 'id', i, 'age', a) t AS k, v""",
        "SELECT unnest(['id', 'age']), unnest([id, age]) FROM source",
    ),
    "pivot": (
        "SELECT * FROM (SELECT name, age, id FROM source) PIVOT (sum(id) FOR age IN (9, 30))",
        "SELECT name, sum(id) FILTER (age = 9), sum(id) FILTER (age = 30) FROM source GROUP BY 1",
    ),
    "collections": (
        "SELECT name, sort_array(collect_list(id)), size(collect_set(age)) FROM source GROUP BY 1",
        "SELECT name, list(id ORDER BY id), count(DISTINCT age) FROM source GROUP BY 1",
    ),
    "percentiles": (
        """SELECT name, percentile(id, 0.25), percentile_approx(id, 1), approx_count_distinct(age)
           FROM source GROUP BY 1""",
        "SELECT name, quantile_cont(id, 0.25), max(id), count(DISTINCT age) FROM source GROUP BY 1",
    ),
    "time windows": (
        """SELECT bigint(window.start), count(*) FROM source
           GROUP BY window(timestamp(id), '20 seconds', '10 seconds')""",
        "SELECT id // 10 * 10 - back, count(*) FROM source, unnest([0, 10]) t(back) GROUP BY 1",
    ),
    "layout and hints": (
        """SELECT /*+ BROADCAST(b) */ a.id FROM source TABLESAMPLE (100 PERCENT) a
           JOIN source b ON a.id <=> b.id WHERE b.name RLIKE '^.nn' CLUSTER BY a.id""",
        "SELECT id FROM source WHERE name LIKE '_nn'",
    ),
}

STATEMENTS = {
    name: (sql, sql)
    for name, sql in (SINGLE_PLAN_STATEMENTS | OTHER_STATEMENTS).items()
} | DIALECT_SPECIFIC_STATEMENTS

# One expression per category of built-in functions. The last few raise errors in ANSI mode.
EXPRESSIONS = {
    "initcap(concat_ws(' ', 'a', lpad('b', 2, 'x')))": "A Xb",
    "regexp_extract('TK-12', '([0-9]+)')": "12",
    "string(last_day(add_months('2024-01-31', 1)))": "2024-02-29",
    "from_unixtime(0)": "1970-01-01 00:00:00",
    "pmod(-7, 3) + bround(2.5) + shiftleft(1, 3)": 12,
    "array_join(sort_array(array_distinct(array(2, 1, 2))), '-')": "1-2",
    "aggregate(filter(array(1, 2, 3), x -> x > 1), 0, (a, x) -> a + x)": 5,
    "named_struct('m', str_to_map('a:1,a:2')).m['a']": "2",
    """get_json_object('{"a": [1, 2]}', '$.a[1]')""": "2",
    "nvl2(nullif(1, 1), 'set', 'unset')": "unset",
    "crc32('a')": 3904355907,
    "parse_url('https://quiz.example/a?b=c', 'QUERY', 'b')": "c",
    "xpath_int('<a><b>4</b></a>', 'a/b')": 4,
    "int('abc')": None,
    "1 / 0": None,
    "array(1)[5]": None,
    "2147483647 + 1": -2147483648,
    "size(CAST(NULL AS ARRAY<INT>))": -1,
}


@pytest.fixture(scope="module")
def job(spark):
    return compile_job(spark, spec(source_schema=SCHEMA))


@pytest.fixture(scope="module")
def records(job, tmp_path_factory):
    messages = (
        message(record["id"], record, record["second"] + 0.5) for record in RECORDS
    )
    messages_df = topic(tmp_path_factory.mktemp("topic"), messages).read(job.session)
    batched_df = messages_df.withColumn(BATCH_START, floor_time("arrived_at", 1))
    return materialize(
        select_valid_records(batched_df, job.source_schema, [BATCH_START])
    )


def _run_in_duckdb(
    sql_text: str, arrival_seconds: tuple[int, ...] = ARRIVAL_SECONDS
) -> list[tuple]:
    with duckdb.connect() as connection:
        all_records = connection.from_arrow(pa.Table.from_pylist(RECORDS))
        all_records.filter(f"second IN {list(arrival_seconds)}").select(
            *SCHEMA
        ).create_view("source")
        return connection.sql(sql_text).fetchall()


@pytest.mark.parametrize("name", STATEMENTS)
def test_single_batch_matches_duckdb(job, records, name):
    spark_sql, duckdb_sql = STATEMENTS[name]
    result_df = Statement(job.statement.session, spark_sql).apply(
        records.drop(BATCH_START)
    )
    assert_rows(result_df, _run_in_duckdb(duckdb_sql))


@pytest.mark.parametrize("name", STATEMENTS)
def test_run_per_interval_matches_separate_duckdb_runs(
    job, records, folder, caplog, name
):
    spark_sql, duckdb_sql = STATEMENTS[name]
    interval_starts = [(at(second),) for second in range(4)]
    intervals_df = job.session.createDataFrame(
        interval_starts, f"{BATCH_START} TIMESTAMP_NTZ"
    )
    statement = Statement(job.statement.session, spark_sql)
    result_df = run_per_interval(statement, records, intervals_df, folder)
    expected = [
        (at(second), *row)
        for second in range(4)
        for row in _run_in_duckdb(duckdb_sql, (second,))
    ]
    assert_rows(result_df, expected)
    assert (
        name not in SINGLE_PLAN_STATEMENTS
        or "once for each interval" not in caplog.text
    )


@pytest.mark.parametrize(
    "sql_text, row_by_row",
    [
        ("SELECT name, age FROM source;", True),
        ("select\nupper(s.name) from source s where age > 1 -- a comment", True),
        (
            "SELECT name, n FROM source LATERAL VIEW OUTER explode(sequence(1, age)) AS n",
            True,
        ),
        ("SELECT to_json(struct(*)) FROM source", False),
        ("SELECT  DISTINCT name FROM source", False),
        ("SELECT max(age) FROM source", False),
        ("SELECT name FROM source GROUP BY 1, name", False),
        ("SELECT age FROM source ORDER BY 1 DESC LIMIT 1", False),
        ("SELECT rank() OVER (ORDER BY age) FROM source", False),
        ("SELECT name FROM (SELECT name FROM source)", False),
        ("SELECT name, age FROM source |> SELECT age", False),
        ("SELECT 1", False),
    ],
)
def test_only_row_wise_statements_skip_interval_scan(job, folder, sql_text, row_by_row):
    rows = [
        *[(at(0), "a", 2)] * 2,
        (at(0), None, None),
        (at(2), "a", 3),
        (None, "undated", 4),
    ]
    records_df = job.session.createDataFrame(
        rows, "batch_start TIMESTAMP_NTZ, name STRING, age INT"
    )
    start_expr = f"TIMESTAMP_NTZ '{at(0)}' + id * INTERVAL 1 SECOND"
    intervals_df = job.session.range(3).selectExpr(f"{start_expr} AS batch_start")
    statement = Statement(job.statement.session, sql_text)
    result_df = run_per_interval(statement, records_df, intervals_df, folder)
    expected = []
    for batch_start in map(at, range(3)):
        batch_df = records_df.filter(
            f"batch_start = TIMESTAMP_NTZ '{batch_start}'"
        ).drop(BATCH_START)
        expected += [(batch_start, *row) for row in statement.apply(batch_df).collect()]
    assert_rows(result_df, expected)
    assert not row_by_row or "Range" not in get_physical_plan(result_df)


def test_built_in_functions_use_non_ansi_semantics(job, records):
    statement = Statement(
        job.statement.session, f"SELECT {', '.join(EXPRESSIONS)} FROM source"
    )
    assert list(statement.apply(records).first()) == list(EXPRESSIONS.values())


def test_file_tables_resolve_by_path_or_configured_name(spark, records, tmp_path):
    bands_df = spark.createDataFrame(
        [(9, "child"), (30, "adult")], "age INT, band STRING"
    )
    bands_df.write.parquet(str(tmp_path / "parquet"))
    table_config = {
        "path": str(tmp_path / "csv"),
        "format": "csv",
        "schema": "age INT, band STRING",
    }
    FileTable(**table_config).write(bands_df)
    sql_text = f"""SELECT DISTINCT age, a.band, b.band FROM source
        JOIN parquet.`{tmp_path}/parquet` a USING (age) JOIN bands b USING (age)"""
    job_spec = spec(
        sql_text=sql_text, sink_schema={"age": "int"}, tables={"bands": table_config}
    )
    result_df = compile_job(spark, job_spec).statement.apply(records)
    assert_rows(result_df, [(9, "child", "child"), (30, "adult", "adult")])
