"""Tests for calling each kind of configured function from a job's SQL statement."""

import json
import shutil
import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyspark
import pytest
from pyspark import TaskContext, cloudpickle

from millrace.functions.calls import expand_calls
from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.spec import SpecError
from millrace.sinks.folders import JsonFolder
from millrace.streaming.runner import run_stream
from tests.compare import assert_rows, get_physical_plan
from tests.topics import message, score, spec, topic, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PEOPLE = [("ann", 30, [1, 2]), ('b"o\\😀', 4, []), (None, 30, [None])]

JAVA_FUNCTION = """
public class Repeat implements org.apache.spark.sql.api.java.UDF2<String, String, String> {
    public String call(String text, String times) { return text.repeat(Integer.parseInt(times)); }
}
"""


def same(text):
    return text


def listed(*texts):
    return json.dumps(texts)


def fails_at_first(text):
    if text == "bo" and TaskContext.get().attemptNumber() == 0:
        raise OSError("a failure made up for the test")
    return text


def doubled(numbers):
    return pc.add(numbers, numbers)


def spread_of(numbers):
    return pc.max(numbers).as_py() - pc.min(numbers).as_py()


class Prefix:
    def __init__(self, prefix):
        self._prefix = prefix

    def __call__(self, text):
        return f"{self._prefix}{text}"


class Letters:
    def eval(self, text):
        yield from enumerate(text or "")


def _make_function_entry(
    name, implementation, num_args=1, returns="string", **extra_config
):
    if not isinstance(implementation, str):
        implementation = f"{__name__}.{implementation.__name__}"
    param_types = ",".join(["string"] * num_args)
    keys = ("funcName", "mainClass", "inParams", "returnType")
    return {
        **dict(zip(keys, (name, implementation, param_types, returns))),
        **extra_config,
    }


def _run_query(spark, sql_text, *entries):
    job = compile_job(
        spark,
        spec(sql_text=sql_text, function_info=entries, sink_schema={"v": "string"}),
    )
    people_df = job.session.createDataFrame(
        PEOPLE, "name string, age int, score array<int>"
    )
    return job.statement.apply(people_df.coalesce(1))


def test_suffix_function_needs_no_config_or_python_udf(spark):
    result_df = _run_query(spark, "SELECT myudf(name) AS v FROM source")
    assert_rows(result_df, [("ann_new",), ('b"o\\😀_new',), ("null_new",)])
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("count", range(1, 9))
def test_glue_accepts_one_to_eight_arguments(spark, count):
    arguments = [
        "name",
        "age",
        "NULL",
        "true",
        "DATE '2020-01-02'",
        "''",
        "1.50",
        "'|'",
    ][:count]
    expected_parts = ["ann", "30", "null", "true", "2020-01-02", "", "1.50", "|"][
        :count
    ]
    query = f"SELECT glue({', '.join(arguments)}) AS v FROM source WHERE name = 'ann'"
    assert_rows(
        _run_query(spark, query, _make_function_entry("glue", "fn.Glue", count)),
        [("|".join(expected_parts),)],
    )


def test_python_udf_receives_any_number_of_arguments_as_strings(spark):
    query = "SELECT f(name, age, NULL, true, 5, 6, 7, 8, 9) AS v FROM source WHERE name = 'ann'"
    [row] = _run_query(spark, query, _make_function_entry("f", listed, 9)).collect()
    assert json.loads(row.v) == ["ann", "30", None, "true", "5", "6", "7", "8", "9"]


def test_results_are_cast_to_declared_return_type(spark):
    cases = {
        "string": ("7", "7"),
        "INT": ("7", 7),
        "long": ("9007199254740993", 9007199254740993),
        "float": ("1.5", 1.5),
        "double": ("0.1", 0.1),
        "boolean": ("true", True),
        "null": ("7", None),
        "date": ("2020-01-02", date(2020, 1, 2)),
        "unheard_of": ("7", "7"),
    }
    calls = ", ".join(f"as_{token}('{text}')" for token, (text, _) in cases.items())
    entries = [
        _make_function_entry(f"as_{token}", same, returns=token) for token in cases
    ]
    result_df = _run_query(spark, f"SELECT {calls} AS v", *entries)
    assert tuple(result_df.first()) == tuple(value for _, value in cases.values())
    expected_types = "string int bigint float double boolean void date string".split()
    assert [sql_type for _, sql_type in result_df.dtypes] == expected_types


@pytest.mark.parametrize(
    "sql_text, expected",
    [
        ("SELECT age AS v FROM source WHERE f(name) > 3", [4]),
        (
            "SELECT f(name) AS v FROM source GROUP BY f(name) HAVING f(max(age)) = 2",
            [3, None],
        ),
        ("SELECT f(name) AS v FROM source GROUP BY 1", [3, 5, None]),
        (
            "SELECT f(name) AS v FROM source GROUP BY ROLLUP (f(name))",
            [3, 5, None, None],
        ),
        ("SELECT sum(f(name)) AS v FROM source", [8]),
        ("SELECT f(f(myudf(name))) AS v FROM source", [1, 1, 1]),
        ("SELECT age AS v FROM source ORDER BY f(name) DESC LIMIT 1", [4]),
        ("SELECT age AS v FROM source DISTRIBUTE BY f(name)", [4, 30, 30]),
        ("SELECT explode(array(f(name))) AS v FROM source", [3, 5, None]),
        ("SELECT count(*) OVER (PARTITION BY f(age)) AS v FROM source", [1, 2, 2]),
        ("SELECT b.age AS v FROM source a JOIN source b ON f(a.name) + 1 = b.age", [4]),
        ("SELECT f((SELECT max(name) FROM source)) AS v", [5]),
        (
            "SELECT age AS v FROM source WHERE age IN (SELECT f(name) + 1 FROM source)",
            [4],
        ),
    ],
)
def test_function_can_be_called_in_any_sql_clause(spark, sql_text, expected):
    result_df = _run_query(
        spark, sql_text, _make_function_entry("f", "fn.Size", returns="int")
    )
    assert_rows(result_df, zip(expected))
    assert "EvalPython" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "sql_text, expected",
    [
        (
            "f(a, g(b, c)) + F /* x */ (`f`(')'), r'\\')",
            " <a| g(b, c)>  +  < <')'> | r'\\'> ",
        ),
        ('\'f(a)\' "f(\\"a)" `f(a)` -- f(a)\n /* f(a) */ f ff(a) x.f(a)', None),
        ("WITH f(a) AS (SELECT 1) SELECT * FROM (TABLE f) f(b), t AS f(c)", None),
        ("a) f(b, (c", None),
    ],
)
def test_only_function_calls_are_expanded(sql_text, expected):
    expanded = expand_calls(
        sql_text, {"f": lambda arguments: f"<{'|'.join(arguments)}>"}
    )
    assert expanded == (expected or sql_text)


@pytest.mark.parametrize("ordering", ["", "ORDER BY myudf(name)"])
def test_arguments_are_cast_to_strings_consistently(spark, ordering):
    arguments = "double(age), TIMESTAMP '2024-05-01', score"
    query = f"SELECT g({arguments}) AS v, l({arguments}) FROM source WHERE name = 'ann' {ordering}"
    concatenated, json_array = _run_query(
        spark,
        query,
        _make_function_entry("g", "fn.Glue", 3),
        _make_function_entry("l", listed, 3),
    ).first()
    assert (
        concatenated.split("|")
        == json.loads(json_array)
        == ["30.0", "2024-05-01 00:00:00", "[1, 2]"]
    )


def test_argument_is_not_shadowed_by_variables_in_function_body(spark):
    query = "SELECT wide(digit) AS v FROM (SELECT same(name) digit FROM source) WHERE digit = 'ann'"
    result_df = _run_query(
        spark,
        query,
        _make_function_entry("wide", "fn.WidenRepeatably"),
        _make_function_entry("same", same),
    )
    assert_rows(result_df, [('{"name":"ann3","city":"bj3"}',)])


@pytest.mark.parametrize(
    "rows",
    [
        "source a LATERAL VIEW json_tuple(morefield(name), 'name', 'city') b AS v, city",
        "(SELECT name, morefield(name) wide FROM source) "
        "LATERAL VIEW json_tuple(wide, 'name', 'city') b AS v, city",
    ],
)
def test_widen_uses_same_random_digit_for_both_fields(spark, rows):
    result_df = _run_query(
        spark,
        f"SELECT name, v, b.city FROM {rows}",
        _make_function_entry("morefield", "fn.Widen"),
    )
    for name, new_name, city in result_df.collect():
        assert city in {f"bj{digit}" for digit in range(10)}
        assert new_name == (name or "null") + city[-1]
    assert "EvalPython" not in get_physical_plan(result_df)


def test_udf_class_is_instantiated_with_options(spark):
    entry = _make_function_entry("f", Prefix, options={"prefix": "age "})
    result_df = _run_query(spark, "SELECT DISTINCT f(age) AS v FROM source", entry)
    assert_rows(result_df, [("age 30",), ("age 4",)])


def test_vectorized_aggregate_and_table_functions(spark):
    result_df = _run_query(
        spark,
        "SELECT age, spread_of(doubled(at)) AS v FROM source, LATERAL letters(name) GROUP BY age",
        _make_function_entry("doubled", doubled, returns="int", kind="vectorized"),
        _make_function_entry("spread_of", spread_of, returns="int", kind="aggregate"),
        _make_function_entry(
            "letters", Letters, returns="at INT, letter STRING", kind="table"
        ),
    )
    assert_rows(result_df, [(30, 4), (4, 8)])


@pytest.mark.parametrize("run", [run_batch, run_stream])
def test_shadowing_builtin_function_only_affects_job_statement(
    spark, folder, tmp_path, run
):
    entries = [
        _make_function_entry(name, "fn.Size", returns="int")
        for name in ("size", "contains", "to_json")
    ]
    query = "SELECT name, size(name) AS age, score FROM source"
    job = compile_job(spark, spec(sql_text=query, function_info=entries))
    sink = JsonFolder(folder / "output")
    run(job, topic(tmp_path, [message(1, score("ann", 30, 7))]), sink, folder)
    assert written(sink) == [score("ann", 3, 7)]


def test_task_retry_does_not_lose_or_duplicate_records(spark, folder, tmp_path):
    flaky_spec = spec(
        sql_text="SELECT f(name) AS name, age, score FROM source",
        function_info=[_make_function_entry("f", fails_at_first)],
        settings={"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
    )
    sink = JsonFolder(folder / "output")
    records = [score("ann"), score("bo"), score("cy")]
    source = topic(
        tmp_path,
        [message(message_id, record) for message_id, record in enumerate(records)],
    )
    run_stream(compile_job(spark, flaky_spec), source, sink, folder)
    assert written(sink) == records


def test_function_can_be_called_in_sql_lambda(spark):
    result_df = _run_query(
        spark, "SELECT transform(score, s -> myudf(s)) AS v FROM source"
    )
    assert_rows(result_df, [(["1_new", "2_new"],), ([],), (["null_new"],)])


def test_unsupported_python_udf_in_sql_lambda_is_rejected_at_compile_time(spark):
    with pytest.raises(SpecError, match="^statement.*Lambda"):
        _run_query(
            spark,
            "SELECT transform(score, s -> f(s)) AS v FROM source",
            _make_function_entry("f", same),
        )


def test_unknown_function_class_is_rejected(spark):
    with pytest.raises(SpecError, match="^function"):
        _run_query(
            spark, "SELECT 1 AS v", _make_function_entry("f", "no.such.Function")
        )


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_java_udf_is_loaded_by_class_name(spark, tmp_path):
    source_path = tmp_path / "classes" / "Repeat.java"
    source_path.parent.mkdir()
    source_path.write_text(JAVA_FUNCTION)
    classpath = Path(pyspark.__file__).with_name("jars") / "*"
    subprocess.run(["javac", "-proc:none", "-cp", classpath, source_path], check=True)
    jar = Path(shutil.make_archive(tmp_path / "functions", "zip", source_path.parent))
    job = compile_job(spark, spec())
    job.session.sql(f"ADD JAR {shutil.copy(jar, jar.with_suffix('.jar'))}")

    query = (
        "SELECT f(name, '2'), transform(score, s -> f('x', string(s))) v FROM source"
    )
    query += " WHERE name = 'ann'"
    assert_rows(
        _run_query(spark, query, _make_function_entry("f", "Repeat", 2)),
        [("annann", ["x", "xx"])],
    )
    with pytest.raises(SpecError, match="^function"):
        _run_query(spark, "SELECT 1 AS v", _make_function_entry("f", "Repeat", 3))
