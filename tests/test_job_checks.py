"""Tests that an invalid job is rejected at compile time with its first validation error."""

import pytest

from millrace.functions.builtin import CLASSES
from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec, SpecError
from tests.topics import spec


def _make_function_entries(**overrides) -> list[dict]:
    entry = {
        "funcName": "f",
        "mainClass": "fn.Size",
        "inParams": "string",
        "returnType": "int",
    }
    return [{**entry, **overrides}]


def _get_validation_error(spark, **overrides) -> str | None:
    try:
        compile_job(spark, spec(**overrides), topics=["input"], classes=CLASSES)
    except SpecError as error:
        return error.fault
    return None


@pytest.mark.parametrize(
    "fault, changes",
    [
        ("interval", {"batch_seconds": None}),
        ("interval", {"batch_seconds": 0}),
        ("topic", {"source_topic": None}),
        ("topic", {"source_topic": "Input"}),
        ("topic", {"source_topic": ["input"]}),
        ("topic", {"sink_topic": ""}),
        ("schema", {"source_schema": '{"name": "text"}'}),
        ("schema", {"sink_schema": None}),
        ("option", {"scope": "hourly"}),
        ("option", {"on_invalid": "ignore"}),
        ("option", {"message_columns": ["headers"]}),
        ("option", {"source_fields": ["height"]}),
        ("option", {"event_time": "age"}),
        ("option", {"scope": "stream", "event_time": "age"}),
        ("option", {"scope": "stream", "on_invalid": "fail"}),
        ("option", {"tables": {"t": {"path": "nowhere", "format": "csv"}}}),
        ("option", {"tables": ["t"]}),
        ("option", {"remote_lookup": {"key": "name"}}),
        ("option", {"settings": {"spark.sql.shuffle.partitions": "many"}}),
        ("function", {"function_info": "f=fn.Size"}),
        ("function", {"function_info": "{}"}),
        ("function", {"function_info": "[null]"}),
        ("function", {"function_info": _make_function_entries(returnType=None)}),
        ("function", {"function_info": _make_function_entries(mainClass="os.getcwd")}),
        ("function", {"function_info": _make_function_entries(inParams="a,b")}),
        (
            "function",
            {
                "function_info": _make_function_entries(
                    mainClass="fn.Glue", inParams="a," * 8 + "a"
                )
            },
        ),
        ("statement", {"sql_text": None}),
        ("statement", {"sql_text": "-- nothing"}),
        ("statement", {"sql_text": "SELECT height FROM source"}),
        (
            "statement",
            {"sql_text": "SELECT age FROM source", "source_fields": ["name"]},
        ),
        ("statement", {"sql_text": "SELECT f(name) FROM source"}),
        ("statement", {"sql_text": "SELECT myudf(name, name) FROM source"}),
        ("statement", {"sql_text": "SELECT * FROM source; SELECT 1"}),
        ("statement", {"sql_text": f"SELECT * FROM parquet.`{__file__}`"}),
        ("sink", {"sql_text": "SELECT name, age FROM source"}),
        ("sink", {"sql_text": "SELECT name AS Name, age, score FROM source"}),
        ("sink", {"sql_text": "SELECT name, score AS age, score FROM source"}),
        (None, {"function_info": "[]"}),
        (None, {"function_info": _make_function_entries(returnType="anything")}),
        (
            None,
            {
                "sql_text": "-- no insert here\nWITH t AS (TABLE source) SELECT * FROM t;"
            },
        ),
        (None, {"sql_text": "FROM source SELECT *, name"}),
    ],
)
def test_validation_reports_expected_error_category(spark, fault, changes):
    assert _get_validation_error(spark, **changes) == fault


def test_first_validation_error_is_reported(spark):
    invalid_fields = [
        ("interval", "batch_seconds", 0),
        ("topic", "sink_topic", None),
        ("schema", "source_schema", "{}"),
        ("function", "function_info", "?"),
        ("statement", "sql_text", "SELECT"),
        ("sink", "sink_schema", {"city": "string"}),
    ]
    for index, (fault, _, _) in enumerate(invalid_fields):
        assert (
            _get_validation_error(
                spark, **{name: value for _, name, value in invalid_fields[index:]}
            )
            == fault
        )


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE DIRECTORY '{path}' USING parquet SELECT * FROM source",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{path}' USING json SELECT * FROM t",
        "FROM source INSERT OVERWRITE DIRECTORY '{path}' USING parquet SELECT *",
        "CREATE TABLE kept USING parquet LOCATION '{path}' AS SELECT * FROM source",
        "BEGIN INSERT OVERWRITE DIRECTORY '{path}' USING json SELECT 1; END",
        "EXECUTE IMMEDIATE 'SELECT * FROM source'",
        "SET made.up.setting = 1",
        "DROP VIEW source",
    ],
)
def test_non_query_statements_are_rejected_without_execution(
    spark, tmp_path, statement
):
    original_conf = spark.conf.getAll
    assert (
        _get_validation_error(
            spark, sql_text=statement.format(path=tmp_path / "written")
        )
        == "statement"
    )
    assert not list(tmp_path.iterdir())
    assert spark.conf.getAll == original_conf


def test_validation_does_not_modify_caller_session(spark):
    assert _get_validation_error(spark, function_info=_make_function_entries()) is None
    assert not spark.catalog.tableExists("source")
    assert not spark.catalog.functionExists("f") and not spark.catalog.functionExists(
        "myudf"
    )


@pytest.mark.parametrize("text", ["", "[]", '{"job_name": "a", "colour": "red"}', "{}"])
def test_from_json_rejects_invalid_job_config(text):
    with pytest.raises(SpecError):
        JobSpec.from_json(text)
