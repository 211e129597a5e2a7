"""Jobs that call UDFs from SQL: built-in, configured, table, aggregate and model-scoring."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.builtin import Glue, Size, WidenRepeatably
from millrace.functions.registry import register_functions
from millrace.operators.logistic import LogisticModel
from millrace.plans.session import create_job_session
from millrace.plans.spec import JobSpec, OnInvalid, Scope
from millrace.plans.statement import Statement
from millrace.quiz import functions
from millrace.quiz.functions import entry
from millrace.quiz.jobs.launch import stream_to_json
from millrace.quiz.tables import (
    ACTIVITY,
    PROFILES,
    SCORES,
    TOPIC_SCHEMAS,
    records,
    table,
)
from millrace.storage import create_run_folder

SUFFIX_JOB = JobSpec(
    job_name="suffix_names",
    source_topic=ACTIVITY,
    sink_topic="suffixed_activity",
    source_schema=TOPIC_SCHEMAS[ACTIVITY],
    sink_schema={"event_id": "long", "newname": "string", "new_os": "string"},
    source_fields=["event_id", "name", "attrs"],
    function_info="",
    sql_text="SELECT event_id, myudf(name) AS newname, myudf(attrs['os']) AS new_os FROM source",
)

PROFILE_CARDS_JOB = JobSpec(
    job_name="profile_cards",
    source_topic=PROFILES,
    sink_topic="profile_cards",
    source_schema=TOPIC_SCHEMAS[PROFILES],
    sink_schema={
        "name": "string",
        "name_size": "int",
        "reach": "long",
        "half_rating": "float",
        "weighted_balance": "double",
        "active_adult": "boolean",
        "month_joined": "date",
        "card": "string",
        "nothing": "string",
    },
    source_fields="name city age points rating balance active joined labels".split(),
    function_info=[
        entry("text_size", Size, "string", "int"),
        entry("greater", functions.Greater, "string,string", "long"),
        entry("half", functions.Half, "string", "float"),
        entry("weighted_if", functions.WeightedIf, "string,string,string", "double"),
        entry("is_active_adult", functions.ActiveAdult, "string,string", "boolean"),
        entry("month_of", functions.MonthOf, "string", "date"),
        entry("glue", Glue, ",".join(["string"] * 8), "string"),
        entry("withhold", functions.Withhold, "string", "null"),
    ],
    sql_text="""
        SELECT name,
               text_size(name) AS name_size,
               greater(points, age) AS reach,
               half(rating) AS half_rating,
               weighted_if(balance, age, active) AS weighted_balance,
               is_active_adult(active, age) AS active_adult,
               month_of(joined) AS month_joined,
               glue(name, city, age, points, active, joined, labels['team'], labels['os']) AS card,
               withhold(name) AS nothing
        FROM source
    """,
)

# "size" is a configured UDF that shadows the Spark built-in for this statement only.
RANKED_PROFILES_JOB = JobSpec(
    job_name="rank_profiles",
    source_topic=PROFILES,
    sink_topic="ranked_profiles",
    source_schema=TOPIC_SCHEMAS[PROFILES],
    sink_schema={
        "batch_start": "timestamp",
        "newname": "string",
        "new_city": "string",
        "letters": "int",
        "new_tags": "array<string>",
        "card": "string",
        "place": "long",
    },
    scope=Scope.INTERVAL,
    batch_seconds=60,
    on_invalid=OnInvalid.DROP,
    source_fields=["name", "balance", "joined", "score", "tags"],
    function_info=[
        entry("widen", WidenRepeatably, "string", "string"),
        entry("glue", Glue, "string,string,string", "string"),
        entry("size", Size, "string", "int"),
    ],
    sql_text="""
        SELECT newname, new_city, size(name) AS letters,
               transform(tags, tag -> myudf(tag)) AS new_tags,
               glue(balance, timestamp(joined), score) AS card,
               rank() OVER (ORDER BY size(name) DESC) AS place
        FROM source LATERAL VIEW json_tuple(widen(name), 'name', 'city') AS newname, new_city
        WHERE size(name) > 0
    """,
)

# The pass model is trained on attempts before this cutoff and scores those at or after it.
SCORING_STARTS = "TIMESTAMP_NTZ '2025-03-01 00:00:00'"
_MODEL_INPUTS = ["mark", "study_hours", "int(finished_at IS NULL)"]


def suffix_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity through the built-in ``myudf``, which needs no job configuration."""
    return stream_to_json(spark, data_dir, SUFFIX_JOB)


def configured_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream profiles through eight configured UDFs, one for each return type."""
    return stream_to_json(spark, data_dir, PROFILE_CARDS_JOB)


def functions_in_any_clause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank profiles by name length within each one-minute batch and build their ``card`` strings.

    The statement calls UDFs in a generator, a lambda, the WHERE clause and a window ORDER BY.
    Numeric, timestamp and array arguments reach the UDFs in Spark SQL's string representation.
    """
    return stream_to_json(spark, data_dir, RANKED_PROFILES_JOB)


def score_runs_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's runs of consecutive scores of 60 or more using a table function."""
    output_schema = "start_position INT, run_length INT, run_total BIGINT"
    options = {"threshold": 60}
    udtf_config = entry(
        "runs",
        functions.ScoreRuns,
        "array<int>",
        output_schema,
        kind="table",
        options=options,
    )
    source = records(spark, data_dir, SCORES).select("message_id", "score").distinct()
    statement = "SELECT message_id, run.* FROM source JOIN LATERAL runs(score) AS run"
    return _run_with_function(udtf_config, statement, source)


def trimmed_mean_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean mark with a UDAF that trims the lowest and highest 10%.

    The UDAF receives pre-aggregated (mark, count) pairs rather than individual attempts.
    """
    udaf_config = entry(
        "trimmed_mean", functions.trimmed_mean, "int,long", "double", kind="aggregate"
    )
    statement = """
        WITH histogram AS (
            SELECT name, mark, count(*) AS times, sum(count(*)) OVER (PARTITION BY name) AS n
            FROM source
            WHERE name IS NOT NULL AND mark IS NOT NULL
            GROUP BY name, mark
        )
        SELECT name, n, trimmed_mean(mark, times) AS trimmed_mean FROM histogram GROUP BY name, n
    """
    return _run_with_function(
        udaf_config, statement, table(spark, data_dir, "attempts")
    )


def pass_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model on earlier attempts and predict the pass probability of later ones.

    The model is saved, then loaded by a configured UDF in the scoring statement.
    """
    training_data = table(spark, data_dir, "attempts").filter(
        f"started_at < {SCORING_STARTS}"
    )
    options = {"model_path": create_run_folder(spark, "pass_model").path}
    LogisticModel.train(training_data, _MODEL_INPUTS, "passed").save(
        spark, options["model_path"]
    )

    input_types = "string,string,string"
    udf_config = entry(
        "pass_chance", functions.PassProbability, input_types, "double", options=options
    )
    statement = f"""
        SELECT attempt_id, pass_chance({", ".join(_MODEL_INPUTS)}) AS probability
        FROM source WHERE started_at >= {SCORING_STARTS}
    """
    return _run_with_function(udf_config, statement, table(spark, data_dir, "attempts"))


def _run_with_function(
    function_config: Mapping, sql_text: str, source: DataFrame
) -> DataFrame:
    """Register one configured function in a job session and run ``sql_text`` on ``source``."""
    session = create_job_session(source.sparkSession)
    rewrite_sql = register_functions(session, [function_config])
    return Statement(session, rewrite_sql(sql_text)).apply(source)
