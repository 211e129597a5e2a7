"""Run a statement over many intervals as if each were a separate batch."""

import logging
import re
from functools import reduce
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.operators.timestamps import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    floor_time,
)
from millrace.plans.statement import SOURCE, Statement
from millrace.sqltext import identifier
from millrace.storage import Folder, materialize

BATCH_START = "batch_start"
INTERVALS = "intervals"

_INTERVALS_PER_WRITE = 16
# Matches a leftover correlated reference in a plan, or an operator with missing input.
_UNRESOLVED_REFERENCE = re.compile(rf"outer\({BATCH_START}#|^[ :+-]*!", re.MULTILINE)
# Matches a statement up to its first selected column.
_SELECT = re.compile(r"\s*select\s++(?!all\b|distinct\b|--)", re.IGNORECASE)
# Syntax that could include, drop or shadow an added column: a star, a pipe operator or its name.
_MAY_REFERENCE_BATCH_START = re.compile(rf"\*|\|>|{BATCH_START}", re.IGNORECASE)
# Matches the source scan and row-wise operators in a plan.
_ROW_OPERATOR = re.compile(
    r"[ +-]*(\*\(\d+\) )?(Scan ExistingRDD|Project|Filter|Generate)\b"
)

log = logging.getLogger(__name__)


def run_per_interval(
    statement: Statement, records: DataFrame, intervals: DataFrame, scratch: Folder
) -> DataFrame:
    """Run the statement for each row of ``intervals``, with batch_start as the first column.

    For each interval, ``source`` contains the ``records`` with that batch_start. The statement is
    wrapped in a lateral subquery, which Spark decorrelates into one plan for all intervals:
    aggregations, joins and windows gain batch_start as a key, a LIMIT becomes a top-k per interval,
    and a global aggregate still returns a row for an idle interval. A week of one-second batches
    therefore takes one pass instead of 604,800 jobs.

    ``intervals`` must cover every record. A statement that only projects, filters or explodes
    rows can then skip the join and pass batch_start through.

    Spark can't decorrelate if ``source`` appears in a subquery, under grouping sets or on the
    nullable side of an outer join. Such statements run once per interval, staging data in
    ``scratch``. That suits live traffic; for backfills, write them for :func:`run_by_batch_start`.
    """
    select_list = ", ".join(
        identifier(name) for name in records.columns if name != BATCH_START
    )
    query = statement.sql_text.rstrip("; \t\r\n")
    lateral_sql = f"""
        SELECT _intervals.{BATCH_START}, _result.*
        FROM _intervals JOIN LATERAL (
            WITH {SOURCE} AS (
                SELECT {select_list} FROM _records
                WHERE _records.{BATCH_START} = _intervals.{BATCH_START}
            )
            SELECT * FROM (
                {query}
            )
        ) AS _result
    """
    if not _is_decorrelated(statement, lateral_sql, records):
        log.warning(
            "this statement runs once for each interval; see by_batch_start: %s", query
        )
        return _one_by_one(statement, records, intervals, scratch)
    if rewritten := _rewrite_if_row_wise(statement, records):
        return rewritten.apply(records.filter(F.isnotnull(BATCH_START)))
    lateral_statement = Statement(statement.session, lateral_sql)
    try:
        return lateral_statement.over(_records=records, _intervals=intervals)
    except AnalysisException as error:
        if "NON_DETERMINISTIC" not in (error.getCondition() or ""):
            raise
        # Spark treats salted joins as non-deterministic and rejects them in lateral subqueries.
        return lateral_statement.over(
            _records=materialize(records, scratch), _intervals=intervals
        )


def run_by_batch_start(
    statement: Statement, records: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Like :func:`run_per_interval`, but for a statement that handles batch_start itself."""
    return statement.over(**{SOURCE: records, INTERVALS: intervals}).select(
        BATCH_START, "*"
    )


def generate_intervals_for_dates(messages: DataFrame, seconds: int) -> DataFrame:
    """Return the start of every interval that overlaps a date on which a message arrived."""
    days = messages.select(
        floor_time("arrived_at", SECONDS_PER_DAY).alias("day")
    ).distinct()
    day_end = f"day + INTERVAL {SECONDS_PER_DAY * MICROS_PER_SECOND - 1} MICROSECONDS"
    first_start = floor_time("day", seconds)
    last_start = floor_time(f"({day_end})", seconds)
    starts = F.sequence(first_start, last_start, F.expr(f"INTERVAL '{seconds}' SECOND"))
    return days.select(F.explode(starts).alias(BATCH_START)).distinct()


def _is_decorrelated(
    statement: Statement, lateral_sql: str, records: DataFrame
) -> bool:
    """Return whether Spark can fully decorrelate ``lateral_sql``."""
    empty_df = statement.session.createDataFrame([], records.schema)
    lateral_statement = Statement(statement.session, lateral_sql)
    plan = _get_physical_plan(
        lateral_statement, _records=empty_df, _intervals=empty_df.select(BATCH_START)
    )
    return bool(plan) and not _UNRESOLVED_REFERENCE.search(plan)


def _rewrite_if_row_wise(statement: Statement, records: DataFrame) -> Statement | None:
    """Prepend batch_start to a row-wise statement's select list, or return None if unsafe."""
    query = statement.sql_text
    if not (select_match := _SELECT.match(query)) or _MAY_REFERENCE_BATCH_START.search(
        query
    ):
        return None
    rewritten = Statement(
        statement.session, f"SELECT {BATCH_START}, {query[select_match.end() :]}"
    )
    plan = _get_physical_plan(
        rewritten, **{SOURCE: statement.session.createDataFrame([], records.schema)}
    )
    return (
        rewritten if plan and all(map(_ROW_OPERATOR.match, plan.splitlines())) else None
    )


def _get_physical_plan(statement: Statement, **tables: DataFrame) -> str:
    """Return the physical plan, one operator per line, or an empty string if planning fails."""
    explain = Statement(statement.session, f"EXPLAIN {statement.sql_text}")
    try:
        plan_rows = explain.over(**tables).collect()
    except AnalysisException:
        return ""
    header, _, operators = "\n".join(row.plan for row in plan_rows).partition("\n")
    return operators.rstrip() if header == "== Physical Plan ==" else ""


def _one_by_one(
    statement: Statement, records: DataFrame, intervals: DataFrame, scratch: Folder
) -> DataFrame:
    # Sort by interval so that each run can skip the row groups of other intervals.
    with_micros = records.withColumn(BATCH_START, epoch_micros(BATCH_START))
    sorted_records = materialize(with_micros.orderBy(BATCH_START), scratch)

    def run_interval(interval: Row) -> DataFrame:
        source = sorted_records.filter(F.col(BATCH_START) == interval.micros).drop(
            BATCH_START
        )
        start = F.lit(interval.text).cast("timestamp_ntz").alias(BATCH_START)
        return statement.apply(source).select(start, "*")

    # Use positional names, since duplicate column names in a result can't be written to Parquet.
    idle_result = run_interval(Row(micros=None, text=None))
    positional_df = idle_result.toDF(
        *(f"_{index}" for index in range(len(idle_result.columns)))
    )
    # All idle intervals have the same result, so run the statement once for all of them.
    active_intervals = records.select(BATCH_START).distinct()
    idle_rows = positional_df.select(
        F.collect_list(F.struct(*positional_df.columns[1:]))
    ).scalar()
    idle_intervals = intervals.join(active_intervals, BATCH_START, "anti").select(
        BATCH_START, idle_rows.alias("rows")
    )
    results_folder = scratch.fresh("results")
    idle_intervals.select(
        F.col(BATCH_START).alias("_0"), F.inline("rows")
    ).write.parquet(results_folder.path)
    pending_intervals = intervals.join(active_intervals, BATCH_START, "semi")
    starts = pending_intervals.select(
        epoch_micros(BATCH_START), F.col(BATCH_START).cast("string")
    )
    for chunk in batched(
        starts.toDF("micros", "text").toLocalIterator(), _INTERVALS_PER_WRITE
    ):
        chunk_df = reduce(
            DataFrame.union, map(run_interval, chunk), positional_df.limit(0)
        )
        chunk_df.write.parquet(results_folder.path, "append")
    results_df = records.sparkSession.read.schema(positional_df.schema).parquet(
        results_folder.path
    )
    return results_df.toDF(*idle_result.columns)
