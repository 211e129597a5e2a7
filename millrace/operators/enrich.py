"""Add a remote service's reply to each row, asking once per distinct key."""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup, sample_for_skew
from millrace.sources.remote import Connection, Endpoint, Transport
from millrace.sqltext import column
from millrace.storage import Folder, materialize

# A Python worker process runs one task at a time, so this also bounds each process.
CONNECTIONS_PER_TASK = 5

_RESPONSE_SCHEMA = "_key array<string>, _reply string"

log = logging.getLogger(__name__)


def enrich(
    rows: DataFrame,
    key: str | Sequence[str],
    endpoint: Endpoint,
    transport: Transport,
    into: str = "reply",
    folder: Folder | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add column ``into``: the body of the service's reply for the row's ``key``.

    ``key`` is the name of a column, or a list of SQL expressions for the parts of the key.
    If the same keys can be had for less than computing ``rows``, as before an earlier reply was
    joined to them, pass those rows as ``keys_from``.

    The body is kept whatever the status code. It is the empty text if the request fails or a part
    of the key is null. Replies are stored below ``folder`` before they are joined back, so equal
    keys get equal replies and no request is repeated when a later task has to be retried.
    """
    parts = [column(key)] if isinstance(key, str) else map(F.expr, key)
    whole_key = F.array(*(part.cast("string") for part in parts)).alias("_key")
    asking = rows if keys_from is None else keys_from
    # Requests take far longer than their few bytes suggest, so the task count is fixed here
    # instead of being coalesced by size. Repartitioning after `distinct` keeps hot keys cheap.
    complete = asking.select(whole_key).filter(F.forall("_key", F.isnotnull)).distinct()
    keys = complete.selectExpr("_key AS parts", "_key[0] AS key")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    calls = transport.prepare(keys).repartition(cores)
    replies = calls.mapInArrow(
        partial(_fetch_partition, endpoint, transport), _RESPONSE_SCHEMA
    )
    keyed = rows.withColumn("_key", whole_key)
    sample = sample_for_skew(asking).select(whole_key)
    joined = lookup(keyed, materialize(replies, folder), "_key", sample=sample)
    return joined.withColumn(into, F.expr("coalesce(_reply, '')")).drop(
        "_key", "_reply"
    )


def _fetch_partition(
    endpoint: Endpoint, transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One task's replies. Each connection has a thread and takes its share of every batch."""
    lanes = range(CONNECTIONS_PER_TASK)
    ask = partial(_fetch_batch, endpoint)
    asked = failed = 0
    with ExitStack() as stack:
        connections = [stack.enter_context(closing(transport.connect())) for _ in lanes]
        threads = stack.enter_context(ThreadPoolExecutor(len(lanes)))
        for batch in batches:
            calls = batch.to_pylist()
            for replies in threads.map(
                ask, connections, [calls[n :: len(lanes)] for n in lanes]
            ):
                asked += len(replies)
                failed += replies["_reply"].null_count
                yield replies
    if failed:
        log.warning("%d of %d remote requests got no reply", failed, asked)


def _fetch_batch(
    endpoint: Endpoint, connection: Connection, calls: list[dict]
) -> pa.RecordBatch:
    """Each call's key with its reply, which is null if the request failed."""

    def reply_to(call: dict) -> str | None:
        try:
            return connection.send(endpoint.request(*call["parts"]), call).decode(
                errors="replace"
            )
        except OSError:
            return None

    keys = pa.array([call["parts"] for call in calls], pa.list_(pa.string()))
    return pa.record_batch(
        {"_key": keys, "_reply": pa.array(map(reply_to, calls), pa.string())}
    )
