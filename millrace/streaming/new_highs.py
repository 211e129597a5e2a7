"""Stateful detection of new maximum values per key.

State is kept in a table rather than a state store with a per-key function. Such a function gets
all of a key's rows in a batch in one task, whereas here a hot key is split like any ordered group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.concurrency import meanwhile
from millrace.operators.ordered import Max, OrderedGroups, WindowFrame, Sum
from millrace.sinks.base import Sink
from millrace.sinks.keyed_table import UpsertTableSink
from millrace.storage import Folder, cached, stored


class NewMaxDetector(Sink):
    """Writes to ``alerts`` each row whose ``value`` exceeds the previous maximum for its ``key``.

    An alert has the key, order and value columns, previous_best (null for a key's first row) and
    records_before. Rows must be ordered by ``order_by`` across batches, but may be unordered
    within a batch. Duplicate rows count once, even if a batch boundary falls between them.
    """

    def __init__(
        self, alerts: Sink, state: Folder, key: str, order_by: Sequence[str], value: str
    ):
        self._alerts = alerts
        self._state = state
        self._key = key
        self._order = order_by
        self._value = value

    def write(self, df: DataFrame, batch_id: int) -> None:
        # A key's state is its latest row, carrying the running maximum and total row count.
        new_rows = df.selectExpr(
            self._key, *self._order, self._value, "1L _rows", "true _fresh"
        )
        state = UpsertTableSink(self._state, new_rows.schema, [self._key])
        with cached(new_rows):
            prev_state = state.read(before=batch_id, among=new_rows)
            with (
                stored(
                    self._without_copies(new_rows.unionByName(prev_state))
                ) as deduped,
                meanwhile(
                    df.sparkSession, state.write, self._next_states(deduped), batch_id
                ),
            ):
                self._alerts.write(self._highs(deduped), batch_id)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key, *self._order).agg(
            F.max(self._value).alias(self._value),
            F.max("_rows").alias("_rows"),
            F.bool_and("_fresh").alias("_fresh"),
        )

    def _highs(self, df: DataFrame) -> DataFrame:
        stats = OrderedGroups(df, [self._key], self._order).fold(
            previous_best=Max(self._value, WindowFrame.BEFORE),
            records_before=Sum("_rows", WindowFrame.BEFORE),
        )
        alerts = stats.filter(
            f"_fresh AND (previous_best IS NULL OR {self._value} > previous_best)"
        )
        return alerts.drop("_rows", "_fresh").fillna({"records_before": 0})

    def _next_states(self, df: DataFrame) -> DataFrame:
        states = df.groupBy(self._key).agg(
            F.max(F.struct(*self._order)).alias("_latest"),
            F.max(self._value).alias(self._value),
            F.sum("_rows").alias("_rows"),
        )
        return states.selectExpr("*", "_latest.*", "false AS _fresh")
