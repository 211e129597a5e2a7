"""Apply a job's policy for handling invalid payloads."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.concurrency import meanwhile
from millrace.operators.skew import lookup
from millrace.plans.intervals import BATCH_START
from millrace.plans.spec import OnInvalid
from millrace.sinks.folders import ParquetSink
from millrace.sources.base import MESSAGE_SCHEMA
from millrace.storage import Folder, stored

# A quarantined message, with the rejection reason and the first invalid field.
QUARANTINE_SCHEMA = (
    StructType([*MESSAGE_SCHEMA]).add("reason", "string").add("field", "string")
)
# Per-batch validation report written by a job in strict mode.
BATCH_REPORT_SCHEMA = f"{BATCH_START} TIMESTAMP_NTZ, messages BIGINT, invalid BIGINT, first_invalid_id BIGINT"
# Quarantine reason for a valid record whose batch contains an invalid payload in strict mode.
FAILED_BATCH = "failed_batch"

# Persists a DataFrame for reuse across actions, e.g. storage.cached or storage.stored.
PersistStrategy = Callable[[DataFrame], AbstractContextManager[DataFrame]]


class InvalidPayloadError(RuntimeError):
    """Raised when a job with the FAIL policy encounters an invalid payload."""


class SideOutputs:
    """The quarantine and batch report sinks under a job's folder."""

    def __init__(self, folder: Folder):
        self.quarantine = ParquetSink(folder / "quarantine")
        self.batch_reports = ParquetSink(folder / "batch_reports")


@dataclass(frozen=True)
class ValidationResult:
    """The messages passed to the statement, and any batches skipped in strict mode."""

    passed: DataFrame
    skipped: DataFrame | None = None


@dataclass(frozen=True)
class MessageValidator:
    """Applies ``policy`` to decoded messages, persisting them with ``hold`` to avoid re-decoding.

    Messages that pass have at least ``record`` and the columns in ``keep``. With ``overlap``, the
    quarantine write runs concurrently with downstream processing. This reduces batch latency, but
    each of the two passes decodes whatever the other hasn't cached yet.
    """

    policy: str
    keep: Sequence[str]
    side_outputs: SideOutputs
    hold: PersistStrategy
    overlap: bool = True

    def __call__(
        self, decoded_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[ValidationResult]:
        """Validate messages that have a batch_start. Side outputs are complete on context exit."""
        match self.policy:
            case OnInvalid.NULL:
                return nullcontext(ValidationResult(decoded_df))
            case OnInvalid.DROP:
                return nullcontext(
                    ValidationResult(decoded_df.filter("reason IS NULL"))
                )
            case OnInvalid.FAIL:
                return self._fail(decoded_df, batch_id)
            case OnInvalid.SKIP_BATCH:
                return self._skip_batches(decoded_df, batch_id)
        return self._quarantine(decoded_df, batch_id)

    @contextmanager
    def _quarantine(
        self, decoded_df: DataFrame, batch_id: int
    ) -> Iterator[ValidationResult]:
        with (
            self.hold(project_for_validation(decoded_df, self.keep)) as persisted_df,
            self._setting_aside(rejected(persisted_df), batch_id),
        ):
            yield ValidationResult(accepted(persisted_df))

    @contextmanager
    def _fail(self, decoded_df: DataFrame, batch_id: int) -> Iterator[ValidationResult]:
        with self.hold(project_for_validation(decoded_df, self.keep)) as persisted_df:
            if invalid_row := rejected(persisted_df).drop("payload", "msg_key").first():
                raise InvalidPayloadError(
                    f"batch {batch_id} has an invalid payload: {invalid_row}"
                )
            yield ValidationResult(accepted(persisted_df))

    @contextmanager
    def _skip_batches(
        self, decoded_df: DataFrame, batch_id: int
    ) -> Iterator[ValidationResult]:
        report_sink = self.side_outputs.batch_reports
        with self.hold(decoded_df) as persisted_df:
            report_df = persisted_df.groupBy(BATCH_START).agg(
                F.count("*").alias("messages"),
                F.count("reason").alias("invalid"),
                F.expr(
                    "min(message_id) FILTER (WHERE reason IS NOT NULL) AS first_invalid_id"
                ),
            )
            # A retry can't join the earlier report: in live runs, batch_start is wall-clock time.
            if not report_sink.batch(batch_id).exists():
                report_sink.write(report_df, batch_id)
                report_df = report_sink.read(BATCH_REPORT_SCHEMA, batch_id)
            # Materialize the failed batches. Otherwise Spark estimates them at the size of the full
            # report and shuffles every message before switching to a broadcast join.
            with stored(
                report_df.filter("invalid > 0").select(BATCH_START)
            ) as failed_df:
                flagged_df = lookup(
                    persisted_df,
                    failed_df.withColumn("_failed", F.lit(True)),
                    BATCH_START,
                )
                quarantine_df = flagged_df.filter("_failed").fillna(
                    {"reason": FAILED_BATCH}
                )
                with self._setting_aside(
                    quarantine_df.select(QUARANTINE_SCHEMA.names), batch_id
                ):
                    yield ValidationResult(
                        flagged_df.filter("_failed IS NULL"), failed_df
                    )

    def _setting_aside(
        self, messages_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[None]:
        write_quarantine = self.side_outputs.quarantine.write
        if self.overlap:
            return meanwhile(
                messages_df.sparkSession, write_quarantine, messages_df, batch_id
            )
        write_quarantine(messages_df, batch_id)
        return nullcontext()


def project_for_validation(
    decoded_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select only ``keep_cols`` and the columns that :func:`accepted` and :func:`rejected` need.

    The full message is retained for invalid rows only.
    """
    rejected_expr = f"IF(reason IS NULL, NULL, struct({', '.join(QUARANTINE_SCHEMA.names)})) AS rejected"
    return decoded_df.selectExpr(*keep_cols, "record", rejected_expr)


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid records from the output of :func:`project_for_validation`."""
    return df.filter("rejected.reason IS NULL")


def rejected(df: DataFrame) -> DataFrame:
    """Return the invalid messages from :func:`project_for_validation` in the quarantine schema."""
    return df.filter("rejected.reason IS NOT NULL").select("rejected.*")
