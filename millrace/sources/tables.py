"""Static file-based tables that a job's SQL can join to its messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_TEXT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_CSV_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": _TEXT_OPTIONS, "orc": {}, "parquet": {}}
# An unquoted empty CSV field is always null. By default Spark also reads "" as null, unless
# nullValue is set to another string.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {
        **_CSV_OPTIONS,
        "nullValue": "\0 no text stands for null \0",
        "mode": "FAILFAST",
    },
    "json": {**_TEXT_OPTIONS, "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class FileTable:
    """A table stored as parquet, orc, json (one object per line) or csv (with a header).

    Values round-trip in all four formats, preserving line breaks, quotes, surrounding whitespace,
    microseconds and the distinction between null and the empty string. ``schema`` is a DDL
    string. The text formats require it because schema inference would need a full scan.
    """

    path: str
    format: str = "parquet"
    schema: str | None = None

    def __post_init__(self) -> None:
        if self.format not in _READ_OPTIONS:
            raise ValueError(
                f"a table's format must be one of {', '.join(_READ_OPTIONS)}"
            )
        if self.format in ("csv", "json") and not self.schema:
            raise ValueError(f"a {self.format} table needs a schema")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.path, self.format, self.schema, **_READ_OPTIONS[self.format]
        )

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to the table's path, which must not already exist."""
        df.write.save(self.path, self.format, **_WRITE_OPTIONS[self.format])
