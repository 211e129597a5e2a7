"""Apply a user's SQL statement to DataFrames."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SOURCE = "source"


@dataclass(frozen=True)
class Statement:
    """A query over the ``source`` table, and the session that holds its functions and tables.

    That session is used only for name resolution; the result belongs to the input DataFrame's
    session. A user-defined function can therefore have any name, even shadowing a built-in,
    without affecting how records are decoded or written.
    """

    session: SparkSession
    sql_text: str

    def require_query(self, **tables: DataFrame) -> None:
        """Raise an error unless the SQL is exactly one valid query, without executing it.

        Spark executes commands such as INSERT and SET eagerly, whereas DESCRIBE QUERY parses
        only when followed by a single query.
        """
        if not self.sql_text.strip():
            raise ValueError("the statement is missing")
        Statement(self.session, f"DESCRIBE QUERY\n{self.sql_text}").over(**tables)

    def apply(self, source_df: DataFrame) -> DataFrame:
        """Return the statement's result, using ``source_df`` as the ``source`` table."""
        return self.over(**{SOURCE: source_df})

    def over(self, **tables: DataFrame) -> DataFrame:
        """Return the statement's result over the named tables, which must share a session."""
        input_session = next(iter(tables.values())).sparkSession
        try:
            for name, df in tables.items():
                _rebind_to_session(df, self.session).createOrReplaceTempView(name)
            return _rebind_to_session(self.session.sql(self.sql_text), input_session)
        finally:
            for name in tables:
                self.session.catalog.dropTempView(name)


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to another session in the same application via a global temp view."""
    if df.sparkSession is session:
        return df
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        return session.table(f"{database}.{view_name}")
    finally:
        session.catalog.dropGlobalTempView(view_name)
