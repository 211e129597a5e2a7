"""DuckDB SQL reference implementations for cross-checking some of :mod:`millrace.llm.jobs`."""

from importlib.resources import files


def get_crosscheck_sql(job_name: str) -> str:
    """Return a job's reference query. Input tables must be registered as views of the same name."""
    return (files("millrace.llm") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
