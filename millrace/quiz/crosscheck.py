"""Reference DuckDB queries for cross-checking each job and report against the same tables.

The queries are in the ``sql`` folders next to the code, one file per function. They share no logic
with the library, and use the straightforward joins and windows that it avoids for scalability.
"""

from importlib.resources import files


def crosscheck_statements() -> dict[str, str]:
    """Return the reference SQL by function name. Each table must exist as a same-named view."""
    package = files("millrace.quiz")
    decoded_topics = (package / "decoded_topics.sql").read_text(encoding="utf-8")
    statements = {}
    for subpackage in ("jobs", "reports"):
        for file in sorted(
            (package / subpackage / "sql").iterdir(), key=lambda file: file.name
        ):
            sql = file.read_text(encoding="utf-8")
            statements[file.name.removesuffix(".sql")] = (
                f"{decoded_topics}SELECT * FROM (\n{sql})"
            )
    return statements
