"""DuckDB reference queries that define each job's expected output with default options, independently of Spark.

Each query is named after its job and stored in a `sql` folder next to it. The tests compare their results.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
STATEMENT_FILES = {path.stem: path for path in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))}

# Views shared by several queries, in dependency order.
SHARED_VIEWS = (
    "text_days",
    "text_amounts",
    "parsed_lines",
    "parsed_landed",
    "tidy_lines",
    "nightly_snapshot",
    "column_fill",
    "parsed_calls",
    "latest_calls",
    "unused_labels",
    "best_logins",
    "keyed_requests",
    "newest_requests",
    "merged_state",
    "priced_orders",
    "customer_spend",
    "api_documents",
    "flat_users",
)


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the source tables, prepending the shared views it needs as CTEs."""
    sql = f"SELECT * FROM (\n{STATEMENT_FILES[name].read_text()})"
    ctes: list[str] = []
    for view in reversed(SHARED_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([*ctes, sql])):
            definition = (
                PACKAGE_DIR / "plans" / "sql" / "views" / f"{view}.sql"
            ).read_text()
            ctes.insert(0, f"{view} AS (\n{definition})")
    return "WITH " + ",\n".join(ctes) + "\n" + sql if ctes else sql
