"""Reference SQL of queries whose result plain SQL can state.

Each `<query>.sql` file beside the operators holds DuckDB SQL over views named
after the input tables; tests run it against the same tables as the Spark
query and compare the rows.  `{run_tables}` in a file stands for the common table
expressions of `shared/run_tables.sql`, from which most queries start.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every reference query that exists."""
    if not SQL_DIR.is_dir():
        return {}
    shared = {f"{{{p.stem}}}": _body(p) for p in (SQL_DIR / "shared").glob("*.sql")}
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for name in shared:
        texts = {query: text.replace(name, shared[name]) for query, text in texts.items()}
    return texts


def _body(path: Path) -> str:
    """A shared file without its first line, which describes it."""
    return path.read_text().split("\n", 1)[1].rstrip()
