"""Plans: the jobs a user runs, wiring sources, operators and sinks together."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, over tables named as the feeds."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
