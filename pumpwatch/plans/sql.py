"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<query>.sql`` file beside the job modules is DuckDB SQL over the feed
tables registered as views under their own names (``fuel_polls``,
``price_records``, ``station_records``, ``feed_messages``, ``state_files``).
Tests run them and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
