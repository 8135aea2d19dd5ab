"""Reference SQL (DuckDB dialect) stating what some reports return.

Each report's SQL lives in its own ``.sql`` file named after the report and
reads the raw export tables as views under their own names. The SQL is an
independent, plain-join formulation used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    return out
