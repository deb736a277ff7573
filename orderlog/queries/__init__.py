"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per table and is read-only: jobs that modify tables
work on a scratch copy. The ``sql`` folder contains equivalent DuckDB queries, written
independently of the Spark code, which the tests use as a reference.
"""

from __future__ import annotations

import re
from importlib import resources


def load_reference_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, replacing each ``{{other}}`` placeholder with that file's query."""
    sql = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_reference_sql(match[1])})", sql
    )
