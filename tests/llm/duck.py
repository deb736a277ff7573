from __future__ import annotations

import duckdb


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the documents table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()
