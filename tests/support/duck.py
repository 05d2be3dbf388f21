"""Query a directory of Parquet tables with DuckDB."""

from pathlib import Path

import duckdb


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-memory connection with each table in ``data_dir`` registered as a view of the same name."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection
