"""Helpers for quoting column names and avoiding collisions with existing columns."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name so that Spark resolves it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
