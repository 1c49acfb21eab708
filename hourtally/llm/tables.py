"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from hourtally.session import new_run_dir


def row_type(**fields: DataType) -> StructType:
    """A struct type from field names and types; unlike a DDL text it needs no session."""
    out = StructType()
    for name, kind in fields.items():
        out.add(name, kind)
    return out


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs only the running step, and
    it gives the planner the table's true size for its choice of joins.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
