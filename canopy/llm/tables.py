"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.config import run_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared directory and read it back.

    Later steps then neither recompute it nor depend on an executor's disk, and
    Spark knows its size when it picks a join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression into a lambda, where it would run
    again for every element; a lambda's own argument is never copied.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text (runs of anything but white space); none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+", -1), "")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells rows apart, also those with a missing or repeated id; only rows equal in both columns share it.

    Rows are ordered by their ids first.  As a struct it also joins rows without an id.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
