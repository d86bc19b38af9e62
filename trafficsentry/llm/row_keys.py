"""Keys for documents, of which some may have no id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.session import materialize

FIRST_OWN_KEY = 1 << 62


def with_row_keys(docs: DataFrame, id_column: str, key: str) -> DataFrame:
    """Adds key: a row's id as a bigint, or a number of its own, from FIRST_OWN_KEY on, if the id is null.

    Rows without an id are written to the shared checkpoint folder, so that each
    keeps its number however often it is read.
    """
    keyed = docs.withColumn(key, F.col(id_column).cast("bigint"))
    unnamed = keyed.where(F.col(key).isNull()).withColumn(key, F.lit(FIRST_OWN_KEY) + F.monotonically_increasing_id())
    return keyed.where(F.col(key).isNotNull()).unionByName(materialize(unnamed, "rows-without-id"))


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores behind it as it takes to differ from all columns."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name
