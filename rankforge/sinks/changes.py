"""A table kept as a log of changes in plain Parquet.

Every batch appends its changed rows; a reader takes the newest row of each key.
A batch costs what it changes, whatever the size of the table.  Rows carry what
orders them, so a batch that is delivered again, in another order or under a new
checkpoint, appends rows that change nothing.  When old rows pile up, write what
``newest`` returns to a new folder and go on there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_changes(changes: DataFrame, path: str) -> None:
    changes.write.mode("append").parquet(path)


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the log, none if nothing was ever appended."""
    append_changes(spark.createDataFrame([], schema).coalesce(1), path)
    return spark.read.schema(schema).parquet(path)


def newest(changes: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is greatest in ``order``.  ``max_by`` combines
    before the shuffle, so a key with many changes is no burden on one task."""
    rest = [c for c in changes.columns if c not in key]
    return (changes.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
            .select(*key, "_row.*").select(changes.columns))
