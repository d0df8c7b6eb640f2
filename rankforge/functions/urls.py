"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-cased host: the text after ``://`` up to ``/``, ``?``, ``#`` or ``:``."""
    return F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))
