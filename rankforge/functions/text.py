"""Tokenizing as whitespace splitting of lower-cased text.

The rules follow Spark ML's ``Tokenizer``: lower-case every character (Unicode
rules, no locale), split at each space, tab, LF, vertical tab, FF or CR, keep
empty tokens between separators and before a leading separator, and drop
trailing empty tokens.  ``""`` gives ``[""]`` and separator-only text ``[]``.
Punctuation stays attached and a no-break space does not split.  The
expression runs in the JVM, so tokenizing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "[ \\t\\n\\u000B\\f\\r]"


def tokenize(text: Column) -> Column:
    """Token array of ``text``; null text is treated as ``""``."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.regexp_replace(text, SEPARATOR + "+\\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(F.lower(trimmed), SEPARATOR, -1)))
