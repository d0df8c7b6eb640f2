"""LETOR text lines: ``<grade> qid:<query> <i>:<v> ... #docid = <doc>[ more]``.

Parsing follows the established reader: trailing white space is stripped,
the line is cut once at the first ``" #"``, the scores part is split on
single spaces (grade, ``qid:<n>``, then ``i:v`` items whose written index is
ignored), and the document id is the value of the comment's first key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feature item: anything up to the first ':', then a decimal number.
NUMBER_ITEM = r"\A[^:]*:([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def _after_colon(item: Column) -> Column:
    return F.get(F.split(item, ":", -1), 1)


def parse_line(line: Column) -> dict[str, Column]:
    """Column expressions for the parts of a LETOR line and an ``error``
    expression that is null for a well-formed line."""
    s = F.regexp_replace(line, r"(?U)\s+\z", "")
    cut = F.instr(s, " #")
    scores = F.substring(s, F.lit(1), F.greatest(cut - 1, F.lit(0)))
    comment = F.substring(s, cut + 2, F.length(s))
    items = F.split(scores, " ", -1)
    # Values after the first ':' of every item past the grade and query.
    tail = F.regexp_replace(scores, r"^[^ ]* [^ ]*", "")
    texts = F.regexp_extract_all(tail, F.lit(r" [^ :]*:([^ :]*)"), 1)
    features = texts.try_cast("array<double>")
    first_key = F.get(F.split(F.replace(comment, F.lit(" = "), F.lit("=")), " ", -1), 0)
    parts = {
        "relevance": F.get(items, 0).try_cast("int"),
        "query_id": _after_colon(F.get(items, 1)).try_cast("bigint"),
        "doc_id": F.when(F.contains(first_key, F.lit("=")),
                         F.substring(first_key, F.instr(first_key, "=") + 1, F.length(first_key))),
        "features": features,
        "first_index": F.get(F.split(F.get(items, 2), ":", -1), 0).try_cast("int"),
    }
    error = (F.when(cut == 0, F.lit("no ' #' comment"))
             .when(parts["relevance"].isNull(), F.lit("grade is not an integer"))
             .when(~F.coalesce(F.get(items, 1), F.lit("")).startswith("qid:")
                   | parts["query_id"].isNull(), F.lit("no qid:<n> item"))
             .when(parts["doc_id"].isNull(), F.lit("no document id in comment"))
             .when(F.size(texts) != F.greatest(F.size(items) - 2, F.lit(0)),
                   F.lit("feature item without ':'"))
             .when(F.size(F.array_compact(features)) != F.size(features),
                   F.lit("feature value is not a number")))
    parts["error"] = error
    return parts


def line_fault(line: Column) -> Column:
    """The first part of a LETOR line that is damaged: ``comment``, ``relevance``,
    ``query``, ``feature`` or ``document``; null for a sound line.

    This is stricter than ``parse_line``: a second ``" #"``, a doubled space and
    infinite values are faults too.
    """
    s = F.coalesce(F.regexp_replace(line, r"(?U)\s+\z", ""), F.lit(""))
    parts = F.split(s, " #", -1)
    items = F.split(F.get(parts, 0), " ", -1)
    query = F.coalesce(F.get(items, 1), F.lit(""))
    first_key = F.get(F.split(F.replace(F.get(parts, 1), F.lit(" = "), F.lit("=")), " ", -1), 0)

    def integer(text: Column, kind: str) -> Column:
        return text.rlike(r"\A-?[0-9]+\z") & text.try_cast(kind).isNotNull()

    def not_finite(item: Column) -> Column:
        value = F.regexp_extract(item, NUMBER_ITEM, 1).try_cast("double")
        return F.coalesce(F.abs(value) == float("inf"), F.lit(True))
    features = F.slice(items, F.lit(3), F.greatest(F.size(items) - 2, F.lit(0)))
    return (F.when(F.size(parts) != 2, "comment")
            .when(~integer(F.get(items, 0), "int"), "relevance")
            .when(~(query.startswith("qid:") & integer(F.substring(query, 5, 1 << 30), "bigint")), "query")
            .when(F.exists(features, not_finite), "feature")
            .when(~F.contains(first_key, F.lit("=")), "document"))


def query_of_line(line: Column) -> Column:
    """Query id of an untouched line: the number after ``qid:`` in its second item."""
    return _after_colon(F.get(F.split(line, " ", -1), 1)).cast("bigint")


def format_value(x: Column) -> Column:
    """A value rounded half to even to ten decimals, written with ten decimals."""
    return F.format_string("%.10f", F.bround(x, 10))


def format_line(relevance: Column, query_id: Column, features: Column, doc_id: Column,
                width: int | None = None) -> Column:
    """``<grade> qid:<q> 0:<v> 1:<v> ... #docid = <doc>`` with 0-based indexes.

    With a known ``width`` every item is its own built-in expression; otherwise
    the items are formatted element by element over the array.
    """
    if width is not None:
        joined = F.concat_ws(" ", *[F.concat(F.lit(f"{i}:"), format_value(F.get(features, i)))
                                    for i in range(width)])
    else:
        items = F.transform(features, lambda v, i: F.concat(i.cast("string"), F.lit(":"), format_value(v)))
        joined = F.array_join(items, " ")
    return F.concat(relevance.cast("string"), F.lit(" qid:"), query_id.cast("string"), F.lit(" "),
                    joined, F.lit(" #docid = "), doc_id)
