import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, source]) tuples."""
    def make(rows):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else "a", "en", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids, texts and sources, texts without words, repeated rows, a very
    long text, and columns whose names the operators use themselves."""
    from pyspark.sql import functions as F
    rows = [(1, None, None), (2, "", "b"), (3, " \n\t ", None), (None, "no id here", "a"), (4, "same row", "a"),
            (4, "same row", "a"), (5, "word " * 200_000, "b"), (6, "Ünïcode ÄÖ ß \U0001f600 end", "a")]
    names = ["row", "key", "digest", "version", "spans", "component_id", "_id", "score", "size", "host", "copies"]
    return make_docs(rows).withColumns({name: F.lit(7) for name in names})
