"""Secret scanning with corpus-wide ownership frequency."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.shared import saved

# The kinds in report order: pattern, the group that holds the secret, and the
# fewest characters it needs.  Only the names in "assign" ignore case.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "mixed": (r"[A-Za-z0-9+/_=-]{24,}", 0, 24),
}
BATCH = 200
SPAN = "struct<start:int,rank:int,end:int,kind:string,digest:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, kind: str) -> Column:
    """Array of the kind's leftmost, non-overlapping matches that are long
    enough; positions count code points.

    Splitting at the pattern gives the text between matches, so the lengths of
    gaps and matches add up to positions.
    """
    pattern, group, least = KINDS[kind]
    pieces = F.filter(F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")), lambda p: p["size"].isNotNull())
    empty = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"),
                        (start + piece["size"]).alias("end"), F.lit(kind).alias("kind"),
                        F.sha2(piece["value"].cast("binary"), 256).alias("digest"))
        long_enough = F.length(piece["value"]) >= least
        if kind == "mixed":
            long_enough &= piece["value"].rlike("[a-z]") & piece["value"].rlike("[A-Z]") & piece["value"].rlike("[0-9]")
        return F.struct((start + piece["size"]).alias("at"),
                        F.when(long_enough, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    def walk(some: Column, at: Column) -> Column:
        return F.aggregate(some, F.struct(at.alias("at"), empty.alias("found")), step)

    def in_batches(pieces: Column) -> Column:
        """Appending copies the list, so a text with very many matches is walked in batches."""
        def batch(done: Column, n: Column) -> Column:
            return let(walk(F.slice(pieces, n * BATCH + 1, F.lit(BATCH)), done["at"]), lambda some: F.struct(
                some["at"].alias("at"), F.concat(done["found"], some["found"]).alias("found")))
        batches = F.sequence(F.lit(0), F.floor(F.size(pieces) / BATCH).cast("int"))
        return F.aggregate(batches, F.struct(F.lit(0).alias("at"), empty.alias("found")), batch)["found"]

    walked = let(pieces, in_batches)
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return F.concat_ws(",", F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def scan_secrets(docs: DataFrame, repository: str = "source", owner: str = "source", max_owners: int = 1) -> DataFrame:
    """Credentials in the whole text of every row of ``docs``, with how widely
    each one is copied.

    A value that more than ``max_owners`` distinct owners publish is a copied
    example; one that a single owner keeps looks live.  Long mixed tokens that
    no named kind covers are reported only when they look live.  Counts run
    over the whole corpus, on digests of the values; the values themselves are
    never stored.

    Per row: doc_id, n_assign, n_access, n_hex, base (the spans of the named
    kinds), spans (all reported ones), n_live, n_copied, and repositories, the
    most repositories that share one of its values.  Null and empty texts have
    no spans.  A null repository or owner counts as one of its own, repeated
    rows are each reported, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = F.concat(*[spans(text, kind) for kind in KINDS if kind != "mixed"])
    scanned = docs.select("doc_id", F.coalesce(F.col(repository), F.lit("")).alias("repository"),
                          F.coalesce(F.col(owner), F.lit("")).alias("owner"),
                          named.alias("base"), spans(text, "mixed").alias("mixed"))
    rows = saved(scanned.withColumn("row", F.monotonically_increasing_id()))

    found = rows.select("row", "repository", "owner", F.explode(F.concat("base", "mixed")).alias("span"))
    # A mixed token overlaps a named span if one before it ends, or one after it starts, inside it.
    # Both look back in their own order: Spark adds up such frames row by row.
    group, up_to_here = Window.partitionBy("row"), (Window.unboundedPreceding, -1)
    named_span = F.col("span.kind") != "mixed"
    ends = F.max(F.when(named_span, F.col("span.end"))).over(group.orderBy("span.start", "span.rank").rowsBetween(*up_to_here))
    starts = F.min(F.when(named_span, F.col("span.start"))).over(group.orderBy(F.desc("span.start"), F.desc("span.rank")).rowsBetween(*up_to_here))
    overlaps = F.coalesce(ends > F.col("span.start"), F.lit(False)) | F.coalesce(starts < F.col("span.end"), F.lit(False))
    each = saved(found.withColumn("overlaps", overlaps).filter(named_span | ~F.col("overlaps")).drop("overlaps")
                 .withColumn("digest", F.col("span.digest")))
    # One row per value and place first, so a value copied everywhere is counted map-side.
    spread = (each.select("digest", "repository", "owner").distinct().groupBy("digest")
              .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    live = F.col("owners") <= max_owners
    judged = (each.join(spread, "digest").filter((F.col("span.kind") != "mixed") | live)
              .groupBy("row").agg(F.collect_list("span").alias("spans"), F.count_if(live).alias("n_live"),
                                  F.count_if(~live).alias("n_copied"), F.max("repositories").alias("repositories")))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (rows.select("row", "doc_id", "base").join(judged, "row", "left")
            .select("doc_id", count("assign"), count("access"), count("hex"), listed(F.col("base")).alias("base"),
                    F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans"),
                    *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_live", "n_copied", "repositories")]))
