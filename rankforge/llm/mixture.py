"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.shared import ROW_KEY, keyed, running_total, saved

WORD = r"[^\x20\x09-\x0D]+"


def fair_targets(sources: DataFrame, share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight).

    The targets share ``share`` times all words in proportion to the weights.
    None exceeds ``repeats`` times its source's size; the excess goes to the
    others by weight, again and again until none is above.
    """
    sources = saved(sources)
    cap = F.col("source_size") * repeats
    budget = float(sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]) * share
    level, before = 0.0, None
    while level != before:  # rises each time and stops once no further source is full
        before, full = level, cap <= F.col("weight") * level
        taken, weight = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
                                    F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        level = (budget - taken) / weight if weight else float("inf")
    return sources.withColumn("target", F.least(cap, F.col("weight") * level) if level < float("inf") else cap)


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0,
        seed: int = 17, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often a mixture at target weights takes each row of ``docs``
    (doc_id, source, text).

    A document's size is its number of words separated by ASCII white space.
    The sources in code-point order, null last, weigh ``weights`` in turn, and
    ``fair_targets`` turns weights into words.  Each source queues its
    documents in a shuffled order, and the whole queue again while its target
    asks for repeats.  A queued document finishes at the source's words so far
    divided by its target; the mixture takes all queues in order of finish time
    until it has the total budget.

    Returns doc_id, size, source_size, target, copies, and taken, the words the
    mixture takes from the row, after the columns of ``docs`` named in ``carry``.  Null and empty texts have size 0 and are never
    taken.  The order depends only on ``seed`` and the rows, so reruns agree;
    repeated rows are queued one by one.
    """
    sized = saved(docs.select(*carry, "doc_id", F.col("source").isNull().alias("_unnamed"),
                              F.coalesce("source", F.lit("")).alias("_source"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    names = ["_unnamed", "_source"]
    sources = sized.groupBy(*names).agg(F.sum("size").alias("source_size")).withColumns({"_all": F.lit(0), "_one": F.lit(1)})
    ranked = running_total(sources, ["_all"], names, "_one", "_rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.select(*names, "source_size", turn[((F.col("_rank") - 1) % len(weights)).cast("int")].alias("weight"))
    targets = saved(fair_targets(ranked, share, repeats))

    shuffled = sized.withColumn("_shuffle", F.xxhash64(F.lit(seed), "doc_id"))
    queued = saved(running_total(shuffled, names, ["_shuffle", "doc_id", "size"], "size", "_words").join(targets, names))
    rounds = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1, F.lit(0)))
    finish = F.transform(rounds, lambda k: (F.col("_words") + k * F.col("source_size")) / F.col("target"))
    queued = queued.withColumn("_finish", F.when((F.col("size") > 0) & (F.col("target") > 0), finish)
                               .otherwise(F.array().cast("array<double>")))

    copies = queued.select(F.explode("_finish").alias("_finish"), "size", F.lit(0).alias("_all"))
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    last = (running_total(copies, ["_all"], ["_finish", "size"], "size", "_total")
            .filter(F.col("_total") <= budget * (1 + 1e-12)).agg(F.coalesce(F.max("_finish"), F.lit(0.0))).first()[0])
    taken = F.size(F.filter("_finish", lambda at: at <= last))
    return queued.select(*carry, "doc_id", "size", "source_size", "target", taken.alias("copies"),
                         (taken * F.col("size")).cast("long").alias("taken"))


def take_mixture(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``mix`` takes, with ``copies``, how often each one is taken."""
    rows = keyed(docs.drop("copies"))
    taken = mix(rows, carry=(ROW_KEY,), **options).filter("copies > 0").select(ROW_KEY, "copies")
    return rows.join(taken, ROW_KEY).select(*[c for c in docs.columns if c != "copies"], "copies")
