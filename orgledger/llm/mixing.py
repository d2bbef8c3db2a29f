"""Mix documents so that their sources reach target weights, repeating scarce sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgledger.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def filled_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to ``source`` and ``source_size``, by capped water-filling.

    Sources in code-point order, null last, have the ``weights`` in turn.  Together they get
    ``share`` times all sizes, by weight, but none more than ``max_epochs`` times its size; what
    is over goes to the others by weight.  Sources fill up in order of cap by weight, so running
    sums tell the level at which the water stands when the next one would be full.

    The table has a row per source, aggregated before, so one task can rank it.
    """
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last(F.col("source").cast("binary")))))
    weighted = ranked.select(
        "source",
        F.col("source_size"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
    )
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full_before = F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(min(share, max_epochs))
    levels = weighted.withColumn("level", (total - F.coalesce(full_before, F.lit(0.0))) / open_weight)
    # The first source that the water doesn't fill tells the level for all from there on.
    level = F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap"))).alias("target"))


def _mix_plan(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source: its target, the ``whole`` repetitions of every document, and where one more ends.

    Documents have a random ``place``.  Those before the source's ``cut`` are taken once more,
    and those at it give the last ``rest`` words of their ``at_cut``.  The cut is found in two
    steps, among ranges of places and then among the places of one range, so no task sorts a source.
    """
    sources = filled_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(ratio + 1e-12)).withColumn("more", F.greatest(F.lit(0).cast("long"), F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))

    def cut(rows: DataFrame, at: str) -> DataFrame:
        """The first place at which a source's running size reaches what it needs."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        reached = rows.withColumn("running", running).where((F.col("running") >= F.col("more")) & (F.col("running") - F.col("size") < F.col("more")))
        return reached.withColumn("rest", F.col("more") - F.col("running") + F.col("size"))

    def named(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("source", "of")

    same_source = F.col("source").eqNullSafe(F.col("of"))
    by_range = sizes.groupBy("source", F.shiftright("place", 52).alias("range")).agg(F.sum("size").alias("size")).where("size > 0")
    ranges = cut(by_range.join(named(sources.select("source", "more")), same_source).drop("of"), "range")
    ranges = named(ranges.select("source", F.col("range").alias("cut_range"), F.col("rest").alias("more")))
    inside = sizes.join(ranges, same_source & (F.shiftright("place", 52) == F.col("cut_range")))
    by_place = inside.groupBy("source", "place", "more").agg(F.sum("size").alias("size")).where("size > 0")
    cuts = named(cut(by_place, "place").select("source", F.col("place").alias("cut"), F.col("size").alias("at_cut"), "rest"))
    return sources.join(cuts, same_source, "left").drop("of", "more")


def mix_sources(
    docs: DataFrame, scratch: Scratch, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 7, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken``, the words that
    the mix takes of each document with repetitions counted.

    Targets come from :func:`filled_targets`.  A source's documents are all taken a whole number
    of times; some, chosen by a seeded hash of their id, are taken once more, and those at the
    edge in part, so that a source meets its target to a word for each such document.  The same
    rows give the same mix.  Null and empty texts have size 0 and are not taken; null is a
    source like any other; rows that repeat an id are chosen together.  Columns of ``docs``
    with the names of the new ones are replaced.

    Only ids' hashes, sources and sizes are stored and shuffled to find the targets and cuts;
    the documents then meet one row per source.
    """
    place = F.xxhash64(F.col(doc_id), F.lit(seed))
    sizes = scratch.keep(docs.select(F.col(source).alias("source"), n_words(F.col(text)).alias("size"), place.alias("place")), "sizes")
    plan = scratch.keep(_mix_plan(sizes, weights, share, max_epochs).coalesce(1), "plan")
    plan = plan.select(F.struct("*").alias("_plan"))
    own = docs.withColumns({"size": n_words(F.col(text)), "_place": place})
    mixed = own.join(plan, own[source].eqNullSafe(F.col("_plan.source")), "left")
    extra = (
        F.when(F.col("_place") < F.col("_plan.cut"), F.col("size"))
        .when(F.col("_place") == F.col("_plan.cut"), F.floor(F.col("size") * F.col("_plan.rest") / F.col("_plan.at_cut")))
        .otherwise(F.lit(0).cast("long"))
    )
    return mixed.withColumns(
        {
            "source_size": F.col("_plan.source_size"),
            "target": F.col("_plan.target"),
            "taken": F.col("_plan.whole") * F.col("size") + extra,
        }
    ).drop("_plan", "_place")
