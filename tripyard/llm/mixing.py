"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.
Among all rates that give each source its target number of words, the ones
of greatest entropy are an exponential tilt by document size; the tilt of
each source is the solution of a convex dual, found by Newton steps that are
aggregations over all documents.  Rates are then rounded into whole copies.

Documents of one source and size are alike here, so everything up to the
last step works on counts by source and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.scratch import saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
STEPS = 40
CLOSE_ENOUGH = 1e-6
STEEPEST = 1e5
DEALT_TOGETHER = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source of ``sizes`` (``source``, ``size``, ``n``).

    Sources in code-point order, null last, take ``weights`` in turn and
    share ``share`` times all words.  A target stops at ``MOST_COPIES``
    times its source's size; the excess goes to the others by weight.  There
    is one row per source, so these few rows are ordered in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    # With sources in the order in which they fill up, each "level" takes all before it as full.  The true one is the
    # largest that its own source can take: counting more sources as full only lowers it.
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    sources = sources.withColumn("level", F.max(fits).over(everything))
    target = F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), F.col("most"))
    return sources.select("source", "source_size", target.alias("target"))


def _same(a: DataFrame, b: DataFrame, *keys: str) -> Column:
    out = F.lit(True)
    for key in keys:
        out = out & a[key].eqNullSafe(b[key])
    return out


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    """Rate of documents of ``size``: odds of a copy grow exponentially with ``tilt``, up to ``MOST_COPIES``."""
    return MOST_COPIES / (1 + F.exp(-F.greatest(F.least(tilt * size / mean, F.lit(500.0)), F.lit(-500.0))))


def solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's expected words meet its target.

    Each step sums the dual's slope and curvature over all sizes of a
    source.  A step that leaves the range known to hold the answer is
    replaced by the middle of that range.
    """
    means = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    now = targets.join(means, _same(targets, means, "source")).drop(means["source"])
    # A source that gives all it may has its answer at the steep end.
    start = F.when(F.col("target") >= MOST_COPIES * F.col("source_size"), F.lit(STEEPEST)).otherwise(F.lit(0.0))
    now = now.where("source_size > 0").withColumns(
        {"tilt": start, "low": F.lit(-STEEPEST), "high": F.lit(STEEPEST), "off": F.lit(1.0)}
    )
    now = saved(now, "tilts")
    for _ in range(STEPS):
        cells = sizes.join(now, _same(sizes, now, "source")).drop(sizes["source"])
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.col("n") * F.col("size")
        sums = cells.groupBy("source").agg(
            F.sum(words * rate).alias("words"),
            F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / MOST_COPIES)).alias("slope"),
        )
        step = now.join(sums, _same(now, sums, "source")).drop(sums["source"])
        step = step.withColumn("off", F.col("words") - F.col("target"))
        step = step.withColumn("low", F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")))
        step = step.withColumn("high", F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.try_divide("off", "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        moved = F.when(F.col("off") == 0, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        step = step.withColumn("tilt", moved).withColumn("off", F.abs("off") / F.col("source_size"))
        now = saved(step.select(now.columns), "tilts")
        if (now.agg(F.max("off")).first()[0] or 0) < CLOSE_ENOUGH:
            break
    return now.select("source", "source_size", "target", "mean", "tilt")


def _whole_copies(sizes: DataFrame, tilts: DataFrame) -> DataFrame:
    """``sizes`` with the whole number of ``copies`` that all documents of a source and size get together.

    Rounding the running total keeps a source within half its longest
    document of the target.  What is then missing or too much is made up with
    its shortest documents.
    """
    cells = sizes.join(tilts, _same(sizes, tilts, "source")).drop(tilts["source"]).where("size > 0")
    rising = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    cells = cells.withColumn("total", F.sum(F.col("n") * _rate(F.col("tilt"), F.col("size"), F.col("mean"))).over(rising))
    copies = F.round("total") - F.coalesce(F.round(F.lag("total").over(Window.partitionBy("source").orderBy("size"))), F.lit(0.0))
    most = F.col("n") * MOST_COPIES
    cells = cells.withColumn("copies", F.greatest(F.lit(0), F.least(copies.cast("long"), most)))
    cells = cells.withColumn("short", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
    spare = F.when(F.col("short") > 0, most - F.col("copies")).otherwise(F.col("copies"))
    cells = cells.withColumn("spare", spare)
    used = F.coalesce(F.sum(F.col("spare") * F.col("size")).over(before), F.lit(0))
    change = F.floor((F.abs("short") - used) / F.col("size"))
    change = F.greatest(F.lit(0), F.least(change, F.col("spare"))) * F.signum("short").cast("long")
    return cells.select("source", "size", "n", "source_size", "target", (F.col("copies") + change).alias("copies"))


def mix(documents: DataFrame) -> DataFrame:
    """How often each row of ``documents`` (``doc_id``, ``text``, ``source``) goes into the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``, from 0 to ``MOST_COPIES``.  Texts without words
    have size 0 and no copies.  A null source is a source of its own.  Which
    of several like documents get a further copy is decided by a hash of
    ``doc_id``, so a new run gives the same mix.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    rows = documents.select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("size"))
    rows = saved(rows, "document-sizes")
    sizes = saved(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    targets = saved(source_targets(sizes), "source-targets")
    cells = saved(_whole_copies(sizes, solve_tilts(sizes, targets)), "copies")

    # Like documents are dealt into small groups by hash; each group gets its part of their copies.
    counted = rows.join(cells, _same(rows, cells, "source", "size"), "left").drop(cells["source"]).drop(cells["size"])
    groups = F.coalesce(F.ceil(F.col("n") / DEALT_TOGETHER), F.lit(1))
    counted = counted.withColumn("place", F.xxhash64("doc_id")).withColumn("dealt", F.pmod("place", groups))
    alike = ["source", "size", "dealt"]
    held = counted.groupBy(*alike).agg(F.count("*").alias("held"), F.first("n").alias("n"), F.first("copies").alias("all"))
    until = F.sum("held").over(Window.partitionBy("source", "size").orderBy("dealt"))
    part = lambda n: F.floor(F.col("all") * n / F.col("n"))
    held = held.select(*alike, "held", (part(until) - part(until - F.col("held"))).alias("part"))
    out = counted.join(held, _same(counted, held, *alike))
    for key in alike:
        out = out.drop(held[key])
    rank = F.row_number().over(Window.partitionBy(*alike).orderBy("place", "doc_id"))
    extra = (rank <= F.col("part") % F.col("held")).cast("long")
    copies = F.coalesce(F.floor(F.col("part") / F.col("held")) + extra, F.lit(0))
    out = out.select("doc_id", "source", "size", copies.alias("copies"))
    return out.join(targets, _same(out, targets, "source")).drop(targets["source"])


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mix`` says, all columns kept.

    Rows that share a ``doc_id`` are repeated alike.
    """
    copies = mix(documents).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    copies = copies.where("copies > 0").select(F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(1), "copies")))
    return documents.join(copies, documents["doc_id"].eqNullSafe(copies["id"])).select(documents["*"])
