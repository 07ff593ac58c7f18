"""Mixing sources to target token weights by entropy balancing.

Among all document rates that give every source its target number of words,
entropy balancing takes those nearest to 1 in relative entropy.  They have the
form ``exp(dual * size)``, capped at the most copies allowed, and the duals solve a
convex problem by Newton's method.  The constraints hold per source and band of
document sizes (powers of two), so that a source keeps its length profile and
the longest texts are not the first to go.  Rates are then rounded into copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
NEWTON_STEPS = 12
TOLERANCE = 1e-6
# Documents rounded together; larger bands are split so that none grows with the data.
ROUNDING_GROUP = 50_000

# Documents per source whose copies change after rounding, one after the other, to bring
# the source's words to its target.
CORRECTIONS = 4


def word_count(text_col: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share the
    words of all sources.  No target exceeds ``max_copies`` times the source; the
    excess is shared again by weight.  With the sources ordered by the level at
    which each fills up, the common level follows from running sums.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = F.col("source_size") * F.lit(float(max_copies))
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    ).withColumn("fills_at", full / F.col("weight"))
    every = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    level = ((F.sum("source_size").over(every) - F.coalesce(
        F.sum(full).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighted.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(every)
    return (levels.withColumn("common", common)
            .select("source", "source_size",
                    F.least(F.col("weight") * F.coalesce("common", F.lit(0.0)),
                            F.col("source_size") * F.lit(float(max_copies))).alias("target")))


def _rate(dual: Column, scaled: Column, max_copies: int) -> Column:
    return F.least(F.exp(dual * scaled), F.lit(float(max_copies)))


def solve_duals(bands: DataFrame, max_copies: int = MAX_COPIES, steps: int = NEWTON_STEPS) -> DataFrame:
    """Dual of every (source, band): ``source``, ``band``, ``dual``, with sizes measured in
    units of ``2 ** band``.

    ``bands`` has a row per source, band and size with its number of documents
    ``docs`` and the ratio ``wanted`` of target to present words.  Newton's method runs
    on the logarithm of the dual's gradient, all bands at once, inside a bracket
    that each step narrows; it ends when every band meets its constraint.
    """
    scaled = F.col("size") / F.pow(F.lit(2.0), "band")
    # All rates lie between the cap and those that the band's extreme sizes would need.
    log_wanted = F.log("wanted")
    duals = bands.groupBy("source", "band", "wanted").agg(F.lit(0).alias("_")).select(
        "source", "band", "wanted", log_wanted.alias("dual"),
        F.least(log_wanted, log_wanted / 2).alias("low"),
        F.when(log_wanted > 0, F.log(F.lit(float(max_copies)))).otherwise(log_wanted / 2).alias("high"),
        F.lit(1.0).alias("miss"))
    duals = materialize(duals)
    narrow = bands.select(F.col("source").alias("s"), F.col("band").alias("b"), "size", "docs")
    for _ in range(steps):
        rated = narrow.join(duals, F.col("s").eqNullSafe(F.col("source")) & (F.col("b") == F.col("band")))
        words = F.col("docs") * scaled
        rate = _rate(F.col("dual"), scaled, max_copies)
        free = F.when(rate < max_copies, rate).otherwise(0.0)
        sums = rated.groupBy("source", "band", "wanted", "dual", "low", "high").agg(
            F.sum(words * rate).alias("taken"), F.sum(words * scaled * free).alias("slope"),
            F.sum(words).alias("present"))
        miss = F.log(F.col("taken") / (F.col("present") * F.col("wanted")))
        low = F.when(miss < 0, F.col("dual")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("dual")).otherwise(F.col("high"))
        step = F.col("dual") - miss * F.col("taken") / F.nullif("slope", F.lit(0.0))
        duals = materialize(sums.select(
            "source", "band", "wanted", low.alias("low"), high.alias("high"), F.abs(miss).alias("miss"),
            F.when(F.abs(miss) < TOLERANCE, F.col("dual"))
            .when((step >= low) & (step <= high), step).otherwise((low + high) / 2).alias("dual")))
        if duals.where(F.col("miss") >= TOLERANCE).isEmpty():
            break
    return duals.select("source", "band", "dual")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of every document in the mix: ``id_col``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies`` (0 to ``max_copies``).

    One row per input row.  A null source is a source of its own; null, empty and
    blank texts have size 0 and one copy.  The result depends on the rows alone,
    so reruns agree.  Other columns of ``docs`` are ignored.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(text_col).alias("size")))
    targets = materialize(source_targets(sizes, weights, max_copies))
    band = F.floor(F.log2("size")).cast("int")
    wanted = targets.where("target > 0").select(
        F.col("source").alias("t_source"), (F.col("target") / F.col("source_size")).alias("wanted"))
    counted = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    bands = materialize(counted.join(wanted, F.col("source").eqNullSafe(F.col("t_source")))
                        .select("source", "size", "docs", "wanted", band.alias("band")))
    duals = solve_duals(bands, max_copies)
    groups = bands.groupBy("source", "band").agg(
        F.ceil(F.sum("docs") / ROUNDING_GROUP).alias("groups"))
    rates = (duals.join(groups.select(F.col("source").alias("g_source"), F.col("band").alias("g_band"), "groups"),
                        F.col("source").eqNullSafe(F.col("g_source")) & (F.col("band") == F.col("g_band")))
             .select(F.col("source").alias("r_source"), F.col("band").alias("r_band"), "dual", "groups"))
    rated = (sizes.withColumn("band", band)
             .join(rates, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("band") == F.col("r_band")), "left")
             .select("id", "source", "size", "band",
                     F.coalesce(_rate(F.col("dual"), F.col("size") / F.pow(F.lit(2.0), "band"), max_copies),
                                F.lit(1.0)).alias("rate"),
                     F.pmod(F.xxhash64("id", "size"), F.coalesce("groups", F.lit(1 << 16))).alias("part")))
    copies = materialize(_rounded(rated, max_copies))
    for _ in range(CORRECTIONS):
        copies = _closer(copies, targets, max_copies)
    return (copies.join(targets.withColumnRenamed("source", "t_source"),
                        F.col("source").eqNullSafe(F.col("t_source")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies"))


def _rounded(rated: DataFrame, max_copies: int) -> DataFrame:
    """Copies whose running sum stays within half a copy of the running rate,
    over documents of like size."""
    order = Window.partitionBy("source", "band", "part").orderBy("size", F.xxhash64("id"), "id")
    # Rounding to a millionth keeps sums of whole rates whole.
    upto = F.round(F.sum("rate").over(order.rowsBetween(Window.unboundedPreceding, 0)), 6)
    before = F.coalesce(F.lag("upto").over(order), F.lit(0.0))
    return (rated.withColumn("upto", upto)
            .withColumn("copies", F.floor(F.col("upto") + 0.5) - F.floor(before + 0.5))
            .select("id", "source", "size",
                    F.least(F.greatest("copies", F.lit(0)), F.lit(max_copies)).cast("int").alias("copies")))


def _closer(copies: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Adds or takes one copy of the document per source that brings its words
    nearest to the target."""
    taken = copies.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    gaps = taken.join(targets.withColumnRenamed("source", "t_source"),
                      F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.col("source").alias("g_source"), (F.col("target") - F.col("taken")).alias("gap"))
    same = F.col("source").eqNullSafe(F.col("g_source"))
    open_ = F.when(F.col("gap") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs("gap") - F.col("size"))
    best = (copies.join(gaps, same).where(open_ & (left < F.abs("gap")))
            .groupBy("g_source", "gap").agg(F.min(F.struct(left.alias("left"), "id", "size")).alias("best")))
    changed = (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("size") == F.col("best.size")))
    return materialize(copies.join(best, same, "left").select(
        "id", "source", "size",
        F.when(changed, F.col("copies") + F.signum("gap").cast("int"))
        .otherwise(F.col("copies")).cast("int").alias("copies")))
