"""Mix sources to target weights along a training curriculum.

Each source gets a target amount of words and a weight schedule over
training time, rising, falling or level. The integral of the schedule is the
source's cumulative demand; a document's place in that demand, inverted,
is the point in training at which the document is due. Sorting all documents
by that point gives the training order. Only column functions are used.

The running sum of words that this needs is taken in two levels: documents
fall by a hash of their id into buckets, buckets are summed first, and only
one bucket's rows meet in a task. A source of n documents has about sqrt(n)
buckets of sqrt(n) documents, so that neither level grows large, also for a
source that holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.batches import only
from grantlake.sources.storage import shared_dir
from grantlake.sources.tables import read_table

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (3, 1, 2)
#: How much each of those weights changes over training: its schedule runs from (1 - slope) to (1 + slope) times the weight.
SLOPES = (0.5, -0.5, 0.0)
#: Words in the mix, as a share of all words.
BUDGET = 1.5
#: A source is taken at most so many times over.
MOST_PASSES = 2
#: The plan is sent to all tasks if it has at most so many sources.
MOST_BROADCAST = 100_000


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source from ``sizes`` (``key``, ``source``, ``size``).

    The budget is shared by weight. No target exceeds ``MOST_PASSES`` times
    its source's size; what is cut there is shared among the others by
    weight, until none is above.
    """
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), place + 1)
    totals = totals.withColumns({"weight": pick(WEIGHTS), "slope": pick(SLOPES)})
    most = F.col("source_size") * float(MOST_PASSES)
    # Sources fill up in the order of most / weight; the level at which the rest stops is where the budget is used up.
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * BUDGET - before) / rest
    filled = totals.withColumns({"level": level, "nth": F.row_number().over(order), "most": most})
    reached = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.struct("nth", "level"))
    return filled.withColumn("target", F.least("most", F.min(reached).over(everything)["level"] * F.col("weight"))).select(
        "key", "source_size", "n_docs", "slope", "target"
    )


def due(share: Column, slope: Column) -> Column:
    """Training time (0 to 1) at which ``share`` of a source's demand is used up.

    The schedule 1 + slope * (2t - 1) has the integral (1 - slope) t + slope t^2.
    """
    level = 1 - slope
    return 2 * share / (level + F.sqrt(level * level + 4 * slope * share))


def assign_positions(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns ``doc_id``, ``size`` (words; null text: 0),
    ``source_size`` and ``target`` (words of its source, there and in the
    mix), ``taken`` (words the mix takes from the document, repeats counted)
    and ``positions`` (training time of each copy, ascending; empty if the
    document is not taken). Documents are taken whole. A document without
    words is never taken. Null is a source of its own. Repeated rows are
    documents of their own. Reruns give the same mix.
    """
    shared_dir(docs.sparkSession)
    # Sources with a mark in front, so that null joins too.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(2.0**63)
    sizes = only(docs, "doc_id", "text", "source").select(
        "doc_id", "source", key.alias("key"), word_count(F.col("text")).alias("size"), place.alias("place")
    ).checkpoint()
    plan = targets(sizes).checkpoint()
    # A row per source. Joined by shuffle, a large source would meet in one task; that is left to the case of very many sources.
    plan = F.broadcast(plan) if plan.count() <= MOST_BROADCAST else plan
    rows = sizes.drop("source").join(plan, "key")
    bucket = F.floor(F.col("place") * F.ceil(F.sqrt("n_docs")))
    rows = rows.withColumn("bucket", bucket)
    sums = rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("key", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(sums, ["key", "bucket"]).withColumn("middle", F.col("earlier") + F.sum("size").over(within) - F.col("size") / 2)
    copies = F.when(F.col("size") > 0, F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("copies", F.greatest(copies, F.lit(0)).cast("int"))
    copy_due = lambda k: due((F.col("middle") + k * F.col("source_size")) / F.col("target"), F.col("slope"))
    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), copy_due))
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )


def in_training_order(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: one row per copy, range-sorted by training time.

    Rows that share an id are taken alike; a row with a null id is not taken.
    """
    taken = assign_positions(docs).groupBy("doc_id").agg(F.explode(F.max("positions")).alias("_position"))
    return docs.join(taken, "doc_id").orderBy("_position", "doc_id").select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, in the order of their first use; those not taken come last."""
    mixed = assign_positions(read_table(spark, data_dir, "documents"))
    return mixed.withColumn("position", F.get("positions", F.lit(0))).orderBy(F.col("position").asc_nulls_last(), "doc_id")
