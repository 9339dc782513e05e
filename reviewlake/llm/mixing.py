"""Mixing sources to target weights.

Every document gets a random key from its content. Within a source, documents
are taken in key order until the source's budget of words is used up; a budget
above the source's size repeats the whole source first. Budgets follow the
weights, and no source is repeated more often than allowed: what it can't take
is shared out among the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.joins import sized
from reviewlake.llm.prefix_sums import add_sums_before, cell_offsets
from reviewlake.llm.text import count_words, read_documents
from reviewlake.session import reliable_checkpoint

#: Weights dealt to the sources in the order of their names, over and over.
WEIGHTS = (1, 2, 3)
#: How often a source may be repeated at most.
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with each source's target.

    The targets add up to the size of all sources. A source is full when its
    share at the common level exceeds ``max_epochs`` times its size. Sources
    are walked in the order in which they fill up, so the level at which the
    rest shares what is left follows from running sums. The work on this table
    is in one task; it has one row per source.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int"))
    full = (F.col("source_size") * max_epochs).cast("double")
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, whole = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("full").over(upto), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(upto), F.lit(0))))
    found = (sizes.withColumn("weight", dealt).withColumn("full", full).withColumn("level", level)
             .withColumn("open", F.col("full") > F.col("level") * F.col("weight"))
             .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(whole)))
    return found.select("source", "source_size", F.when(F.col("open"), F.col("level") * F.col("weight"))
                        .otherwise(F.col("full")).alias("target"))


def _random_key(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def measure_takes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, source, key, size, source_size, target,
    epochs (whole repeats of its source), ``before`` (words before it in its
    source), ``rest`` (words the last, partial repeat takes) and ``taken``.

    ``taken`` cuts the last repeat at the exact budget, within a document.
    Null texts have no words; a null source is a source of its own.
    """
    slim = reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        _random_key(id_col, text_col, seed).alias("key")))
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                 .otherwise(F.lit(0))).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    # The targets travel with the cells' offsets, so documents are never shuffled by source.
    size = F.col("size")
    offsets = cell_offsets(slim, "source", "key", size).alias("o").join(
        targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).drop(F.col("t.source"))
    takes = add_sums_before(slim, offsets, "source", "key", size, ["doc_id", "size"])
    partial = F.greatest(F.lit(0), F.least(size, F.col("rest") - F.col("before")))
    return takes.withColumn("taken", (F.col("epochs") * size + partial).cast("long"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: whole documents of ``docs``, repeated as often as taken.

    The document at the end of a budget is taken if most of it lies within.
    Since documents are taken in key order, one key per source states the cut.
    """
    takes = measure_takes(docs, weights, max_epochs, seed, id_col, text_col, source_col)
    within = 2 * F.col("before") + F.col("size") <= 2 * F.col("rest")
    cuts = takes.groupBy(F.col("source").alias("_source")).agg(
        F.max(F.when(within, F.col("key"))).alias("_cut"), F.max("epochs").alias("_epochs"))
    in_cut = F.coalesce(_random_key(id_col, text_col, seed) <= F.col("_cut"), F.lit(False)).cast("int")
    return (docs.join(sized(cuts), F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("_times", (F.col("_epochs") + in_cut).cast("int"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times"))))
            .select(*[docs[c] for c in docs.columns]))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return measure_takes(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")
