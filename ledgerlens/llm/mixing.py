"""Mixing text sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. A budget larger than the source first takes
every document in whole passes (epochs); the rest is drawn by the
Efraimidis-Spirakis method: a document with weight w gets the key -ln(u) / w for
a uniform u, and the documents with the smallest keys are taken until their
sizes fill the budget. u is a hash of the document, so reruns agree.

The document at which a budget is full is found by radix selection: sizes are
summed per range of keys, the range that crosses the budget is split again, and
so on down to a single key. No task ever sorts a source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import word_count

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2

# Keys are below 512 (a weight is at least 0.1) and become integers of 48 bits, selected 12 bits at a time.
MIN_QUALITY = 0.1
_KEY_SCALE = float(1 << 39)
_DIGIT_SHIFTS = (36, 24, 12, 0)


def quality_weight(text: Column, size: Column) -> Column:
    """A weight from 0.1 to 1: 1 for words of 3 to 9 characters on average, less the further from it.

    Text without words weighs 0.1.
    """
    per_word = F.length(text) / size
    distance = F.greatest(3 - per_word, per_word - 9, F.lit(0.0))
    return F.when(size > 0, F.greatest(1 / (1 + distance), F.lit(MIN_QUALITY))).otherwise(F.lit(MIN_QUALITY))


def _sampling_key(doc_id: Column, text: Column, weight: Column) -> Column:
    """The exponential key of a document as a non-negative long."""
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), doc_id, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (-F.log(uniform) / weight * _KEY_SCALE).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """One narrow row per document: doc_id, source, size in words and sampling key."""
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    weight = quality_weight(F.col("text"), F.col("size"))
    return sized.select("doc_id", "source", "size", _sampling_key(F.col("doc_id"), F.col("text"), weight).alias("key"))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Target words per source, from one row of (source, source_size) per source.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``total_share`` of all words. A target stops at ``max_epochs`` times its
    source; what is cut off goes to the other sources by weight. Sources fill up
    in the order of limit over weight, so one pass in that order finds them all.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    everything = W.partitionBy()
    filled_before = (
        W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
        .rowsBetween(W.unboundedPreceding, -1)
    )
    shared = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("words_left", F.sum("source_size").over(everything) * total_share
                    - F.coalesce(F.sum("limit").over(filled_before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(filled_before), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    )
    common_level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return shared.withColumn("common", common_level["level"]).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target"),
    )


def sampling_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole epochs and the key below which a document is taken once more."""
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cuts = targets.withColumn("epochs", epochs.cast("long")).withColumn("prefix", F.lit(0).cast("long"))
    cuts = cuts.withColumn("need", F.col("target") - F.col("epochs") * F.col("source_size"))
    keep = ["source_size", "target", "epochs", "need", "prefix"]
    for shift in _DIGIT_SHIFTS:
        state = cuts.select(F.col("source").alias("cut_source"), *keep)
        inside = F.shiftright("key", shift + 12) == F.col("prefix")
        parts = (
            rows.join(state.select("cut_source", "prefix"), F.col("source").eqNullSafe(F.col("cut_source")) & inside)
            .groupBy("source", F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("words"))
        )
        running = W.partitionBy("source").orderBy("part")
        crossing = (
            parts.withColumn("upto", F.sum("words").over(running))
            .join(state.select("cut_source", "need"), F.col("source").eqNullSafe(F.col("cut_source")))
            .where(F.col("upto") > F.col("need"))
            .groupBy("source").agg(F.min(F.struct("part", "upto", "words")).alias("first"))
            .select(F.col("source").alias("part_source"), "first")
        )
        cuts = stored(state.join(crossing, F.col("cut_source").eqNullSafe(F.col("part_source")), "left").select(
            F.col("cut_source").alias("source"), "source_size", "target", "epochs",
            (F.col("need") - F.coalesce(F.col("first.upto") - F.col("first.words"), F.lit(0))).alias("need"),
            F.coalesce("first.part", F.lit(0)).alias("prefix"),
            F.coalesce("first.words", F.lit(0)).alias("words"),
        ), "mix-cuts")
    # The last key, with all documents that share it, is taken when that brings the total nearer to the target.
    nearer = (F.col("need") * 2 > F.col("words")).cast("long")
    return cuts.select("source", "source_size", "target", "epochs", (F.col("prefix") + nearer).alias("cut"))


def _with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts = cuts.withColumnRenamed("source", "cut_source")
    return rows.join(cuts, rows["source"].eqNullSafe(cuts["cut_source"])).withColumn(
        "copies", F.when(F.col("size") > 0, F.col("epochs") + (F.col("key") < F.col("cut")).cast("long")).otherwise(F.lit(0))
    )


def _cuts(rows: DataFrame) -> DataFrame:
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sampling_cuts(rows, stored(source_targets(sizes), "mix-targets"))


def mix_plan(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns
    one row per input row: doc_id, size, source_size, target (of its source) and
    taken (size times the copies in the mix). Documents without words take 0.
    Null is a source of its own. Rows equal in doc_id and text share a key and
    are taken together. An empty table gives an empty result.
    """
    rows = stored(measured(docs), "mix-sizes")
    return _with_copies(rows, _cuts(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it, with their own columns."""
    rows = stored(measured(docs), "mix-sizes")
    cuts = _cuts(rows)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", "doc_id", "text")
    sized = whole.withColumn("size", word_count(F.col("text")))
    weight = quality_weight(F.col("text"), F.col("size"))
    keyed = sized.select("row", "source", "size", _sampling_key(F.col("doc_id"), F.col("text"), weight).alias("key"))
    taken = _with_copies(keyed, cuts).where("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1L, copies)"))).select("row.*")
