"""A training mix of sources at target weights, as a low-discrepancy schedule.

Slot ``i`` of the schedule takes the point ``i * golden ratio mod 1`` and maps it
through the sources' cumulative shares, so that every stretch of the schedule
holds each source close to its share.  The k-th slot of a source takes the k-th
of the equal blocks of words into which its shuffled documents, laid end to end
and repeated as needed, are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.llm.common import WHITE_SPACE, same_document, small_side, split_words, stage

_GOLDEN = 0.6180339887498949
#: Ranges of slots, and of shuffled documents, whose sums are taken first.
_SLOT_RANGE, _SHUFFLE_BITS = 1 << 14, 12
_SHARE_BINS = 4096


def source_targets(sized: DataFrame, weights: tuple[int, ...], amount: float, most: float) -> DataFrame:
    """``source, source_no, source_size, target`` in words for each source of ``sized``.

    Sources in code point order, null last, take the weights in turn and share
    ``amount`` times all words.  No target exceeds ``most`` times its source's
    size; what that frees is shared by weight among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # one row a source: few enough for windows over the whole table
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)).cast("double")
    sources = sources.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(most))})
    # sources reach their caps in this order as the level (words per unit of weight) rises
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = sources.withColumn("level", (total * F.lit(float(amount)) - capped) / open_weight)
    reached = F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("reached", reached).select(
        "source", "source_no", "source_size", F.coalesce(F.least("cap", F.col("reached") * F.col("weight")), "cap").alias("target"))


def _running(df: DataFrame, by: list[str], part: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same ``by``.

    ``part`` splits each group into consecutive ranges.  These are summed first,
    so no task has to walk through a whole group.
    """
    ranges = df.groupBy(*by, part).agg(F.sum(value).alias("in_range"))
    ranges = ranges.select(*by, part, (F.sum("in_range").over(Window.partitionBy(*by).orderBy(part)) - F.col("in_range")).alias("base"))
    inside = F.sum(value).over(Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - value
    return df.withColumn("inside", inside).join(ranges, [*by, part]).withColumn("before", F.col("base") + F.col("inside")).drop("base", "inside")


def schedule(spark: SparkSession, shares: DataFrame, slots: int) -> DataFrame:
    """``slot, source_no, turn``: the source of each slot and how many slots it had before.

    ``shares`` has ``source_no`` and ``target``.  Sources with a target that is
    too small to get a slot have one at the end.
    """
    order = Window.orderBy("source_no")
    shares = shares.where("target > 0").select("source_no", (F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())).alias("high"))
    shares = shares.withColumn("low", F.lag("high", 1, 0.0).over(order)).withColumn("high", F.when(
        F.lead("high").over(order).isNull(), 2.0).otherwise(F.col("high")))
    bins = shares.withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("low") * _SHARE_BINS), F.least(F.floor(F.col("high") * _SHARE_BINS), F.lit(_SHARE_BINS - 1)))))
    # the slot number is cut in two so that no digits of the point are lost
    point = (F.floor(F.col("slot") / (1 << 20)) * ((1 << 20) * _GOLDEN % 1) % 1 + F.col("slot") % (1 << 20) * _GOLDEN) % 1
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point).withColumn("bin", F.floor(F.col("point") * _SHARE_BINS))
    drawn = points.join(bins, "bin").where("point >= low AND point < high").select("slot", "source_no")
    late = shares.join(drawn, "source_no", "left_anti").select((F.lit(slots) + F.col("source_no")).alias("slot"), "source_no")
    drawn = drawn.unionByName(late).withColumn("range", F.floor(F.col("slot") / _SLOT_RANGE))
    return _running(drawn, ["source_no"], "range", ["slot"], F.lit(1)).select("slot", "source_no", F.col("before").alias("turn"))


def mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), amount: float = 1.5, most: float = 2.0,
            block_words: int = 4096, seed: int = 0) -> DataFrame:
    """Which words of which document each slot of the mix holds.

    Returns ``doc_id, text_key, source, size, source_size, target, row, slot,
    first_word, n_words``: a row for each piece of a document in a slot, in reading
    order by ``slot, row, first_word``.  ``row`` tells apart the rows of a source.
    A document the mix leaves out has one row without a slot.  Every source gives
    its target to the word, and no document is taken more than ``most`` times,
    rounded up.  The same rows and seed give the same mix.  Null and empty texts
    have no words; a null source is a source; repeated rows are separate documents;
    other columns are ignored.
    """
    spark = docs.sparkSession
    sized = stage(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", F.size(split_words(F.col("text"))).cast("long").alias("size")), "sized")
    targets = stage(source_targets(sized, weights, amount, most), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = stage(schedule(spark, targets, int(total // block_words) + 1), "slots")
    counts = slots.groupBy("source_no").agg(F.count("*").alias("n_slots"))
    quota = F.floor("target")
    plan = small_side(targets.join(counts, "source_no", "left").select(
        "*", quota.alias("quota"), F.greatest(F.lit(1), F.ceil(quota / F.col("n_slots"))).alias("block")).drop("n_slots"))
    shuffled = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    shuffled = shuffled.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key")).withColumn(
        "range", F.shiftrightunsigned("draw", 64 - _SHUFFLE_BITS))
    laid = _running(shuffled, ["source_no"], "range", ["draw", "doc_id", "text_key"], F.col("size")).withColumnRenamed("before", "row")
    # a source's documents are read again from the first until its quota is full
    rounds = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("quota") / F.greatest("source_size", F.lit(1))).cast("int") - 1))
    read = laid.select("*", F.explode_outer(F.flatten(F.transform(rounds, _pieces))).alias("piece"))
    placed = read.withColumn("turn", F.col("piece.turn")).join(slots, ["source_no", "turn"], "left")
    return placed.select("doc_id", "text_key", "source", "size", "source_size", "target", "row", "slot", "piece.first_word", "piece.n_words")


def _pieces(again: Column) -> Column:
    """The parts of a document that its source's blocks take in one reading of the source."""
    block = F.col("block")
    start = F.col("row") + again * F.col("source_size")
    end = F.least(start + F.col("size"), F.col("quota"))

    def part(turn: Column) -> Column:
        at = F.greatest(start, turn * block)
        return F.struct(turn.alias("turn"), (at - start).alias("first_word"), (F.least(end, (turn + 1) * block) - at).alias("n_words"))

    div = lambda words: F.floor(words / block)
    return F.transform(F.when(end > start, F.sequence(div(start), div(end - 1))).otherwise(F.array().cast("array<bigint>")), part)


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Add ``text`` to the pieces of a mix of ``docs``: the words with the white space after each."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").dropDuplicates(["doc_id", "text_key"])
    used = mix.where("slot IS NOT NULL")
    words = F.split(F.regexp_replace("text", f"^{WHITE_SPACE}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), ""))
    return used.join(texts, same_document(used, texts)).select(*(used[c] for c in used.columns), text.alias("text"))
