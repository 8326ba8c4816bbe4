"""How document filters interact: what each one removes in every order in which they can run.

A document's failures are the bits of one small number, so all orders follow from the number of documents
per combination of bits, of which there are few however large the corpus is. Exact repeats need other
documents: an existential self-join on the text's hash, the text itself and a smaller id marks them. Its
ids are united with those of the other failures and of the labels, and added up by document.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import sieved

#: Copies of one text that a single task compares.
ROWS_PER_TASK = 10_000
FILTERS = "ABCDE"
_REPEAT, _GOOD, _TOXIC = 16, 32, 64


def own_failures(text: Column) -> Column:
    """Bits of the conditions that a text fails by itself. A (1): under 200 words. B (2): under half of the
    words are different. C (4): over 3 % of the characters are capitals A-Z. D (8): has one of ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) < 200, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 2).otherwise(0),
    )[0] + (
        F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )


def repeats(docs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``doc_id`` of the rows of ``docs`` (doc_id, text) whose text a row with a smaller id has too.

    Only texts whose hash occurs twice are shuffled, but for chance hits of a bit map. The other side of the join
    holds each text once, with its smallest id. A text with more than ``rows_per_task`` copies is dealt
    to several tasks; there are at most rows / ``rows_per_task`` such texts, so their hashes are broadcast."""
    rows = docs.withColumn("key", F.xxhash64("text"))
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = sieved(rows, copies)
    shares = F.broadcast(copies.where(F.col("n") > rows_per_task).select("key", F.ceil(F.col("n") / rows_per_task).cast("int").alias("shares")))
    of = F.coalesce("shares", F.lit(1))
    later = rows.join(shares, "key", "left").withColumn("share", F.pmod(F.xxhash64("doc_id"), of).cast("int"))
    first = rows.groupBy("key", "text").agg(F.min("doc_id").alias("first")).join(shares, "key", "left")
    first = first.withColumn("share", F.explode(F.sequence(F.lit(0), of - 1)))
    same = [later[c] == first[c] for c in ("key", "share", "text")]
    return later.join(first.hint("merge"), [*same, first["first"] < later["doc_id"]], "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their lang) and combination of failures and labels (``bits``)."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    own = rows.select("doc_id", "part", own_failures(F.col("text")).alias("bits"))
    label = F.when(F.col("quality") == 1, _GOOD).otherwise(0) + F.when(F.col("toxic") == 1, _TOXIC).otherwise(0)
    marks = repeats(rows.select("doc_id", "text")).select("doc_id", F.lit(_REPEAT).alias("bits"))
    marks = marks.unionByName(labels.select(F.col("doc_id").cast("long").alias("doc_id"), label.alias("bits")).where("bits > 0"))
    known = own.where("doc_id is not null").unionByName(marks.where("doc_id is not null"), allowMissingColumns=True)
    by_doc = known.groupBy("doc_id").agg(F.min("part").alias("part"), F.bit_or("bits").alias("bits")).where("part is not null")
    unknown = own.where("doc_id is null")
    return by_doc.unionByName(unknown).groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n"))


def _orders() -> list[tuple[str, int, int, int]]:
    """Every order of the filters by steps: the step's filter and those before it, as bits."""
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [
        ("".join(order), i + 1, bit[name], sum(bit[b] for b in order[:i]))
        for order in permutations(FILTERS) for i, name in enumerate(order)
    ]


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter keeps and removes at every step of all 120 orders, by ``part`` (lang; NULL: empty).

    Columns: part, filter_order, step, kept, removed, redundant (fails here, but removed before),
    unique_fails (fails nothing else), good_lost and toxic_lost (removed here with that label), and shapley
    (what the filter removes, summed over all orders). The conditions are those of ``own_failures``, and E:
    equal to the text of a smaller doc_id. NULL text counts as empty. Rows that share a doc_id are one document
    with the failures of all, in the first of their parts. Rows without a doc_id count one by one, have no labels
    and never fail E. An empty table gives no rows."""
    orders = _orders()
    steps = sorted({(bit, before) for _, _, bit, before in orders})
    step = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in steps]))
    rows = failure_counts(docs, labels).select("part", "bits", "n", step.alias("at")).select("part", "bits", "n", "at.*")

    bits, bit, before = F.col("bits"), F.col("bit"), F.col("before")
    fails, gone = bits.bitwiseAND(bit) != 0, bits.bitwiseAND(before) != 0
    total = lambda which, name: F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)
    sums = rows.groupBy("part", "bit", "before").agg(
        total(~fails & ~gone, "kept"), total(fails & ~gone, "removed"), total(fails & gone, "redundant"),
        total(bits.bitwiseAND(F.lit((1 << len(FILTERS)) - 1)) == bit, "unique_fails"),
        total(fails & ~gone & (bits.bitwiseAND(F.lit(_GOOD)) != 0), "good_lost"),
        total(fails & ~gone & (bits.bitwiseAND(F.lit(_TOXIC)) != 0), "toxic_lost"),
    )
    # So many orders have exactly these filters before the step's own.
    ways = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(FILTERS) - 1 - k)) for k in range(len(FILTERS))]), F.bit_count("before") + 1)
    sums = sums.withColumn("shapley", F.sum(F.col("removed") * ways).over(Window.partitionBy("part", "bit")))
    table = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, bit int, before int")
    return sums.join(F.broadcast(table), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
