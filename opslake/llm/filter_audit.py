"""How document filters interact: what each removes in every order, and its fair share of the removals.

Four filters judge a document by its own text and one by all others: a text that a
document with a smaller id holds too is a copy.  Copies are found by an existential
self-join: a left-semi join on the text's hash, the exact text and the smaller id.
The ids it keeps are united with those that fail the other filters, and documents are
counted per part and combination of failed filters.  Every order of the filters is
then worked out from these counts alone, so no text is read twice for it.

Defined results: a null text counts as empty, which fails only the filter of short
texts and, from the second on, that of copies.  A null source is the part ''.  Rows that
repeat a ``doc_id`` each count; none of them is a copy of another.  A null ``doc_id`` has
no label and is never a copy.  An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.staging import stage
from opslake.operators.tagging import checked_broadcast

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FEW_WORDS = 200
COPIES = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """The filters on a text alone, by letter; TRUE where it fails."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < FEW_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, text, ...) whose text a row with a smaller ``doc_id`` holds too.

    Only texts whose hash occurs more than once are shuffled.  Each text's smallest id is
    aggregated before the shuffle and written, so that Spark can split the rows of a text
    with very many copies over several tasks of the join.
    """
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    again = stage(hashed.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    copies = hashed.join(checked_broadcast(again, F.lit(8)), "hash", "left_semi")
    first = stage(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "first-copies").alias("f")
    same = (F.col("c.hash") == F.col("f.hash")) & (F.col("c.text") == F.col("f.text"))
    return copies.alias("c").join(first, same & (F.col("f.first") < F.col("c.doc_id")), "left_semi")


def failed_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents per part and combination of failed filters.

    ``failed`` has bit 0 for filter A, bit 1 for B and so on.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    filters = text_filters(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    key = ["doc_id", "part", F.xxhash64("text").alias("hash")]
    alone = texts.select(*key, bits.alias("failed"), F.lit(1).alias("rows"))
    copies = later_copies(texts).select(*key, F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("rows"))
    of_document = alone.unionByName(copies).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return of_document.join(marked, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("documents"), F.sum(F.coalesce("good", F.lit(0)) * F.col("rows")).alias("good"),
        F.sum(F.coalesce("toxic", F.lit(0)) * F.col("rows")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part.

    One row per ``part, filter_order, step`` with the numbers of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``: those that the filter removes, summed over all orders.
    """
    names = "".join(text_filters(F.col("text"))) + COPIES
    orders = ["".join(order) for order in permutations(names)]
    fails = {name: F.col("failed").bitwiseAND(1 << i) != 0 for i, name in enumerate(names)}
    never = len(names) + 1
    removed_at = F.least(*[F.when(fails[n], F.instr("filter_order", n)).otherwise(never) for n in names], F.lit(never))
    place = F.instr(F.lit(names), F.substring("filter_order", F.col("step"), F.lit(1)))

    steps = (failed_combinations(docs, labels)
             .withColumn("filter_order", F.explode(F.split(F.lit(" ".join(orders)), " ")))
             .withColumn("removed_at", removed_at)
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("place", place).withColumn("bit", F.expr("shiftleft(1, place - 1)")))
    own, here = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("removed_at") == F.col("step")

    def total(condition: Column, count: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    # Of all orders, a document that fails k filters is removed by each of them in one k-th.
    share = F.lit(len(orders)) / F.bit_count("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("removed_at") > F.col("step")).alias("kept"),
        total(here).alias("removed"),
        total(own & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(own, F.col("documents") * share).otherwise(0)).cast("long").alias("shapley"))
