"""How document filters interact: what each removes in every order, and its
fair share by the potential of the removal game."""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import stored, text_or_empty
from sensorium.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = 120  # of five filters
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = "[#$%&*|]"
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text, which must not be null, is too short (A), repetitive (B),
    shouting (C) or holds markup signs (D)."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def failure_masks(docs: DataFrame, part: str = "source") -> DataFrame:
    """(doc_id, part, mask) for every row of `docs`: bit k of mask is set if the
    row fails filter k of FILTERS. E fails where a smaller doc_id has the same
    text. Null texts count as empty, a null part as an empty string; a row
    without doc_id never fails E and makes no other row fail it. Rows that share
    a doc_id aren't copies of each other.

    Texts are read once; copies are found by their digests, of which only those
    that occur under several ids are joined back.
    """
    text = text_or_empty()
    failures = text_failures(text)
    mask = sum((F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in failures.items()), F.lit(0))
    facts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                               mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter_facts")
    copies = stored(facts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("digest", "first"), "filter_copies")
    copied = F.when(F.col("first") < F.col("doc_id"), 1 << FILTERS.index("E")).otherwise(0)
    return facts.join(copies, "digest", "left").select("doc_id", "part", (F.col("mask") + copied).alias("mask"))


def removal_games(masks: DataFrame) -> DataFrame:
    """One row per part: its number of documents, and for the coalition of
    filters S the documents that S removes at element S of `removed`, those of
    them with `good` at S of `good_lost`, with `toxic` at S of `toxic_lost`.

    `masks` has part, mask, good and toxic (0 or 1). Rows are counted by mask
    first, so a part of any size comes down to 32 rows at most.
    """
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"),
                                               F.sum("toxic").alias("toxic"))
    coalitions = F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))
    hit = F.col("mask").bitwiseAND(F.col("coalition")) != 0
    lost = counts.withColumn("coalition", F.explode(coalitions)).groupBy("part", "coalition").agg(
        F.sum("n").alias("documents"),
        *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")])
    ordered = F.array_sort(F.collect_list(F.struct("coalition", "documents", "n", "good", "toxic")))
    return lost.groupBy("part").agg(ordered.alias("game")).select(
        "part", F.element_at("game.documents", 1).alias("documents"), F.col("game.n").alias("removed"),
        F.col("game.good").alias("good_lost"), F.col("game.toxic").alias("toxic_lost"))


def potentials(removed: Column) -> Column:
    """The potential of every coalition, times ORDERS to stay whole.

    P(S) is v(S) plus the potentials of S without each of its members, divided
    by its size. Leaving a member out gives a smaller number, so one pass over
    the coalitions in order finds all they need.
    """
    def with_next(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(F.lit(1 << k)) != 0,
                              F.get(known, coalition.bitwiseAND(F.lit(~(1 << k))))).otherwise(0)
                       for k in range(len(FILTERS))), F.lit(0).cast("long"))
        total = F.get(removed, coalition) * ORDERS + smaller
        return F.concat(known, F.array((total / F.bit_count(coalition)).cast("long")))

    later = F.sequence(F.lit(1), F.lit((1 << len(FILTERS)) - 1))
    return F.aggregate(later, F.array(F.lit(0).cast("long")), with_next)


def audit(masks: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: the documents kept after
    the step, removed by it, failing its filter but removed before (redundant),
    failing no other filter (unique_fails), removed though good or as toxic, and
    the filter's removals summed over all orders (shapley): its Shapley value
    times their number. A part without documents has no rows."""
    everyone = (1 << len(FILTERS)) - 1
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << FILTERS.index(order[k]),
              "before": sum(1 << FILTERS.index(f) for f in order[:k])}
             for order in permutations(FILTERS) for k in range(len(order))]
    schedule = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    own, before = F.col("own"), F.col("before")

    def here(game: str) -> Column:
        return F.get(game, before + own) - F.get(game, before)

    return (removal_games(masks).withColumn("potential", potentials(F.col("removed")))
            .select("*", F.inline(schedule)).select(
                "part", "filter_order", "step",
                (F.col("documents") - F.get("removed", before + own)).alias("kept"),
                here("removed").alias("removed"),
                (F.get("removed", own) - here("removed")).alias("redundant"),
                (F.get("removed", F.lit(everyone)) - F.get("removed", everyone - own)).alias("unique_fails"),
                here("good_lost").alias("good_lost"), here("toxic_lost").alias("toxic_lost"),
                (F.get("potential", F.lit(everyone)) - F.get("potential", everyone - own)).alias("shapley")))


def with_labels(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """`masks` with good and toxic as 0 or 1, 0 where there is no label. Of
    several labels for one id, any that says so counts."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    return masks.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents by their source, to choose filters and their
    order by what they cost in good documents."""
    masks = failure_masks(read_table(spark, tables_dir, "documents"))
    return audit(with_labels(masks, read_table(spark, tables_dir, "labels")))
