"""Mixing sources to target weights by a low-discrepancy schedule, in built-in functions only.

Each source's documents are shuffled, once per epoch, into a stream that is cut into blocks of equally many
tokens. Slot i of the schedule gets the i-th van der Corput point, and goes to the source in whose share of the
cumulative weights that point lies. A source's k-th slot then takes its k-th block. Any stretch of the schedule
has each source in its right proportion to within a few blocks, so training can stop anywhere.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wayside.llm.corpus import null_to_empty, text_hash
from wayside.operators.joins import lookup_join, union_all
from wayside.operators.running import with_running_aggregates
from wayside.sources.scratch import checkpoint_as_table

LEVEL_BITS = 8


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    `documents` has a row per input row: `row_id`, `doc_id`, `text_hash`, `source`, `size`, `source_size` and
    `target`. `schedule` says what to read in which order: by `slot` and then `position`, the `n_tokens` tokens
    from `first_token` on of the document `row_id` (also given by `doc_id` and `source`), in its pass `epoch`.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """The `documents`, each with the number of its tokens that the mix takes, repeats counted: `taken`."""
        totals = self.schedule.groupBy("row_id").agg(F.sum("n_tokens").alias("taken"))
        return self.documents.join(totals, "row_id", "left").withColumn(
            "taken", zeroifnull("taken")
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """The rows that the mix was planned for, with all their columns, once for every pass that takes them.

        Texts stay whole. The one pass in which a source's target is reached counts if it takes at least half.
        """
        identity = ["doc_id", "text_hash", "source"]
        passes = self.schedule.groupBy("row_id", "epoch").agg(
            F.sum("n_tokens").alias("taken")
        )
        is_mostly_taken = 2 * col("taken") >= col("size")
        counted = (
            self.documents.join(passes, "row_id", "left")
            .groupBy(struct(*identity).alias("identity"))
            .agg(
                count_if(is_mostly_taken).alias("passes"),
                count_distinct("row_id").alias("twins"),
            )
        )
        wanted = checkpoint_as_table(counted.filter(col("passes") > 0))
        rows = docs.select(
            struct("doc_id", text_hash("text").alias("text_hash"), "source").alias(
                "identity"
            ),
            struct("*").alias("row"),
        )
        single = rows.join(wanted.filter(col("twins") == 1), "identity")
        twinned = (
            rows.join(wanted.filter(col("twins") > 1), "identity")
            .groupBy("identity", "passes", "twins")
            .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        )
        chosen = (
            single
            if wanted.filter(col("twins") > 1).isEmpty()
            else single.unionByName(twinned)
        )
        return chosen.select("row", explode(sequence(lit(1), "passes"))).select("row.*")


def word_count(text: Column | str) -> Column:
    """The number of runs of anything but ASCII white space. A null text has none."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) by `weights` (`source`, `weight`). A token is a word.

    The sources share `total_share` times the corpus's size by weight. No target exceeds `max_epochs` times its
    source's size; the excess goes to the others, again by weight. Each source gives exactly its target, rounded
    to a whole token, and no document is read more than `max_epochs` times. Reruns with one seed agree.

    A null source is a source like any other. One without a positive weight gets the target 0, and one that is
    listed twice the sum of its weights. Null and blank texts have size 0 and are never taken. Repeated rows and
    rows without an id are documents of their own. Other columns are ignored, and no rows give an empty mix.
    """
    if total_share < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "The total must not be negative, and there must be at least one epoch and one token a block."
        )
    # Wrapped in a struct, a null source equals itself in joins.
    source = struct("source").alias("source")
    sizes = checkpoint_as_table(
        docs.select(
            "doc_id",
            text_hash("text").alias("text_hash"),
            source,
            word_count("text").alias("size"),
        ).withColumn("row_id", monotonically_increasing_id())
    )
    weighted = checkpoint_as_table(
        union_all(
            [
                sizes.select("source", "size"),
                weights.filter(col("weight") > 0).select(source, "weight"),
            ]
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            zeroifnull(F.sum("weight")).cast("double").alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    sources = checkpoint_as_table(
        _with_block_ranges(
            _with_token_targets(weighted, total_share, max_epochs), block_tokens
        )
    )
    documents = lookup_join(sizes, sources, "source", "row_id")
    pieces = _pack_blocks(documents, max_epochs, block_tokens, seed).join(
        _assign_slots(sources), ["first_point", "block"]
    )
    return MixPlan(
        documents.select(
            "row_id",
            "doc_id",
            "text_hash",
            "source.source",
            "size",
            "source_size",
            "target",
        ),
        pieces.select(
            "slot",
            "position",
            "row_id",
            "doc_id",
            "source.source",
            "epoch",
            "first_token",
            "n_tokens",
        ),
    )


def _with_token_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Raise the tokens per unit of weight until the sources that are not full take all that the full ones cannot."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_full = cap <= level * weight
        left = total_share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_full, cap))
        )
        raised = sources.agg(try_divide(left, F.sum(when(~is_full, weight)))).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), level * weight)
            )
        level = raised


def _with_block_ranges(sources: DataFrame, block_tokens: int) -> DataFrame:
    """The cumulative weights in blocks: a source owns `n_blocks` points from its `first_point` on."""
    counted = sources.withColumn("quota", F.round("target").cast("long")).withColumns(
        dict.fromkeys(["n_blocks", "first_point"], ceil(col("quota") / block_tokens))
    )
    summed = with_running_aggregates(
        counted,
        [],
        _prefix_blocks(xxhash64("source"), 64, 1),
        ["source"],
        {"first_point": F.sum},
    )
    return summed.withColumn("first_point", col("first_point") - col("n_blocks"))


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Each `slot` with its source, known by its `first_point`, and its rank among that source's slots: `block`.

    The first 2^m van der Corput points are the multiples of 2^-m, each once. With one of them to a block, every
    source gets exactly as many slots as it has blocks. Points beyond the last block leave gaps in the numbering.
    """
    n_points = sources.agg(F.sum("n_blocks")).first()[0] or 0
    bits = max(n_points - 1, 1).bit_length()
    mirrored = (
        shiftleft(shiftright("slot", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", sum(mirrored))
    )
    starts = sources.filter(col("n_blocks") > 0).select(
        "first_point", col("first_point").alias("point")
    )
    n_levels = (bits - 1) // LEVEL_BITS
    owned = with_running_aggregates(
        union_all([starts, points.filter(col("point") < n_points)]),
        [],
        _prefix_blocks(col("point"), LEVEL_BITS * (n_levels + 1), n_levels),
        ["point", "slot"],
        {"first_point": F.max},
    )
    slots = checkpoint_as_table(
        owned.filter(col("slot").isNotNull()).select("slot", "first_point")
    )
    slot_levels = _prefix_blocks(col("slot"), LEVEL_BITS * (n_levels + 1), n_levels)
    ranked = with_running_aggregates(
        slots.withColumn("rank", lit(1)),
        ["first_point"],
        slot_levels,
        ["slot"],
        {"rank": F.sum},
    )
    return ranked.select("slot", "first_point", (col("rank") - 1).alias("block"))


def _pack_blocks(
    documents: DataFrame, max_epochs: int, block_tokens: int, seed: int
) -> DataFrame:
    """The pieces of documents in each `block` of each source's shuffled stream, up to the source's quota."""
    passes = checkpoint_as_table(
        documents.filter(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("epoch_start", col("epoch") * col("source_size"))
        .filter(col("epoch_start") < col("quota"))
        .withColumn("turn", xxhash64("doc_id", "text_hash", "epoch", lit(seed)))
        .select(
            "first_point",
            "source",
            "quota",
            "epoch",
            "epoch_start",
            "turn",
            "row_id",
            "doc_id",
            "size",
        )
    )
    # The turns are uniform, so their leading bits cut even the largest source into pieces of a few hundred rows.
    levels = _prefix_blocks(
        col("turn"), 64, max(passes.count().bit_length() - 3, 0) // LEVEL_BITS
    )
    streamed = with_running_aggregates(
        passes.withColumn("end", col("size")),
        ["first_point", "epoch"],
        levels,
        ["turn", "row_id"],
        {"end": F.sum},
    )
    start = col("epoch_start") + col("end") - col("size")
    stop = least(col("epoch_start") + col("end"), "quota")
    blocks = sequence(floor(start / block_tokens), floor((stop - 1) / block_tokens))
    block_start = col("block") * block_tokens
    first = greatest(start, block_start)
    return (
        streamed.filter(start < stop)
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "position": first - block_start,
                "first_token": first - start,
                "n_tokens": least(stop, block_start + block_tokens) - first,
            }
        )
    )


def _prefix_blocks(number: Column, bits: int, n_levels: int) -> list[Column]:
    """Ever longer prefixes of a number of so many bits, as blocks for `running`."""
    return [
        shiftright(number, bits - LEVEL_BITS * level)
        for level in range(1, n_levels + 1)
    ]
