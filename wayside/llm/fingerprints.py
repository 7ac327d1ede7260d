"""Document fingerprints by improved consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of terms, each weighted by how often it occurs. For every slot of the fingerprint, each term
draws r and c from Gamma(2, 1) and b from Uniform(0, 1) by hashing, and with its weight w computes

    t = floor(ln(w) / r + b)        a = c * exp(-r * (t - b + 1))

The slot takes the term with the least a. Two texts then agree in a slot with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.

The draws are arranged to be cheap. From exponential e1 and e2 and a uniform u, let c = e1 + e2, v = e1 / c,
r = -ln(u * v) and b = -ln(u) / r. These have exactly the required joint distribution, and a = e1 * (u * v)^t.
A term that occurs once has t = 0, so it is ranked by the hash behind e1 without any logarithm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expm1,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wayside.llm.corpus import null_to_empty, text_hash

HEX_DIGITS_PER_SLOT = 4
SAMPLE_BITS = 44
ALL_SLOTS = -1

# The least a of a bag is exponential with its total weight as the rate, so it exceeds this many times its mean in
# one slot of 10^13. Since a >= e1 * u / w, most draws can be seen to be that large without a logarithm.
SAMPLE_PRUNING_THRESHOLD = 30.0


def fingerprint_documents(
    docs: DataFrame, n_slots: int = 64, term_words: int = 3
) -> DataFrame:
    """The `fingerprint` of each whole text, with its `doc_id` and `text_hash`.

    Terms are runs of `term_words` lower-cased words. A shorter text is a single term, so null, empty and blank
    texts share one fingerprint. Rows that repeat both id and text give one row, and a null id is an id like any
    other. Other columns are ignored. Terms are counted within their row, so only fingerprints are shuffled.
    """
    rows = docs.select(
        "doc_id",
        text_hash("text").alias("text_hash"),
        regexp_extract_all(lower(null_to_empty("text")), lit(r"\S+"), 0).alias("words"),
    )
    starts = sequence(lit(0), greatest(size("words") - term_words, lit(0)))
    terms = transform(
        starts, lambda start: xxhash64(F.slice("words", start + 1, term_words))
    )
    run_ends = F.filter(
        sequence(lit(1), size("terms")),
        lambda end: ~get("terms", end).eqNullSafe(get("terms", end - 1)),
    )

    def weighted(end: Column, run: Column) -> Column:
        weight = end - coalesce(get("run_ends", run - 1), lit(0))
        return struct(get("terms", end - 1).alias("term"), weight.alias("weight"))

    bags = (
        rows.withColumn("terms", sort_array(terms))
        .withColumn("run_ends", run_ends)
        .withColumn("total", size("terms"))
        .select("doc_id", "text_hash", "total", inline(transform("run_ends", weighted)))
    )
    return compute_weighted_fingerprints(
        bags, ["doc_id", "text_hash"], n_slots, "total"
    )


def compute_weighted_fingerprints(
    bags: DataFrame, keys: list[str], n_slots: int = 64, total: str | None = None
) -> DataFrame:
    """The `fingerprint` of each bag, from rows of its `keys`, a `term` and a `weight`, such as a count or tf-idf.

    Weights may be fractions, but a bag's should add up to 1 or more. Terms without a positive weight are ignored,
    and of a repeated term the largest weight counts. A fingerprint has four hexadecimal digits per slot. If
    `total` names a column with the bag's whole weight, draws that cannot win their slot are not worked out.
    """
    slots = [f"_slot_{slot}" for slot in range(n_slots)]
    least = (
        _generate_slot_samples(bags, n_slots, total)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"min({_slot_sample_sql(slot)}) AS {name}")
                for slot, name in enumerate(slots)
            )
        )
    )
    digits = (
        expr(
            f"lpad(hex({name} & {16**HEX_DIGITS_PER_SLOT - 1}), {HEX_DIGITS_PER_SLOT}, '0')"
        )
        for name in slots
    )
    return least.select(*keys, lower(concat(*digits)).alias("fingerprint"))


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of slots in which two fingerprints agree. It estimates their generalised Jaccard similarity."""
    slots = [
        regexp_extract_all(fingerprint, lit("." * HEX_DIGITS_PER_SLOT), 0)
        for fingerprint in (one, other)
    ]
    agreeing = array_remove(zip_with(*slots, lambda left, right: left == right), False)
    return size(agreeing) * HEX_DIGITS_PER_SLOT / length(one)


def _generate_slot_samples(
    bags: DataFrame, n_slots: int, total: str | None
) -> DataFrame:
    """The terms' offers for the slots, as a mapped through 1 - exp(-a) to an integer, which also identifies t.

    A weight of at least 1 has a <= e1, so one row offers e1 to `ALL_SLOTS`. Any other weight than 1 adds a row
    per `_slot` with the worked-out `_sample`.
    """
    weight, slot = col("weight"), col("_slot")
    first, second, u = (
        (expr(_hash_sample_sql(f"3 * _slot + {number}")) + 0.5) / 2**SAMPLE_BITS
        for number in range(3)
    )
    e1, e2 = -log1p(-first), -log(second)
    r = log((1 + e2 / e1) / u)
    a = e1 * exp(-r * floor(log(weight / u) / r))
    may_win = (
        lit(True)
        if total is None
        else (weight < 1)
        | (first * u * col(total) <= SAMPLE_PRUNING_THRESHOLD * weight)
    )
    slots = (
        when(weight == 1, array(lit(ALL_SLOTS)))
        .when(weight > 1, sequence(lit(ALL_SLOTS), lit(n_slots - 1)))
        .when(weight > 0, sequence(lit(0), lit(n_slots - 1)))
    )
    return (
        bags.withColumn("_slot", explode(slots))
        .filter((slot == ALL_SLOTS) | may_win)
        .withColumn(
            "_sample", when(slot != ALL_SLOTS, floor(-expm1(-a) * 2**SAMPLE_BITS))
        )
    )


def _slot_sample_sql(slot: int) -> str:
    return f"CASE _slot WHEN {ALL_SLOTS} THEN {_hash_sample_sql(str(3 * slot))} WHEN {slot} THEN _sample END"


def _hash_sample_sql(number: str) -> str:
    return f"shiftrightunsigned(xxhash64({number}, term), {64 - SAMPLE_BITS})"
