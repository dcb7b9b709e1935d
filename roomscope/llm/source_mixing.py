"""Mix document sources by temperature.

A source's share of the tokens is raised to an exponent between 0 and 1, which
lifts small sources.  The exponent is found by bisection: the lowest one, so
the most even mixture, that repeats no source more often than allowed, or the
one whose weights have a wanted entropy.

The weights are then realised in passes over each source.  A source's documents
lie in blocks; a pass is a permutation of these blocks, and the last pass ends
with the block that uses up the source's budget.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.token_files import token_count

# No source is passed more often than this.
MAX_REPEATS = 2.0
# Blocks per source; a budget is met to within one of them.
BLOCKS = 1024


def mixing_weights(tokens: dict, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> dict:
    """Each source's weight, given its tokens; the weights add up to one.

    ``entropy`` in nats, when given, replaces the limit on repetition; a value
    that no exponent reaches gives the nearest end.  Sources without tokens
    have the weight zero.
    """
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items() if n > 0}

    def weights(exponent: float) -> dict:
        raised = {s: p ** exponent for s, p in shares.items()}
        return {s: r / math.fsum(raised.values()) for s, r in raised.items()}

    def too_even(exponent: float) -> bool:
        w = weights(exponent)
        if entropy is not None:
            return -math.fsum(x * math.log(x) for x in w.values()) > entropy
        repeats = [w[s] / shares[s] for s in shares]
        return max(repeats) > max_repeats * min(repeats)

    low, high = 0.0, 1.0
    if shares and too_even(low):
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if too_even(middle) else (low, middle)
        low = high
    found = weights(low) if shares else {}
    return {s: found.get(s, 0.0) for s in tokens}


def _passes(blocks: dict[int, int], budget: float, seed: str) -> list[tuple[int, int, float, float]]:
    """The use of one source's blocks, in passes: for each the pass, the block, and
    where it starts and how far it reaches, in parts of all that is taken."""
    taken = []
    held, passed = sorted(blocks), 0
    while budget > 0.5 and held:
        order = held[:]
        random.Random(f"{seed}/{passed}").shuffle(order)
        for block in order:
            if budget <= blocks[block] / 2:  # the nearer end to the budget
                budget = 0
                break
            taken.append((passed, block))
            budget -= blocks[block]
        passed += 1
    total, before, uses = sum(blocks[block] for _, block in taken), 0, []
    for number, block in taken:
        uses.append((number, block, before / total, blocks[block] / total))
        before += blocks[block]
    return uses


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has: one for four bytes, and one at least."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1))


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``docs`` as often as the mixture takes each row, with three more columns:
    ``mix_weight`` of its source, ``mix_pass`` from 0, and ``mix_position``,
    by which sorting gives the order of training.

    ``tokens`` is a row's number of tokens, by default estimated from its bytes.
    ``budget`` is the mixture's number of tokens.  By default it is the
    smallest that passes every source at least once, so no row is left out.
    A null source is a source of its own, and null or empty texts have one token.
    Repeated rows are rows of their own.  Columns of ``docs`` with the names of
    the new ones are replaced.  Only totals per source and block come to the
    driver.
    """
    docs = docs.drop("mix_weight", "mix_pass", "mix_position")
    text_hash = F.xxhash64("doc_id", "text")
    block = F.pmod(text_hash, F.lit(BLOCKS)).cast("int")
    count = token_estimate(F.col("text")) if tokens is None else F.greatest(tokens, F.lit(1))
    sizes: dict = defaultdict(dict)
    for row in (docs.select("source", block.alias("block"), count.alias("n")).groupBy("source", "block").agg(F.sum("n").alias("n"))
                .orderBy("source", "block").collect()):
        sizes[row["source"]][row["block"]] = row["n"]
    totals = {source: sum(blocks.values()) for source, blocks in sizes.items()}
    weights = mixing_weights(totals, max_repeats, entropy)
    whole = budget if budget is not None else max((totals[s] / w for s, w in weights.items() if w), default=0)
    uses = [(source, [(weights[source], *use) for use in _passes(blocks, whole * weights[source], f"{seed}/{source}")])
            for source, blocks in sizes.items()]
    # Joined by source and block, so that a large source is many keys.
    places = docs.sparkSession.createDataFrame(
        uses, "its_source string, uses array<struct<mix_weight:double,mix_pass:int,its_block:int,start:double,reach:double>>"
    ).select("its_source", F.inline("uses"))
    # The row's own columns stay packed, so that none clashes with these.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "source", block.alias("block"), text_hash.alias("hash"))
    placed = rows.join(places, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("block") == F.col("its_block")))
    within = F.pmod(F.xxhash64("hash", "mix_pass", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return placed.select(
        "row.*", "mix_weight", "mix_pass", (F.col("start") + F.col("reach") * within).alias("mix_position"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents' training order: every use of a document, with its
    source's weight, the pass and the position."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, tokens=token_count(F.col("text"))).select("doc_id", "source", "mix_weight", "mix_pass", "mix_position")
