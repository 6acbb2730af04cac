"""Mixing sources to target weights by temperature, realised as permuted blocks within token budgets.

A source with the share p of all tokens gets a weight in proportion to p ** exponent:
exponent 1 keeps the natural mix, 0 weighs all sources alike.  The exponent is found by
bisection: the flattest mix whose sources repeat no more than ``max_repeats`` times, or
the mix nearest the natural one that reaches ``min_entropy``.  Only sums over the sources
come back to the driver, one row a step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import fitted_table
from ..operators.ranking import prefix_sums
from ..session import checkpoint, written_table
from .tokens import text_sizes

STEPS = 24
#: Blocks of a source at least, so that a part of an epoch comes close to its budget.
MIN_BLOCKS = 64


@dataclass(frozen=True)
class Mix:
    """Per source (source, tokens, share, weight, budget); the exponent that made the weights."""

    sources: DataFrame
    exponent: float


def _measures(shares: DataFrame, exponent: float) -> tuple[float, float, float, float]:
    """Sum of powered shares, entropy in nats, and the smallest and largest weight per token before scaling."""
    powered = F.pow("share", F.lit(exponent))
    row = shares.agg(F.sum(powered), F.sum(powered * F.log("share")), F.min(powered / F.col("share")), F.max(powered / F.col("share"))).first()
    total = row[0]
    # log(w) = exponent * log(p) - log(total)
    return total, math.log(total) - exponent * row[1] / total, row[2] / total, row[3] / total


def temperature_mix(tokens: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None, budget: int | None = None) -> Mix:
    """Weights and budgets for a table of (source, tokens).

    Give one of ``max_repeats`` (at least 1) and ``min_entropy`` (a share of the largest
    possible, 0 to 1).  Without a ``budget`` the total is the smallest that uses every
    source whole at least once.  Sources without tokens get no share.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    summed = tokens.where("tokens > 0").groupBy("source").agg(F.sum("tokens").alias("tokens"))
    summed = checkpoint(summed)
    total, count = summed.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    shares = summed.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    if not count:
        return Mix(shares.withColumns({"weight": F.lit(0.0), "budget": F.lit(0).cast("long")}), 1.0)

    def flat_enough(exponent: float) -> bool:
        _, entropy, least, most = _measures(shares, exponent)
        if min_entropy is not None:
            return entropy >= min_entropy * math.log(count) - 1e-9
        return most * (budget / total if budget else 1 / least) > max_repeats + 1e-9

    # flat_enough holds for small exponents; for repeats it means "too flat", so the bound lies just above.
    low, high = 0.0, 1.0
    if min_entropy is not None and flat_enough(1.0):
        low = 1.0
    elif max_repeats is not None and not flat_enough(0.0):
        high = 0.0
    else:
        for _ in range(STEPS):
            middle = (low + high) / 2
            low, high = (middle, high) if flat_enough(middle) else (low, middle)
    exponent = low if min_entropy is not None else high
    scale, _, least, _ = _measures(shares, exponent)
    size = budget or total / least
    weight = F.pow("share", F.lit(exponent)) / F.lit(scale)
    # A rounding below one token must not cost a source its last block.
    return Mix(shares.withColumn("weight", weight).withColumn("budget", F.ceil(F.round(F.col("weight") * F.lit(float(size)), 3)).cast("long")), exponent)


def mixed(documents: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None, budget: int | None = None,
          block_tokens: int = 100_000, seed: int = 1) -> DataFrame:
    """The rows of ``documents`` in the target mix, with epoch, block and slot.

    A source's documents fall into blocks of about ``block_tokens`` tokens by a hash; each
    pass over the source (epoch) takes its blocks in a new permutation until the budget is
    met, and a started block is used whole.  ``slot``, from 0 to 1, is the block's place in
    its source's budget, so reading by slot interleaves the sources at their weights.

    Needs doc_id, text and source.  A null source is a source of its own; null and blank
    texts count as one token, so they are kept; repeated rows are mixed each; an empty table
    gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    h = F.xxhash64(F.lit(seed), "doc_id")
    # Texts are read for their sizes once; all sums come from the sizes.
    sizes = text_sizes(documents.select(name.alias("source"), h.alias("h"), "text"), ["source", "h"])
    sizes = written_table(sizes.select("source", "h", F.greatest("n_tokens", F.lit(1)).alias("tokens")), "text-sizes")
    mix = temperature_mix(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, min_entropy, budget)
    # Few sources and blocks are sent to the rows; rows of a large source then stay where they are.
    sources = fitted_table(mix.sources.select("source", "budget", F.col("tokens").alias("held"), F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(MIN_BLOCKS)).alias("n_blocks")), "mixed-sources")
    placed = lambda rows: rows.join(sources.select("source", "n_blocks"), "source").withColumn("block", F.pmod("h", "n_blocks"))
    blocks = placed(sizes).groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).join(sources, "source")
    epochs = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("budget") - 1) / F.col("held")))))
    order = ["epoch", F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"]
    taken = prefix_sums(epochs, order, {"end": F.col("tokens")}, ["source"])
    taken = taken.withColumn("start", F.col("end") - F.col("tokens")).where("start < budget")
    slots = fitted_table(taken.select("source", "block", "epoch", (F.col("start") / F.col("budget")).alias("slot")), "mixed-blocks")
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), name.alias("source"), h.alias("h"))
    return placed(keyed).join(slots, ["source", "block"]).select("row", "epoch", "block", "slot")
