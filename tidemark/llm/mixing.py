"""Mixes sources to temperature weights by repeating and cutting permuted documents.

A source with share p of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps the
natural mix, 0 makes all sources equal. The exponent is found by bisection, as low as a limit on
repetition allows or where the weights reach a target entropy. Each source then contributes whole
epochs, every one in its own random order of documents, and a last epoch that ends where the
source's budget does. That end is found block by block from token totals, so no task ever orders a
whole source. Everything runs as built-in functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import stored

#: About a token per four bytes of text.
TOKENS = "coalesce(ceil(octet_length(text) / 4), 0L)"
BLOCK_TOKENS = 1_000_000
_PLACES = float(2 ** 53)


def place(doc_id: Column, epoch: Column) -> Column:
    """A document's place in the random order of an epoch, evenly spread over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, epoch.cast("long")), 11) / F.lit(_PLACES)


def fit_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None,
                 budget_tokens: int | None = None) -> tuple[float, float]:
    """The exponent, and the budget in tokens, for the token totals of sources (column ``tokens``).

    ``max_repeats`` asks for the most even weights that repeat no source more often than that;
    ``entropy`` for weights of that entropy in nats. Where a target can't be met, the nearest end of
    [0, 1] is returned. Without ``budget_tokens`` the budget just suffices to use every document once.
    Each pass over the sources settles four steps of the bisection.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return 1.0, 0.0
    share = sources.where("tokens > 0").select((F.col("tokens") / total).alias("p"))

    def measure(exponents: list[float]) -> list[tuple[float, float]]:
        """For each exponent: whether the target allows going lower (as a signed gap), and the budget."""
        row = share.agg(*[F.struct(F.sum(F.pow("p", F.lit(t))), F.sum(F.pow("p", F.lit(t)) * F.log("p")),
                                   F.min(F.pow("p", F.lit(t - 1))), F.max(F.pow("p", F.lit(t - 1)))) for t in exponents]).first()
        found = []
        for t, (weight, logs, fewest, most) in zip(exponents, row):
            budget = budget_tokens or total * weight / fewest
            repeats = most * budget / (weight * total)
            spread = log(weight) - t * logs / weight
            found.append((max_repeats - repeats if entropy is None else entropy - spread, budget))
        return found

    low, high = 0.0, 1.0
    gap, budget = measure([low])[0]
    if gap >= 0:
        return low, budget
    for _ in range(6):
        inner = [low + (high - low) * i / 16 for i in range(1, 16)]
        allowed = [t for t, (gap, _) in zip(inner, measure(inner)) if gap >= 0]
        high = min(allowed, default=high)
        low = max([t for t in inner if t < high], default=low)
    return high, measure([high])[0][1]


def source_epochs(docs: DataFrame, source: str = "source", doc_id: str = "doc_id", tokens: str = TOKENS,
                  block_tokens: int = BLOCK_TOKENS, **target) -> DataFrame:
    """One row per source: source, tokens, weight, whole epochs, and ``cut``, the end of the last epoch in [0, 1).

    Documents of the last epoch are used up to the one that reaches the budget. A null source is one
    of its own; a source without tokens is used once.
    """
    sizes = docs.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), F.expr(tokens).alias("tokens"))
    sizes = stored(sizes, "document-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    exponent, budget = fit_exponent(totals, **target)
    total, weights = totals.where("tokens > 0").agg(
        F.sum("tokens"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent)))).first()
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / F.lit(weights or 1.0))
    # A source used exactly n times must not lose its last document to rounding.
    repeats = F.round(F.coalesce(weight * budget / F.col("tokens"), F.lit(1.0)), 9)
    planned = totals.select("source", "tokens", F.coalesce(weight, F.lit(0.0)).alias("weight"),
                            F.floor(repeats).cast("int").alias("epochs"),
                            ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"),
                            F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)).alias("n_blocks"))
    planned = stored(planned, "source-plan")

    placed = (sizes.join(planned.where("rest > 0").withColumnRenamed("tokens", "all_tokens")
                         .withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("source", "tokens", "rest", place(F.col("doc_id"), F.col("epochs")).alias("place"), "n_blocks")
              .withColumn("block", F.floor(F.col("place") * F.col("n_blocks"))))
    placed = stored(placed, "last-epoch")
    blocks = placed.groupBy("source", "rest", "block").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    last = (blocks.withColumn("before", before).where("before < rest and before + tokens >= rest")
            .select(F.col("source").alias("of"), F.col("block").alias("last_block"), "before"))
    inside = placed.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("last_block")))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("place")) + F.col("before")
    cuts = (inside.withColumn("running", running).where("running >= rest")
            .groupBy(F.col("source").alias("of")).agg(F.min("place").alias("cut")))
    return stored(planned.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "tokens", "weight", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut")),
                  "source-epochs")


def mix_sources(docs: DataFrame, plan: DataFrame, source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Repeat the documents as planned by ``source_epochs``, adding ``epoch`` and ``position``.

    Ordering by ``position`` (0 to 1) interleaves the sources at their weights from start to end.
    Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("epoch", "position")]
    per_source = plan.select(F.struct("source", "epochs", "cut").alias("_plan"))
    joined = docs.select(*names).join(per_source, F.col(source).eqNullSafe(F.col("_plan.source")))
    repeated = joined.select(*names, "_plan", F.explode(F.sequence(F.lit(0), F.col("_plan.epochs"))).alias("epoch"))
    spot = place(F.col(doc_id), F.col("epoch"))
    length = F.col("_plan.epochs") + F.greatest(F.col("_plan.cut"), F.lit(0.0))
    return (repeated.where((F.col("epoch") < F.col("_plan.epochs")) | (spot <= F.col("_plan.cut")))
            .select(*names, "epoch", F.least(F.lit(1.0), (F.col("epoch") + spot) / length).alias("position")))
