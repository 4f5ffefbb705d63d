"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.literals import constant
from keyflow.llm.documents import unused_name
from keyflow.llm.words import WORD_PATTERN
from keyflow.operators.ordering import with_row_id
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import materialize, save, tidy

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every row of ``documents``, unchanged, as often as ``plan_mix`` says."""
    row, copy = unused_name(), unused_name()
    packed = documents.select("doc_id", "text", "source", F.struct("*").alias(row))
    planned = plan_mix(packed, weights, budget, max_rate, seed)
    return planned.select(
        row, F.explode(F.array_repeat(F.lit(0), "copies")).alias(copy)
    ).select(f"{row}.*")


@tidy
def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with their ``size`` in words, their source's ``source_size`` and ``target``, and ``copies``.

    The sources share ``budget`` times the size of the corpus by weight. None is repeated more than ``max_rate``
    times; what it cannot take goes to the others, again by weight. ``weights`` maps sources to weights (0 for the
    rest), or is dealt in turn to the sources in code point order, the null source last.

    With ``rate = target / source_size``, a document is taken ``floor(rate)`` times, and once more with a probability
    of the fraction. A hash of ``seed``, ``doc_id`` and ``text`` decides, so reruns and repeated rows agree.

    A null text has size 0, null is a source like any other, and a source without words is not taken. A text is
    taken whole however long it is, and no rows give none. Input columns named like the added ones are replaced.
    """
    size = _size()
    key = unused_name()
    plan = unused_name()
    targets = source_targets(documents, weights, budget, max_rate)
    lookup = targets.select(
        F.struct("source").alias(key), F.struct("source_size", "target").alias(plan)
    )
    joined = skew_join(documents.withColumn(key, F.struct("source")), lookup, key)

    source_size = F.col(plan)["source_size"]
    target = F.col(plan)["target"]
    rate = F.coalesce(F.try_divide(target, source_size), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )
    copies = F.floor(rate).cast("int") + (draw < rate - F.floor(rate)).cast("int")
    added = {
        "size": size,
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }
    return joined.withColumns(added).drop(key, plan)


@tidy
def source_targets(
    documents: DataFrame, weights: Weights, budget: float = 1.0, max_rate: float = 2.0
) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` as in ``plan_mix``, for any number of sources."""
    if (
        not weights
        or min(
            budget,
            max_rate,
            *(weights.values() if isinstance(weights, Mapping) else weights),
        )
        < 0
    ):
        raise ValueError(
            "A mix needs weights, and neither they nor its budget and rate may be negative"
        )
    sizes = save(
        documents.groupBy("source").agg(F.sum(_size()).alias("source_size")),
        words=F.sum("source_size"),
    )
    sources = _weighted(sizes.rows, weights)
    words = budget * (sizes.measured["words"] or 0)
    weight = F.col("weight")
    most = F.col("source_size") * max_rate

    # The words per unit of weight only rise from pass to pass, until no further source is full.
    share, previous = 0.0, -1.0
    while share > previous:
        full = weight * share >= most
        taken, open_weight = sources.agg(
            F.sum(F.when(full, most)), F.sum(F.when(~full, weight))
        ).first()
        previous = share
        share = (words - (taken or 0)) / open_weight if open_weight else share
    return materialize(
        sources.withColumn("target", F.least(weight * previous, most).cast("double"))
    )


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _weighted(sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named = constant(
            {name: value for name, value in weights.items() if name is not None},
            "map<string, double>",
        )
        weight = F.when(F.col("source").isNull(), weights.get(None, 0.0)).otherwise(
            named[F.col("source")]
        )
        return sizes.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_row_id(sizes, [F.asc_nulls_last("source")], "rank")
    in_turn = constant(list(weights), "array<double>")[F.col("rank") % len(weights)]
    return ranked.withColumn("weight", in_turn).drop("rank")
