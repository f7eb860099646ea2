"""Weighted source mixing by hash-threshold sampling, implemented with DataFrame functions only.

A source's target is met by repeating all its documents for a whole number of epochs, plus one more
copy of those whose hash is below a threshold. The threshold is found without sorting: word counts are
summed by source and hash bucket, and only the bucket containing the target is split into finer buckets.

All budgets use the same hashes, so their thresholds are nested: a smaller mix is a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn, saved, scratch, create_local_df, written

_DRAW_BITS, _BUCKET_BITS = 60, 10
_QUOTA_KEY = ("source_key", "share")

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFn = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFn:
    """Assign weights by source name. The key None matches documents with a null source."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = F.asc_nulls_last("source")
        partition_id = F.spark_partition_id()
        sorted_sources = sources.repartitionByRange(sort_order).sortWithinPartitions(
            sort_order
        )
        sorted_sources = saved(
            sorted_sources.withColumns(
                {"part": partition_id, "number": F.monotonically_increasing_id()}
            )
        )
        partition_stats = sorted(
            sorted_sources.groupBy("part").agg(F.min("number"), F.count("*")).collect()
        )
        start_ranks = accumulate(
            (row_count for _, _, row_count in partition_stats), initial=0
        )
        offsets = [
            (partition_id, rank - min_id)
            for (partition_id, min_id, _), rank in zip(
                partition_stats, start_ranks, strict=False
            )
        ]
        offsets = create_local_df(
            sources.sparkSession, offsets, {"part": "int", "shift": "bigint"}
        )
        weight_index = ((F.col("number") + F.col("shift")) % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
        return sorted_sources.join(F.broadcast(offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan holding the corpus's document `sizes` and each mix's per-source `quotas`."""

    sizes: DataFrame
    quotas: Lookup
    shares: Sequence[float]
    seed: int

    def allotments(self) -> DataFrame:
        """Return a row per document and `share` with its `size`, its source's size and `target`, and the `copies` sampled."""
        joined = self.quotas.onto(self.sizes)
        return joined.select(
            "doc_id",
            "source",
            "share",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def mix(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the documents sampled for `share` with all their columns, one row per `epoch` (1-based)."""
        if share not in self.shares:
            raise ValueError(
                f"the plan is for the shares {self.shares}, not for {share}"
            )
        keyed_docs = docs.drop("epoch").select(
            _source_key(), _sampling_hash(self.seed), F.struct("*").alias("document")
        )
        return (
            self.quotas.onto(keyed_docs)
            .filter((F.col("share") == share) & (_copy_count() > 0))
            .select(
                "document.*",
                F.explode(F.sequence(F.lit(1), _copy_count())).alias("epoch"),
            )
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes whose budgets are the given `shares` of the total word count of `text`.

    Each budget is allocated to the sources by weight. A target is capped at `max_epochs` times its
    source's size; the excess is redistributed by weight to sources with spare capacity. Documents are
    never split, so each source ends up within half a document of its target.

    Null is treated as a regular source, and a null text has no words. A source with no words or no positive
    weight contributes nothing. Rows with the same `doc_id` and `text` all count and are sampled together.
    """
    if not shares or min(shares) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs shares that are not negative, and at least one epoch"
        )
    sizes = written(
        docs.select(
            "doc_id",
            "source",
            _source_key(),
            _sampling_hash(seed),
            word_count().alias("size"),
        )
    )
    with scratch(docs.sparkSession) as persist:
        sources = persist(
            weight_fn(
                sizes.groupBy("source", "source_key").agg(
                    F.sum("size").alias("source_size")
                )
            )
        )
        num_quotas, total_words = sources.agg(
            F.count("*"), F.sum("source_size")
        ).first()
        targets = [
            F.struct(
                F.lit(float(share)).alias("share"),
                _target_word_count(sources, share * (total_words or 0), max_epochs),
            )
            for share in set(shares)
        ]
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        quotas = sources.select(
            "source_key", "source_size", F.inline(F.array(*targets))
        ).withColumn("epochs", full_epochs)
        remainders = quotas.select(
            *_QUOTA_KEY,
            (F.col("target") - F.col("epochs") * F.col("source_size")).alias("need"),
        )
        num_quotas *= len(targets)
        quotas = written(
            quotas.join(
                _compute_sampling_thresholds(sizes, remainders, num_quotas, persist),
                list(_QUOTA_KEY),
                "left",
            )
        )
    return MixPlan(
        sizes, Lookup(quotas, ["source_key"], at_most=num_quotas), tuple(shares), seed
    )


def _source_key() -> Column:
    return F.xxhash64("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    ).alias("draw")


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)


def _target_word_count(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target by water-filling: scale up the weights until the uncapped sources fill the budget."""
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(scale * weight, capacity).alias("target")
        scale = next_scale


def _compute_sampling_thresholds(
    sizes: DataFrame, remainders: DataFrame, max_quotas: int, persist: PersistFn
) -> DataFrame:
    """For each of at most `max_quotas` quotas, find the hash `threshold` whose sample is closest to `need` words."""
    low = F.col("low")
    high = F.col("high")
    remaining = F.col("need")
    bucket_words = F.col("words")
    preceding_words = (
        F.sum(bucket_words).over(Window.partitionBy(*_QUOTA_KEY).orderBy(low))
        - bucket_words
    )
    unresolved = remainders.filter(remaining > 0).withColumns(
        {"low": F.lit(0), "high": F.lit(2**_DRAW_BITS)}
    )
    resolved = []
    for shift in reversed(range(0, _DRAW_BITS, _BUCKET_BITS)):
        boundary_buckets = persist(
            Lookup(unresolved, ["source_key"], at_most=max_quotas)
            .onto(sizes.select("source_key", "draw", "size"))
            .filter(F.col("draw").between(low, high))
            .groupBy(
                *_QUOTA_KEY, remaining, F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("need", remaining - preceding_words)
            .filter((remaining >= 0) & (remaining < bucket_words))
        )
        resolved.append(boundary_buckets.filter(low == high))
        unresolved = boundary_buckets.filter(low < high).select(
            *_QUOTA_KEY, remaining, low, high
        )
        if unresolved.isEmpty():
            break
    threshold = low + (2 * remaining >= bucket_words).cast("bigint")
    return reduce(DataFrame.union, resolved).select(
        *_QUOTA_KEY, threshold.alias("threshold")
    )
