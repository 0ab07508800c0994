"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget. The source is repeated for as many full epochs as fit, and the remainder is sampled
in order of the key ``-ln(u) / quality``, which favours high-quality documents (Efraimidis and Spirakis, "Weighted
random sampling with a reservoir", 2006). ``u`` is a hash of the document, so sampling is deterministic across
reruns and task retries.

Running totals over both sources and documents are range-partitioned, so neither a heavily skewed source nor
millions of sources end up in a single task. Only built-in functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermill.llm.expressions import WORD_PATTERN, text_or_empty
from ledgermill.operators.running import running_totals
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize, materialize_with_row_id

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mix.

    Attributes:
        weights: a mapping from source to weight, where unlisted sources get 0; or a sequence of weights assigned
            round-robin to the sources, sorted by name in code point order with nulls last.
        scale: the size of the mix as a multiple of the corpus size.
        max_epochs: the maximum number of passes over a source. Any shortfall is redistributed to the other sources
            in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and no weight, scale or number of epochs may be negative"
            )

    def weight_of(self, source: Column, rank: Column) -> Column:
        """Return the weight of ``source``, given its one-based ``rank`` in name order."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        return lit([float(weight) for weight in self.weights])[
            ((rank - 1) % len(self.weights)).cast("int")
        ]


def prose_ratio() -> Column:
    """Return a simple quality weight: the squared fraction of ``text`` characters that are letters or whitespace."""
    non_prose_count = regexp_count(text_or_empty(), lit(r"[^\p{L}\s]"))
    return (1 - try_divide(non_prose_count, length("text"))) ** 2


def plan_mix(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs``, which needs ``doc_id``, ``text`` and ``source``.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (the total words in those copies). Documents are never split, so a source
    misses its target by at most half a document. ``quality`` is an expression on ``docs`` and defaults to
    `prose_ratio`; null, NaN and non-positive values are treated as `MIN_QUALITY`.

    Words are counted without truncation. Text that is null or has no words has size 0 and is never sampled. Null is
    treated as a separate source. Null ids and duplicate rows are treated like any other document; ties on the
    sampling key are broken by id. Other columns are ignored, and empty input returns no rows.
    """
    return _plan_copies(
        materialize_with_row_id(
            docs.select(*_sampling_columns(mixture, quality)), "row"
        ),
        mixture,
    ).drop("row")


def mix_documents(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, each repeated by its `plan_mix` copy count."""
    materialized = materialize_with_row_id(
        docs.select(struct("*").alias("doc"), *_sampling_columns(mixture, quality)),
        "row",
    )
    copy_counts = (
        _plan_copies(materialized.drop("doc"), mixture)
        .filter("copies > 0")
        .select("row", "copies")
    )
    sampled = materialized.select("row", "doc").join(copy_counts, "row")
    return sampled.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def _sampling_columns(mixture: Mixture, quality: Column | None) -> list[Column]:
    hash_bits = shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "text"), 12)
    uniform = (hash_bits + 0.5) / float(1 << 52)
    weight = nanvl(
        (prose_ratio() if quality is None else quality).cast("double"), lit(0.0)
    )
    sampling_key = -log(uniform) / greatest(weight, lit(MIN_QUALITY))
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return [
        col("doc_id"),
        col("source"),
        word_count.alias("size"),
        sampling_key.alias("key"),
    ]


def _plan_copies(doc_stats: DataFrame, mixture: Mixture) -> DataFrame:
    sort_keys = [asc_nulls_last("source"), "key", "doc_id", "size", "row"]
    cumulative = running_totals(doc_stats, sort_keys, through=col("size"))
    with_targets = skew_join(
        cumulative, _source_targets(doc_stats, mixture), "source", null_safe=True
    )

    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    midpoint = col("through") - col("source_start") - col("size") / 2
    in_partial_epoch = midpoint <= col("target") - full_epochs * col("source_size")
    copies = when(
        col("size") > 0, full_epochs + in_partial_epoch.cast("long")
    ).otherwise(0)
    plan = with_targets.select(
        "row",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def _source_targets(doc_stats: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``source_start`` (total words in preceding sources)."""
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(
        source_sizes,
        [asc_nulls_last("source")],
        number=lit(1),
        through=col("source_size"),
    )
    sources = materialize(
        ranked.select(
            "source",
            "source_size",
            (col("through") - col("source_size")).alias("source_start"),
            mixture.weight_of(col("source"), col("number")).alias("weight"),
            (col("source_size") * mixture.max_epochs).alias("cap"),
        )
    )
    target = least(
        col("cap").cast("double"),
        col("weight") * _solve_words_per_weight(sources, mixture.scale),
    )
    return materialize(
        sources.select("source", "source_size", "source_start", target.alias("target"))
    )


def _solve_words_per_weight(sources: DataFrame, scale: float) -> float:
    """Find the words per unit weight at which the capped source allocations sum to the budget (water-filling).

    Sources saturate in order of ``cap / weight``. Capping any prefix of that order and splitting the remaining
    budget among the other sources gives a lower bound on the true level. The bound is exact for the correct prefix,
    so the result is the maximum over all prefixes.
    """
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not corpus_size or not total_weight:
        return 0.0
    cap, weight = col("cap"), col("weight")
    cumulative = running_totals(
        sources.filter(weight > 0), [cap / weight, "source"], caps=cap, weights=weight
    )
    level = try_divide(
        scale * corpus_size - (col("caps") - cap),
        total_weight - (col("weights") - weight),
    )
    return cumulative.agg(F.max(level)).first()[0]
