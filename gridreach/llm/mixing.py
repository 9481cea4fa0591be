"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source first contributes as many full epochs as fit in its target. For the remainder, each document gets an
exponentially distributed sampling key divided by its quality weight, and documents are selected in key order until the
word target is met. This reduces to one cutoff key per source, so the texts are never sorted or shuffled by key.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridreach.llm.frames import hash_to_uniform, unique_column_name
from gridreach.operators.joins import broadcast_if_small, join_lookup
from gridreach.session import checkpoint, apply_tuning_defaults

_WORD = r"[^\x20\x09-\x0D]+"
# Runs of characters that are common in markup, tables and spam but rare in prose.
_SYMBOLS = r"[#$%&*<=>@\\^_{|}~]+"
_MIN_QUALITY = 0.01
_FULL_QUALITY_WORDS = 50


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, its ``copies``, and ``taken``.

    A budget of ``budget_ratio`` times the total word count is allocated to the sources by weight. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. ``weights`` is either
    a mapping by source name, where unlisted sources get nothing, or a sequence assigned round-robin to the sources in
    code point order, nulls last. The words ``taken`` from a source are within half a document of its target.
    ``quality`` is a document's sampling weight in the partial epoch; nulls and values below 0.01 are treated as 0.01.
    The default penalises very short and symbol-heavy texts.

    A null source is treated like any other source. Null or blank texts have size 0, and a source with no words gets no
    budget. Texts are never truncated. The random draw depends only on ``seed``, ``doc_id`` and ``text``, including
    nulls, so it is deterministic. Rows with equal sampling keys, such as duplicates, are counted separately but
    selected or skipped together.
    """
    sized_docs = docs.withColumn(
        size_col := unique_column_name(docs, "words"), word_count()
    )
    weight = F.nanvl(
        (_prose_quality(F.col(size_col)) if quality is None else quality).cast(
            "double"
        ),
        F.lit(0.0),
    )
    sampling_key = -F.log(hash_to_uniform("doc_id", "text", F.lit(seed))) / F.greatest(
        weight, F.lit(_MIN_QUALITY)
    )
    keyed_docs = sized_docs.withColumn(
        key_col := unique_column_name(sized_docs, "key"), sampling_key
    )

    apply_tuning_defaults(docs.sparkSession)
    doc_keys = checkpoint(
        keyed_docs.select("source", size_col, key_col).toDF("source", "size", "key")
    )
    sources = checkpoint(
        _with_targets(_weighted_sources(doc_keys, weights), budget_ratio, max_epochs)
    )
    plans = checkpoint(_compute_cutoffs(doc_keys, sources))

    plan_col = unique_column_name(keyed_docs, "plan")
    plan = F.col(plan_col)
    copies = plan["epochs"] + F.coalesce(
        F.col(key_col) <= plan["cut_off"], F.lit(False)
    ).cast("int")
    output_cols = {
        "size": F.col(size_col),
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * F.col(size_col),
    }
    lookup = broadcast_if_small(plans.select(F.struct("*").alias(plan_col)))
    return (
        keyed_docs.join(lookup, F.col("source").eqNullSafe(plan["source"]))
        .withColumns(output_cols)
        .drop(size_col, key_col, plan_col)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of :func:`mix_sources` ``copies`` times, numbered by ``epoch``."""
    return mixed.withColumn(
        "epoch", F.explode(F.slice(F.sequence(F.lit(0), "copies"), 2, F.col("copies")))
    )


def _prose_quality(num_words: Column) -> Column:
    symbols_per_word = F.regexp_count("text", F.lit(_SYMBOLS)) / F.greatest(
        num_words, F.lit(1)
    )
    return F.least(num_words / _FULL_QUALITY_WORDS, F.lit(1.0)) / (
        1 + 10 * symbols_per_word
    )


def _weighted_sources(
    doc_keys: DataFrame, weights: Sequence[float] | Mapping[str, float]
) -> DataFrame:
    """Compute each source's size and weight, and the cumulative word count of the sources sorted before it."""
    sizes = doc_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = _with_prefix_sums(
        sizes,
        [F.asc_nulls_last("source")],
        place=F.lit(1),
        source_start=F.col("source_size"),
    )
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *chain.from_iterable(
                (F.lit(name), F.lit(float(w))) for name, w in weights.items()
            )
        )
        return ranked.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(0.0))
        )
    return ranked.withColumn(
        "weight", F.lit([float(w) for w in weights])[F.col("place") % len(weights)]
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source limits, using non-iterative water-filling.

    Sources saturate in order of limit / weight. Assuming all sources before a given one are saturated, the remaining
    budget gives a candidate level in words per unit of weight. The true level is the maximum of these candidates.
    """
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = _with_prefix_sums(
        sources.filter(weight > 0),
        [limit / weight, F.col("place")],
        full=limit,
        spent=weight,
    )
    levels = F.try_divide(
        budget_ratio * (total_words or 0) - F.col("full"),
        F.lit(total_weight) - F.col("spent"),
    )
    target = F.least(limit, weight * (cumulative.agg(F.max(levels)).first()[0] or 0.0))
    epochs = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    ).cast("int")
    return sources.select(
        "source",
        "source_size",
        "source_start",
        target.alias("target"),
        epochs.alias("epochs"),
    )


def _compute_cutoffs(doc_keys: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the largest sampling key in each source's partial epoch. A document is included if over half of it fits."""
    cumulative = _with_prefix_sums(
        doc_keys, [F.asc_nulls_last("source"), F.col("key")], before=F.col("size")
    )
    within_target = F.expr(
        "before - source_start + size / 2 < target - epochs * source_size"
    )
    per_source = join_lookup(cumulative, sources, ["source"]).groupBy(
        "source", "source_size", "target", "epochs"
    )
    return per_source.agg(F.max(F.when(within_target, F.col("key"))).alias("cut_off"))


def _with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each value. Range partitions are summed separately to avoid a hot partition."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    # Safe to broadcast: there is only one row per partition.
    offsets = F.broadcast(
        totals.withColumns(
            {name: F.sum(name).over(preceding_ranges) for name in values}
        )
    )
    prefix_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    return partitioned.join(offsets, "range").withColumns(prefix_sums).drop("range")
