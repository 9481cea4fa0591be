"""Tests for source mixing against an iterative reference implementation."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gridreach.llm.mixing import mix_sources, explode_copies
from gridreach.session import overridden
from tests.llm.corpus import with_clashing_columns, check_and_drop_clashing_columns
from tests.support import assert_same_rows, create_dataframe, get_query_plan

SCHEMA = "doc_id bigint, text string, source string"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        targets = {source: budget_per_weight * weights[source] for source in uncapped}
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("ratio", [0.3, 1.5, 3.0])
def test_redistributes_budget_and_fills_targets_with_full_epochs_first(spark, ratio):
    rng = Random(1)
    doc_counts = {"B": 30, "a": 900, "a10": 200, "a2": 5, "é": 400, "😀": 300, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\tx y " * rng.randrange(15), source)
        for doc_id, source in enumerate(sources)
    ]
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        mixed_rows = mix_sources(
            create_dataframe(spark, SCHEMA, rows), (5, 2, 1), ratio
        ).collect()

    sizes = {
        source: sum(
            2 * text.count("w") for _, text, row_source in rows if row_source == source
        )
        for source in doc_counts
    }
    targets = reference_budget_allocation(
        sizes, dict(zip(doc_counts, [5, 2, 1] * 3)), ratio * sum(sizes.values())
    )
    assert len(mixed_rows) == len(rows)
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in mixed_rows if row.source == source
        ], target / sizes[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_samples_in_proportion_to_quality_regardless_of_partitioning(spark):
    docs_df = create_dataframe(
        spark, SCHEMA, [(doc_id, "word", "only") for doc_id in range(6000)]
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.25)
    mixed_df = mix_sources(docs_df, [1], 0.1, quality=quality)
    sample_counts = Counter(
        row.doc_id % 2 for row in explode_copies(mixed_df).collect()
    )
    assert sample_counts.total() == 600 and 3 < sample_counts[0] / sample_counts[1] < 5
    assert_same_rows(
        mix_sources(docs_df.repartition(5), [1], 0.1, quality=quality), mixed_df
    )
    assert not any(
        operator in get_query_plan(mixed_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Exchange hashpartitioning")
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = create_dataframe(
        spark, SCHEMA, [(1, "a b", "books"), (2, "c d", "spam"), (3, "e f", None)]
    )
    mixed_df = explode_copies(mix_sources(docs_df, {"books": 1}, max_epochs=3))
    assert_same_rows(mixed_df.select("doc_id", "epoch"), [(1, 1), (1, 2), (1, 3)])


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "blank"),
        (2, " \n", "blank"),
        (3, "long " * 200_000, "long"),
    ]
    rows += [(4, "same row", "twice")] * 2
    mixed_rows = check_and_drop_clashing_columns(
        mix_sources(
            with_clashing_columns(create_dataframe(spark, SCHEMA, rows)), [1], 1.0
        )
    )
    expected = [
        (None, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 200_000, 200_000),
        (4, 2, 4),
        (4, 2, 4),
    ]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["taken"]) for row in mixed_rows], expected
    )


def test_empty_input(spark):
    assert mix_sources(create_dataframe(spark, SCHEMA, []), [1]).collect() == []
