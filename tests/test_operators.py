"""Tests for the generic DataFrame operators, checked against plain Python on synthetic rows."""

import math
from collections import Counter
from itertools import groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridreach.operators import (
    cleaning,
    columns,
    combine,
    joins,
    pivot,
    profile,
    ranking,
    sampling,
    sequences,
)
from gridreach.operators.quantiles import (
    GRAND_TOTAL_COLUMN,
    group_medians,
    group_quantiles,
    spread_for_counting,
)
from gridreach.operators.rank_search import search_quantiles
from gridreach.session import overridden
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_query_plan,
    collect_sorted_rows,
)


def test_standard_and_negative_preserving_cleaning_rules(spark):
    inputs = ["n.a.", "-", "N/A", "-3.5", "7", "+1.5e2", "nan", "7d"]
    raw_df = create_dataframe(
        spark,
        "source_file string, new_measure string, nr_mode_x string",
        [(text,) * 3 for text in inputs],
    )
    expected_standard = [None, None, None, None, 7.0, 150.0, math.nan, None]
    assert_same_rows(
        cleaning.clean_standard(raw_df),
        zip(inputs, expected_standard, expected_standard),
    )
    expected_signed = [None, None, None, -3.5, 7.0, None, None, None]
    assert_same_rows(
        cleaning.clean_keeping_negatives(raw_df),
        zip(inputs, expected_signed, [None] * 3 + inputs[3:]),
    )


def test_columns_are_selected_by_partial_match(spark):
    df = create_dataframe(spark, "rssi_a int, b_sinr int, rsrp int", [])
    assert columns.columns_matching(df, "rssi|sinr") == ["rssi_a", "b_sinr"]


@pytest.mark.parametrize(
    "change", [{"exclude": ["missing"]}, {"rename": {"missing": "b"}}]
)
def test_excluding_or_renaming_missing_column_raises(spark, change):
    with pytest.raises(columns.MissingColumnsError, match="missing"):
        columns.exclude_and_rename(spark.range(1), **change)


def test_filter_does_not_recompute_no_pushdown_column(spark):
    filtered_df = columns.with_columns_no_pushdown(
        spark.range(9), {"root": F.cbrt("id")}
    ).filter("root > 1 AND root < 2")
    assert get_query_plan(filtered_df).count("CBRT") == 1


@pytest.mark.parametrize(
    ("kinds", "common"),
    [
        (["int", "bigint"], "bigint"),
        (["bigint", "double", "empty"], "double"),
        (["double", "string"], "string"),
        (["date", "void"], "date"),
        (["date", "int"], "string"),
        (["empty"], "string"),
    ],
)
def test_common_type(kinds, common):
    assert combine.common_type(kinds) == common


def test_union_relaxed_widens_types_and_is_case_sensitive(spark):
    first_df = create_dataframe(
        spark, "a int, b int, only_first boolean", [(1, 2, True)] * 2
    )
    second_df = create_dataframe(
        spark, "b double, a string, ONLY_FIRST int", [(2.5, "n.a.", 7)]
    )
    union_df = combine.union_relaxed([first_df, second_df])
    assert [columns.exact_name(field) for field in union_df.schema] == [
        "a",
        "b",
        "only_first",
        "ONLY_FIRST",
    ]
    assert_same_rows(union_df, [("1", 2.0, True, None)] * 2 + [("n.a.", 2.5, None, 7)])


def test_pivot_fills_missing_combinations_with_zero_and_omits_null_column(spark):
    rows = [("p", "W", 1), ("p", "W", None), ("q", "G", 2), (None, None, 3)]
    df = create_dataframe(spark, "key string, status string, id int", rows)
    dynamic_df = pivot.pivot_counts(df, ["key"], "status")
    assert dynamic_df.columns == ["key", "G", "W"]
    assert_same_rows(dynamic_df, [("p", 0, 2), ("q", 1, 0), (None, 0, 0)])
    static_df = pivot.pivot_counts(df, ["key"], "status", ["W", "unseen"], counted="id")
    assert_same_rows(static_df, [("p", 1, 0), ("q", 0, 0), (None, 0, 0)])


def test_pivot_with_too_many_values_raises_instead_of_truncating(spark):
    statuses_df = spark.range(10_001).selectExpr("string(id) AS status")
    with pytest.raises(ValueError, match="more than"):
        pivot.pivot_values(statuses_df, "status")
    with overridden(spark, columns.MAX_COLUMNS_CONF, 20_000):
        assert len(pivot.pivot_values(statuses_df, "status")) == 10_001


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_distributes_hot_key_across_partitions(spark, how):
    df = spark.range(0, 6000, 1, 12).selectExpr("IF(id % 3 = 0, NULL, id % 500) AS key")
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) AS key", "id + 1 AS value")
    expected_df = joins.join_lookup(df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_query_plan(expected_df)
    with (
        overridden(spark, joins.BROADCAST_LIMIT_CONF, 1000),
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        overridden(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = joins.join_lookup(df, lookup_df, ["key"], how)
        assert "Broadcast" not in get_query_plan(joined_df)
        assert_same_rows(joined_df, expected_df)
        rows_per_partition = Counter(
            partition_id
            for key, partition_id in joined_df.select(
                "key", F.spark_partition_id()
            ).collect()
            if key is None
        )
    assert sum(rows_per_partition.values()) == 2000
    assert len(rows_per_partition) > 2


def test_join_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="lat"):
        joins.join_keeping_keys(
            create_dataframe(spark, "a int, lat int", []),
            create_dataframe(spark, "b int, LAT int", []),
            "a",
            "b",
        )


def test_ranking_keeps_whole_rows_and_treats_null_as_a_key(spark):
    df = create_dataframe(
        spark,
        "key int, id int, value string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (None, 3, "x")],
    )
    assert_same_rows(
        ranking.last_per_key(df, ["key"], ["id"]), [(1, 2, None), (None, 3, "x")]
    )
    deduplicated_rows = collect_sorted_rows(ranking.one_per_key(df, ["key"], ["id"]))
    assert [row[0] for row in deduplicated_rows] == [None, 1]
    assert set(deduplicated_rows) <= set(collect_sorted_rows(df))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    top_df = ranking.top_per_group(df, ["key"], [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, tmp_path
):
    spark.range(0, 20_000, 1, 4).selectExpr("id % 2 AS value").write.parquet(
        str(tmp_path / "copies")
    )

    def get_sample_counts(seed):
        return Counter(
            collect_sorted_rows(
                sampling.sample_fraction(
                    spark.read.parquet(str(tmp_path / "copies")), 0.1, seed
                )
            )
        )

    baseline_counts = get_sample_counts(1)
    assert list(baseline_counts.values()) == pytest.approx([1000, 1000], abs=150)
    with overridden(spark, "spark.sql.files.maxPartitionNum", 1):
        assert get_sample_counts(1) == baseline_counts != get_sample_counts(2)
    assert sampling.sample_fraction(
        spark.range(10_000), 0.1, 1
    ).count() == pytest.approx(1000, abs=150)


def generate_value_groups() -> dict[str | None, list[float]]:
    rng = Random(1)
    return {
        "on the scale": [round(rng.gauss(-100, 10), 2) for _ in range(500)],
        "continuous": [rng.gauss(0, 0.01) for _ in range(501)],
        "nearly equal": [1 + rng.randrange(50) * 2**-52 for _ in range(100)],
        "huge range": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-5, 30) for _ in range(100)
        ],
        "one odd value": [-1.0, 0.123456, 2.0],
        None: [-0.0, 0.0, 5000.0],
    }


def test_group_quantiles_match_numpy(spark):
    groups = generate_value_groups()
    probabilities = [0.0, 0.1, 0.5, 0.9, 1.0]
    rows = [
        (key, value, None) for key, values in groups.items() for value in values
    ] + [("no values", None, None)]
    df = create_dataframe(spark, "key string, a double, b double", rows)
    result_df = group_quantiles(df, ["key"], ["a", "b"], probabilities, F.count("*"))
    expected = {
        key: (len(v), pytest.approx(np.quantile(v, probabilities), rel=1e-14), None)
        for key, v in groups.items()
    }
    assert {key: tuple(stats) for key, *stats in result_df.collect()} == expected | {
        "no values": (1, None, None)
    }


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_repartitioning_splits_skewed_group_and_preserves_quantiles(spark, hot_key):
    groups = generate_value_groups() | {hot_key: [-70.5] * 400, "no values": [None]}
    rows = [
        (key, value, None, 1 + index % 3)
        for key in groups
        for index, value in enumerate(groups[key])
    ]
    df = create_dataframe(spark, "key string, a double, b double, copies int", rows)
    args = ["key"], ["a", "b"], [0.0, 0.1, 0.5, 1.0], F.count("*").alias("rows")
    with spread_for_counting(df, ["key"], 2) as repartitioned_df:
        result_df = group_quantiles(
            repartitioned_df, *args, weight="copies", whole=F.col(GRAND_TOTAL_COLUMN)
        )
    assert_same_rows(result_df, group_quantiles(df, *args, weight="copies"))
    partitions_per_group = Counter(
        (key, is_unsplit)
        for key, is_unsplit, _ in set(
            collect_sorted_rows(
                repartitioned_df.select(
                    "key", GRAND_TOTAL_COLUMN, F.spark_partition_id()
                )
            )
        )
    )
    assert partitions_per_group[hot_key, False] > 1
    assert partitions_per_group["one odd value", True] == 1


def test_search_quantiles_returns_nearest_value_without_interpolation(spark):
    groups = generate_value_groups()
    df = create_dataframe(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    result_df = search_quantiles(
        df, ["key"], {"low": 0.25, "middle": 0.5}, interpolate=False
    )
    expected = [
        (key, *(sorted(v)[int(p * (len(v) - 1) + 0.5)] for p in (0.25, 0.5)))
        for key, v in groups.items()
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


def test_median_of_even_count_averages_middle_two_values(spark):
    df = create_dataframe(
        spark,
        "key int, value double",
        [(1, -105.01), (1, -105.0), (1, -50.0), (1, -999.0), (1, None)],
    )
    assert_same_rows(group_medians(df, ["key"], ["value"]), [(1, -105.005)])


@pytest.mark.parametrize("block_size", [1, 3, 7, 10_000])
def test_runs_are_independent_of_block_boundaries(spark, block_size):
    rng = Random(1)
    rows = sorted({(key, rng.randrange(-100, 200)) for key in "ab" for _ in range(150)})
    rows = [(key, position, rng.random() < 0.9) for key, position in rows]
    runs = [
        (key, [row[1] for row in run])
        for (key, is_on), run in groupby(rows, itemgetter(0, 2))
        if is_on
    ]

    duplicated_df = create_dataframe(
        spark,
        "key string, position bigint, is_on boolean",
        rng.sample(rows * 2, 2 * len(rows)),
    )
    lagged_df = sequences.with_previous(
        duplicated_df, ["key"], "position", block_size
    ).filter("is_on")
    flagged_df = lagged_df.withColumns(
        {"continues": F.expr("previous.is_on IS TRUE"), "amount": F.lit(2.0)}
    )
    expected = [
        (key, run[0], run[-1], len(run), 2.0 * (len(run) - 1)) for key, run in runs
    ]
    result_df = sequences.summarize_runs(
        flagged_df, ["key"], "position", "continues", "amount", block_size
    )
    assert_same_rows(result_df, expected)


EDGE_CASE_SCHEMA = "`a.b` double, same double, nothing int, text string"
EDGE_CASE_ROWS = [
    (0.0, 0.1, None, ""),
    (-0.0, 0.1, None, "é"),
    (math.nan, 0.1, None, None),
    (3.0, None, None, "z"),
]


def test_describe_counts_nulls_and_non_finite_values_separately(spark):
    expected = [
        ("a.b", 3, 0, 1, 1.0, math.sqrt(3), 0.0, 0.0, 0.0, 3.0, 3.0),
        ("same", 3, 1, 0, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("nothing", 0, 4, 0, *[None] * 7),
    ]
    assert_same_rows(
        profile.describe(create_dataframe(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)),
        expected,
    )


def test_summarize_counts_nan_and_empty_strings_as_values(spark):
    expected = [
        (
            "a.b",
            "double",
            4,
            0,
            None,
            None,
            0.0,
            3.0,
            1.0,
            math.sqrt(3),
            0.0,
            0.0,
            3.0,
            3,
        ),
        ("same", "double", 4, 25, None, None, 0.1, 0.1, 0.1, 0.0, 0.1, 0.1, 0.1, 1),
        ("nothing", "int", 4, 100, *[None] * 9, 0),
        ("text", "string", 4, 25, "", "é", *[None] * 7, 3),
    ]
    df = create_dataframe(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)
    assert_same_rows(profile.summarize(df), expected)
    assert_same_rows(profile.summarize(df.select("text")), expected[3:])
    assert_same_rows(
        profile.approx_distinct(df), [(row[0], row[-1], row[3] > 0) for row in expected]
    )


@pytest.mark.parametrize(
    "summary",
    [
        profile.summarize,
        profile.approx_distinct,
        profile.describe,
        profile.column_totals,
    ],
)
def test_profile_of_empty_dataframe_lists_columns(spark, summary):
    assert [
        row.column_name
        for row in summary(create_dataframe(spark, "a int", [])).collect()
    ] == ["a"]
