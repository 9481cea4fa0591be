"""Tests for model accuracy on held-out data and for label leakage."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridreach.definitions import get_sql_definition
from gridreach.functions.sphere import great_circle_metres
from gridreach.models import masts, rsrp, segments, upgrades
from gridreach.schemas import OPERATORS, measure_columns
from gridreach.sources.datasets import load
from tests import made_up
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    great_circle_distance_metres,
    report,
)


def test_rsrp_estimates_cover_every_usable_row_and_are_accurate(
    spark, sample_dir, tmp_path
):
    predictions_df = rsrp.impute_missing_rsrp(spark, sample_dir, str(tmp_path))
    usable_readings = (
        connect_duckdb(sample_dir)
        .sql(get_sql_definition("operator_readings_long"))
        .filter("rssi BETWEEN -150 AND 0")
    )
    assert_same_rows(
        predictions_df.drop("predicted_rsrp"),
        usable_readings.select("source_file, rnum, operator, rsrp").fetchall(),
    )

    pdf = predictions_df.toPandas()
    assert np.isfinite(pdf.predicted_rsrp).all()
    rmse_by_operator = ((pdf.rsrp - pdf.predicted_rsrp) ** 2).groupby(
        pdf.operator
    ).mean() ** 0.5
    assert rmse_by_operator.max() < 0.25 * pdf.rsrp.std()
    assert report(tmp_path, "held_out_rmse") == pytest.approx(
        rmse_by_operator.to_dict()
    )


@pytest.mark.parametrize("other_file", ["b.csv", "c.csv", "d.csv"])
def test_rsrp_predictions_are_out_of_fold_with_only_two_files(spark, other_file):
    # Synthetic files with conflicting offsets: RSRP is 10 dB below RSSI in one and 40 dB below in the other.
    offsets = {"a.csv": -10, other_file: -40}
    rows = [
        {
            "source_file": name,
            "rnum": rssi,
            "rssi_top1_ee": float(rssi),
            "rsrp_top1_ee": float(rssi + offset),
        }
        for name, offset in offsets.items()
        for rssi in range(-110, -40)
    ]
    predictions_df, rmse_by_operator = rsrp.estimate_rsrp(
        create_dataframe(spark, made_up.READINGS_SCHEMA, rows), folds=2
    )
    for row in predictions_df.collect():
        assert row.predicted_rsrp == pytest.approx(
            row.rnum - 50 - offsets[row.source_file], abs=0.1
        )
    assert rmse_by_operator == {
        **dict.fromkeys(OPERATORS),
        "ee": pytest.approx(30, abs=0.1),
    }


def test_rsrp_estimates_are_finite_with_invalid_values_or_no_labels(spark, awkward_dir):
    readings_df = load(spark, awkward_dir, "signal_readings")
    for df in (
        readings_df,
        readings_df.withColumns(dict.fromkeys(measure_columns("rsrp"), F.lit("n.a."))),
    ):
        assert all(
            math.isfinite(row.predicted_rsrp)
            for row in rsrp.estimate_rsrp(df)[0].collect()
        )


def test_upgrade_probabilities_meet_held_out_auc_threshold_and_are_calibrated(
    spark, sample_dir, tmp_path
):
    scored_df = upgrades.gigabit_upgrade_model(spark, sample_dir, str(tmp_path))
    unserved_sql = f"""SELECT uprn, later.current_gigabit FROM ({get_sql_definition("current_2024")}) earlier
        LEFT JOIN ({get_sql_definition("current_2025")}) later USING (uprn) WHERE NOT earlier.current_gigabit"""
    assert_same_rows(
        scored_df.drop("probability"),
        connect_duckdb(sample_dir).sql(unserved_sql).fetchall(),
    )

    rows = scored_df.collect()
    assert all(0 < row.probability < 1 for row in rows)
    positives, negatives = (
        np.array([row.probability for row in rows if row.upgraded is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.68
    assert report(tmp_path, "held_out") == {"area_under_roc": pytest.approx(auc)}
    assert np.append(positives, negatives).mean() == pytest.approx(
        len(positives) / (len(positives) + len(negatives)), abs=0.02
    )


def test_upgrade_probabilities_have_no_label_leakage_within_postcode(
    spark, awkward_dir
):
    earlier_df = load(spark, awkward_dir, "premises_2024")
    later_df = load(spark, awkward_dir, "premises_2025")
    postcode_uprns = (
        connect_duckdb(awkward_dir)
        .sql(get_sql_definition("current_2024"))
        .filter("postcode = 'ZZ7 1AA'")
        .select("uprn")
    )
    in_postcode = F.col("uprn").isin([uprn for (uprn,) in postcode_uprns.fetchall()])
    scored_dfs = [
        upgrades.score_upgrades(
            earlier_df, later_df.withColumn("current_gigabit", labels)
        )[0].drop("upgraded")
        for labels in (
            F.col("current_gigabit") | in_postcode,
            F.col("current_gigabit") & ~in_postcode,
        )
    ]
    assert not scored_dfs[0].exceptAll(scored_dfs[1]).isEmpty()
    assert_same_rows(*(df.where(in_postcode) for df in scored_dfs))


def test_segments_explain_variance_and_profiles_are_stored(spark, sample_dir, tmp_path):
    columns = measure_columns("rsrp")
    segmented_df = segments.square_signal_segments(spark, sample_dir, str(tmp_path))
    square_readings = connect_duckdb(sample_dir).sql(
        get_sql_definition("placed_readings")
    )
    medians = square_readings.aggregate(
        "plan_no, median(COLUMNS('^rsrp_'))", "plan_no"
    ).fetchall()
    assert_same_rows(
        segmented_df.drop("segment"), [row for row in medians if None not in row]
    )

    pdf = segmented_df.toPandas()
    groups = pdf.groupby("segment")[columns]
    within_cluster_sse = (
        ((pdf[columns] - groups.transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        within_cluster_sse
        <= 0.6 * ((pdf[columns] - pdf[columns].mean()) ** 2).to_numpy().sum()
    )
    profiles = zip(
        range(5),
        groups.size().tolist(),
        *groups.mean().to_numpy().T.tolist(),
        strict=True,
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "segments")), profiles)


@pytest.mark.parametrize("different", [1, 3, 5])
def test_segment_count_matches_distinct_profile_count(spark, different):
    df = create_dataframe(
        spark,
        "level double",
        [(-100.0,)] * 500 + [(-100 + step / 1000,) for step in range(different)],
    )
    assignments = segments.with_segments(df, ["level"], 5, seed=1).distinct().collect()
    assert (
        len(assignments)
        == len({row.segment for row in assignments} & set(range(5)))
        == different
    )


def test_masts_are_located_off_road_and_distinguished_when_sharing_cell_id(spark):
    # Synthetic masts with noisy path loss, measured from two roads a kilometre away and from a parked car.
    rng = Random(1)
    true_masts = [(7, 51.5, -2.5), (7, 51.8, -2.1), (8, 51.51, -2.5)]
    rows = []
    road_offsets = [(0.009, step / 5000) for step in range(-200, 200)] + [
        (step / 8000, 0.015) for step in range(-200, 200)
    ]
    for pci, *mast_position in true_masts:
        for lat_offset, lon_offset in road_offsets + road_offsets[:1] * 400:
            latitude = mast_position[0] + lat_offset
            longitude = mast_position[1] + lon_offset
            rssi = (
                20
                - 30
                * math.log10(
                    great_circle_distance_metres(mast_position, (latitude, longitude))
                )
                + rng.gauss(0, 4)
            )
            rows.append(
                {
                    "latitude": latitude,
                    "longitude": longitude,
                    "pci_top1_o2": pci,
                    "rssi_top1_o2": rssi,
                }
            )
    rows += [
        {**rows[0], "latitude": 0.0},
        {**rows[0], "rssi_top1_o2": math.nan},
        {**rows[0], "pci_top1_o2": None},
    ]

    estimates = (
        masts.estimate_masts(create_dataframe(spark, made_up.READINGS_SCHEMA, rows))
        .orderBy("pci", "mast_no")
        .collect()
    )
    assert [(row.pci, row.mast_no, row.readings) for row in estimates] == [
        (7, 1, 1200),
        (7, 2, 1200),
        (8, 1, 1200),
    ]
    for row, (_, *mast_position) in zip(estimates, true_masts):
        assert (
            great_circle_distance_metres(mast_position, (row.latitude, row.longitude))
            < 250
        )


def test_estimated_mast_distance_correlates_with_held_out_signal(spark, data_root):
    readings_df = load(spark, str(data_root / "sf0.1"), "signal_readings")
    is_held_out = F.hash("source_file") % 3 == 0
    masts_df = masts.estimate_masts(readings_df.where(~is_held_out)).where(
        "operator = 'ee' AND spots >= 30"
    )
    positions_df = masts_df.selectExpr(
        "pci AS pci_top1_ee", "latitude AS mast_latitude", "longitude AS mast_longitude"
    )
    held_out_df = (
        readings_df.where(is_held_out & F.col("rssi_top1_ee").between(-150, 0))
        .join(positions_df, "pci_top1_ee")
        .withColumn(
            "metres",
            great_circle_metres(
                "latitude", "longitude", "mast_latitude", "mast_longitude"
            ),
        )
        .where("metres < 8000")
    )
    assert held_out_df.agg(F.corr(F.log("metres"), "rssi_top1_ee")).first()[0] < -0.7
