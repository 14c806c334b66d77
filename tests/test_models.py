from collections import Counter

import numpy as np
import pandas as pd
import pytest

from provider_atlas.cleaning.registry import Registry
from provider_atlas.models import (
    deactivation_risk,
    specialty_grouping,
)
from provider_atlas.models.holdout import SavedModel
from provider_atlas.queries import QUERIES
from tests import samples
from tests.samples import npi, provider, update
from tests.support import run_specification


def _most_common_label(labels):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


def test_specialty_predictions_outperform_credential_baseline(
    spark, medium_dir, small_dir, tmp_path
):
    predictions = QUERIES["predict_specialty_grouping"](
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    inputs = pd.DataFrame(run_specification(medium_dir, "standardize_providers"))
    rows = predictions.merge(inputs, on="npi").fillna({"provider_credential": "(null)"})
    assert len(rows) == len(inputs) and rows.confidence.between(0, 1).all()
    train = rows[rows.data_split == "train"]
    test = rows[rows.data_split == "test"]
    assert set(rows.predicted_grouping) <= set(train.taxonomy_grouping)

    mode_by_type, mode_by_profile = (
        train.groupby(keys).taxonomy_grouping.agg(_most_common_label)
        for keys in ("entity_type", ["entity_type", "provider_credential"])
    )
    profiles = zip(test.entity_type, test.provider_credential)
    baseline_predictions = [
        mode_by_profile.get(profile, mode_by_type[profile[0]]) for profile in profiles
    ]
    baseline_accuracy = (test.taxonomy_grouping == baseline_predictions).mean()
    accuracy = (test.taxonomy_grouping == test.predicted_grouping).mean()
    assert accuracy > baseline_accuracy + 0.05
    assert test.confidence.mean() == pytest.approx(accuracy, abs=0.05)

    saved_model = SavedModel(spark, str(tmp_path))
    metrics = saved_model.evaluation()
    assert (metrics.model, metrics.baseline) == pytest.approx(
        (accuracy, baseline_accuracy)
    )
    inference_df = Registry.at(spark, small_dir).standardized()
    scored_df = specialty_grouping.predict(
        saved_model.load(specialty_grouping.WordCounts), inference_df
    )
    assert scored_df.where("predicted_grouping IS NULL").isEmpty()


def test_specialty_model_uses_rare_words_and_falls_back_to_entity_type_for_unseen_credential(
    spark,
):
    def prepare_input(records):
        registry = samples.registry(spark, providers=records)
        return registry.specialty_lookup.attach(registry.standardized())

    dentists = [provider(number, credential="DDS", code1="T2") for number in range(3)]
    clinics = [provider(number, type="2", org="ELM CLINIC") for number in range(10, 15)]
    train_records = [
        *dentists,
        *clinics,
        provider(20, type="2", org="MOLAR MAGIC", code1="T2"),
    ]
    test_records = [
        provider(1, credential="UNSEEN"),
        provider(2, type="2", org="MAGIC MOLAR TWO"),
    ]
    model = specialty_grouping.train(prepare_input(train_records))
    predictions = specialty_grouping.predict(model, prepare_input(test_records))
    assert [row.predicted_grouping for row in predictions.collect()] == [
        "Dental",
        "Dental",
    ]


def _area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_deactivation_risk_meets_baseline_auc_and_is_calibrated(
    spark, medium_dir, tmp_path
):
    predictions = QUERIES["deactivation_risk"](
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    rows = predictions.merge(
        pd.DataFrame(run_specification(medium_dir, "standard_rows")), on="npi"
    )
    deactivated_npis = {
        notice["npi"] for notice in run_specification(medium_dir, "valid_notices")
    }
    assert (
        rows.risk.between(0, 1).all()
        and (rows.deactivated == rows.npi.isin(deactivated_npis)).all()
    )
    test = rows[rows.data_split == "test"]
    staleness = test.last_update_date.map(
        lambda day: -day.toordinal() if day else -np.inf
    )
    model_auc, baseline_auc = (
        _area_under_roc(score, test.deactivated) for score in (test.risk, staleness)
    )
    assert model_auc >= baseline_auc
    assert test.risk.mean() == pytest.approx(test.deactivated.mean(), abs=0.02)
    metrics = SavedModel(spark, str(tmp_path)).evaluation()
    assert (metrics.model, metrics.baseline) == pytest.approx((model_auc, baseline_auc))


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, providers=[provider(10)], **samples.LOOKUPS
    )
    prediction = QUERIES["predict_specialty_grouping"](spark, data_dir).first()
    assert prediction == (npi(10), "test", "Medicine", None, None)
    risk = QUERIES["deactivation_risk"](spark, data_dir).first().risk
    assert risk == deactivation_risk.DEFAULT_RISK


def test_models_handle_single_class_training_set(spark, tmp_path):
    records = [provider(12), provider(10, type="2", code1=None)]
    data_dir = samples.write_tables(tmp_path, providers=records, **samples.LOOKUPS)
    predictions = QUERIES["predict_specialty_grouping"](spark, data_dir).collect()
    assert [row[-2:] for row in predictions] == [("Medicine", 1)] * 2
    assert [
        row.risk for row in QUERIES["deactivation_risk"](spark, data_dir).collect()
    ] == [0, 0]


def _least_squares(rows):
    values = np.array([row[1:] for row in rows], dtype=float)
    design_matrix = np.column_stack([np.ones(len(rows)), np.log(values[:, 1:])])
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log1p(values[:, 0]), rcond=1e-10)[0]
    )
    return dict(zip((row[0] for row in rows), np.exp(fitted)))


def test_counties_are_assigned_to_nearest_centroid(spark, medium_dir, tmp_path):
    clean = pd.DataFrame(run_specification(medium_dir, "clean_table"))
    counts = pd.crosstab(clean.county_fips, clean.taxonomy_grouping)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = QUERIES["county_mix_clusters"](
        spark, medium_dir, report_path=str(tmp_path / "report")
    )
    result = result.toPandas().set_index("county_fips").sort_index()
    assert result.provider_count.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result)), result.cluster_id]
    assert result.profile_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    for row in spark.read.csv(str(tmp_path / "report"), header=True).collect():
        expected_share = centroids.loc[int(row.cluster_id), row.taxonomy_grouping]
        assert float(row.mean_share) == pytest.approx(expected_share)


def test_injected_anomalies_score_highest_despite_perfect_quality_score(
    spark, tmp_path
):
    defaults = {"credential": "M.D.", "code2": "T1"}
    anomalies = {
        100: ({"credential": "DDS"}, "credential"),
        101: ({"code2": "T2"}, "specialties"),
        102: ({"state": "SO"}, "location"),
        103: ({}, "updates"),
    }
    records = [provider(number, **defaults) for number in range(60)]
    records += [
        provider(number, **defaults | overrides)
        for number, (overrides, _) in anomalies.items()
    ]
    frequent_updates = [update(i, i, 103, postal=f"0000{i}") for i in range(5)]
    data_dir = samples.write_tables(
        tmp_path,
        providers=records,
        provider_updates=frequent_updates,
        **samples.LOOKUPS,
    )
    scores = QUERIES["unusual_record_scores"](spark, data_dir).collect()
    assert len(scores) == len(records) and {
        row.data_quality_score for row in scores
    } == {100}
    flagged = {
        row.npi: row.most_unusual_aspect for row in scores if row.unusual_score > 0
    }
    assert flagged == {npi(number): aspect for number, (_, aspect) in anomalies.items()}
