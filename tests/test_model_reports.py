"""Model choice, reasons and calibration on the smallest tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.operators import model
from loanlake.plans import jobs


@pytest.fixture(scope="module")
def training(spark, data_dir):
    return jobs._labels_with_features(spark, str(data_dir / "sf0.001")).checkpoint()


def plain_auc(label, score):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(score, label) if x == 1 for b, y in zip(score, label) if y == 0]
    return sum(pairs) / len(pairs)


def test_the_chosen_model_is_the_best_on_unseen_borrowers(training):
    few = {"logistic": model.default_pipeline(0.1), "forest": model.forest_pipeline(3, trees=5)}
    best, fitted, scores, report = model.compare_models(training, few)
    rows, aucs = scores.toPandas(), {r.candidate: r.auc for r in report.collect()}
    assert len(rows) == training.count() and rows["probability"].between(0, 1).all()
    assert (rows.groupby("Customer_ID")["fold"].nunique() == 1).all() and set(rows["fold"]) == {1, 2, 3, 4, 5}
    assert set(aucs) == set(few) and aucs[best] == max(aucs.values()) and fitted is not None
    assert math.isclose(aucs[best], plain_auc(rows["label"], rows["probability"]), abs_tol=1e-9)


def test_missing_values_are_filled_once_per_fold(training, monkeypatch):
    """Candidates share the medians of a fold, and score as if each had learnt them itself."""
    fits, fit = [], model.Imputer.fit
    monkeypatch.setattr(model.Imputer, "fit", lambda self, *args: fits.append(1) or fit(self, *args))
    few = {"weak": model.default_pipeline(0.01), "strong": model.default_pipeline(0.1)}
    best, _, scores, _ = model.compare_models(training, few)
    assert len(fits) == model.FOLDS + 1
    order = ["loan_id", "snapshot_date"]
    data = model._clean_values(training).join(scores.select(*order, "fold").distinct(), order).checkpoint()
    alone = few[best].fit(data.where("fold != 1")).transform(data.where("fold = 1"))
    expected = alone.select(*order, model.vector_to_array("probability")[1].alias("probability")).toPandas().sort_values(order)
    found = scores.where("fold = 1").toPandas().sort_values(order)
    assert found["probability"].tolist() == pytest.approx(expected["probability"].tolist(), abs=1e-6)


def test_without_labels_there_is_nothing_to_choose(training):
    best, fitted, scores, _ = model.compare_models(training.where("false"), {"forest": model.forest_pipeline(3)})
    assert (best, fitted, scores.count()) == ("forest", None, 0)


def test_reasons_add_up_to_the_distance_from_the_average(training):
    fitted = model.default_pipeline().fit(model._clean_values(training))
    rows = training.select("Customer_ID", "snapshot_date", *schemas.FEATURES).dropDuplicates(["Customer_ID", "snapshot_date"])
    scores = {(r.Customer_ID, r.snapshot_date): r.default_probability for r in model.score(fitted, rows).collect()}
    odds = lambda p: math.log(p / (1 - p))
    for row in model.contributions(fitted, rows).collect():
        distance = odds(scores[row.Customer_ID, row.snapshot_date]) - fitted.stages[-1].intercept
        assert math.isclose(sum(part.part for part in row.parts), distance, abs_tol=1e-6)
    reasons = model.reason_codes(fitted, rows, most=2).toPandas()
    assert (reasons["part"] > 0).all() and reasons["reason"].between(1, 2).all()
    assert all(math.isclose(scores[r.Customer_ID, r.snapshot_date], r.default_probability, abs_tol=1e-9) for r in reasons.itertuples())


def never_falling(values, weights):
    """Pools neighbours until no mean falls."""
    blocks = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return [value for value, _, count in blocks for _ in range(count)]


def test_calibration_fits_known_labels_and_ignores_later_ones(training):
    learn, until = dt.date(2024, 7, 1), dt.date(2025, 1, 1)
    pipeline = model.forest_pipeline(3, trees=5)
    rows = model.calibrated_scores(training, learn, until, pipeline).toPandas()
    points = rows[rows["period"] == "calibration"].groupby("score").agg(label=("label", "mean"), weight=("label", "size"))
    expected = dict(zip(points.index, never_falling(points["label"], points["weight"])))
    for row in rows.itertuples():
        below, above = [s for s in expected if s <= row.score], [s for s in expected if s >= row.score]
        low, high = expected[max(below) if below else min(above)], expected[min(above) if above else max(below)]
        assert low - 1e-4 <= row.probability <= high + 1e-4
    turned = training.withColumn("label", F.when(F.col("snapshot_date") >= F.lit(until), 1 - F.col("label")).otherwise(F.col("label")))
    again = model.calibrated_scores(turned, learn, until, pipeline).toPandas()
    order = ["loan_id", "snapshot_date", "score"]
    pd.testing.assert_frame_equal(*(f.sort_values(order).reset_index(drop=True)[[*order, "probability"]] for f in (rows, again)))
