"""Jobs that evaluate the scorers in the score log against observed return purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.functions.dates import format_month
from comeback.functions.figures import model_quality
from comeback.ml import calibration
from comeback.ml.store import ModelStore
from comeback.operators import evaluation
from comeback.operators.scores import BY_SCORER
from comeback.plans.inputs import read_labelled_scores
from comeback.sources.inputs import SESSIONS
from comeback.sources.workspace import materialize, resolve_output_folder


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC AUC and quality grade."""
    return evaluation.roc_auc(read_labelled_scores(spark, data_dir), BY_SCORER).select(
        "*", model_quality()
    )


def monthly_scorer_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's monthly ROC AUC and quality grade to track performance over time."""
    scores = read_labelled_scores(spark, data_dir).withColumn(
        "score_month", format_month(col("scored_at"))
    )
    return evaluation.roc_auc(scores, [*BY_SCORER, "score_month"]).select(
        "*", model_quality()
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC and precision-recall curves."""
    return evaluation.roc_curve(read_labelled_scores(spark, data_dir), BY_SCORER)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix at the default threshold and at the threshold with the best F1."""
    return evaluation.threshold_metrics(
        read_labelled_scores(spark, data_dir), BY_SCORER
    )


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's AUC by channel, device and country to find underperforming segments."""
    return evaluation.auc_by_segment(
        read_labelled_scores(spark, data_dir), SESSIONS.read(spark, data_dir), BY_SCORER
    )


def auc_difference_test(
    spark: SparkSession,
    data_dir: str,
    baseline: str = "coarse",
    contender: str = "fine",
) -> DataFrame:
    """Test whether the contender's AUC is significantly higher than the baseline's on the same visits."""
    return evaluation.auc_difference_test(
        read_labelled_scores(spark, data_dir), baseline, contender
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's predicted probabilities with the observed return-purchase rate."""
    return calibration.calibration_table(
        read_labelled_scores(spark, data_dir), BY_SCORER
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply an isotonic regression per scorer that maps scores to calibrated probabilities."""
    outcomes = materialize(
        calibration.outcomes_by_score(read_labelled_scores(spark, data_dir), BY_SCORER)
    )
    store = calibration.CalibrationStore(
        ModelStore.inside(spark, resolve_output_folder(spark, output_dir))
    )
    store.save(calibration.fit_isotonic_calibration(outcomes, BY_SCORER))
    return calibration.apply_calibration(outcomes, store.load_all(), BY_SCORER)
