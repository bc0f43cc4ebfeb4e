"""Binary classification metrics for return-purchase scores.

The input has a 0/1 label and a score. All metrics are exact. Rows are first aggregated by distinct score,
which removes ties before sorting, and no group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from comeback.functions.figures import total
from comeback.functions.shapes import melt, record
from comeback.operators.lookups import Lookup
from comeback.operators.ordering import (
    RANGE_BUCKET,
    assign_range_buckets,
    sum_preceding,
    repartition_by_bucket,
    with_running_sums,
)
from comeback.operators.visits import filter_identified_visits
from comeback.settings import LABEL, VISITOR
from comeback.sources.workspace import materialize

SEGMENT_FIELDS = {
    "channelgrouping": "channelgrouping",
    "devicecategory": "device.devicecategory",
    "country": "geonetwork.country",
}


def count_labels_by_score(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "prob",
    label_col: str = LABEL,
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    return scored_df.groupBy(*group_cols, col(score_col).alias("score")).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )


def roc_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "prob",
    label_col: str = LABEL,
) -> DataFrame:
    """Return ``visits``, ``positives`` and ``roc_auc`` per group. The AUC is null if either class is missing.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher; ties count as half.
    """
    return auc_from_counts(
        count_labels_by_score(scored_df, group_cols, score_col, label_col), group_cols
    )


def auc_from_counts(score_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the AUC by counting concordant pairs within each score range bucket, then against lower buckets."""
    positives = col("positives")
    negatives = col("negatives")
    preceding_negatives = sum_preceding(
        "negatives", Window.partitionBy(*group_cols, RANGE_BUCKET).orderBy("score")
    )
    bucket_totals = (
        repartition_by_bucket(
            assign_range_buckets(score_counts, group_cols, [col("score")])
        )
        .withColumn("wins", positives * (preceding_negatives + negatives / 2))
        .groupBy(*group_cols, RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
    lower_bucket_negatives = sum_preceding(
        "negatives", Window.partitionBy(*group_cols).orderBy(RANGE_BUCKET)
    ).cast("double")
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        bucket_totals.withColumn(
            "wins", col("wins") + positives * lower_bucket_negatives
        )
        .groupBy(*group_cols)
        .agg(
            total(positives + negatives).alias("visits"),
            total(positives).alias("positives"),
            try_divide(F.sum("wins"), num_pairs).alias("roc_auc"),
        )
    )


def auc_by_segment(
    scored_df: DataFrame, sessions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the AUC per channel, device and country, taking the minimum value if a visit's rows conflict."""
    segments = (
        filter_identified_visits(sessions)
        .groupBy(VISITOR, "visitid")
        .agg(*(F.min(field).alias(name) for name, field in SEGMENT_FIELDS.items()))
    )
    unpivoted_df = scored_df.join(segments, [VISITOR, "visitid"], "left").select(
        *group_cols,
        "prob",
        LABEL,
        melt({name: col(name) for name in SEGMENT_FIELDS}, "dimension", "segment"),
    )
    return roc_auc(unpivoted_df, [*group_cols, "dimension", "segment"])


def _cumulative_score_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count labels per score, with totals for strictly higher scores (``*_before``) and overall (``*_total``)."""
    return with_running_sums(
        count_labels_by_score(scored_df, group_cols),
        group_cols,
        [desc("score")],
        ["positives", "negatives"],
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ROC and precision-recall point per distinct score, predicting positive for score >= threshold."""
    true_positives = col("positives_before") + col("positives")
    false_positives = col("negatives_before") + col("negatives")
    return _cumulative_score_counts(scored_df, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "positives_total").alias("recall"),
        try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
        try_divide(true_positives, true_positives + false_positives).alias(
            "precision_rate"
        ),
    )


def threshold_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], default_threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and metrics for score > threshold, at the default and best-F1 thresholds."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    candidate_tp = col("positives_before")
    candidate_fp = col("negatives_before")
    candidate_f1 = _f1(
        candidate_tp, candidate_fp, col("positives_total") - candidate_tp
    )
    is_above_default = col("score") > default_threshold
    operating_points = (
        _cumulative_score_counts(scored_df, group_cols)
        .groupBy(*group_cols, "positives_total", "negatives_total")
        .agg(
            record(
                threshold=float(default_threshold),
                tp=total(when(is_above_default, col("positives"))),
                fp=total(when(is_above_default, col("negatives"))),
            ).alias("default"),
            max_by(
                record(threshold=col("score"), tp=candidate_tp, fp=candidate_fp),
                struct(candidate_f1, "score"),
            ).alias("best_f1"),
        )
        .select(
            "*",
            melt(
                {name: col(name) for name in ("default", "best_f1")}, "choice", "point"
            ),
        )
    )
    confusion_matrices = operating_points.select(
        *group_cols,
        "choice",
        "point.*",
        (col("positives_total") - col("point.tp")).alias("fn"),
        (col("negatives_total") - col("point.fp")).alias("tn"),
    )
    return confusion_matrices.select(
        "*",
        try_divide(tp, tp + fp).alias("precision_rate"),
        try_divide(tp, tp + fn).alias("recall"),
        try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _f1(tp, fp, fn).alias("f1"),
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return when(tp > 0, try_divide(2 * tp, 2 * tp + fp + fn)).otherwise(0.0)


def auc_difference_test(
    scored_df: DataFrame, baseline: str, contender: str
) -> DataFrame:
    """Compare two scorers' AUCs with DeLong's paired test, using the visits scored by both.

    A visit's placement value is the fraction of the opposite class that it is ranked correctly against. Placement
    values are derived from cumulative counts per score, which avoids a cross join of visits. A positive
    ``z_score`` favours the contender.
    """
    scorers = {"baseline": baseline, "contender": contender}
    probs = [
        F.max(when(col("scorer") == name, col("prob"))).alias(role)
        for role, name in scorers.items()
    ]
    visits = materialize(
        scored_df.groupBy(VISITOR, "visitid", LABEL)
        .agg(*probs)
        .dropna()
        .select(LABEL, *scorers)
    )

    # Double each score's concordant pair count so that it stays an exact integer when ties count as half.
    scores_by_role = visits.select(
        LABEL, melt({role: col(role) for role in scorers}, "role", "prob")
    )
    lower_negatives = (
        col("negatives_total") - col("negatives_before") - col("negatives")
    )
    placements = Lookup(
        _cumulative_score_counts(scores_by_role, ["role"]).select(
            "role",
            "score",
            (2 * lower_negatives + col("negatives")).alias("if_positive"),
            (2 * col("positives_before") + col("positives")).alias("if_negative"),
        ),
        ["role", "score"],
    )
    is_positive = col(LABEL) == 1
    for role in scorers:
        joined_df = placements.join(
            visits.withColumns({"role": lit(role), "score": col(role)}), "inner"
        )
        placement = when(is_positive, col("if_positive")).otherwise(col("if_negative"))
        visits = joined_df.withColumn(role, placement).select(LABEL, *scorers)

    positives = count_if(is_positive)
    negatives = count_if(~is_positive)

    def variance_of_mean(
        in_class: Column, class_size: Column, other_class_size: Column
    ) -> Column:
        diff = when(in_class, col("contender") - col("baseline"))
        variance = when(F.min(diff) < F.max(diff), var_samp(diff)).when(
            class_size > 1, 0.0
        )
        return try_divide(variance, class_size * F.pow(2 * other_class_size, 2))

    aucs = {
        role: try_divide(avg(when(is_positive, col(role))), 2 * negatives)
        for role in scorers
    }
    std_error = sqrt(
        variance_of_mean(is_positive, positives, negatives)
        + variance_of_mean(~is_positive, negatives, positives)
    )
    return visits.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        *(aucs[role].alias(f"auc_{name}") for role, name in scorers.items()),
        std_error.alias("std_error"),
        try_divide(aucs["contender"] - aucs["baseline"], std_error).alias("z_score"),
    )
