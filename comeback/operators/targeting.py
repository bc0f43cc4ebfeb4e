"""Propensity ranking, marketing audience selection and audience performance metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    sequence,
    struct,
    try_divide,
    when,
)

from comeback.functions.figures import audience_size, total
from comeback.functions.visits import visit_revenue
from comeback.operators.labels import return_purchases
from comeback.operators.lookups import Lookup
from comeback.operators.ordering import with_rank, with_running_sums
from comeback.operators.scores import get_latest_scores
from comeback.settings import AUDIENCE_SHARE, LABEL, SESSION_ID, VISITOR
from comeback.sources.workspace import materialize

RANK = "propensity_rank"
RANKED_ROWS = "ranked_rows"
CHOSEN = "in_audience"


def rank_by_propensity(
    scores: DataFrame, by: Sequence[str] = (), last_resort: str = "score_id"
) -> DataFrame:
    """Add the exact rank by ``prob`` within each group, and the group's size.

    Ties are broken by session ID and then by the ``last_resort`` column, so the ranking does not depend on row order.
    """
    return with_rank(
        scores, by, [desc("prob"), asc(SESSION_ID), asc(last_resort)], RANK, RANKED_ROWS
    )


def in_audience(share: float = AUDIENCE_SHARE) -> Column:
    """Check whether a ranked row is in the top ``ceil(share * n)``, even if the cutoff splits tied scores."""
    return col(RANK) <= audience_size(col(RANKED_ROWS), share)


def with_audience_flag(
    scores: DataFrame, by: Sequence[str], share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Add the ``CHOSEN`` flag, equivalent to ranking and applying ``in_audience``. The ``by`` columns must be non-null.

    Row counts per score give each group's exact cutoff, so only the rows tied at the cutoff are ranked.
    """
    remaining_slots = audience_size(col("count_total"), share) - col("count_before")
    materialized_df = materialize(scores)
    prob = col("prob")
    cutoff = col("cut")
    score_counts = with_running_sums(
        materialized_df.groupBy(*by, prob).count(), by, [prob.desc()], ["count"]
    )
    cutoffs = score_counts.filter(remaining_slots.between(1, col("count"))).select(
        *by, prob.alias("cut"), remaining_slots.alias("places")
    )
    joined_df = Lookup(cutoffs, by).join(materialized_df, "inner")
    tied_df = rank_by_propensity(joined_df.filter(prob == cutoff), by).withColumn(
        CHOSEN, col(RANK) <= col("places")
    )
    untied_df = joined_df.filter(prob != cutoff).withColumn(CHOSEN, prob > cutoff)
    return untied_df.select(*scores.columns, CHOSEN).unionByName(
        tied_df.select(*scores.columns, CHOSEN)
    )


def base_rate(labelled_visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of visits labelled as buyers, which is the precision of targeting everyone."""
    counts = labelled_visits.groupBy(*by).agg(
        count("*").alias("visits"), total(LABEL).alias("buyers")
    )
    return counts.withColumn("base_rate", try_divide("buyers", "visits"))


def audience_metric_columns() -> list[Column]:
    """Derive precision, capture and lift from ``visits``, ``buyers``, ``audience_size`` and ``audience_buyers``."""
    precision = try_divide("audience_buyers", "audience_size")
    return [
        precision.alias("audience_precision"),
        try_divide("audience_buyers", "buyers").alias("audience_capture"),
        try_divide(precision, try_divide("buyers", "visits")).alias("lift"),
    ]


def audience_metrics(
    ranked: DataFrame, by: Sequence[str] = (), share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Compute precision, capture and lift over the base rate for the top ``share`` of labelled, ranked visits."""
    return compute_audience_metrics(ranked.withColumn(CHOSEN, in_audience(share)), by)


def compute_audience_metrics(
    flagged_visits: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, capture and lift over the base rate for the labelled visits flagged as ``CHOSEN``."""
    is_selected = col(CHOSEN)
    counts = flagged_visits.groupBy(*by).agg(
        count("*").alias("visits"),
        total(LABEL).alias("buyers"),
        try_divide(F.sum(LABEL), count("*")).alias("base_rate"),
        count_if(is_selected).alias("audience_size"),
        count_if(is_selected & (col(LABEL) == 1)).alias("audience_buyers"),
    )
    return counts.select("*", *audience_metric_columns())


def build_gains_table(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics for every audience size from 1% to 100%, using at most 100 percentile buckets per group."""
    percentile_bucket = expr(f"100 * ({RANK} - 1) div {RANKED_ROWS} + 1")
    bucket_stats = ranked.groupBy(
        *by, col(RANKED_ROWS).alias("visits"), percentile_bucket.alias("step")
    ).agg(
        F.max(RANK).alias("audience_size"),
        F.min("prob").alias("min_prob"),
        F.sum(LABEL).alias("entering_buyers"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy("step")
    # With fewer than 100 rows, some buckets are empty and are forward-filled from the previous one.
    cumulative_df = bucket_stats.select(
        "*",
        F.sum("entering_buyers").over(cumulative_window).alias("audience_buyers"),
        F.sum("entering_buyers").over(Window.partitionBy(*by)).alias("buyers"),
        sequence("step", lead("step", default=101).over(cumulative_window) - 1).alias(
            "percentages"
        ),
    )
    audience_pct = explode("percentages").alias("audience_pct")
    return cumulative_df.select(
        *by,
        audience_pct,
        "audience_size",
        "min_prob",
        "audience_buyers",
        *audience_metric_columns(),
    )


def compute_audience_revenue_capture(
    flagged_visits: DataFrame, sessions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the share of return-visit revenue from visitors with a ``CHOSEN`` visit, counting each visitor once."""
    revenue = (
        return_purchases(sessions)
        .groupBy(VISITOR)
        .agg(F.sum(visit_revenue()).alias("micros"))
    )
    visitors = flagged_visits.groupBy(*by, VISITOR).agg(bool_or(CHOSEN).alias("chosen"))
    capture_rate = try_divide("audience_revenue_micros", "revenue_micros")
    return (
        visitors.join(revenue, VISITOR, "left")
        .groupBy(*by)
        .agg(
            count("*").alias("visitors"),
            total("micros").cast("long").alias("revenue_micros"),
            count_if("chosen").alias("audience_visitors"),
            total(when(col("chosen"), col("micros")))
            .cast("long")
            .alias("audience_revenue_micros"),
        )
        .withColumn("revenue_capture", capture_rate)
        .withColumn(
            "revenue_lift",
            try_divide(capture_rate * col("visitors"), "audience_visitors"),
        )
    )


def build_daily_audiences(
    score_log: DataFrame, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Return each visitor on the first day they ranked in the daily top ``share``, given a single scorer's log."""
    daily_scores = get_latest_scores(
        score_log.withColumn("contact_day", col("scored_at").cast("date")),
        per=["contact_day"],
    )
    audience_visits = rank_by_propensity(
        daily_scores.drop("scored_at"), ["contact_day"]
    ).filter(in_audience(share))
    first_contact = F.min(
        struct("contact_day", col(RANK).alias("day_rank"), "visitid", "prob")
    )
    contacts = audience_visits.groupBy(VISITOR).agg(first_contact.alias("best"))
    return contacts.select(
        VISITOR, "best.contact_day", "best.visitid", "best.prob", "best.day_rank"
    )
