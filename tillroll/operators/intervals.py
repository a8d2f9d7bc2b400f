"""Label timestamps with possibly overlapping periods, without a nested-loop range join.

The time axis is split into buckets with roughly equal numbers of period boundaries. Each bucket has a short
list of candidate periods, so labelling a row takes an equi-join on the bucket and a filter on that list.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join

MAX_BUCKETS = 256


def label_by_period(
    df: DataFrame, time_col: str, periods: DataFrame, default: str
) -> DataFrame:
    """Repeat each row once per calendar in ``periods``, adding ``calendar_name`` and ``period_name``.

    ``periods`` has ``period_id``, ``calendar_name``, ``period_name``, ``starts_at`` (inclusive) and
    ``ends_at`` (exclusive); a null bound means unbounded. Of the periods containing ``time_col``, the lowest
    ``period_id`` takes priority. If none matches or the timestamp is null, the label is ``default``.
    """
    labelled = with_period_labels(df, time_col, periods, "_labels")
    per_calendar = labelled.select(
        *df.columns, F.explode("_labels").alias("calendar_name", "period_name")
    )
    return per_calendar.fillna({"period_name": default})


def with_period_labels(
    df: DataFrame, time_col: str, periods: DataFrame, output_col: str
) -> DataFrame:
    """Add a map from each calendar name to its highest-priority matching period name, or null if none matches."""
    edges = _bucket_edges(periods)
    joined = lookup_join(
        _with_bucket(df, time_col, edges, "_bucket"),
        _shortlists(periods, edges),
        ["_bucket"],
        "left",
    )

    def contains_timestamp(period: Column) -> Column:
        started = period["starts_at"].isNull() | (
            period["starts_at"] <= F.col(time_col)
        )
        not_ended = period["ends_at"].isNull() | (F.col(time_col) < period["ends_at"])
        return F.col(time_col).isNotNull() & started & not_ended

    def get_period_name(_: Column, candidates: Column) -> Column:
        return F.get(F.filter(candidates, contains_timestamp), 0)["period_name"]

    return joined.withColumn(
        output_col, F.transform_values("_shortlists", get_period_name)
    ).drop("_bucket", "_shortlists")


def _minute(time_col: str) -> Column:
    return (
        F.unix_date(F.col(time_col).cast("date")) * 24.0 + F.hour(time_col)
    ) * 60 + F.minute(time_col)


def _bucket_edges(periods: DataFrame) -> list[float]:
    bounds = periods.select(
        F.explode(F.array(_minute("starts_at"), _minute("ends_at"))).alias("minute")
    )
    probabilities = ", ".join(str(step / MAX_BUCKETS) for step in range(MAX_BUCKETS))
    (quantiles,) = bounds.selectExpr(
        f"percentile_approx(minute, array({probabilities}))"
    ).first()
    return [float("-inf"), *sorted(set(quantiles or [0.0])), float("inf")]


def _with_bucket(
    df: DataFrame, time_col: str, edges: list[float], output_col: str, if_null: int = 0
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=edges, inputCol="_minute", outputCol=output_col, handleInvalid="keep"
    )
    bucketed = bucketizer.transform(df.withColumn("_minute", _minute(time_col))).drop(
        "_minute"
    )
    return bucketed.withColumn(
        output_col, F.coalesce(F.col(output_col).cast("int"), F.lit(if_null))
    )


def _shortlists(periods: DataFrame, edges: list[float]) -> DataFrame:
    """For each bucket, map every calendar to the candidate periods overlapping the bucket, in priority order."""
    last_bucket = len(edges) - 2
    spans = _with_bucket(periods, "starts_at", edges, "_first")
    spans = _with_bucket(spans, "ends_at", edges, "_last", if_null=last_bucket)
    placeholders = periods.select(
        "calendar_name", F.lit(0).alias("_first"), F.lit(last_bucket).alias("_last")
    )
    spans = spans.unionByName(placeholders.distinct(), allowMissingColumns=True)
    period_buckets = spans.filter(F.col("_first") <= F.col("_last")).withColumn(
        "_bucket", F.explode(F.sequence("_first", "_last"))
    )

    # Treat bounds outside the bucket as unbounded, so periods spanning it deduplicate to one per calendar.
    candidates = period_buckets.groupBy(
        "_bucket",
        "calendar_name",
        F.when(F.col("_bucket") == F.col("_first"), F.col("starts_at")).alias(
            "starts_at"
        ),
        F.when(F.col("_bucket") == F.col("_last"), F.col("ends_at")).alias("ends_at"),
    ).agg(
        F.min("period_id").alias("period_id"),
        F.min_by("period_name", "period_id").alias("period_name"),
    )

    period = F.when(
        F.col("period_id").isNotNull(),
        F.struct("period_id", "period_name", "starts_at", "ends_at"),
    )
    period_lists = candidates.groupBy("_bucket", "calendar_name").agg(
        F.sort_array(F.collect_list(period)).alias("list")
    )
    return period_lists.groupBy("_bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("calendar_name", "list"))).alias(
            "_shortlists"
        )
    )
