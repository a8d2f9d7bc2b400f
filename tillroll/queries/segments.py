"""Queries that fit, assign and evaluate customer segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analyses import customers, segments
from tillroll.analyses.cleaning import (
    CLEANING_INPUT_COLUMNS,
    clean_transactions,
    filter_sales_lines,
)
from tillroll.analyses.segments import POINT_COLUMNS, DEFAULT_CENTRES, SegmentModel
from tillroll.operators import silhouette
from tillroll.operators.kmeans import assign_clusters
from tillroll.plans.analysis import run_stage
from tillroll.queries import inputs
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL
from tillroll.queries.customers import CUSTOMER_FEATURES_SQL, customer_features
from tillroll.session import materialize
from tillroll.sources.tables import read_table


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale customer features for clustering."""
    return segments.build_customer_points(customer_features(spark, data_dir))


STANDARDIZE_CUSTOMERS_SQL = f"""
SELECT customer_id,
    coalesce((total_spend - avg(total_spend) OVER ()) / nullif(stddev_pop(total_spend) OVER (), 0), 0) AS spend_z,
    coalesce((mean_line - avg(mean_line) OVER ()) / nullif(stddev_pop(mean_line) OVER (), 0), 0) AS mean_line_z,
    n_invoices
FROM ({CUSTOMER_FEATURES_SQL})
"""


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of three k-means segments, using the best of ten initialisations."""
    return segments.build_customer_kmeans(
        standardize_customers(spark, data_dir)
    ).segments()


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve: inertia and cluster centres for each k from 2 to 19."""
    return segments.elbow_curve(standardize_customers(spark, data_dir))


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the current customers from the baseline centres until convergence, preserving cluster IDs."""
    return (
        segments.build_customer_kmeans(standardize_customers(spark, data_dir))
        .refine(DEFAULT_CENTRES)
        .drop(*POINT_COLUMNS)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who are new or have changed segment after ingesting the feed.

    Segments are assigned by a persisted model fitted on the historical data only.
    """
    history_df, feed_df = (
        read_table(spark, data_dir, name, *CLEANING_INPUT_COLUMNS).withColumn(
            "from_feed", F.lit(name == "invoice_feed")
        )
        for name in ("invoice_lines", "invoice_feed")
    )
    clean_df = clean_transactions(
        history_df.union(feed_df), carry=["from_feed"], order=["from_feed", "row_id"]
    )
    sales_df = materialize(
        filter_sales_lines(clean_df).select(
            "from_feed", "customer_id", "invoice_no", "total"
        )
    )
    prior_features_df = materialize(
        customers.customer_features(sales_df.filter(~F.col("from_feed")))
    )
    model_df = inputs.new_store(spark).write(
        "segment_model", SegmentModel.fit(prior_features_df).to_table(spark)
    )
    return segments.segment_migration(
        SegmentModel.from_table(model_df),
        prior_features_df,
        customers.customer_features(sales_df),
    )


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report centres, inertia and exact silhouette score for three segments.

    The report is persisted along with the cluster assignments and the elbow curve.
    """
    clean_df = inputs.clean(spark, data_dir, by_invoice=True)
    return run_stage("segments", clean_df, inputs.new_store(spark))[
        "segmentation_report"
    ]


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest baseline segment, without refitting."""
    return _assign_baseline_segments(spark, data_dir).drop(*POINT_COLUMNS)


STANDING_SEGMENTS_SQL = f"""
SELECT *, [
        sqrt((spend_z - centre[1]) ** 2 + (mean_line_z - centre[2]) ** 2 + (n_invoices - centre[3]) ** 2)
        FOR centre IN [[0, 0, 2], [0, 2, 6], [2, 0, 20]]
    ] AS distances,
    list_min(distances) AS distance, (list_position(distances, distance) - 1)::INT AS cluster
FROM ({STANDARDIZE_CUSTOMERS_SQL})
"""

ASSIGN_SEGMENTS_SQL = (
    f"SELECT customer_id, cluster, distance FROM ({STANDING_SEGMENTS_SQL})"
)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid and inertia of each baseline segment."""
    return segments.summarise_segments(_assign_baseline_segments(spark, data_dir))


CLUSTER_SUMMARY_SQL = f"""
SELECT *, sum(cluster_inertia) OVER () AS inertia
FROM (
    SELECT cluster, count(*) AS n_customers, avg(s.spend_z) AS spend_z, avg(s.mean_line_z) AS mean_line_z,
        avg(s.n_invoices) AS n_invoices,
        count(*) * (var_pop(s.spend_z) + var_pop(s.mean_line_z) + var_pop(s.n_invoices)) AS cluster_inertia
    FROM ({STANDING_SEGMENTS_SQL}) s GROUP BY cluster
)
"""


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact silhouette score for the baseline segments, using all pairwise distances."""
    scores = silhouette.silhouette_scores(
        _assign_baseline_segments(spark, data_dir), POINT_COLUMNS
    )
    return scores.select(
        "customer_id", "cluster", "own_distance", "other_distance", "silhouette"
    )


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score of the baseline segments from a sample of 2,000 customers."""
    return segments.estimate_silhouette(_assign_baseline_segments(spark, data_dir))


def segment_country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and returns by baseline segment and country."""
    return segments.segment_country_profile(inputs.clean(spark, data_dir))


SEGMENT_COUNTRY_PROFILE_SQL = f"""
SELECT coalesce(s.cluster, -1) AS cluster, country, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT invoice_no) AS n_invoices, coalesce(sum(total) FILTER (total >= 0), 0) AS revenue,
    coalesce(sum(total) FILTER (total < 0), 0) AS returned,
    (-returned)::DOUBLE / nullif(revenue, 0)::DOUBLE AS return_share
FROM ({CLEAN_TRANSACTIONS_SQL}) LEFT JOIN ({ASSIGN_SEGMENTS_SQL}) s USING (customer_id)
WHERE country IS NOT NULL GROUP BY 1, 2
"""


def _assign_baseline_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_clusters(
        standardize_customers(spark, data_dir), POINT_COLUMNS, DEFAULT_CENTRES
    )
