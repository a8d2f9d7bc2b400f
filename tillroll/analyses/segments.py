"""Customer segmentation: feature scaling, k-means clustering and segment reports."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analyses.customers import customer_features
from tillroll.functions.amounts import sum_amounts
from tillroll.operators.correlation import correlation_matrix
from tillroll.operators.features import Scaler
from tillroll.operators.joins import lookup_join
from tillroll.operators.kmeans import Centres, KMeans, assign_clusters, cluster_summary
from tillroll.operators.rows import drop_missing
from tillroll.operators.silhouette import sampled_silhouette
from tillroll.session import materialize

POINT_COLUMNS = ("spend_z", "mean_line_z", "n_invoices")
SCALED_COLUMNS = {"total_spend": "spend_z", "mean_line": "mean_line_z"}

# Default cluster centres: occasional buyers, buyers with high line amounts, and frequent buyers.
DEFAULT_CENTRES = ((0, 0, 2), (0, 2, 6), (2, 0, 20))

# Sentinel segment for customers with returns but no sales.
NO_SEGMENT = -1


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and indexed cluster centres for assigning customers to segments."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def fit(
        cls, features: DataFrame, initial_centres: Centres = DEFAULT_CENTRES
    ) -> "SegmentModel":
        """Fit the scaler on ``features`` and run k-means from ``initial_centres`` until convergence."""
        scaler = Scaler.fit(features, list(SCALED_COLUMNS))
        return cls(
            scaler,
            build_customer_kmeans(_scale_features(features, scaler))
            .settle(initial_centres)
            .means.tolist(),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "SegmentModel":
        """Load a model serialised by :meth:`to_table`."""
        row = table.first()
        return cls(
            Scaler({name: tuple(row[name]) for name in SCALED_COLUMNS}), row["centres"]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to one row with the ``centres`` and each scaled feature's mean and divisor."""
        vector_type = pa.list_(pa.float64())
        schema = pa.schema(
            {
                "centres": pa.list_(vector_type),
                **dict.fromkeys(SCALED_COLUMNS, vector_type),
            }
        )
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [{"centres": self.centres, **self.scaler.moments}], schema
            )
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each customer's ``cluster`` and ``distance`` to its centre, or no rows if fitted on empty data."""
        return assign_clusters(
            _scale_features(features, self.scaler).dropna(), POINT_COLUMNS, self.centres
        ).drop(*POINT_COLUMNS)


def segment_migration(
    model: SegmentModel, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the segment in both feature snapshots, and the ``movement``, for each customer in ``after``."""
    old_cluster = F.col("old_cluster")
    new_cluster = F.col("cluster").alias("new_cluster")
    old_assignments = model.assign(before).select(
        "customer_id", F.col("cluster").alias("old_cluster")
    )
    movement = (
        F.when(old_cluster.isNull(), "new")
        .when(old_cluster == F.col("cluster"), "stayed")
        .otherwise("moved")
        .alias("movement")
    )
    joined = model.assign(after).join(old_assignments, "customer_id", "left")
    return joined.select("customer_id", old_cluster, new_cluster, "distance", movement)


def customer_correlations(features: DataFrame) -> DataFrame:
    """Compute the correlation matrix of customers' unscaled spend, mean line amount and invoice count."""
    return correlation_matrix(features, ["total_spend", "mean_line", "n_invoices"])


def build_customer_points(features: DataFrame) -> DataFrame:
    """Build each customer's feature vector: z-scores of spend and mean line amount, and the unscaled invoice count.

    The features are materialized here, so the result is cheap to read repeatedly.
    """
    materialized = materialize(
        features.select(
            "customer_id",
            F.col("total_spend").cast("double"),
            "mean_line",
            "n_invoices",
        )
    )
    return _scale_features(materialized, Scaler.fit(materialized, list(SCALED_COLUMNS)))


def build_customer_kmeans(points: DataFrame, seed: int = 42) -> KMeans:
    """Create a :class:`KMeans` over the customer feature vectors."""
    return KMeans(points, POINT_COLUMNS, "customer_id", seed)


def elbow_curve(points: DataFrame) -> DataFrame:
    """Compute cluster centres, sizes and inertia for every k from 2 to 19."""
    return build_customer_kmeans(points).elbow().withColumnRenamed("n", "n_customers")


def summarise_segments(segments: DataFrame) -> DataFrame:
    """Compute the size, centroid and inertia of each segment."""
    return cluster_summary(segments, POINT_COLUMNS).withColumnRenamed(
        "n", "n_customers"
    )


def segmentation_report(
    segments: DataFrame, silhouette_sample_size: int | None = None
) -> DataFrame:
    """Return :func:`summarise_segments` with the mean ``silhouette``: exact, or estimated if a sample size is given."""
    silhouette = sampled_silhouette(
        segments, POINT_COLUMNS, "customer_id", sample_size=silhouette_sample_size
    )
    return summarise_segments(segments).withColumn(
        "silhouette", silhouette.select("silhouette").scalar()
    )


def estimate_silhouette(segments: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Return one row with ``n_customers``, ``n_sampled`` and the sample's mean silhouette against all customers."""
    estimate = sampled_silhouette(
        segments, POINT_COLUMNS, "customer_id", sample_size=sample_size
    )
    return estimate.select(
        segments.agg(F.count("*")).scalar().alias("n_customers"),
        "n_sampled",
        "silhouette",
    )


def segment_country_profile(
    clean: DataFrame, centres: Sequence[Sequence[float]] = DEFAULT_CENTRES
) -> DataFrame:
    """Aggregate customers, invoices, revenue and returns per country and segment, as defined by ``centres``."""
    total = F.col("total")
    invoices = materialize(
        clean.groupBy("customer_id", "country", "invoice_no").agg(
            F.count_if(total >= 0).alias("n_sold"),
            sum_amounts(F.when(total >= 0, total)).alias("revenue"),
            sum_amounts(F.when(total < 0, total)).alias("returned"),
        )
    )
    sales = invoices.filter(F.col("n_sold") > 0).withColumnRenamed("revenue", "total")
    segments = assign_clusters(
        build_customer_points(customer_features(sales, "n_sold")),
        POINT_COLUMNS,
        centres,
    )
    segmented = lookup_join(
        drop_missing(invoices, ["country"]),
        segments.select("customer_id", "cluster"),
        ["customer_id"],
        "left",
    )
    profile = segmented.groupBy(
        F.coalesce("cluster", F.lit(NO_SEGMENT)).alias("cluster"), "country"
    ).agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        sum_amounts("revenue").alias("revenue"),
        sum_amounts("returned").alias("returned"),
    )
    return_share = F.try_divide(
        (-F.col("returned")).cast("double"), F.col("revenue").cast("double")
    )
    return profile.withColumn("return_share", return_share)


def _scale_features(features: DataFrame, scaler: Scaler) -> DataFrame:
    scaled = features.withColumns(
        {
            scaled_name: scaler.z_score(name)
            for name, scaled_name in SCALED_COLUMNS.items()
        }
    )
    return scaled.select("customer_id", *POINT_COLUMNS)
