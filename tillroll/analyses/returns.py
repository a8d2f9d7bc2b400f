"""Product return statistics, rankings and matching to sales.

Most metrics count return groups: return lines deduplicated on customer, country and amount.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analyses.cleaning import filter_return_lines
from tillroll.functions.amounts import sum_amounts
from tillroll.operators.distribution import describe
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import align_by_position
from tillroll.operators.ranking import top_k
from tillroll.operators.rows import drop_missing, add_missing_labels
from tillroll.session import materialize

GROUP_KEY = ("customer_id", "country", "total")


def aggregate_returns(clean: DataFrame) -> DataFrame:
    """Count lines and distinct invoices per customer, country and (negative) line amount."""
    groups = drop_missing(filter_return_lines(clean), ["country"]).groupBy(*GROUP_KEY)
    return groups.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
    )


def return_summary(clean: DataFrame) -> DataFrame:
    """Summarise returned amounts at both group and line ``grain``.

    ``return_ratio`` is the group or line count divided by the whole table's distinct invoice count, as a fraction.
    """
    # In a single scan, keep every return line and reduce all other lines to their distinct invoice numbers.
    return_columns = [
        F.when(F.col("total") < 0, F.col(name)).alias(name)
        for name in ("row_id", *GROUP_KEY)
    ]
    reduced = materialize(clean.select("invoice_no", *return_columns).distinct())

    lines = filter_return_lines(reduced).select(*GROUP_KEY)
    groups = drop_missing(lines, ["country"]).distinct()
    amounts = groups.withColumn("grain", F.lit("group")).union(
        lines.withColumn("grain", F.lit("line"))
    )
    stats = add_missing_labels(
        describe(amounts, "total", ["grain"]),
        "grain",
        ["group", "line"],
        zeros=["n", "amount"],
    )
    ratio = F.try_divide(
        "n", reduced.agg(F.count_distinct("invoice_no")).scalar()
    ).alias("return_ratio")
    return stats.select(
        "grain", "n", "amount", "mean", "minimum", "maximum", "p25", "p75", ratio
    )


def top_returners(groups: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rank the top ``k`` customers or countries by returns, with one ``ranking`` by amount and one by count."""
    totals = (
        drop_missing(groups, [key])
        .groupBy(key)
        .agg(sum_amounts("total").alias("amount"), F.count("*").alias("n_groups"))
        .withColumn("ranking", F.explode(F.lit(["amount", "count"])))
    )
    sort_key = F.when(F.col("ranking") == "amount", F.col("amount")).otherwise(
        -F.col("n_groups")
    )
    return top_k(totals, [sort_key, key], k, ["ranking"]).select(
        "ranking", "place", key, "amount", "n_groups"
    )


def match_returns_to_sales(clean: DataFrame) -> DataFrame:
    """As-of join each return line to the customer's latest sale of the product at or before it. Reads ``clean`` twice.

    Timestamp ties use the highest ``row_id``. ``days_after`` is the number of calendar days since the sale, and
    ``sale_net`` is the sale total net of all returns matched to it. These are null for unmatched returns.
    """
    customer_product_key = ["customer_id", "stock_code"]
    total = F.col("total")
    event_key = [*customer_product_key, "invoice_ts"]
    latest_sale = F.max(
        F.when(total >= 0, F.struct("invoice_ts", "row_id", "total"))
    ).alias("sale")
    events = (
        drop_missing(clean, event_key)
        .groupBy(*event_key)
        .agg(latest_sale, F.sum(F.when(total < 0, total)).alias("returned"))
    )

    # Window within each day, then across days, so partitions stay bounded even for a hot customer-product key.
    events = events.withColumn("day", F.col("invoice_ts").cast("date"))
    intraday_window = Window.partitionBy(*customer_product_key, "day").orderBy(
        "invoice_ts"
    )
    events = events.withColumns(
        {
            "sale": F.max("sale").over(intraday_window),
            "ends_day": F.lead("day").over(intraday_window).isNull(),
        }
    )
    events = materialize(events.filter(F.col("ends_day") | F.isnotnull("returned")))
    prior_days_window = (
        Window.partitionBy(*customer_product_key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sales = events.filter("ends_day").select(
        *customer_product_key,
        "day",
        F.max("sale").over(prior_days_window).alias("earlier"),
    )
    matched = drop_missing(events, ["returned"]).join(
        prior_sales, [*customer_product_key, "day"]
    )
    matched = materialize(
        matched.select(
            *event_key, "returned", F.coalesce("sale", "earlier").alias("sale")
        ).dropna()
    )

    matched = matched.withColumn("sale_row_id", F.col("sale.row_id"))
    returns_per_sale = matched.groupBy("sale_row_id").agg(
        sum_amounts("returned").alias("all_returned")
    )
    sale_lookup = lookup_join(matched, returns_per_sale, ["sale_row_id"]).select(
        *event_key,
        "sale_row_id",
        F.col("sale.total").alias("sale_total"),
        F.datediff(
            F.col("invoice_ts").cast("date"), F.col("sale.invoice_ts").cast("date")
        ).alias("days_after"),
        (F.col("sale.total") + F.col("all_returned")).alias("sale_net"),
    )
    return_lines = filter_return_lines(clean).select("row_id", *event_key, "total")
    return lookup_join(return_lines, sale_lookup, event_key, "left").drop("invoice_ts")


def align_returns_by_position(clean: DataFrame) -> DataFrame:
    """Pair the i-th return group, in key order, with the i-th clean line. Reads ``clean`` twice.

    The pairing has no business meaning; it reproduces how legacy reports attributed returns.
    """
    groups = (
        drop_missing(filter_return_lines(clean), ["country"])
        .select(*GROUP_KEY)
        .distinct()
    )
    lines = clean.select(
        *(
            F.col(name).alias(f"line_{name}")
            for name in ("row_id", "customer_id", "country")
        )
    )
    return align_by_position(groups, lines, GROUP_KEY, ["line_row_id"])


def top_returners_by_position(aligned: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Compute :func:`top_returners` as legacy reports did, attributing each group to its positionally aligned line."""
    return top_returners(
        aligned.select(F.col(f"line_{key}").alias(key), "total"), key, k
    )
