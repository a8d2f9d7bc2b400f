"""Rank tests of whether order sizes differ between weekdays, sale periods and countries.

Groups are always filtered before ranking, so rows excluded from a test do not affect its ranks.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analyses.countries import filter_export_lines
from tillroll.analyses.invoices import invoice_totals, filter_sales_invoices
from tillroll.operators.distribution import with_mid_rank
from tillroll.operators.kruskal import dunn_tests, kruskal_wallis
from tillroll.operators.rows import drop_missing, add_missing_labels
from tillroll.rules import HOME_COUNTRIES, TRADING_WEEKDAYS
from tillroll.session import materialize

FACTORS = ("weekday", "special_period", "country")


def rank_test_invoice_totals(clean: DataFrame) -> DataFrame:
    """Return the non-negative net totals per invoice number, weekday, sale period and country."""
    return filter_sales_invoices(
        invoice_totals(clean, ["invoice_no", *FACTORS], labels=())
    ).drop("n_lines")


def invoice_mid_ranks(clean: DataFrame) -> DataFrame:
    """Return :func:`rank_test_invoice_totals` with the global mid-rank of each total."""
    return with_mid_rank(rank_test_invoice_totals(clean), "total")


def top_export_countries(
    invoices: DataFrame, n: int = 5, exclude: Collection[str] = HOME_COUNTRIES
) -> list[str]:
    """Return the top ``n`` export countries by summed invoice total, breaking ties by ascending name."""
    totals = (
        filter_export_lines(invoices, exclude)
        .groupBy("country")
        .agg(F.sum("total").alias("total"))
    )
    return [
        row.country
        for row in totals.orderBy(F.desc("total"), "country").limit(n).collect()
    ]


def kruskal_report(
    clean: DataFrame,
    factors: Collection[str] = FACTORS,
    weekdays: Collection[str] = TRADING_WEEKDAYS,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Run one Kruskal-Wallis test on invoice totals per ``factor``.

    The groups are ``weekdays``, all sale periods, and ``countries`` (by default the top five export countries).
    """
    results = kruskal_wallis(
        _unpivot_factors(clean, factors, weekdays, countries),
        "group",
        "total",
        ["factor"],
    )
    return add_missing_labels(
        results, "factor", list(factors), zeros=["n", "n_groups"]
    ).select(
        "factor",
        "n_groups",
        F.col("n").alias("n_invoices"),
        "h",
        "dof",
        "p_value",
        "significant",
    )


def pairwise_rank_tests(
    clean: DataFrame,
    factors: Collection[str] = FACTORS,
    weekdays: Collection[str] = TRADING_WEEKDAYS,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Run Dunn's post-hoc test on every pair of groups within each ``factor`` of :func:`kruskal_report`."""
    return dunn_tests(
        _unpivot_factors(clean, factors, weekdays, countries),
        "group",
        "total",
        ["factor"],
    )


def kruskal_by_product(sales: DataFrame) -> DataFrame:
    """Test, for each product, whether the quantity per line differs between sale periods."""
    results = kruskal_wallis(
        drop_missing(sales, ["stock_code"]),
        "special_period",
        "quantity",
        ["stock_code"],
    )
    return results.withColumnRenamed("n", "n_lines")


def _unpivot_factors(
    clean: DataFrame,
    factors: Collection[str],
    weekdays: Collection[str],
    countries: Collection[str] | None,
) -> DataFrame:
    """Unpivot to one row per invoice ``total`` and ``factor``; ``group`` is null for groups excluded from the test."""
    invoices = materialize(rank_test_invoice_totals(clean).drop("invoice_no"))
    selected_groups = {
        "weekday": weekdays,
        "country": top_export_countries(invoices) if countries is None else countries,
    }
    masked_columns = {
        name: F.when(F.col(name).isin(list(groups)), F.col(name))
        for name, groups in selected_groups.items()
    }
    return invoices.withColumns(masked_columns).unpivot(
        "total", list(factors), "factor", "group"
    )
