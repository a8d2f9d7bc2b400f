"""The Kruskal-Wallis rank test (1952) and Dunn's pairwise post hoc test (1964), for any number of samples at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import zero_if_negligible
from tillroll.functions.p_values import chi_square_p_value
from tillroll.operators.distribution import value_counts
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.rows import drop_missing


def kruskal_wallis(
    df: DataFrame,
    group_col: str,
    value_col: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether ``value_col`` has the same distribution in every group, separately for each ``by`` key.

    Returns ``n``, ``n_groups``, the tie-corrected statistic ``h``, ``dof``, ``p_value`` and whether it is
    ``significant`` at ``alpha``. The last four are null if there is only one group or all values are equal.
    Ranks are computed from counts per distinct value rather than from individual rows.
    """
    # H is (n - 1) times the ratio of between-group to total rank variance.
    rank_sums = _rank_sums(df, group_col, value_col, by)
    variance_ratio = F.try_divide(
        F.sum(F.pow("offsets", 2) / F.col("n")), F.sum("squares")
    )
    tests = rank_sums.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.count("*").alias("n_groups"),
        F.when(
            F.count("*") > 1, zero_if_negligible((F.sum("n") - 1) * variance_ratio)
        ).alias("h"),
    )
    return (
        tests.withColumn(
            "dof", F.when(F.col("h").isNotNull(), F.col("n_groups") - 1).cast("int")
        )
        .withColumn("p_value", chi_square_p_value(F.col("h"), F.col("dof")))
        .withColumn("significant", F.col("p_value") < alpha)
    )


def dunn_tests(
    df: DataFrame,
    group_col: str,
    value_col: str,
    by: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Compare all pairs of groups within each ``by`` key using pooled ranks. Assumes few groups per key.

    Returns the two groups' names, sizes and mean ranks, the tie-corrected ``z``, its two-sided ``p_value``,
    the Bonferroni-corrected ``p_adjusted``, and whether the latter is ``significant`` at ``alpha``. The
    last four are null when all values are equal.
    """
    window = Window.partitionBy(*by)
    n_total = F.sum("n").over(window)
    n_groups = F.count("*").over(window)
    group_stats = F.struct(
        F.col(group_col).alias("name"),
        "n",
        (F.col("offsets") / F.col("n") / 2).alias("offset"),
    )
    pairs = _rank_sums(df, group_col, value_col, by).select(
        *by,
        group_stats.alias("a"),
        F.collect_list(group_stats)
        .over(window.orderBy(group_col).rowsBetween(1, Window.unboundedFollowing))
        .alias("later"),
        ((n_total + 1) / 2).alias("middle"),
        F.try_divide(F.sum("squares").over(window) / 4, n_total - 1).alias("variance"),
        (n_groups * (n_groups - 1) / 2).alias("n_pairs"),
    )
    standard_error = F.sqrt(F.col("variance") * (1 / F.col("a.n") + 1 / F.col("b.n")))
    z = zero_if_negligible(
        F.try_divide(F.col("a.offset") - F.col("b.offset"), standard_error)
    )
    p_value = chi_square_p_value(z * z, F.lit(1))
    p_adjusted = F.when(
        p_value.isNotNull(), F.least(p_value * F.col("n_pairs"), F.lit(1.0))
    )
    return pairs.withColumn("b", F.explode("later")).select(
        *by,
        *(F.col(f"{side}.name").alias(f"group_{side}") for side in "ab"),
        *(F.col(f"{side}.n").alias(f"n_{side}") for side in "ab"),
        *(
            (F.col("middle") + F.col(f"{side}.offset")).alias(f"mean_rank_{side}")
            for side in "ab"
        ),
        z.alias("z"),
        p_value.alias("p_value"),
        p_adjusted.alias("p_adjusted"),
        (p_adjusted < alpha).alias("significant"),
    )


def _rank_sums(
    df: DataFrame, group_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``n`` and the sum and sum of squares of its rank offsets, 2 * (mid-rank - mean rank).

    The offsets are integers, so their sum is exact and free of floating-point cancellation error.
    """
    ranked = with_running_totals(
        value_counts(drop_missing(df, [group_col]), value_col, [*by, group_col]),
        [value_col],
        ["n"],
        by,
    )
    offset = (2 * F.col("n_before") + F.col("n_tied") - F.col("n_all")).cast(
        "decimal(19,0)"
    )
    return ranked.groupBy(*by, group_col).agg(
        F.sum("n").alias("n"),
        F.sum(offset * F.col("n")).cast("double").alias("offsets"),
        F.sum(F.pow(offset, 2) * F.col("n")).alias("squares"),
    )
