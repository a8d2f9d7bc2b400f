"""Near-duplicate detection using an exact Jaccard self-join with vertical partitioning (Rong et al., 2017).

The global shingle ordering is partitioned into fragments. Overlaps are counted per fragment and summed per
pair, so no task needs both full sets, and a text that appears in many pairs is distributed across one join key
per fragment.

Prefix filtering builds the candidate groups: two texts can only match if they share a prefix shingle.
Clustering avoids enumerating all pairs. A few probes are compared with every member of their group, and texts
that are already connected are not compared again. Each round samples more probes from the unconnected members
until none remain. A large near-duplicate cluster therefore needs only a few comparisons per text, while every
pair that could merge two components is still checked.
"""

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, with_component_representatives
from tillroll.llm.documents import (
    DOCUMENT_KEY,
    checkpoint_and_coalesce,
    filter_by_document_keys,
    size_aware_join,
)
from tillroll.llm.shingle_sets import (
    SIGNATURE_WORDS,
    SimilarityConfig,
    estimate_row_sizes,
    build_ordered_shingle_sets,
)
from tillroll.operators.joins import lookup_join
from tillroll.session import materialize

N_FRAGMENTS = 8
PROBE_GROWTH = 64
ROWS_PER_TASK = 20_000


class JaccardJoinResult(NamedTuple):
    """Matching pairs of distinct texts, and the mapping from documents to texts."""

    pairs: DataFrame
    members: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_fragments: int = N_FRAGMENTS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row, including duplicates: ``doc_id``, the text's ``digest``, ``n_shingles``,
    ``component_id`` (the minimum ``doc_id`` in the component, or null if all are null) and ``kept`` (true for
    the group's representative document).

    Text is tokenised on whitespace and compared ignoring ASCII case. A text shorter than the shingle size forms
    one shingle. Null or blank texts have no shingles and never match, even their own duplicates. Other columns
    are ignored.
    """
    rows, shingle_sets, candidate_sets = _prepare_shingle_sets(docs, similarity)
    components = _find_components(candidate_sets, similarity.min_percent, n_fragments)

    texts = with_component_representatives(
        shingle_sets.select("node", "first_id", "digest", "n_shingles"), components
    )
    grouped = size_aware_join(rows, texts.drop("node", "first_id"), ["digest"])
    is_empty = F.col("n_shingles") == 0
    component_id = F.when(is_empty, F.col("doc_id")).otherwise(F.col("component_id"))
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(component_id)
    return grouped.select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_fragments: int = N_FRAGMENTS,
) -> JaccardJoinResult:
    """Return all matching pairs with their similarity, for auditing a threshold or weighting documents.

    Uses the same matching rules as :func:`group_near_duplicates`.

    ``pairs`` has one row per matching pair of distinct texts: the ``digest`` and minimum ``doc_id`` of the first,
    the ``other_digest`` and ``other_id`` of the second, and their ``overlap`` and ``jaccard``. Each pair is ordered
    by id, nulls first. ``members`` has one row per input row, including duplicates: ``doc_id``, ``digest`` and
    ``n_links`` (the number of other rows it matches directly). Exact duplicates count towards ``n_links`` but are
    not listed in ``pairs``. Null texts, blank texts and empty input produce no matches. Other columns are ignored.

    The number of pairs is quadratic in the number of distinct, mutually similar texts. To deduplicate, use
    :func:`group_near_duplicates` instead.
    """
    rows, shingle_sets, candidate_sets = _prepare_shingle_sets(docs, similarity)
    digest_counts = rows.groupBy("digest").agg(F.count("*").alias("n_copies"))
    texts = materialize(
        shingle_sets.select("node", "first_id", "digest", "n_shingles").join(
            digest_counts.hint("merge"), "digest"
        )
    )

    links = _find_all_links(candidate_sets, similarity.min_percent, n_fragments)
    text_metadata = F.struct("first_id", "digest", "n_shingles", "n_copies")
    for join_key, alias in (("node", "one"), ("parent", "other")):
        links = materialize(
            size_aware_join(
                links,
                texts.select(F.col("node").alias(join_key), text_metadata.alias(alias)),
                [join_key],
            )
        )
    left = F.least("one", "other")
    right = F.greatest("one", "other")
    pairs = links.select(
        left["first_id"].alias("doc_id"),
        left["digest"].alias("digest"),
        right["first_id"].alias("other_id"),
        right["digest"].alias("other_digest"),
        "overlap",
        (
            F.col("overlap")
            / (left["n_shingles"] + right["n_shingles"] - F.col("overlap"))
        ).alias("jaccard"),
    )

    n_exact_duplicates = F.when(
        F.col("n_shingles") > 0, F.col("n_copies") - 1
    ).otherwise(0)
    link_counts = texts.select("digest", n_exact_duplicates.alias("n"))
    link_counts = link_counts.union(links.select("one.digest", "other.n_copies"))
    link_counts = link_counts.union(links.select("other.digest", "one.n_copies"))
    members = size_aware_join(
        rows, link_counts.groupBy("digest").agg(F.sum("n").alias("n_links")), ["digest"]
    )
    return JaccardJoinResult(pairs, members.select("doc_id", "digest", "n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the lowest ``doc_id`` in each group, unchanged and only once even if it is duplicated."""
    dedup_results = materialize(
        group_near_duplicates(docs, similarity).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    is_duplicated = F.col("count") > 1
    deduplicated = filter_by_document_keys(
        docs, dedup_results.filter(~F.col("kept") | is_duplicated), "left_anti"
    )
    duplicate_keys = dedup_results.filter(F.col("kept") & is_duplicated)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_document_keys(docs, duplicate_keys, "left_semi").dropDuplicates(
                DOCUMENT_KEY
            )
        )
    return deduplicated.select("row.*")


def fragment_overlaps(
    pairs: DataFrame, shingle_sets: DataFrame, split_points: list[int]
) -> DataFrame:
    """Sum each ``(node, parent)`` pair's ``overlap`` across fragments, dropping pairs with no overlap.

    ``parent`` can be a hot key. It is joined last, once the rows include their shingle segments, so that Spark's
    skew join handling sees their full size and can split the skewed partitions.
    """
    nodes = pairs.select(F.explode(F.array("node", "parent")).alias("node")).distinct()
    bounds = [0, *split_points, 2**63 - 1]
    fragments = F.array(
        *(
            _filter_in_range(F.col("shared"), low, high)
            for low, high in zip(bounds, bounds[1:])
        )
    )
    candidate_sets = lookup_join(
        shingle_sets.select("node", "shared"), nodes, ["node"], "left_semi"
    )
    segments = candidate_sets.select(
        "node", F.posexplode(fragments).alias("fragment", "segment")
    ).filter(F.size("segment") > 0)

    pair_fragments = pairs.withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(len(split_points))))
    )
    joined = pair_fragments.join(segments.hint("merge"), ["node", "fragment"])
    joined = joined.join(
        segments.toDF("parent", "fragment", "other").hint("merge"),
        ["parent", "fragment"],
    )
    overlap = F.sum(F.size(F.array_intersect("segment", "other"))).alias("overlap")
    return joined.groupBy(*pairs.columns).agg(overlap).filter(F.col("overlap") > 0)


def _prepare_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row size estimates, a shingle set and ``node`` id per distinct text, and the sets eligible to match."""
    rows = materialize(estimate_row_sizes(docs))
    shingle_sets = materialize(
        build_ordered_shingle_sets(docs, rows, similarity).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    return (
        rows,
        shingle_sets,
        checkpoint_and_coalesce(
            shingle_sets.filter(F.size("shared") > 0).drop("digest", "first_id"),
            ROWS_PER_TASK,
        ),
    )


def _find_all_links(
    shingle_sets: DataFrame, min_percent: int, n_fragments: int
) -> DataFrame:
    members = _build_candidate_groups(shingle_sets, min_percent).withColumns(
        {"component": F.col("node"), "is_probe": F.lit(True)}
    )
    pairs = materialize(_generate_candidate_pairs(materialize(members), min_percent))
    overlaps = fragment_overlaps(
        pairs, shingle_sets, _fragment_boundaries(shingle_sets, n_fragments)
    )
    return materialize(
        overlaps.filter(F.col("overlap") >= F.col("needed")).drop("needed")
    )


def _find_components(
    shingle_sets: DataFrame, min_percent: int, n_fragments: int
) -> DataFrame:
    split_points = _fragment_boundaries(shingle_sets, n_fragments)
    components = shingle_sets.sparkSession.range(0).select(
        F.col("id").alias("node"), F.col("id").alias("parent")
    )
    members = checkpoint_and_coalesce(
        _build_candidate_groups(shingle_sets, min_percent).withColumn(
            "component", F.col("node")
        ),
        ROWS_PER_TASK,
    )
    n_probes = 1
    while not (
        members := checkpoint_and_coalesce(
            _with_probes(members, n_probes), ROWS_PER_TASK
        )
    ).isEmpty():
        pairs = checkpoint_and_coalesce(
            _generate_candidate_pairs(members, min_percent), ROWS_PER_TASK
        )
        members = members.filter(~F.col("is_probe")).drop("is_probe")
        if not pairs.isEmpty():
            links = fragment_overlaps(pairs, shingle_sets, split_points).filter(
                F.col("overlap") >= F.col("needed")
            )
            components = connected_components(
                links.select("node", "parent").unionByName(components)
            )
            members = size_aware_join(members, components, ["node"], "left")
            members = members.withColumn(
                "component", F.coalesce("parent", "node")
            ).drop("parent")
        n_probes *= PROBE_GROWTH
    return components


def _fragment_boundaries(shingle_sets: DataFrame, n_fragments: int) -> list[int]:
    """Return split points in the global shingle ordering that divide a typical set into equal fragments."""
    quantiles = [
        F.get("shared", (F.size("shared") * (k / n_fragments)).cast("int"))
        for k in range(n_fragments)
    ]
    split_points = shingle_sets.agg(
        *(F.percentile_approx(quantile, 0.5, 100) for quantile in quantiles)
    ).first()[1:]
    return sorted({point for point in split_points if point is not None})


def _filter_in_range(ranks: Column, low: int, high: int) -> Column:
    return F.filter(ranks, lambda rank: (rank >= low) & (rank < high))


def _build_candidate_groups(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(centre, node, ...)`` rows such that any two matching texts share a ``centre``.

    Two texts can only overlap from their first shared shingle onwards, which gives an upper bound, ``reach``, on
    the size of a matching set. The smaller text of a pair must have a ``reach`` of at least its own size. Among
    such texts, each shingle uses the one with the fewest unique shingles as its centre, so the many shingles of
    a near-duplicate cluster map to a single candidate group.
    """
    size = F.col("n_shingles")
    n_shared = F.size("shared")
    shingle_sets = shingle_sets.withColumn("n_unique", size - n_shared)
    prefix = F.slice(
        "shared", 1, (n_shared - F.ceil(size * min_percent / 100) + 1).cast("int")
    )
    postings = shingle_sets.select(
        "node", size, "n_unique", F.posexplode(prefix).alias("place", "shingle")
    )
    suffix_length = size - F.col("n_unique") - F.col("place")
    postings = postings.withColumn(
        "reach", F.floor(suffix_length * (100 + min_percent) / min_percent) - size
    )

    can_be_smaller = F.col("reach") >= size
    centre_sort_key = F.shiftleft("n_unique", 31) + F.pmod(
        F.xxhash64("node"), F.lit(2**31)
    )
    centres = postings.groupBy("shingle").agg(
        F.min_by("node", F.when(can_be_smaller, centre_sort_key)).alias("centre"),
        F.min(F.when(can_be_smaller, size)).alias("smallest"),
        F.count("*").alias("n_texts"),
    )
    centres = materialize(
        centres.filter((F.col("n_texts") > 1) & F.isnotnull("centre")).drop("n_texts")
    )
    candidates = postings.join(centres.hint("merge"), "shingle").filter(
        F.col("reach") >= F.col("smallest")
    )
    members = candidates.groupBy("centre", "node").agg(F.max("reach").alias("reach"))
    return members.join(
        shingle_sets.select("node", size, "n_unique", "signature").hint("merge"), "node"
    )


def _with_probes(members: DataFrame, n_probes: int) -> DataFrame:
    """Filter to candidate groups that span multiple components and flag their probes.

    ``is_probe`` marks the centre and a sample of about ``n_probes`` members outside the group's largest
    component, or all such members if there are at most ``n_probes``.
    """
    component_sizes = members.groupBy("centre", "component").count()
    largest_component = F.max_by(
        "component",
        F.struct("count", F.col("component") == F.col("centre"), "component"),
    )
    group_stats = component_sizes.groupBy("centre").agg(
        largest_component.alias("largest"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
    )
    sample_hash = F.pmod(F.xxhash64("node", F.lit(n_probes)), F.lit(2**40)) / 2**40
    is_sampled = (F.col("component") != F.col("largest")) & (
        sample_hash * F.col("n_strays") < n_probes
    )
    active_members = size_aware_join(
        members, group_stats.filter(F.col("n_strays") > 0), ["centre"]
    )
    return active_members.select(
        *members.columns,
        (is_sampled | (F.col("node") == F.col("centre"))).alias("is_probe"),
    )


def _generate_candidate_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Pair each probe (as ``parent``) with members of other components that pass the size and signature filters.

    The size of two sets' symmetric difference is at least their combined unique shingle count plus the Hamming
    distance between their signatures.
    """
    probes = members.filter("is_probe").select("centre", F.struct("*").alias("probe"))
    total_size = F.col("n_shingles") + F.col("probe.n_shingles")
    min_overlap = F.ceil(total_size * min_percent / (100 + min_percent))
    hamming_distances = (
        F.bit_count(F.get("signature", k).bitwiseXOR(F.get("probe.signature", k)))
        for k in range(SIGNATURE_WORDS)
    )
    min_difference = reduce(
        add, hamming_distances, F.col("n_unique") + F.col("probe.n_unique")
    )
    pairs = size_aware_join(members, probes, ["centre"]).filter(
        (F.col("component") != F.col("probe.component"))
        & (~F.col("is_probe") | (F.col("node") > F.col("probe.node")))
        & (F.col("n_shingles") <= F.col("probe.reach"))
        & (F.col("probe.n_shingles") <= F.col("reach"))
        & (min_difference <= total_size - 2 * min_overlap)
    )
    return pairs.select(
        "node", F.col("probe.node").alias("parent"), min_overlap.alias("needed")
    ).distinct()
