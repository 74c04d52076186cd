"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate graphs.

Rows with the same shingle set form one *node*. Each node in a bucket is compared only with the
bucket's centre, so a bucket of n nodes costs n - 1 comparisons. This can miss an edge between two
leaf nodes, so leaves that still span multiple components in a bucket get an exact check afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from tillstream.llm.components import connected_components, merge_components
from tillstream.llm.corpus import (
    PassthroughColumns,
    carried,
    row_key,
    replicate_rows,
    text_key,
    text_or_empty,
    join_text,
    working_on,
)
from tillstream.llm.minhash import SimilarityConfig, sketch
from tillstream.llm.shingles import verify_candidate_pairs, reach, shingles
from tillstream.operators.skew import (
    find_duplicate_keys,
    apply_bloom_filter,
    salted_join,
)
from tillstream.storage.workspace import Workspace


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    carry: PassthroughColumns = (),
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and
    ``component_size``. Text is split on ASCII whitespace, with A to Z lowercased. Every edge is
    verified against the full shingle sets. ``component_id`` is the smallest id in the component
    (nulls last), and exactly one row with that id is kept, even if rows are duplicated. Null or
    blank text has no shingles and matches nothing. Empty input returns an empty result.
    """
    with working_on(documents) as workspace:
        sketches = documents.select(
            carried(carry),
            text_key(),
            sketch(text_or_empty(), similarity).alias("sketch"),
        )
        rows = workspace.stage(
            sketches.select(
                "row",
                "text_key",
                "sketch.*",
                monotonically_increasing_id().alias("row_no"),
            )
        )
        nodes = workspace.stage(_deduplicate_shingle_sets(rows))
        leaders = workspace.stage(
            _find_component_leaders(nodes, documents, similarity, workspace)
        )
        return workspace.keep(_build_dedup_results(rows, nodes, leaders))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all input columns."""
    return replicate_rows(
        documents, find_near_duplicates(documents, similarity, [row_key()]), col("kept")
    )


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its row ``count`` and ``first`` row."""
    sort_key = struct(
        isnull("row.doc_id").alias("unnamed"), "row", "text_key", "row_no"
    )
    return (
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            count("*").alias("count"),
            F.min(sort_key).alias("first"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", col("first.row_no"))
    )


def _find_component_leaders(
    nodes: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Map each ``node`` that shares a bucket to the ``leader`` of its connected component."""
    percent = similarity.percent
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = workspace.stage(find_duplicate_keys(members, "bucket"))

    def join_on_bucket(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return salted_join(df, lookup_df, "bucket", "node", sizes=shared_buckets)

    # The node with the most collisions across all bands is most likely the original. Using it as
    # the centre in every band also makes most candidate edges identical across bands.
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    members = workspace.stage(
        join_on_bucket(
            apply_bloom_filter(members, shared_buckets, ["bucket"]), shared_buckets
        ).withColumn("met", collision_count)
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("met", "node", "size")).alias("centre")
    )
    leaves = workspace.stage(
        join_on_bucket(members, centres).filter("node != centre.node")
    )

    candidate_nodes = workspace.stage(
        nodes.select("node", "first.text_key").join(members, "node", "semi")
    )
    shingles_col = shingles(col("text"), similarity.words).alias("shingles")
    shingle_sets = workspace.stage(
        join_text(candidate_nodes, documents).select("node", shingles_col)
    )

    size_filter = 100 * least("size", "centre.size") >= percent * greatest(
        "size", "centre.size"
    )
    edges = (
        leaves.filter(size_filter)
        .select("node", col("centre.node").alias("other"))
        .distinct()
    )
    components = connected_components(
        verify_candidate_pairs(workspace.stage(edges), shingle_sets, percent), workspace
    )
    leaders = workspace.stage(
        candidate_nodes.join(components, "node", "left").select(
            "node", coalesce("leader", "node").alias("leader")
        )
    )

    leaf_leaders = leaves.select("bucket", "node").join(leaders, "node")
    bucket_status = leaf_leaders.groupBy("bucket").agg(
        (F.min("leader") != F.max("leader")).alias("divided")
    )
    unresolved_nodes = (
        join_on_bucket(leaf_leaders, bucket_status.filter("divided"))
        .select("node", "leader")
        .distinct()
    )
    pairs = _find_cross_component_pairs(
        workspace.stage(shingle_sets.join(unresolved_nodes, "node")), percent, workspace
    )
    component_edges = pairs.join(
        verify_candidate_pairs(pairs, shingle_sets, percent), ["node", "other"]
    )
    component_edges = component_edges.select("leader", "other_leader").toDF(
        "node", "other"
    )
    return merge_components(leaders, connected_components(component_edges, workspace))


def _find_cross_component_pairs(
    shingle_sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return candidate pairs from different components, including all that meet the threshold.

    Uses prefix filtering: with each set sorted rarest first, the position of the first shared
    shingle bounds the overlap of two sets. This prunes texts that only share a common passage or
    have too many unique edits, without pairing them. Bounds are checked per component first, so
    pairs within a component are never generated.
    """
    postings = shingle_sets.select(
        "node",
        "leader",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    spans_components = (F.min("leader") != F.max("leader")).alias("crosses")
    shared_shingles = workspace.stage(
        postings.groupBy("shingle")
        .agg(count("*").alias("count"), spans_components)
        .filter("crosses")
    )
    postings = apply_bloom_filter(postings, shared_shingles, ["shingle"])
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    prefixes = workspace.stage(
        salted_join(postings, shared_shingles, "shingle", "node", sizes=shared_shingles)
        .withColumn("reach", reach(col("size"), max_overlap, percent))
        .filter(100 * col("reach") >= percent * col("size").cast("long"))
        .select("shingle", "node", "leader", "size", "reach")
    )

    index_prefixes = prefixes.filter("reach >= size").toDF(
        "shingle", "other", "other_leader", "other_size", "other_reach"
    )
    candidate_filter = "leader != other_leader AND other_size <= least(size, reach) AND size <= other_reach"
    component_bounds = index_prefixes.groupBy("shingle", "other_leader").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    join_key = struct("shingle", "other_leader").alias("target")
    probes = salted_join(prefixes, component_bounds, "shingle", "node").filter(
        candidate_filter
    )
    probes = probes.select(join_key, "node", "leader", "size", "reach")
    pairs = salted_join(
        index_prefixes.select(join_key, "*"), probes, "target", "other"
    ).filter(candidate_filter)
    return workspace.stage(
        pairs.select("node", "other", "leader", "other_leader").distinct()
    )


def _build_dedup_results(
    rows: DataFrame, nodes: DataFrame, leaders: DataFrame
) -> DataFrame:
    node_leaders = nodes.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    components = node_leaders.groupBy("leader").agg(
        F.min("first").alias("head"), F.sum("count").alias("rows")
    )
    components_by_digest = salted_join(
        node_leaders.select("node", "leader", "digest"),
        components,
        "leader",
        "node",
        sizes=leaders.groupBy("leader").count(),
    )
    non_blank_rows = salted_join(
        rows.filter("size > 0"), components_by_digest, "digest", "row_no", sizes=nodes
    ).select(
        "row.*",
        col("size").alias("n_shingles"),
        col("head.row.doc_id").alias("component_id"),
        (col("row_no") == col("head.row_no")).alias("kept"),
        col("rows").alias("component_size"),
    )
    blank_rows = rows.filter("size = 0").select(
        "row.*", "size", "row.doc_id", lit(True), lit(1)
    )
    return non_blank_rows.union(blank_rows)
