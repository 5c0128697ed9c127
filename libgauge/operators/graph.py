"""Graph algorithms implemented as iterative joins. Each iteration is written to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from libgauge.operators import skew
from libgauge.operators.skew import (
    skew_join_lookup,
    attach_splitting,
    add_group_aggregates,
)
from libgauge.session import materialize, materialize_with_metrics

PARTNERS_PER_BLOCK = 1_000
# Members in more sets than this are high-frequency: pairing all their sets may produce too many false candidates.
WIDESPREAD_SETS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its `component`, given edges `(high, low)` with `low < high`.

    The minimum nodes themselves are omitted. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (2014): the edge count never grows, and a chain converges in a logarithmic number of iterations.
    The degrees used to check convergence also identify hub nodes, whose edges are never shuffled to a single task.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        endpoints = edges.select(
            posexplode(array("low", "high")).alias("is_high", "node")
        )
        degrees = endpoints.groupBy("node").agg(
            count("*").alias("size"), F.max("is_high").alias("has_lower")
        )
        is_unconverged = expr("has_lower = 1 AND size > 1")
        is_hub = col("size") > skew.HOT_KEY_ROWS
        unconverged_count, hub_count = degrees.agg(
            count_if(is_unconverged), count_if(is_hub)
        ).first()
        if not unconverged_count:
            return edges.toDF("node", "component")
        hubs = (
            materialize(degrees.filter(is_hub).select("node", "size"))
            if hub_count
            else None
        )
        edges = materialize(
            _run_small_star_step(_run_large_star_step(edges, hubs), hubs)
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _run_large_star_step(edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = attach_splitting(
        edges.toDF("high", "node"), _get_min_neighbours(edges), ["node"], hubs, "left"
    )
    return joined.select("high", coalesce("least", "node").alias("low"))


def _run_small_star_step(edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined = attach_splitting(
        edges.toDF("node", "low"), _get_min_neighbours(edges), ["node"], hubs
    )
    high = when(col("low") == col("least"), col("node")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's `root` ancestor and `depth` in hops, given one `(node, parent)` link per node.

    Both are null if the path leads into a cycle. Pointer jumping doubles the path length in each iteration; if an
    iteration resolves no further paths, all remaining paths must lead into cycles.
    """
    paths = links.select(
        "node",
        col("parent").alias("reached"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("done"),
    )
    previous_open_count = None
    while True:
        paths, metrics = materialize_with_metrics(
            _run_pointer_jumping_step(paths), open=count_if(~col("done"))
        )
        if metrics["open"] in (0, previous_open_count):
            break
        previous_open_count = metrics["open"]
    done = col("done")
    root = when(done, col("reached"))
    depth = when(done, col("depth"))
    return paths.select("node", root.alias("root"), depth.alias("depth"))


def _run_pointer_jumping_step(paths: DataFrame) -> DataFrame:
    next_hops = paths.select(
        col("node").alias("reached"), struct("reached", "depth", "done").alias("onward")
    )
    extended = skew_join_lookup(
        paths.filter("NOT done"), next_hops, ["reached"], "left"
    ).select(
        "node",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.done", lit(True)).alias("done"),
    )
    # Redistribute paths that reached the same node: the next join can only split skew along its input partitions.
    return paths.filter("done").unionByName(extended).repartition("node")


def find_overlapping_set_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs `set_a < set_b` with at least two `shared` members, given distinct `(set, member)` rows.

    The result is exact. Each set must fit in a single row, but a member may belong to any number of sets.
    """
    member_lists = build_ranked_member_lists(members)
    pairs = generate_candidate_pairs(member_lists).distinct()
    for side in "ab":
        pairs = skew_join_lookup(
            pairs,
            member_lists.select("set", "ranked.member").toDF(f"set_{side}", side),
            [f"set_{side}"],
        )
    shared_count = size(array_intersect("a", "b")).cast("bigint")
    return pairs.select("set_a", "set_b", shared_count.alias("shared")).filter(
        "shared >= 2"
    )


def build_ranked_member_lists(members: DataFrame) -> DataFrame:
    """Collect each set's shared members into `ranked`, an array of `(sets, member)` sorted by ascending frequency."""
    shared_members = add_group_aggregates(members, ["member"], sets=count("*")).filter(
        "sets > 1"
    )
    ranked = sort_array(collect_list(struct("sets", "member")))
    return materialize(
        shared_members.groupBy("set")
        .agg(ranked.alias("ranked"))
        .filter("size(ranked) > 1")
    )


def generate_candidate_pairs(member_lists: DataFrame) -> DataFrame:
    """Generate candidate set pairs, possibly with duplicates, from the output of `build_ranked_member_lists`.

    Every pair with at least two shared members is included. The first shared member cannot be last in either set,
    so sets are joined on all members except the last (prefix filtering, Chaudhuri et al., 2006). A high-frequency
    member is combined with a later member into a composite join key, which yields only true matches, unless that
    would add more duplicate pairs than it prunes. The self-join is salted into blocks to distribute it across tasks.
    """
    prefixes = member_lists.select(
        "*", posexplode("ranked").alias("place", "first")
    ).filter("place < size(ranked) - 1")
    member_pairs = prefixes.filter(col("first.sets") > WIDESPREAD_SETS).select(
        "set",
        "first",
        explode(F.slice("ranked.member", col("place") + 2, size("ranked"))).alias(
            "second"
        ),
    )
    pair_counts = (
        member_pairs.groupBy("first", "second")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    pair_counts = materialize(
        add_group_aggregates(pair_counts, ["first"], cost=F.sum(F.pow("size", 2)))
    )
    is_single_key_cheaper = col("cost") > F.pow("first.sets", 2)

    composite_key_rows = skew_join_lookup(
        member_pairs, pair_counts.filter(~is_single_key_cheaper), ["first", "second"]
    )
    fallback_members = (
        pair_counts.filter(is_single_key_cheaper)
        .groupBy("first")
        .agg(F.max("cost").alias("cost"))
    )
    single_key_rows = skew_join_lookup(
        prefixes.select("set", "first"), fallback_members, ["first"], "left"
    )
    single_key_rows = single_key_rows.filter(
        isnotnull("cost") | (col("first.sets") <= WIDESPREAD_SETS)
    )
    inverted_index = materialize(
        composite_key_rows.select("set", "first.member", "second", "size").union(
            single_key_rows.select("set", "first.member", "first.member", "first.sets")
        )
    )
    num_blocks = ceil(col("size") / PARTNERS_PER_BLOCK)
    salted = inverted_index.withColumn("block", pmod(xxhash64("set"), num_blocks))
    replicated = inverted_index.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    return (
        salted.withColumnRenamed("set", "set_a")
        .join(
            replicated.withColumnRenamed("set", "set_b"), ["member", "second", "block"]
        )
        .filter("set_a < set_b")
        .select("set_a", "set_b")
    )
