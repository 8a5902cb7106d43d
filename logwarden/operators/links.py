"""Group accounts probed from the same IP addresses using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.sql import inline, alias_expressions, struct
from logwarden.operators.skew import Lookup, fits_broadcast, coalesce_partitions
from logwarden.sources.store import materialise


def group_probed_accounts(log: DataFrame) -> DataFrame:
    """Group accounts linked, directly or transitively, by source IPs whose events mostly fail.

    Each IP links its accounts to an anchor (the minimum ``user_id``) rather than pairwise, so the
    edge count is linear rather than quadratic in the number of accounts it probed.
    """
    ip_account_stats = materialise(
        log.filter("user_id IS NOT NULL AND source_ip IS NOT NULL")
        .groupBy("source_ip", "user_id")
        .agg(
            *alias_expressions(
                events="count(*)",
                failures="sum(is_failure)",
                successes="count_if(status = 'success')",
            )
        )
    )
    probing_ips = materialise(
        ip_account_stats.groupBy("source_ip")
        .agg(
            *alias_expressions(
                anchor="min(user_id)",
                load="count(*)",
                probes="2 * sum(failures) > sum(events)",
            )
        )
        .filter("probes")
        .drop("probes")
    )
    probed = Lookup(probing_ips.drop("load"), ["source_ip"], loads=probing_ips).attach(
        ip_account_stats
    )
    probed = probed.filter("anchor IS NOT NULL")
    components = connected_components(
        probed.select(*alias_expressions(a="user_id", b="anchor"))
    )

    # Count each IP only on its anchor account to avoid double-counting it within a group.
    accounts = probed.groupBy("user_id").agg(
        *alias_expressions(
            successes="sum(successes)", anchored="count_if(user_id = anchor)"
        )
    )
    members = materialise(
        accounts.join(components.toDF("user_id", "group_id"), "user_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        *alias_expressions(group_accounts="count(*)", group_addresses="sum(anchored)")
    )
    enriched = Lookup(group_sizes, ["group_id"]).attach(members)
    return enriched.select(
        "user_id", "group_id", "group_accounts", "group_addresses", "successes"
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (a, b) with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Each iteration at least halves a
    chain, and no step collects a node's neighbours in one place. Self-loops are ignored.
    """
    edges = materialise(_normalise_edges(raw_edges))
    # Neither step adds edges, so the broadcast size check only needs to run once.
    can_broadcast = fits_broadcast(edges)
    while not _has_converged(edges):
        edges = materialise(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    endpoints = (struct(node=endpoint, component="low") for endpoint in ("high", "low"))
    return edges.selectExpr(inline(endpoints)).distinct()


def _normalise_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.filter("a != b").select(
        *alias_expressions(high="greatest(a, b)", low="least(a, b)")
    )
    return coalesce_partitions(edges.distinct())


def _with_smallest_neighbour(
    edges: DataFrame, endpoint: str, can_broadcast: bool
) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "smallest")
    return Lookup(
        coalesce_partitions(min_neighbours), [endpoint], can_broadcast
    ).attach(edges)


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_smallest_neighbour(edges, "low", can_broadcast)
    return coalesce_partitions(
        joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_smallest_neighbour(edges, "high", can_broadcast)
    return _normalise_edges(
        joined.select(
            *alias_expressions(a="if(low = smallest, high, low)", b="smallest")
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = (
        struct(node="high", is_leaf="true"),
        struct(node="low", is_leaf="false"),
    )
    nodes = (
        edges.selectExpr(inline(endpoints))
        .groupBy("node")
        .agg(*alias_expressions(degree="count(*)", is_leaf="bool_or(is_leaf)"))
    )
    return coalesce_partitions(nodes).filter("is_leaf AND degree > 1").isEmpty()
