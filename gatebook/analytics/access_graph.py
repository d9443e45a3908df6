"""Graph analytics over the inventory's hosts, accounts, databases and servers. Names are normalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from gatebook.distributed.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from gatebook.distributed.joins import (
    SkewedRows,
    broadcast_if_small,
    flag_matches,
    join_skewed_lookup,
)
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.text import fold, fold_columns


def find_credential_clusters(connections: DataFrame) -> DataFrame:
    """Cluster accounts connected through shared hosts to show a stolen credential's blast radius.

    The cluster id is the minimum login name in the connected component.
    """
    edges = _get_access_edges(connections).select(
        _build_node_id("host").alias("src"), _build_node_id("login").alias("dst")
    )
    nodes = checkpoint(connected_components(edges).select("node.*", "component"))
    is_login = col("node_kind") == "login"
    clusters = nodes.groupBy("component").agg(
        F.min(when(is_login, col("node_name"))).alias("cluster_id"),
        count_if(is_login).alias("n_accounts"),
        count_if(~is_login).alias("n_hosts"),
    )
    logins = nodes.filter(is_login).select(
        col("node_name").alias("login_name"), "component"
    )
    return join_skewed_lookup(logins, clusters, ["component"]).drop("component")


def compute_admin_exposure_hops(connections: DataFrame) -> DataFrame:
    """Count the shared-host hops from each account to the nearest dedicated admin connection user.

    Each hop joins accounts to their hosts and then hosts to their accounts, which avoids generating
    every pair of accounts on a host.
    """
    used_dac = bool_or("is_dac").alias("is_dac")
    edges = checkpoint(
        _get_access_edges(connections).groupBy("login_name", "host_name").agg(used_dac)
    )
    edges_by_login = SkewedRows(edges, ["login_name"])
    edges_by_host = SkewedRows(edges, ["host_name"])
    nearest_admin = F.min("nearest_admin").alias("nearest_admin")

    def expand_frontier(accounts: DataFrame) -> DataFrame:
        hosts = edges_by_login.join(accounts).groupBy("host_name").agg(nearest_admin)
        return edges_by_host.join(hosts).groupBy("login_name").agg(nearest_admin)

    admins = edges.filter("is_dac").select(
        "login_name", col("login_name").alias("nearest_admin")
    )
    with edges_by_login, edges_by_host:
        reachable_accounts = breadth_first_search(
            admins.distinct(), expand_frontier, ["login_name"]
        )
    return reachable_accounts.select("login_name", "hops", "nearest_admin")


def compute_server_dependency_closure(
    connections: DataFrame, servers: DataFrame
) -> DataFrame:
    """Compute the transitive closure of dependencies between servers.

    A server depends directly on another if its machine appears there as a client host.
    """
    edge_key = ["server_name", "depends_on"]
    is_other_server = col("server_name") != col("depends_on")
    machines = servers.select("server_name", fold("machine_name").alias("host_name"))
    clients = connections.select(
        col("server_name").alias("depends_on"), *fold_columns("host_name")
    )
    direct_edges = checkpoint(
        clients.join(
            broadcast_if_small(machines.filter(col("host_name") != "")), "host_name"
        )
        .filter(is_other_server)
        .select(*edge_key)
        .distinct()
    )
    next_hop_edges = broadcast_if_small(direct_edges.toDF("via", "depends_on"))

    def expand_frontier(paths: DataFrame) -> DataFrame:
        extended_paths = paths.toDF("server_name", "via").join(next_hop_edges, "via")
        return extended_paths.filter(is_other_server).select(*edge_key).distinct()

    closure = breadth_first_search(direct_edges, expand_frontier, edge_key).withColumn(
        "hops", col("hops") + 1
    )
    return flag_matches(
        closure, closure.toDF(*reversed(edge_key), "hops"), edge_key, "is_mutual"
    )


def rank_access_graph(
    connections: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the host-account-database graph to prioritize security hardening."""
    targets = array(
        _build_node_id("host"), _build_node_id("database", server=col("server_name"))
    )
    edges = _get_access_edges(connections).select(
        _build_node_id("login").alias("src"), explode(targets).alias("dst")
    )
    return page_rank(edges, iterations, damping).select("node.*", "score")


def _get_access_edges(connections: DataFrame) -> DataFrame:
    """Normalize names and drop empty hosts and logins, which would link unrelated accounts."""
    edges = connections.select(
        "server_name",
        *fold_columns("host_name", "login_name", "database_name"),
        "is_dac",
    )
    return edges.filter((col("host_name") != "") & (col("login_name") != ""))


def _build_node_id(kind: str, server: Column | str = "") -> Column:
    """Build a node id struct. Hosts and accounts are global; databases are scoped to a server."""
    return struct(
        lit(kind).alias("node_kind"),
        lit(server).alias("server_name"),
        col(f"{kind}_name").alias("node_name"),
    )
