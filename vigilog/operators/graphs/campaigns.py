"""Group brute-force IPs into attack campaigns based on the rare usernames they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.operators.joins import lookup_join
from vigilog.operators.ssh.brute_force import find_brute_force_ips
from vigilog.schemas import FAILURE_THRESHOLD
from vigilog.sources.scratch import Stored, materialize, store


def _relabel_nodes(df: DataFrame, column: str, leaders: Stored) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without a leader unchanged."""
    other_columns = [name for name in df.columns if name != column]
    keyed = df.select(col(column).alias("node"), struct(*other_columns).alias("_rest"))
    joined = lookup_join(keyed, leaders, ["node"], "left")
    return joined.select("_rest.*", coalesce("leader", "node").alias(column))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbours."""
    priorities = (
        struct(xxhash64(lit(seed), end).alias("lot"), col(end).alias("node"))
        for end in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*priorities).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def connected_components(edges: DataFrame) -> Stored:
    """Return (node, leader) for each non-isolated node in the edges (a, b). Connected nodes share a leader.

    Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020):
    every node is merged into a nearby node, chosen by hash, until no edges remain. The graph shrinks by a constant
    factor per iteration, so the number of iterations is logarithmic even for long chains.
    """
    graph = store(_simplify_edges(edges))
    mappings = []
    while graph.row_count:
        local_leaders = store(_choose_leaders(graph.rows, seed=len(mappings)))
        # Follow each leader's own leader too, which contracts a wider neighbourhood in the same iteration.
        mappings.append(
            store(
                _relabel_nodes(
                    _relabel_nodes(local_leaders.rows, "leader", local_leaders),
                    "leader",
                    local_leaders,
                )
            )
        )
        contracted = store(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(graph.rows, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
        local_leaders.folder.remove()
        graph.folder.remove()
        graph = contracted

    leaders = mappings.pop() if mappings else store(graph.rows.toDF("node", "leader"))
    for mapping in reversed(mappings):
        leaders = store(_relabel_nodes(mapping.rows, "leader", leaders))
    return leaders


def find_attack_campaigns(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD, max_ips_per_user: int = 20
) -> DataFrame:
    """Assign each brute-force IP to a campaign: a connected component of IPs linked by shared rare usernames.

    A username is rare if it has no successful logins and has failed logins from at most `max_ips_per_user` IPs.
    Each campaign is identified by its minimum `source_ip`.
    """
    attackers = store(
        find_brute_force_ips(auth, threshold).select("source_ip", "failed_attempts")
    )
    attempts = auth.filter(is_login_attempt() & isnotnull("target_user")).select(
        "target_user", "source_ip", "action"
    )
    enriched_attempts = lookup_join(attempts, attackers, ["source_ip"], "left")
    attacker_ip = when(isnotnull("failed_attempts"), col("source_ip")).alias("a")
    distinct_attempts = materialize(
        enriched_attempts.select(
            "target_user", "source_ip", "action", attacker_ip
        ).distinct()
    )

    # Link each attacker of a username to the minimum attacker IP, connecting them without generating all pairs.
    rare_usernames = (
        distinct_attempts.groupBy("target_user")
        .agg(
            F.min("a").alias("b"),
            (
                ~bool_or(is_success())
                & (count_if(is_failure()) <= max_ips_per_user)
                & (count("a") > 1)
            ).alias("links"),
        )
        .filter("links")
    )
    edges = lookup_join(
        distinct_attempts.select("target_user", "a").dropna(),
        rare_usernames,
        ["target_user"],
    )

    members = attackers.rows.withColumn("group", col("source_ip"))
    members = _relabel_nodes(members, "group", connected_components(edges))
    campaigns = members.groupBy("group").agg(
        F.min("source_ip").alias("campaign"),
        count("*").alias("campaign_size"),
        F.sum("failed_attempts").alias("campaign_failures"),
    )
    return lookup_join(members.select("group", "source_ip"), campaigns, ["group"]).drop(
        "group"
    )
