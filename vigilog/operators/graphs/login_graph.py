"""Compromise reachability and risk scoring on the bipartite IP-account graph of successful logins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from vigilog.functions.sshd import is_success
from vigilog.operators.frames import union_by_name, union_with_label
from vigilog.operators.joins import lookup_join
from vigilog.operators.ssh.brute_force import find_brute_force_ips
from vigilog.schemas import FAILURE_THRESHOLD
from vigilog.sources.scratch import Stored, materialize, store

ADDRESS, ACCOUNT = "ip", "account"

# Approximate edges per salt bucket ("lane"). Salting spreads a high-degree node's join across several tasks.
EDGES_PER_LANE = 2000

# Number of iterations between pruning intermediate tables or truncating the query plan.
CHECKPOINT_INTERVAL = 10

# Most traversals converge within this many iterations. Longer ones also use pointer jumping.
SINGLE_HOP_STEPS = 4


def _build_login_edges(auth: DataFrame) -> DataFrame:
    logins = auth.filter(is_success() & isnotnull("target_user"))
    return logins.select(
        col("source_ip").alias(ADDRESS), col("target_user").alias(ACCOUNT), "timestamp"
    )


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("node").agg(F.min("reached_at").alias("reached_at"))


def _offers(routes: DataFrame, reached: Stored) -> DataFrame:
    """Return candidate arrivals at the peers of routes (node, peer, leaves, arrives) with `leaves >= reached_at`."""
    traversable = lookup_join(routes, reached, ["node"]).filter(
        col("leaves") >= col("reached_at")
    )
    return traversable.select(
        col("peer").alias("node"), col("arrives").alias("reached_at")
    )


def _prune_routes(routes: DataFrame, reached: Stored) -> DataFrame:
    joined = lookup_join(routes, reached.rows.toDF("peer", "known"), ["peer"], "left")
    return joined.filter(isnull("known") | (col("arrives") < col("known"))).select(
        *routes.columns
    )


def _get_earliest_routes(routes: DataFrame) -> Stored:
    """Return the route with the earliest arrival time for each peer."""
    earliest_route = F.min(struct("arrives", "leaves", "node")).alias("first")
    return store(routes.groupBy("peer").agg(earliest_route).select("peer", "first.*"))


def _apply_pointer_jumping(shortcuts: Stored) -> Stored:
    """Extend each route backwards with the route that arrives at its start node by its departure time."""
    second_legs = shortcuts.rows.select(
        col("node").alias("peer"), struct("*").alias("later")
    )
    joined = lookup_join(second_legs, shortcuts, ["peer"]).filter(
        col("arrives") <= col("later.leaves")
    )
    return store(
        joined.select("node", "later.peer", "leaves", "later.arrives").filter(
            "node != peer"
        )
    )


def trace_compromise_spread(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return every IP and account reachable from a brute-force IP, with its earliest arrival time.

    A login propagates the compromise in either direction if one endpoint was reached by the time of the login.
    Each iteration expands only the frontier (nodes whose arrival time just improved) until it is empty. Long
    traversals also apply pointer jumping along each node's earliest incoming edge, doubling the shortcut length
    every iteration, and prune edges that can no longer improve an arrival time.
    """
    address, account = (
        struct(lit(kind).alias("kind"), col(kind).alias("name"))
        for kind in (ADDRESS, ACCOUNT)
    )
    both_directions = stack(lit(2), address, account, account, address).alias(
        "node", "peer"
    )
    time_columns = [col("timestamp").alias(name) for name in ("leaves", "arrives")]
    routes = materialize(_build_login_edges(auth).distinct()).select(
        both_directions, *time_columns
    )
    attackers = find_brute_force_ips(auth, threshold).withColumnRenamed(
        "source_ip", ADDRESS
    )
    frontier = sources = store(
        attackers.select(address, "first_fail").toDF("node", "reached_at")
    )

    arrival_dfs = [sources.rows]
    shortcuts = None
    step = 0
    while frontier.row_count:
        candidates = _offers(routes, frontier)
        if step >= SINGLE_HOP_STEPS:
            reached = store(_get_earliest_arrivals(union_by_name(arrival_dfs)))
            arrival_dfs = [reached.rows]
            if (step - SINGLE_HOP_STEPS) % CHECKPOINT_INTERVAL == 0:
                routes = materialize(_prune_routes(routes, reached))
                shortcuts = _get_earliest_routes(routes)
            if shortcuts.row_count:
                candidates = candidates.union(_offers(shortcuts.rows, reached))
                shortcuts = _apply_pointer_jumping(shortcuts)
        earliest = store(_get_earliest_arrivals(candidates).toDF("node", "offer"))
        unimproved = lookup_join(union_by_name(arrival_dfs), earliest, ["node"]).filter(
            col("reached_at") <= col("offer")
        )
        frontier = store(
            earliest.rows.join(unimproved.select("node"), "node", "left_anti").toDF(
                "node", "reached_at"
            )
        )
        arrival_dfs.append(frontier.rows)
        step += 1

    arrivals = union_by_name(
        [sources.rows.withColumn("source", lit(True)), *arrival_dfs]
    )
    return arrivals.groupBy(
        col("node.kind").alias("node_kind"), col("node.name").alias("node")
    ).agg(
        F.min("reached_at").alias("reached_at"),
        (count("source") > 0).alias("is_source"),
    )


def _build_nodes(edges: DataFrame, side: str, is_source: Column) -> DataFrame:
    """Return the nodes of one side of the graph, each with a struct of degree, salt bucket count and source flag."""
    degree = count("*")
    attributes = struct(
        degree.alias("degree"),
        ceil(degree / EDGES_PER_LANE).alias("lanes"),
        bool_or(is_source).alias("source"),
    )
    return edges.groupBy(side).agg(attributes.alias(f"{side}_facts"))


def _propagate_scores(
    scores: DataFrame,
    edges: DataFrame,
    start: str,
    end: str,
    restart_weight: Column,
    damping: float,
) -> DataFrame:
    """Run one PageRank step, distributing both scores of each `start` node across its neighbours on side `end`."""
    contributions = scores.select(
        col("node").alias(start),
        explode(sequence(lit(0).cast("long"), col("lanes") - 1)).alias("lane"),
        *((col(column) / col("degree")).alias(column) for column in ("now", "next")),
    )
    salt = pmod(xxhash64(end), col(f"{start}_facts.lanes")).alias("lane")
    salted_edges = edges.select(start, salt, col(end).alias("node"), f"{end}_facts.*")
    updated_scores = (
        (1 - damping) * restart_weight + damping * F.sum(column)
        for column in ("now", "next")
    )
    return (
        salted_edges.join(contributions, [start, "lane"])
        .groupBy("node", "degree", "lanes", "source")
        .agg(
            *(
                score.alias(column)
                for score, column in zip(updated_scores, ("now", "next"))
            )
        )
    )


def propagate_risk(
    auth: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score each node in the login graph with personalized PageRank, seeded from the brute-force IPs.

    The graph is bipartite, so IPs receive scores only from accounts and vice versa. Instead of updating both
    sides, each step propagates the scores of two consecutive iterations, `now` and `next`, to the opposite side.
    This gives the same result while shuffling half as many rows.
    """
    if steps < 1:
        raise ValueError("At least one step is needed")
    attackers = find_brute_force_ips(auth, threshold).select(
        col("source_ip").alias(ADDRESS), lit(1).alias("guesses")
    )
    pairs = materialize(
        lookup_join(
            _build_login_edges(auth).drop("timestamp"), attackers, [ADDRESS], "left"
        ).distinct()
    )
    addresses = store(
        _build_nodes(pairs, ADDRESS, isnotnull("guesses")),
        sources=count_if(f"{ADDRESS}_facts.source"),
    )
    accounts = _build_nodes(pairs, ACCOUNT, lit(False))
    edges = materialize(
        lookup_join(
            lookup_join(pairs.drop("guesses"), addresses, [ADDRESS]),
            accounts,
            [ACCOUNT],
        )
    )

    restart_weight = when(
        col("source"), 1 / (addresses.totals["sources"] or 1)
    ).otherwise(0.0)
    # Accounts start at 0, so an IP's score in the first iteration comes only from its restart weight.
    scores = addresses.rows.select(col(ADDRESS).alias("node"), f"{ADDRESS}_facts.*")
    scores = scores.withColumns(
        {"now": restart_weight, "next": (1 - damping) * restart_weight}
    )
    side, other_side = ADDRESS, ACCOUNT
    for step in range(1, steps):
        scores, side, other_side = (
            _propagate_scores(scores, edges, side, other_side, restart_weight, damping),
            other_side,
            side,
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == steps - 1:
            scores = materialize(scores)

    scores_by_side = {
        side: scores.withColumn("risk_score", col("next")),
        other_side: _propagate_scores(
            scores, edges, side, other_side, restart_weight, damping
        ).withColumn("risk_score", col("now")),
    }
    return union_with_label("node_kind", scores_by_side).select(
        "node_kind", "node", "degree", "risk_score"
    )
