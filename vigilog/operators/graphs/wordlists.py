"""Find IPs that use similar username wordlists and therefore probably run the same attack tool.

Implements an exact set similarity join with prefix filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008). With each wordlist sorted by ascending username frequency, two similar lists
must share a username in their prefixes. Common usernames sort last and so generate no candidate pairs. Pairs with
too little overlap are pruned before they are shuffled by comparing wordlist bitmaps (Sandes, Teodoro and Melo,
"Bitmap filter: Speeding up exact set similarity joins with bitwise operations", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vigilog.functions.bits import bit_mask
from vigilog.functions.sshd import is_failure
from vigilog.operators.frames import union_by_name
from vigilog.operators.joins import lookup_join, tiled_join
from vigilog.operators.sequences import total, with_running_aggregates
from vigilog.sources.scratch import materialize, store

# Wordlists are compared as arrays of about this many usernames; longer lists are sharded by hash.
NAMES_PER_SHARD = 1024

_BITMAP_WORDS = 2

# Tolerance for bounds that are integers in exact arithmetic, so floating-point rounding cannot drop a valid pair.
_EPSILON = 1e-6


def _side(rows: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in rows.columns if name not in join_keys}
    )


def _aggregate_bitmap() -> Column:
    """Aggregate usernames into an XOR bitmap whose Hamming distance is a lower bound on the symmetric difference."""
    bit_index = pmod(xxhash64("name"), lit(64 * _BITMAP_WORDS))
    masks = (
        when(floor(bit_index / 64) == word, bit_mask(bit_index)).otherwise(0)
        for word in range(_BITMAP_WORDS)
    )
    return struct(
        *(bit_xor(mask).alias(f"word{word}") for word, mask in enumerate(masks))
    ).alias("bitmap")


def _hamming_distance() -> Column:
    words = (f"word{word}" for word in range(_BITMAP_WORDS))
    return sum(
        bit_count(col("bitmap_a")[word].bitwiseXOR(col("bitmap_b")[word]))
        for word in words
    )


def _generate_candidate_pairs(names: DataFrame, min_similarity: float) -> DataFrame:
    """Return the wordlist pairs that could reach `min_similarity`, with the shorter list as side a."""
    frequencies = names.groupBy("name").agg(count("*").alias("lists"))
    ranked = with_running_aggregates(
        lookup_join(names, frequencies, ["name"]),
        ["list"],
        ["lists", "name"],
        {"rank": total(lit(1))},
    )
    remaining = col("size") - col("rank")
    prefixes = materialize(
        ranked.filter(
            (col("lists") > 1) & (remaining >= min_similarity * col("size") - _EPSILON)
        ).select("name", "list", "size", "bitmap", remaining.alias("left"))
    )

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        return (size_a + size_b) * min_similarity / (1 + min_similarity) - _EPSILON

    # Positional filter: the overlap is at most the number of usernames remaining from the first shared one onward.
    short_prefixes = prefixes.filter(
        col("left") >= min_overlap(col("size"), col("size"))
    )
    size_a, size_b = col("size_a"), col("size_b")
    return (
        tiled_join(
            _side(short_prefixes, "a", "name"), _side(prefixes, "b", "name"), ["name"]
        )
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("list_a") < col("list_b")))
        )
        .filter(least("left_a", "left_b") >= min_overlap(size_a, size_b))
        .filter(
            (size_a + size_b - _hamming_distance()) / 2 >= min_overlap(size_a, size_b)
        )
        .select("list_a", "size_a", "list_b", "size_b")
        .distinct()
    )


def _count_shared_names(
    pairs: DataFrame, names: DataFrame, min_similarity: float
) -> DataFrame:
    """Count each pair's shared usernames shard by shard. The shorter list determines the number of shards."""

    def shard_level(size: Column) -> Column:
        return greatest(ceil(log2(size / NAMES_PER_SHARD)), lit(0))

    num_shards = F.pow(lit(2), "halvings").cast("long")
    required_levels = sequence(
        shard_level(col("size") * min_similarity - _EPSILON), shard_level(col("size"))
    )
    shard_arrays = store(
        names.withColumn("halvings", explode(required_levels))
        .groupBy("list", "halvings", pmod(xxhash64("name"), num_shards).alias("shard"))
        .agg(collect_list("name").alias("names"))
    )
    sharded_pairs = pairs.withColumn("halvings", shard_level(col("size_a")))
    sharded_pairs = sharded_pairs.withColumn(
        "shard", explode(sequence(lit(0).cast("long"), num_shards - 1))
    )
    for side in ("a", "b"):
        keyed = sharded_pairs.withColumn("list", col(f"list_{side}"))
        sharded_pairs = lookup_join(
            keyed, shard_arrays, ["list", "halvings", "shard"]
        ).withColumnRenamed("names", f"names_{side}")
    overlap = F.sum(F.size(array_intersect("names_a", "names_b"))).alias("shared_names")
    return sharded_pairs.groupBy(*pairs.columns).agg(overlap)


def _fingerprint() -> Column:
    """Aggregate a wordlist into an order-independent hash. Attackers choose the usernames and can force collisions."""
    return F.sum(xxhash64("name").cast("decimal(28, 0)"))


def _group_identical_wordlists(attempts: DataFrame, min_names: int) -> DataFrame:
    """Return (ip, size, bitmap, list), where `list` is a representative IP verified to have the same usernames."""
    ip_stats = attempts.groupBy("ip").agg(
        count("*").alias("size"),
        _aggregate_bitmap(),
        _fingerprint().alias("fingerprint"),
    )
    ip_stats = materialize(ip_stats.filter(col("size") >= min_names))
    group_keys = ["size", "fingerprint"]
    candidates = materialize(
        lookup_join(
            ip_stats,
            ip_stats.groupBy(*group_keys).agg(F.min("ip").alias("list")),
            group_keys,
        )
    )

    duplicates = store(candidates.filter(col("ip") != col("list")).select("ip", "list"))
    representative_names = lookup_join(
        attempts.toDF("list", "name"),
        duplicates.rows.select("list").distinct(),
        ["list"],
    )
    mismatches = lookup_join(
        lookup_join(attempts, duplicates, ["ip"]),
        representative_names,
        ["list", "name"],
        "left_anti",
    )
    verified = lookup_join(
        candidates,
        mismatches.select("ip", col("ip").alias("own")).distinct(),
        ["ip"],
        "left",
    )
    return materialize(
        verified.select("ip", "size", "bitmap", coalesce("own", "list").alias("list"))
    )


def find_similar_wordlist_sources(
    auth: DataFrame, min_names: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Return all IP pairs whose sets of failed usernames have a Jaccard similarity of at least `min_similarity`.

    Identical wordlists are deduplicated under their minimum IP before comparison, then expanded back to all IPs.
    """
    failures = auth.filter(is_failure() & isnotnull("target_user"))
    attempts = materialize(
        failures.select(
            col("source_ip").alias("ip"), col("target_user").alias("name")
        ).distinct()
    )
    ip_wordlists = _group_identical_wordlists(attempts, min_names)
    wordlists = store(
        ip_wordlists.groupBy("list", "size", "bitmap").agg(count("*").alias("users"))
    )
    representatives = wordlists.rows.select(col("list").alias("ip"), "size", "bitmap")
    names = materialize(
        lookup_join(attempts, representatives, ["ip"]).withColumnRenamed("ip", "list")
    )

    size = col("size")
    overlap = col("shared_names")
    candidate_pairs = _count_shared_names(
        _generate_candidate_pairs(names, min_similarity), names, min_similarity
    )
    identical_pairs = (
        wordlists.rows.filter(col("users") > 1)
        .select("list", size, "list", size, size)
        .toDF(*candidate_pairs.columns)
    )
    pairs = (
        union_by_name([candidate_pairs, identical_pairs])
        .select(
            "list_a",
            "list_b",
            overlap,
            (overlap / (col("size_a") + col("size_b") - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )

    members = ip_wordlists.select("list", "ip")
    for side in ("a", "b"):
        pairs = tiled_join(materialize(pairs), _side(members, side), [f"list_{side}"])
    return pairs.filter(
        (col("list_a") != col("list_b")) | (col("ip_a") < col("ip_b"))
    ).select(
        least("ip_a", "ip_b").alias("ip_a"),
        greatest("ip_a", "ip_b").alias("ip_b"),
        "shared_names",
        "similarity",
    )
