"""Allocate exact quotas to shards in SQL using a tree of multivariate hypergeometric splits.

The root covers all quotas and all shards. Each node halves its shard range and samples, without
replacement, exactly enough items to fill the left half. The result has the same distribution as
randomly permuting all items and splitting them into equal shards, but only counts are processed.
Each random number is a hash of its position in the tree, so task retries and reruns are
deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_STAGE = 8
# Probabilities beyond this many standard deviations are negligible in double precision.
_TAIL_DEVIATIONS = 10
# Multiplication by a prime is a permutation modulo any smaller number.
_PRIME = 2**61 - 1


def allocate_quotas(quotas_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Distribute ``quota`` items per ``lane`` across ``shards`` whose totals differ by at most one.

    Returns one row per ``lane`` and ``item`` index below its quota, with the assigned ``shard``.
    Each tree node is one row with an entry per lane, so the caller must bound the number of lanes.
    """
    nodes_df = (
        quotas_df.filter("quota > 0")
        .agg(
            F.expr(
                "array_sort(array_agg(struct(lane, quota, 0L AS first, quota AS n))) AS lanes"
            ),
            F.expr("sum(quota) AS items"),
        )
        .selectExpr("0 AS low", f"{shards} AS high", "items", "lanes")
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes_df = _split(nodes_df, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition("low")
    # Each shard gets a range of each lane's slots. An affine permutation maps slots to items.
    offset_expr = f"pmod(xxhash64({seed}L, lane), quota)"
    return (
        nodes_df.selectExpr("low AS shard", "inline(lanes)")
        .filter("n > 0")
        .repartition("shard")
        .selectExpr(
            "shard", "lane", "quota", "explode(sequence(first, first + n - 1)) AS slot"
        )
        .selectExpr(
            "lane",
            f"bigint((slot * {_PRIME}BD + {offset_expr}) % quota) AS item",
            "shard",
        )
    )


def hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample from a hypergeometric distribution, deterministically for a given ``seed``.

    Returns how many of the ``successes`` in ``population`` appear in ``draws`` draws. Uses the
    Gumbel-max trick in a single pass over the possible counts, accumulating log-probabilities from
    the ratio of successive probabilities.
    """
    failures = population - successes
    mean = F.coalesce(
        F.try_divide(successes.cast("double") * draws, population), F.lit(0.0)
    )
    max_deviation = _TAIL_DEVIATIONS * (F.sqrt(mean) + 3)
    min_count = F.greatest(F.lit(0), draws - failures, F.floor(mean - max_deviation))
    max_count = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / float(
            1 << 52
        )
        candidate = F.struct(
            (acc.weight - F.log(-F.log(uniform))).alias("bid"), count.alias("count")
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (failures - draws + count + 1))
        )
        return F.struct(
            (acc.weight + F.log(pmf_ratio)).alias("weight"),
            F.greatest(acc.best, candidate).alias("best"),
        )

    initial = F.expr(
        "struct(0D AS weight, struct(double('-inf') AS bid, 0L AS count) AS best)"
    )
    return F.aggregate(
        F.sequence(min_count, max_count),
        initial,
        update_argmax,
        lambda acc: acc.best["count"],
    )


def _split(nodes_df: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its children. Single-shard nodes pass through unchanged."""

    def sample_lane(acc: Column, lane: Column) -> Column:
        lane_seed = F.xxhash64(F.lit(seed), "low", "high", lane.lane)
        count = hypergeometric(lane.n, acc.total, acc.draws, lane_seed)
        # Bind the count to a lambda variable via a one-element array so it is evaluated only once.
        return F.transform(
            F.array(count),
            lambda drawn: F.struct(
                (acc.total - lane.n).alias("total"),
                (acc.draws - drawn).alias("draws"),
                F.concat(acc.counts, F.array(drawn)).alias("counts"),
            ),
        )[0]

    initial = F.expr(
        "struct(items AS total, room AS draws, CAST(array() AS array<long>) AS counts)"
    )
    format_child = (
        "struct({} AS low, {} AS high, {} AS items, zip_with(lanes, counts, (l, drawn) ->"
        " struct(l.lane AS lane, l.quota AS quota, {} AS first, {} AS n)) AS lanes)"
    ).format
    left = format_child("low", "low + half", "room", "l.first", "drawn")
    right = format_child(
        "low + half", "high", "items - room", "l.first + drawn", "l.n - drawn"
    )
    return (
        nodes_df.selectExpr("*", "int((high - low) DIV 2) AS half")
        .selectExpr("*", "least(half, items % (high - low)) AS extra")
        .selectExpr("*", "items DIV (high - low) * half + extra AS room")
        .withColumn(
            "counts", F.aggregate("lanes", initial, sample_lane, lambda acc: acc.counts)
        )
        .selectExpr(f"inline(array({left}, {right}))")
        .filter("low < high")
    )
