"""Mix data sources according to target weights, using only DataFrame and SQL functions.

Each source's documents are hashed into blocks. Its target word count is converted to an exact block
quota: every block once per full pass, plus enough blocks to cover the remainder, with the last one
truncated. A splitting tree allocates the quotas to output shards, and documents are then shuffled
within each shard.

Planning uses only keys and sizes, in groups no larger than a block or a band of blocks, so the work
stays distributed regardless of source size.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.frames import nest_columns, unnest_columns, row_key, stored
from closebell.llm.splitting_tree import allocate_quotas
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.ordering import with_global_position

# Maps a source's name and 1-based position (code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

_WORD = r"[^\x20\x09-\x0D]+"
# Each source gets its own splitting tree lane. Above this limit, sources share a lane and occupy
# consecutive ranges within it.
_LANES = 256
_BLOCKS_PER_BAND = 4096
_COPIES_PER_STEP = 65536


@dataclass(frozen=True)
class MixRules:
    """Configuration for mixing sources.

    The output has ``budget`` times the corpus word count, with at most ``max_passes`` passes over
    any source. Blocks have about ``block_documents`` documents, and shards about ``shard_words``
    words.
    """

    budget: float = 1.0
    max_passes: float = 2.0
    block_documents: int = 32
    shard_words: int = 4_000_000
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0))

    return get_weight


def cyclic_weights(*weights: float) -> Weights:
    """Assign the given weights to sources in round-robin order."""
    return lambda _, position: F.lit(list(weights))[
        ((position - 1) % len(weights)).cast("int")
    ]


class Mix:
    """A plan for sampling ``docs`` by ``source``. Sizes count ASCII-whitespace-delimited words.

    The budget is split across sources by weight. Each target is capped at ``max_passes`` times the
    source size, and the excess is redistributed. Documents are never split, so a source deviates
    from its target by at most half a document. Within a source, per-document sample counts differ
    by at most one.

    Null sources and ids are treated as regular values. Null or empty text has size 0, and sources
    with no words are excluded. Duplicate rows are counted separately. The result depends only on
    the rows and the seed, not on row order or partitioning. Empty input produces an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, rules: MixRules = MixRules()
    ) -> None:
        self._docs, self._seed = docs, rules.seed
        word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast(
            "long"
        )
        doc_sizes = docs.select(
            row_key(docs).alias("key"),
            F.expr("struct(source AS name) AS origin"),
            word_count.alias("size"),
        )
        distinct = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies")),
            most_copies=F.max("copies"),
        )
        most_copies = distinct.metrics["most_copies"] or 0
        self._has_repeats = most_copies > 1
        sources = prepare_join_side(
            _compute_targets(distinct.frame, weights, rules), words=F.sum("target")
        )
        self.shards = max(
            1, math.ceil(round(sources.metrics["words"] or 0) / rules.shard_words)
        )
        self._rows = materialize(
            _explode_copies(distinct.frame, most_copies)
            .join(sources.frame, "origin")
            .selectExpr("*", f"xxhash64({rules.seed}L, key, copy) AS luck")
            .selectExpr(
                "* EXCEPT (origin, copies, copy)", "pmod(luck, blocks) AS block"
            )
        ).frame
        self._draws = _sample_documents(
            self._rows, sources.frame, self.shards, rules.seed
        )

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        sample_counts = self._draws.groupBy("key", "luck").count()
        return self._rows.join(sample_counts, ["key", "luck"], "left").selectExpr(
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * nvl(count, 0) AS taken",
        )

    def documents(self, with_places: bool = True) -> DataFrame:
        """Return the sampled rows, with one randomly ordered partition per shard.

        Adds the ``shard`` and ``slot`` columns if ``with_places`` is true.
        """
        rows = nest_columns(self._docs, row_key(self._docs).alias("key"))
        if self._has_repeats:
            rows = stored(rows.dropDuplicates(["key"]), "rows")
        draws = self._draws.selectExpr("key.*", "shard", "xxhash64(luck, pass) AS turn")
        sampled = rows.join(
            prepare_join_side(draws).frame,
            F.expr("key.id <=> id AND key.digest = digest"),
        )
        shuffled = sampled.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "turn"
        )
        if not with_places:
            return unnest_columns(shuffled)
        slot = (
            F.row_number()
            .over(Window.partitionBy("shard").orderBy("turn"))
            .cast("long")
            - 1
        )
        return unnest_columns(shuffled, shard=F.col("shard"), slot=slot)


def _explode_copies(distinct: DataFrame, most_copies: int) -> DataFrame:
    """Explode each row into numbered copies, repartitioning to avoid skew from heavy duplicates."""
    steps = distinct.selectExpr(
        "*", f"explode(sequence(1, copies, {_COPIES_PER_STEP})) AS step"
    )
    if most_copies > _COPIES_PER_STEP:
        num_partitions = distinct.sparkSession.sparkContext.defaultParallelism
        steps = steps.repartition(num_partitions, "key", "step")
    last_copy_sql = f"least(step + {_COPIES_PER_STEP - 1}, copies)"
    return steps.selectExpr(
        *distinct.columns, f"explode(sequence(step, {last_copy_sql})) AS copy"
    )


def _compute_targets(rows: DataFrame, weights: Weights, rules: MixRules) -> DataFrame:
    """Return each source's word ``target``, split into full ``passes`` and remainder ``rest``."""
    totals = rows.groupBy("origin").agg(
        F.expr("sum(size * copies) AS source_size"), F.expr("sum(copies) AS documents")
    )
    sources = with_global_position(
        totals, [F.asc_nulls_last("origin.name")]
    ).frame.select(
        "*",
        weights(F.col("origin.name"), F.col("position")).cast("double").alias("weight"),
        (F.col("source_size") * float(rules.max_passes)).alias("cap"),
    )
    scale = F.lit(_solve_words_per_weight(sources, rules.budget))
    target = F.when(
        F.col("weight") > 0, F.least("cap", scale * F.col("weight"))
    ).otherwise(0.0)
    return (
        sources.withColumn("target", target)
        .withColumn("passes", F.expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .selectExpr(
            "origin",
            "position AS source_no",
            "source_size",
            "target",
            "passes",
            "target - passes * source_size AS rest",
            f"ceil(documents / {rules.block_documents}) AS blocks",
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    scale, prev_num_capped = 0.0, -1
    while True:
        is_weighted = F.col("weight") > 0
        is_capped = is_weighted & (F.col("cap") <= scale * F.col("weight"))
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(is_weighted & ~is_capped, F.col("weight"))),
        ).first()
        if not remaining_weight:
            return math.inf
        if num_capped <= prev_num_capped:
            return scale
        scale = remaining_words / remaining_weight
        prev_num_capped = num_capped


def _find_cutoff_blocks(rows: DataFrame) -> DataFrame:
    """Return the ``last_block`` of each source's partial pass and the words ``wanted`` from it.

    The cumulative sum is computed at two levels: across bands, then across blocks within a band.
    """

    def find_cutoff(totals: DataFrame, order_col: str) -> DataFrame:
        offset = F.expr(
            f"sum(words) OVER (PARTITION BY source_no ORDER BY {order_col}) - words"
        )
        remaining = totals.withColumn("rest", F.col("rest") - offset)
        return remaining.filter("rest > 0 AND rest <= words").drop("words")

    banded = rows.filter("rest > 0").selectExpr(
        "*", f"block DIV {_BLOCKS_PER_BAND} AS band"
    )
    word_count = F.sum("size").alias("words")
    cutoff_bands = find_cutoff(
        banded.groupBy("source_no", "band", "rest").agg(word_count), "band"
    )
    block_totals = banded.groupBy("source_no", "band", "block").agg(word_count)
    return find_cutoff(
        block_totals.join(cutoff_bands, ["source_no", "band"]), "block"
    ).selectExpr("source_no", "block AS last_block", "rest AS wanted")


def _sample_documents(
    rows: DataFrame, sources: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its ``pass`` and ``shard``."""
    quotas = materialize(
        _find_cutoff_blocks(rows)
        .join(sources.select("source_no", "passes", "blocks"), "source_no", "right")
        .selectExpr("*", f"source_no % {_LANES} AS lane")
        .selectExpr("*", "passes * blocks + nvl(last_block + 1, 0) AS quota")
        .selectExpr(
            "*",
            "sum(quota) OVER (PARTITION BY lane ORDER BY source_no) - quota AS first",
        )
    ).frame
    assignments = allocate_quotas(
        quotas.groupBy("lane").agg(F.sum("quota").alias("quota")), shards, seed
    )

    # In the last block, include a document if its midpoint is within the remaining word count.
    midpoint_sql = (
        "sum(size) OVER (PARTITION BY source_no, block ORDER BY luck, key) - size / 2"
    )
    return (
        rows.selectExpr(
            "key", "luck", "source_no", "block", f"{midpoint_sql} AS middle"
        )
        .join(prepare_join_side(quotas).frame, "source_no")
        .selectExpr("*", "explode(sequence(0, passes)) AS pass")
        .filter(
            "pass < passes OR block < last_block OR block = last_block AND middle <= wanted"
        )
        .selectExpr(
            "key", "luck", "pass", "lane", "first + pass * blocks + block AS item"
        )
        .join(assignments, ["lane", "item"])
        .select("key", "luck", "pass", "shard")
    )
