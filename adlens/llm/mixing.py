"""Weighted source mixing into balanced, shuffled shards, using only Spark expressions.

Each source's documents are concatenated in random order and repeated until its word quota is met, and that stream is
split into blocks. A binary tree over the shards then splits the sources' block quotas: at every node, the left child
samples its share of the node's blocks without replacement, which is a multivariate hypergeometric draw (Sanders et al.,
"Efficient parallel random sampling", 2018). The tree handles only counts, yet the shards are composed as if all blocks
had been shuffled, and the quotas are met exactly. Each shard takes its own range of a permutation of every source's
blocks and shuffles its documents locally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.distributed.joins import SaltedJoin
from adlens.distributed.ordering import with_running_totals
from adlens.functions.frames import aggregate, with_global_aggregates
from adlens.llm.expressions import let, uniform
from adlens.llm.tasks import checkpoint
from adlens.llm.words import NOT_SPACE, SPACE, extract_words

# Capping the sources per tree bounds the row size regardless of the total number of sources.
_SOURCES_PER_TREE = 256
_LEVELS_PER_SHUFFLE = 8

# Multiplying by a prime permutes the numbers below any modulus that is not a multiple of it.
_STRIDE = 1_000_000_007

# Outcomes beyond this many standard deviations have negligible probability at double precision.
_MAX_STDDEVS = 9

# The part before the slash determines a row's position in the mix. The rest is only a tie-breaker.
_ROW_KEY = """concat(
    concat_ws(':', doc_id, xxhash64(source IS NULL, source, text)), '/', xxhash64(to_json(struct(* EXCEPT (text)))))"""


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for the rows of ``corpus``. No text is shuffled until ``apply``.

    ``documents`` has one row per input row: ``row`` (row number), ``row_key``, ``doc_id``, ``size`` in words, and its
    source's ``source_size`` and ``target``. ``draws`` has one row per sampled occurrence of a document: ``row``,
    ``row_key``, ``size``, ``epoch`` (0-based), ``words`` sampled, ``shard`` and ``position`` (the shard's sort key).
    """

    corpus: DataFrame
    documents: DataFrame
    draws: DataFrame
    shards: int

    def apply(self) -> DataFrame:
        """Return the sampled rows, one shuffled partition per shard, with ``epoch`` and ``shard`` added or replaced.

        A partially sampled document is truncated after its last sampled word.
        """
        rows = self.corpus.selectExpr(f"{_ROW_KEY} AS row_key", "struct(*) AS document")
        text = F.col("document.text")
        leading_words = F.slice(
            F.split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, F.col("words").cast("int")
        )
        sampled_text = F.when(
            F.col("words") < F.col("size"), F.array_join(leading_words, "")
        ).otherwise(text)
        document = F.col("document").withField("text", sampled_text)
        return (
            fetch_drawn_rows(checkpoint(self.draws.drop("row")), rows)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
            .select(
                document.withField("epoch", F.col("epoch"))
                .withField("shard", F.col("shard"))
                .alias("document")
            )
            .select("document.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = False,
    block_words: int = 1 << 14,
    shard_words: int = 1 << 22,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, weighted by the ``(source, weight)`` rows.

    Each source's target is capped at ``max_epochs`` times its size; the excess is redistributed by weight. Each source
    meets its target exactly by truncating one document. With ``whole_documents``, that document is included in full
    if at least half of it fits, and dropped otherwise. The same rows and seed give the same mix.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Multiple weights for a
    source are summed. Texts that are null or have no words have size 0 and are never sampled. A long text goes entirely
    to the shard of its first block. Duplicate rows and rows with a null ``doc_id`` all count. Other columns are
    preserved but do not affect sampling, and empty input gives an empty mix.
    """
    if budget < 0 or min(max_epochs, block_words, shard_words) < 1:
        raise ValueError(
            "The budget must not be negative, and epochs, blocks and shards must be positive."
        )
    word_count = F.size(extract_words(F.col("text"))).cast("long")
    keyed_docs = docs.selectExpr(
        f"{_ROW_KEY} AS row_key", "bigint(doc_id)", "string(source)", "text"
    )
    doc_sizes = checkpoint(keyed_docs.withColumn("size", word_count).drop("text"))
    sources = checkpoint(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs).selectExpr(
            "*",
            "bigint(round(target)) AS quota",
            f"ceil(quota / {block_words}) AS blocks",
        )
    )
    n_shards = (sources.agg(F.sum("quota")).first()[0] or 0) // shard_words + 1

    # Wrap the join key in an array so that null sources match.
    source_join = SaltedJoin(doc_sizes.withColumn("key", F.array("source")), ["key"])
    docs_with_quotas = source_join.join(
        sources.withColumn("key", F.array("name"))
    ).drop("key", "source", "name")
    sort_keys = ["stream", F.xxhash64(F.lit(seed), "row_key"), "row_key"]
    documents = checkpoint(
        with_running_totals(docs_with_quotas, sort_keys, row="1", end="size")
    )
    occurrences = (
        documents.filter("size > 0 AND quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + end - size - stream_start AS start")
        .filter("2 * start + size <= 2 * quota" if whole_documents else "start < quota")
        .selectExpr(
            "*",
            f"{'size' if whole_documents else 'least(size, quota - start)'} AS words",
            f"start DIV {block_words} AS block",
            f"xxhash64({seed}, row, epoch) AS position",
        )
    )
    draws = occurrences.join(
        checkpoint(assign_blocks_to_shards(sources, n_shards, seed)),
        ["stream", "block"],
    )
    return MixPlan(
        docs,
        documents.select("row", "row_key", "doc_id", "size", "source_size", "target"),
        draws.select("row", "row_key", "size", "epoch", "words", "shard", "position"),
        n_shards,
    )


def fetch_drawn_rows(draws: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the materialized ``draws`` to ``rows`` on ``row_key``. Rows that share a key must be identical.

    Hot keys are salted so that no single task writes all copies of a row. They are joined separately, which lets the
    join for the remaining keys reuse the deduplication shuffle.
    """
    salted_join = SaltedJoin(draws, ["row_key"])
    unique_rows = rows.dropDuplicates(["row_key"])
    hot_rows = salted_join.join(
        unique_rows.filter(salted_join.is_hot),
        salted=salted_join.salted.filter(salted_join.is_hot),
    )
    return unique_rows.join(draws.filter(~salted_join.is_hot), "row_key").unionByName(
        hot_rows
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows that repeat ``cycle`` over the sources in code point order, nulls last."""
    sources = checkpoint(docs.selectExpr("string(source)").distinct())
    ranked = with_running_totals(sources, [F.asc_nulls_last("source")], rank="1")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign every block of the ``(stream, blocks)`` quotas to one shard, returning ``(stream, block, shard)``."""
    nodes = aggregate(
        quotas.filter("blocks > 0"),
        [f"stream DIV {_SOURCES_PER_TREE} AS tree"],
        "sort_array(collect_list(struct(stream, blocks, 0L AS first, bigint(blocks) AS count))) AS urn",
    ).selectExpr("tree", "0 AS shard", f"{n_shards} AS width", "urn")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(min(n_shards, 1 << level), "tree", "shard")
    return (
        nodes.selectExpr("shard", "inline(urn)")
        .selectExpr("*", "explode(sequence(first, first + count - 1)) AS slot")
        .selectExpr(
            "stream",
            f"(slot * {_STRIDE} + pmod(xxhash64({seed}, stream), blocks)) % blocks AS block",
            "shard",
        )
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement. Deterministic for a given ``key``.

    Uses single-pass weighted reservoir sampling over the outcomes, deriving each weight from the previous one.
    """
    success_rate = successes / total
    stddev = F.sqrt(
        draws
        * success_rate
        * (1 - success_rate)
        * (total - draws)
        / F.greatest(total - 1, F.lit(1))
    )
    lower = F.greatest(
        F.floor(draws * success_rate - _MAX_STDDEVS * (stddev + 1)),
        draws + successes - total,
        F.lit(0),
    )
    upper = F.least(
        F.ceil(draws * success_rate + _MAX_STDDEVS * (stddev + 1)), draws, successes
    )

    def update_reservoir(state: Column, outcome: Column) -> Column:
        weight_sum = state["so_far"] + state["weight"]
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        chosen = F.when(
            uniform(key, outcome) * weight_sum < state["weight"], outcome
        ).otherwise(state["chosen"])
        return _named_struct(
            weight=state["weight"] * pmf_ratio, so_far=weight_sum, chosen=chosen
        )

    initial_state = _named_struct(weight=F.lit(1.0), so_far=F.lit(0.0), chosen=lower)
    return F.aggregate(F.sequence(lower, upper), initial_state, update_reservoir)[
        "chosen"
    ]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, numbering sources in the order they reach their cap.

    Each source gives a candidate level (words per unit of weight) by assuming that all earlier sources are capped and
    the rest share the remaining budget. The actual level is the highest candidate.
    """
    sources = (
        aggregate(doc_sizes, ["source AS name"], "sum(size) AS source_size")
        .join(
            aggregate(weights, ["source"], "double(sum(weight)) AS weight"),
            F.expr("source <=> name"),
            "left",
        )
        .selectExpr("name", "source_size", "greatest(weight, 0) AS weight")
    )
    sort_keys = [F.expr("try_divide(source_size, weight)").asc_nulls_last(), "name"]
    totals = with_running_totals(
        checkpoint(sources),
        sort_keys,
        stream="1",
        sizes="source_size",
        weights="weight",
    )
    totals = with_global_aggregates(
        checkpoint(totals), "max(sizes) AS all_sizes", "max(weights) AS all_weights"
    ).selectExpr(
        "*",
        "sizes - source_size AS stream_start",
        f"try_divide({budget:f}D * all_sizes - {max_epochs} * stream_start, all_weights - weights + weight) AS level",
    )
    return with_global_aggregates(
        totals, "zeroifnull(max(level) FILTER (WHERE weight > 0)) AS true_level"
    ).selectExpr(
        *("name", "stream", "stream_start", "source_size"),
        f"least(weight * true_level, {max_epochs} * source_size) AS target",
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split every node in two. A node spans ``width`` shards, and its ``urn`` holds a slot range per stream."""
    key = F.xxhash64(F.lit(seed), "tree", "shard", "width")

    def sample_stream(state: Column, slots: Column) -> Column:
        return let(
            sample_hypergeometric(
                slots["count"],
                state["total"],
                state["draws"],
                F.xxhash64(key, slots["stream"]),
            ),
            lambda n_drawn: _named_struct(
                total=state["total"] - slots["count"],
                draws=state["draws"] - n_drawn,
                drawn=F.array_append(state["drawn"], n_drawn),
            ),
        )

    total = F.expr("aggregate(urn.count, 0L, (so_far, blocks) -> so_far + blocks)")
    left_count = F.floor(
        (total * F.col("half") + F.pmod(key, "width")) / F.col("width")
    )
    initial_state = _named_struct(
        total=total, draws=left_count, drawn=F.expr("CAST(array() AS array<bigint>)")
    )
    children_sql = """inline(array(
        struct(shard, half AS width,
            zip_with(urn, drawn, (own, n) -> struct(own.stream, own.blocks, own.first, n AS count)) AS urn),
        struct(shard + half AS shard, width - half AS width,
            zip_with(urn, drawn, (own, n) ->
                struct(own.stream, own.blocks, own.first + n AS first, own.count - n AS count)) AS urn)))"""
    return (
        nodes.selectExpr("*", "int(width DIV 2) AS half")
        .withColumn("drawn", F.aggregate("urn", initial_state, sample_stream)["drawn"])
        .selectExpr("tree", children_sql)
        .withColumn("urn", F.expr("filter(urn, own -> own.count > 0)"))
        .filter("size(urn) > 0")
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
