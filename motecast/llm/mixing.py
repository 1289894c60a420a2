"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

1. Each source gets a *target* word count: its weighted share of the mix, capped at its available supply.
2. The mix consists of fixed-size blocks of words. Each block is allocated in turn to the source with the
   highest quotient ``target / (2 * allocated blocks + 1)``. A source receives no more blocks once it reaches
   its target, so its last block may be partially filled. Consecutive blocks form a shard, which gives
   every shard integer quotas and keeps every prefix of the shard sequence well mixed.
3. Each source's documents are arranged in a ring in seeded random order. Its quotas are filled with
   consecutive blocks from a seeded starting block. Every document is therefore used before any is
   repeated, and only the documents at either end of the sampled range are partially included.

Documents, blocks and sources all stay distributed, so the source can be as fine-grained as a crawl's hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from motecast.llm.documents import WORD_PATTERN, document_key_columns, text_hash
from motecast.llm.frames import (
    join_salted,
    materialize,
    with_salt,
    salts,
    with_cumulative_offsets,
)
from motecast.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the ratio of mix size to corpus size, and ``max_repeats`` caps how many times a word is used.

    Each source ends up within one word of its target regardless of ``block_words``.
    """

    budget: float = 1.0
    max_repeats: float = 1.0
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.budget, self.max_repeats, self.block_words, self.blocks_per_shard)
            <= 0
        ):
            raise ValueError("all sizes of a mix must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    - ``documents``: one row per input row, with ``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``,
      ``target``, ``taken`` (words used, including repeats) and the ``first_shard`` that uses the document.
    - ``quotas``: one row per ``shard`` and ``source``, with ``n_blocks`` and their total ``n_words``.
    - ``excerpts``: the contents of each block, as ``shard``, ``block``, ``offset`` within the block,
      ``doc_id``, ``text_hash``, ``source``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    quotas: DataFrame
    excerpts: DataFrame


def build_cyclic_weights(weights: Sequence[float]) -> Column:
    """Build a ``plan_mix`` weight column that cycles through ``weights``, with sources in code point order, null last."""
    return lit([float(weight) for weight in weights])[
        (col("source_no") % len(weights)).cast("int")
    ]


def _compute_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    totals = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), salts()
    )
    with_sort_keys = with_columns(
        totals, source="source_key.source", is_unnamed="source_key.source IS NULL"
    )
    numbered = with_cumulative_offsets(
        with_sort_keys, [], ["is_unnamed", "source"], lit(1), "source_no"
    )
    return materialize(
        numbered.withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        "mix-sources",
    )


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for the words per unit weight by iteratively redistributing the budget among uncapped sources.

    This is Newton's method on a concave piecewise linear function, so it converges exactly in a few aggregations.
    """
    rate = 0.0
    while True:
        is_capped = f"weight * {rate!r}D > {settings.max_repeats}D * source_size"
        corpus_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, source_size, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight:
            return rate
        next_rate = (
            settings.budget * corpus_size - settings.max_repeats * capped_size
        ) / uncapped_weight
        if not next_rate > rate:
            return rate
        rate = next_rate


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` and ``allowance``, the target rounded to the nearest word count that the source can supply."""
    supply = f"{settings.max_repeats}D * source_size"
    targets = with_columns(
        sources,
        target=f"least({supply}, weight * {_solve_words_per_weight(sources, settings)!r}D)",
    )
    allowance = f"floor(least(target + 0.5, {supply}))"
    return with_columns(
        targets, allowance=allowance, block_words=f"{settings.block_words}L"
    )


def _apportion_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per ``block``, with its ``shard``, source, per-source index (``draw``) and word count (``fill``)."""
    shard_size = settings.blocks_per_shard
    active_sources = with_columns(
        sources.where("allowance > 0"), last_draw="(allowance - 1) DIV block_words"
    )
    # Explode in two stages so that a large source's quotients are computed across many tasks.
    batches = with_columns(
        active_sources, first_draw=f"explode(sequence(0L, last_draw, {shard_size}L))"
    )
    draw_expr = f"explode(sequence(first_draw, least(first_draw + {shard_size - 1}, last_draw)))"
    quotients = with_columns(
        batches.repartition("source_key", "first_draw"), draw=draw_expr
    ).selectExpr(
        "source_key",
        "draw",
        "least(block_words, allowance - draw * block_words) AS fill",
        "-target / (2 * draw + 1) AS rank",
    )
    ranked = with_cumulative_offsets(
        quotients, [], ["rank", "source_key"], lit(1), "block"
    )
    return ranked.selectExpr(
        f"block DIV {shard_size} AS shard", "block", "source_key", "draw", "fill"
    )


def _build_candidate_excerpts(
    doc_offsets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split each document at its source's block boundaries, once per epoch, counting from the seeded starting block."""
    first_block = (
        f"pmod(xxhash64({settings.seed}L, source_key), ceil(source_size / block_words))"
    )
    epochs = doc_offsets.where("size > 0").withColumn(
        "lap", explode(lit(list(range(ceil(settings.max_repeats) + 1))))
    )
    epochs = epochs.withColumn(
        "origin", expr(f"ring_offset + lap * source_size - {first_block} * block_words")
    )
    epochs = epochs.selectExpr(
        "*", "greatest(origin, 0) AS low", "least(origin + size, allowance) AS high"
    )
    segments = epochs.where("low < high").withColumn(
        "draw",
        expr("explode(sequence(low DIV block_words, (high - 1) DIV block_words))"),
    )
    return segments.withColumn(
        "low", expr("greatest(low, draw * block_words)")
    ).selectExpr(
        "row_no",
        "doc_id",
        "text_hash",
        "source_key",
        "draw",
        "low - draw * block_words AS offset",
        "low - origin AS first_word",
        "least(high, (draw + 1) * block_words) - low AS n_words",
    )


def plan_mix(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a weighted mix of documents by ``source``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the zero-based
    index of the source in code point order, null last.

    Sizes are in words. Null and empty texts have size 0 and are never sampled; long texts span multiple
    blocks. Null is treated as a regular source. Sources with a null or non-positive weight are excluded.
    If the total supply is below the budget, all of it is used. Quotient ties are broken by source name.
    Duplicate rows are treated as separate documents, and extra columns are ignored regardless of name.
    The result is deterministic for a given input and seed. Empty input produces empty output.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = documents.select(
        *document_key_columns(), struct("source").alias("source_key"), size
    )
    doc_sizes = with_salt(
        materialize(
            doc_sizes.withColumn("row_no", monotonically_increasing_id()), "sizes"
        ),
        "row_no",
    )

    sources = _with_targets(_compute_source_weights(doc_sizes, weight), settings)
    blocks = _apportion_blocks(sources, settings)

    randomized = doc_sizes.withColumn(
        "lot", xxhash64(lit(settings.seed), "doc_id", "text_hash")
    )
    ring = with_cumulative_offsets(
        randomized,
        ["source_key"],
        ["lot", "doc_id", "row_no"],
        col("size"),
        "ring_offset",
    )
    doc_offsets = materialize(
        join_salted(ring.drop("lot"), sources, ["source_key"]), "mix-rings"
    )
    excerpts = _build_candidate_excerpts(doc_offsets, settings).join(
        blocks, ["source_key", "draw"]
    )
    usage = aggregate(
        excerpts, ["row_no"], "sum(n_words) AS taken", "min(shard) AS first_shard"
    )
    doc_stats = doc_offsets.join(usage, "row_no", "left").fillna(0, "taken")
    return MixPlan(
        documents=doc_stats.select(
            "doc_id",
            "text_hash",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "first_shard",
        ),
        quotas=aggregate(
            blocks,
            ["shard", "source_key.source"],
            "count(*) AS n_blocks",
            "sum(fill) AS n_words",
        ),
        excerpts=excerpts.select(
            "shard",
            "block",
            "offset",
            "doc_id",
            "text_hash",
            "source_key.source",
            "first_word",
            "n_words",
        ),
    )


def mix_documents(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return whole documents with all their columns, each repeated as many times as ``plan_mix`` samples it.

    Up to two documents per source are partially sampled. Seeded stochastic rounding converts these to whole
    copies, so the weights also hold across many tiny sources. Duplicate rows get the same number of copies.
    """
    planned = plan_mix(documents, weight, settings).documents.where("size > 0")
    rounding_offset = f"pmod(xxhash64({settings.seed}L, document, 0), sum(size))"
    n_copies = f"int((sum(taken) + {rounding_offset}) DIV sum(size)) AS n_copies"
    copy_counts = aggregate(
        with_columns(planned, document="struct(doc_id, text_hash, source)"),
        ["document"],
        n_copies,
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash(), "source"
    ).alias("document")
    sampled = documents.select(join_key, struct("*").alias("row")).join(
        copy_counts.where("n_copies > 0"), "document"
    )
    return sampled.select("row", explode(sequence(lit(1), "n_copies"))).select("row.*")
