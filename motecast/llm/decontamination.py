"""Detect benchmark contamination in documents using only DataFrame operations.

A *window* is a span of a document with the same word count as a benchmark item. Windows and items
are fingerprinted with a weighted SimHash over their words. A ``HammingIndex`` finds all window-item
pairs within the Hamming radius, which are then verified by exact weighted Jaccard similarity of
their shingles.

Shingles shared by many items, such as a prompt template, weigh less than rare ones, and shingles
found in no item have the maximum weight. One substituted word changes five shingles by default,
which penalises short items too heavily. So when a window differs from the item only by such a
substitution, each affected shingle gets partial credit for its unchanged words.

A window can therefore match only if enough of its shingles occur in items of the same length.
Prefiltering on that hit count prunes nearly all windows before fingerprinting, with no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from motecast.llm.documents import anti_join_documents, document_key_columns
from motecast.llm.frames import (
    MAX_BROADCAST_ROWS,
    join_lookup_table,
    materialize,
    apply_bloom_filter,
    with_group_aggregates,
)
from motecast.llm.hamming import FINGERPRINT_BITS, HammingIndex
from motecast.operators.frames import aggregate, with_pushdown_barrier, with_columns
from motecast.session import get_shuffle_partitions

# Weights are integers so that their sums don't depend on row order.
FULL_WEIGHT = 1000

_WINDOW = ["document", "start", "n_words"]
_MASSES = "map_from_entries(collect_list(struct(shingle, mass)))"


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds: similarity of at least ``min_similarity`` and Hamming distance of at most ``radius``.

    Fingerprints of texts with similarity 0.8 differ in up to 10 bits on average. Changed shingles get
    partial credit if at most ``changed_words`` words were substituted and at least one shingle is intact.
    ``n_segments``, ``max_broadcast_rows`` and ``filter_cells`` (the Bloom filter size for large
    benchmarks) affect only performance.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    changed_words: int = 1
    radius: int = 15
    n_segments: int = 5
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    filter_cells: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.filter_cells) < 1 or self.changed_words < 0:
            raise ValueError(
                "shingles and the filter must not be empty, nor changed_words negative"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")


def _tokenize_words() -> Column:
    """Split ``text`` into lowercase alphanumeric tokens, so matching ignores case, punctuation and whitespace."""
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _explode_shingles(
    rows: DataFrame, keep_cols: Sequence[str], start: str, n_words: str
) -> DataFrame:
    """Explode a slice of the ``words`` array into one row per ``position`` and hashed ``shingle`` of ``width`` words."""
    count_expr = f"greatest(least({n_words}, size(words) - {start}) - width + 1, 0)"
    exploded = rows.selectExpr(
        "*", f"posexplode(array_repeat({start}, {count_expr})) AS (step, origin)"
    )
    shingle_expr = "xxhash64(slice(words, origin + step + 1, width)) AS shingle"
    return exploded.selectExpr(*keep_cols, "origin + step AS position", shingle_expr)


def _compute_simhashes(shingles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``total`` mass and SimHash ``fingerprint``, setting each bit by mass-weighted majority."""
    # Groups are no larger than an item. Folding over an array avoids the very large generated code of 64 separate sums.
    parts = collect_list(struct("shingle", "mass")).alias("parts")
    grouped = shingles.groupBy(*keys).agg(F.sum("mass").alias("total"), parts)
    vote_expr = "aggregate(parts, 0L, (vote, part) -> if(getbit(part.shingle, bit) = 1, vote + part.mass, vote))"
    simhash_expr = f"aggregate(sequence({FINGERPRINT_BITS - 1}, 0), 0L, (bits, bit) -> shiftleft(bits, 1) | bigint(2 * {vote_expr} > total))"
    return with_pushdown_barrier(grouped, "fingerprint", simhash_expr).drop("parts")


def _tokenize_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return ``words`` and ``n_words`` for each distinct ``item``, dropping items with no words."""
    tokenized = (
        benchmark.select("item_id", _tokenize_words())
        .where("size(words) > 0")
        .distinct()
    )
    return tokenized.selectExpr(
        "struct(item_id, xxhash64(words) AS wording) AS item",
        "words",
        "size(words) AS n_words",
    )


def _build_item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return one row per ``item`` and distinct ``shingle``, with its ``positions``, ``weight`` and total ``mass``."""
    keys = ["item", "n_words", "width"]
    shingles = _explode_shingles(
        with_columns(items, width=f"least(n_words, {width})"), keys, "0", "n_words"
    )
    with_positions = aggregate(
        shingles, [*keys, "shingle"], "collect_list(position) AS positions"
    )
    weight = ceil(FULL_WEIGHT / (1 + ln(count("*")))).alias("weight")
    weighted = with_group_aggregates(with_positions, ["shingle"], "item", weight)
    return materialize(
        with_columns(weighted, mass="size(positions) * weight"), "benchmark-shingles"
    )


def _prefilter_windows(
    documents: DataFrame, item_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the start ranges of windows that share enough shingles with items of the same length."""
    widths = sorted(
        row.width for row in item_shingles.select("width").distinct().collect()
    )
    shingle_lookup = item_shingles.select("shingle", "n_words").distinct()
    tokenized = documents.select(*document_key_columns(), _tokenize_words()).withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    )
    tokenized = tokenized.withColumn("document_words", size("words"))
    shingles = _explode_shingles(
        tokenized,
        ["doc_id", "text_hash", "document_words", "width"],
        "0",
        "document_words",
    )
    if item_shingles.count() > settings.max_broadcast_rows:
        shingles = apply_bloom_filter(
            shingles, item_shingles, "shingle", settings.filter_cells
        )
    min_jaccard_hits = f"int(ceil({settings.min_similarity}D * span - 1e-9))"
    min_edit_hits = f"span - {settings.changed_words} * width"
    hits = (
        join_lookup_table(
            shingles, shingle_lookup, ["shingle"], max_rows=settings.max_broadcast_rows
        )
        .groupBy(
            struct("doc_id", "text_hash").alias("document"),
            "document_words",
            "n_words",
            "width",
        )
        .agg(sort_array(collect_set("position")).alias("hits"))
        .withColumn("span", expr("n_words - width + 1"))
        .withColumn(
            "needed", expr(f"greatest(least({min_jaccard_hits}, {min_edit_hits}), 1)")
        )
    )
    # Find the windows whose first hit is hits[i] and that contain enough hits. A window is
    # truncated only when the document is shorter than the item.
    bounds = hits.selectExpr("*", "posexplode(hits) AS (i, hit)").where(
        "i + needed <= size(hits)"
    )
    bounds = bounds.selectExpr(
        "document",
        "n_words",
        "greatest(0, get(hits, i - 1) + 1, get(hits, i + needed - 1) - span + 1) AS low",
        "least(hit, greatest(document_words - n_words, 0)) AS high",
    )
    return bounds.where("low <= high")


def _extract_window_words(
    documents: DataFrame, item_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the ``words`` of each window that passes the prefilter."""
    start_ranges = materialize(
        _prefilter_windows(documents, item_shingles, settings), "promising-windows"
    )
    ranges_by_doc = start_ranges.groupBy("document").agg(
        collect_list(struct("n_words", "low", "high")).alias("starts")
    )
    if start_ranges.count() <= settings.max_broadcast_rows:
        ranges_by_doc = broadcast(ranges_by_doc)
    candidate_docs = documents.select(
        struct(*document_key_columns()).alias("document"), "text"
    ).join(ranges_by_doc, "document")
    return (
        candidate_docs.select("document", "starts", _tokenize_words())
        .selectExpr("document", "words", "inline(starts)")
        .selectExpr(
            "document", "words", "n_words", "explode(sequence(low, high)) AS start"
        )
        .selectExpr(*_WINDOW, "slice(words, start + 1, n_words) AS words")
        .repartition(get_shuffle_partitions(documents.sparkSession), *_WINDOW)
        .distinct()
    )


def _build_window_shingles(
    windows: DataFrame, item_shingles: DataFrame, width: int, settings: MatchSettings
) -> DataFrame:
    """Return one row per window and distinct ``shingle``, with its ``mass`` based on the weights in ``item_shingles``."""
    shingles = _explode_shingles(
        with_columns(windows, width=f"least(n_words, {width})"), _WINDOW, "0", "n_words"
    )
    weights = item_shingles.select("shingle", "weight").distinct()
    weighted = join_lookup_table(
        shingles, weights, ["shingle"], "left", settings.max_broadcast_rows
    )
    return aggregate(
        weighted, [*_WINDOW, "shingle"], f"sum(coalesce(weight, {FULL_WEIGHT})) AS mass"
    )


def _find_candidate_pairs(
    windows: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Pair each window with every ``item`` of the same length whose Hamming ``distance`` is within the radius."""
    index = HammingIndex(settings.radius, settings.n_segments)
    unigrams = _build_item_shingles(items, 1)
    item_slots = _compute_simhashes(unigrams, ["item", "n_words"]).withColumn(
        "home", explode(index.slots("fingerprint"))
    )
    item_slots = item_slots.withColumn("slot", explode(index.probes("home")))
    item_slots = materialize(
        item_slots.selectExpr(
            "n_words", "slot", "item", "fingerprint AS item_fingerprint"
        ),
        "item-index",
    )
    queries = _compute_simhashes(
        _build_window_shingles(windows, unigrams, 1, settings), _WINDOW
    )
    queries = queries.withColumn("slot", explode(index.slots("fingerprint")))
    candidates = join_lookup_table(
        queries, item_slots, ["n_words", "slot"], max_rows=settings.max_broadcast_rows
    )
    candidates = candidates.selectExpr(
        *_WINDOW, "item", "bit_count(fingerprint ^ item_fingerprint) AS distance"
    )
    return candidates.where(col("distance") <= settings.radius).distinct()


def _build_item_profiles(items: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Return one row per ``item``: ``item_words``, ``item_masses`` by shingle, and the total shingle weight per word."""
    masses = aggregate(
        item_shingles,
        ["item", "width"],
        f"{_MASSES} AS item_masses",
        "sum(mass) AS item_total",
    )
    coverage = with_columns(item_shingles, position="explode(positions)")
    coverage = with_columns(
        coverage, place="explode(sequence(position, position + width - 1))"
    )
    weight_by_word = aggregate(coverage, ["item", "place"], "sum(weight) AS weight")
    word_weights = aggregate(
        weight_by_word,
        ["item"],
        "sort_array(collect_list(struct(place, weight))).weight AS word_weights",
    )
    profiles = (
        items.selectExpr("item", "words AS item_words")
        .join(masses, "item")
        .join(word_weights, "item")
    )
    return materialize(profiles, "item-profiles")


def _with_similarity(pairs: DataFrame, settings: MatchSettings) -> DataFrame:
    def array_sum(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0L, (total, value) -> total + value)"

    shared_mass = array_sum(
        "map_values(map_zip_with(masses, item_masses, (shingle, a, b) -> least(nvl(a, 0L), nvl(b, 0L))))"
    )
    changed_weights = "filter(word_weights, (weight, place) -> NOT get(words, place) <=> item_words[place])"
    compared = with_columns(
        with_columns(pairs, shared=shared_mass, changes=changed_weights),
        broken=f"{array_sum('changes')} / width",
    )
    is_edit = f"size(words) = n_words AND size(changes) <= {settings.changed_words} AND shared > 0"
    edit_similarity = (
        f"IF({is_edit}, (item_total - broken) / (item_total + broken), 0D)"
    )
    return with_pushdown_barrier(
        compared,
        "similarity",
        f"greatest(shared / (total + item_total - shared), {edit_similarity})",
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the best window for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``start`` and ``n_words`` (in normalised
    words), ``distance`` and ``similarity``. Ties go to the earliest window.

    An item shorter than a shingle must match exactly, and a document shorter than an item is compared
    in full. Null texts and texts without words never match, and long texts are not truncated. Null ids
    are treated as ordinary ids, and duplicate rows count once. Other columns are ignored, regardless of
    their names. If either input is empty, so is the result.
    """
    items = _tokenize_benchmark_items(benchmark)
    item_shingles = _build_item_shingles(items, settings.shingle_words)
    windows = materialize(
        _extract_window_words(documents, item_shingles, settings), "windows"
    )
    windows = windows.repartition(
        get_shuffle_partitions(documents.sparkSession), *_WINDOW
    )
    masses = _build_window_shingles(
        windows, item_shingles, settings.shingle_words, settings
    )
    masses = aggregate(masses, _WINDOW, f"{_MASSES} AS masses", "sum(mass) AS total")
    candidates = (
        _find_candidate_pairs(windows, items, settings)
        .join(windows, _WINDOW)
        .join(masses, _WINDOW)
    )
    # Profile rows grow with item length, so decide whether to broadcast by shingle count rather than row count.
    n_shingles = item_shingles.selectExpr("coalesce(sum(size(positions)), 0)").first()[
        0
    ]
    max_profiles = n_shingles if n_shingles <= settings.max_broadcast_rows else 0
    pairs = join_lookup_table(
        candidates,
        _build_item_profiles(items, item_shingles),
        ["item"],
        max_rows=max_profiles,
    )
    verified = _with_similarity(pairs, settings).where(
        col("similarity") >= settings.min_similarity
    )
    best_window = expr(
        "min(struct(-similarity AS rank, start, n_words, distance, similarity)) AS best"
    )
    matches = verified.groupBy("document", "item.item_id").agg(best_window)
    return matches.select(
        "document.*",
        "item_id",
        "best.start",
        "best.n_words",
        "best.distance",
        "best.similarity",
    )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best benchmark match for each input row.

    The best match from ``find_benchmark_matches`` is reported as ``item_id`` (null for a clean
    document, the smallest id in a tie) and ``similarity`` (0 for a clean document).
    """
    matches = find_benchmark_matches(documents, benchmark, settings)
    match_summary = matches.groupBy(
        struct("doc_id", "text_hash").alias("document")
    ).agg(
        count("*").alias("n_items"),
        expr("min(struct(-similarity AS rank, item_id, similarity)) AS best"),
    )
    document_keys = documents.select(struct(*document_key_columns()).alias("document"))
    return document_keys.join(match_summary, "document", "left").selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.similarity, 0D) AS similarity",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all columns."""
    return anti_join_documents(
        documents, find_benchmark_matches(documents, benchmark, settings)
    )
