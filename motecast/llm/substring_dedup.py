"""Substring deduplication: find and remove repeated passages by iteratively doubling a word window.

A window can be duplicated only if every shorter window inside it is. Each level therefore keeps
only the *passages* (spans of a document) whose windows are all duplicated, and the next level
searches those with twice the window length, until none remain. Only the first level scans the full corpus.

Each level is one shuffle round trip between *blocks* of documents and *buckets* of window hashes.
A block sends each bucket its distinct hashes packed into one binary value and receives one bit per
hash. This limits skew: a passage shared by a third of all documents costs one entry per block.
Pruning levels send 4 bytes per hash because false positives are harmless; exact levels send 16.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from motecast.llm.arrays import chain, sizes_to_segment_ids, ranges
from motecast.llm.documents import WORD_PATTERN, document_key_columns
from motecast.llm.frames import materialize
from motecast.llm.words import hash_strings, tokenize_whitespace

_MIN_BLOCK_BYTES = 2 << 20
_MAX_BLOCK_BYTES = 64 << 20
# Text size of about ten windows: the minimum needed to amortize the overhead of a block-to-bucket shuffle row.
_BYTES_PER_ROW = 60

_PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, n_words long, text string"


@dataclass(frozen=True)
class _SearchLevel:
    """Settings for one level, which finds runs of duplicate ``length``-word windows spanning at least ``min_words``."""

    length: int
    min_words: int
    exact: bool = False
    spare_first: bool = False


def _window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window at each position by repeatedly combining the hashes of two shorter windows."""
    hashes, current_length = word_hashes, 1
    while step := min(current_length, length - current_length):
        hashes = chain(hashes[:-step], hashes[step:])
        current_length = current_length + step
    return hashes


def _unique_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix in ascending order, and the inverse index of each input row."""
    order = np.argsort(keys[:, 0])
    is_new = np.ones(len(keys), bool)
    is_new[1:] = np.diff(keys[order, 0]) != 0
    unique_keys = keys.take(order[is_new], axis=0)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    # Sorting by the first column alone is much faster, and is sufficient unless that column has a hash collision.
    if keys.shape[1] > 1 and not np.array_equal(
        unique_keys.take(inverse, axis=0), keys
    ):
        return np.unique(keys, axis=0, return_inverse=True)
    return unique_keys, inverse


def _min_by_key(key_indices: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    min_values = np.full(n_keys, np.iinfo(np.int64).max)
    np.minimum.at(min_values, key_indices, values)
    return min_values


class _WindowBlock:
    """The hashed windows of one block of passages. ``keys`` is sorted, so it is independent of input row order."""

    def __init__(self, passages: pa.Table, level: _SearchLevel) -> None:
        self.passages, self.level = passages, level
        self.words = words = tokenize_whitespace(passages["text"].combine_chunks())
        row_indices = sizes_to_segment_ids(words.sizes)
        positions = ranges(0, words.sizes)
        self.first_word = np.flatnonzero(
            positions + level.length <= words.sizes[row_indices]
        )
        self.row = row_indices[self.first_word]
        self.doc_id = passages["doc_id"].to_numpy()[self.row]
        self.start = passages["start"].to_numpy()[self.row] + positions[self.first_word]
        word_hashes = (
            hash_strings(words.vocabulary, seed)[words.codes]
            for seed in range(2 if level.exact else 1)
        )
        hash_columns = [
            _window_hashes(hashes, level.length)[self.first_word]
            for hashes in word_hashes
        ]
        self.keys, self.key_no = _unique_rows(np.stack(hash_columns, axis=1))

    def questions(self, n_buckets: int) -> pa.Table:
        """Build one lookup request per bucket: this block's hashes and, with ``spare_first``, their minimum ``doc_id``."""
        bucket_ids = (self.keys[:, 0] >> np.uint64(32)) * np.uint64(
            n_buckets
        ) >> np.uint64(32)
        buckets, starts, counts = np.unique(
            bucket_ids, return_index=True, return_counts=True
        )
        keys = self.keys if self.level.exact else self.keys.astype(np.uint32)
        first_ids = (
            _min_by_key(self.key_no, self.doc_id, len(keys))
            if self.level.spare_first
            else np.empty(0)
        )

        def pack_by_bucket(values: np.ndarray) -> pa.Array:
            return pa.array(
                [
                    values[start : start + n].tobytes()
                    for start, n in zip(starts, counts)
                ],
                pa.binary(),
            )

        columns = [
            pa.repeat(self.passages["block"][0], len(buckets)),
            buckets.astype(np.int64),
        ]
        return pa.table(
            [*columns, pack_by_bucket(keys), pack_by_bucket(first_ids)],
            ["block", "bucket", "keys", "first_ids"],
        )

    def survivors(self, responses: pa.Table) -> pa.Table:
        """Return the runs of windows duplicated within this block or, according to ``responses``, in another block."""
        first_ids = _min_by_key(self.key_no, self.doc_id, len(self.keys))
        in_first_doc = self.doc_id == first_ids[self.key_no]
        first_starts = _min_by_key(
            self.key_no[in_first_doc], self.start[in_first_doc], len(self.keys)
        )
        is_later_occurrence = ~in_first_doc | (self.start > first_starts[self.key_no])
        bucket_flags = [
            np.unpackbits(
                np.frombuffer(response["flags"], np.uint8), count=response["n_keys"]
            ).view(bool)
            for response in responses.sort_by("bucket").to_pylist()
        ]
        is_duplicate = np.concatenate([np.empty(0, bool), *bucket_flags])
        if not self.level.spare_first:
            is_duplicate[self.key_no[is_later_occurrence]] = True

        matches = np.flatnonzero(is_later_occurrence | is_duplicate[self.key_no])
        is_run_start = (np.diff(self.first_word[matches], prepend=-2) > 1) | (
            np.diff(self.row[matches], prepend=-1) > 0
        )
        sizes = (
            np.diff(np.flatnonzero(is_run_start), append=len(matches))
            + self.level.length
            - 1
        )
        run_starts = matches[is_run_start][sizes >= self.level.min_words]
        sizes = sizes[sizes >= self.level.min_words]
        return pa.table(
            {
                "doc_id": self.doc_id[run_starts],
                "text_hash": self.passages["text_hash"].to_numpy()[
                    self.row[run_starts]
                ],
                "start": self.start[run_starts],
                "n_words": sizes,
                "text": self.words.phrases(self.first_word[run_starts], sizes),
            }
        )


def _find_cross_block_matches(requests: pa.Table, level: _SearchLevel) -> pa.Table:
    """Flag each block's hashes in this bucket that occur in another block (with ``spare_first``, in an earlier document)."""
    dtype, n_hash_columns = (np.uint64, 2) if level.exact else (np.uint32, 1)
    keys_by_block = [
        np.frombuffer(keys, dtype).reshape(-1, n_hash_columns)
        for keys in requests["keys"].to_pylist()
    ]
    keys, key_indices = _unique_rows(np.concatenate(keys_by_block))
    if level.spare_first:
        first_ids = np.frombuffer(b"".join(requests["first_ids"].to_pylist()), np.int64)
        is_duplicate = (
            first_ids > _min_by_key(key_indices, first_ids, len(keys))[key_indices]
        )
    else:
        is_duplicate = np.bincount(key_indices)[key_indices] > 1
    sizes = [len(keys) for keys in keys_by_block]
    flags = [
        np.packbits(mask).tobytes()
        for mask in np.split(is_duplicate, np.cumsum(sizes[:-1], dtype=np.int64))
    ]
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "n_keys": sizes,
            "flags": flags,
        }
    )


def choose_block_bytes(n_bytes: int) -> int:
    """Return the default ``block_bytes`` for ``n_bytes`` of text. Block size affects performance only.

    Every block writes one shuffle row to every bucket. The block size grows to keep those rows
    from becoming too small, up to a cap that fits in a task's memory.
    """
    return min(max(isqrt(n_bytes * _BYTES_PER_ROW), _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)


def _search_level(
    passages: DataFrame, level: _SearchLevel, block_bytes: int | None
) -> DataFrame:
    """Run one search level and return the repeated passages it finds."""
    n_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
    block_bytes = block_bytes or choose_block_bytes(n_bytes)
    n_blocks = max(
        ceil(n_bytes / block_bytes),
        4 * passages.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = passages.drop("n_words").withColumn(
        "block", pmod(xxhash64("doc_id"), n_blocks)
    )
    requests = partitioned.groupBy("block").applyInArrow(
        lambda block: _WindowBlock(block, level).questions(n_blocks),
        "block long, bucket long, keys binary, first_ids binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        lambda bucket: _find_cross_block_matches(bucket, level),
        "block long, bucket long, n_keys long, flags binary",
    )
    cogrouped = partitioned.groupBy("block").cogroup(responses.groupBy("block"))
    repeats = cogrouped.applyInArrow(
        lambda block, flags: _WindowBlock(block, level).survivors(flags),
        _PASSAGE_SCHEMA,
    )
    return materialize(repeats, f"repeats-of-{level.length}")


def _documents_to_passages(documents: DataFrame) -> DataFrame:
    valid_docs = documents.select(*document_key_columns(), "text").where(
        "doc_id IS NOT NULL AND text != ''"
    )
    return valid_docs.selectExpr(
        "doc_id", "text_hash", "0L AS start", "CAST(NULL AS bigint) AS n_words", "text"
    )


def _doubling_lengths(length: int) -> Iterator[int]:
    while True:
        yield length
        length *= 2


def find_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    seed_window: int = 5,
    block_bytes: int | None = None,
) -> DataFrame:
    """Find runs of ``window``-word windows that duplicate a window starting earlier in the corpus.

    Returns ``doc_id``, ``text_hash``, ``start`` (zero-based word offset), ``n_words`` and ``text``.
    Doubling starts at ``seed_window`` and stops at ``window``, because any longer repeat is a run
    of repeated windows. ``find_longest_repeats`` keeps doubling instead.
    """
    if min(window, seed_window) < 1:
        raise ValueError("a window has at least one word")
    passages = _documents_to_passages(documents)
    for length in _doubling_lengths(seed_window):
        if length >= window:
            return _search_level(
                passages,
                _SearchLevel(window, window, exact=True, spare_first=True),
                block_bytes,
            )
        passages = _search_level(passages, _SearchLevel(length, window), block_bytes)
        if passages.isEmpty():
            return passages


def find_longest_repeats(
    documents: DataFrame, seed_window: int = 5, block_bytes: int | None = None
) -> DataFrame:
    """Measure the longest repeat in each document, which is useful for choosing a window size.

    Returns ``doc_id``, ``text_hash`` and ``longest_repeat``: the largest length of the form
    ``seed_window * 2**k`` at which a window of the document also occurs elsewhere, earlier or later.
    Documents with no repeated window are omitted.
    """
    passages = _documents_to_passages(documents)
    level_results = []
    for length in _doubling_lengths(seed_window):
        passages = _search_level(
            passages, _SearchLevel(length, length, exact=True), block_bytes
        )
        level_results.append(
            passages.select(
                "doc_id", "text_hash", lit(length).cast("long").alias("length")
            )
        )
        passages = passages.where(col("n_words") >= 2 * length)
        if passages.isEmpty():
            repeats = reduce(DataFrame.union, level_results)
            return repeats.groupBy("doc_id", "text_hash").agg(
                F.max("length").alias("longest_repeat")
            )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    seed_window: int = 5,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a smaller ``doc_id`` or earlier in the same document.

    Words are compared without normalization, and windows are matched against the original input,
    before any removal. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_spans`` (word offsets, ``stop`` exclusive) and ``text`` (the remaining words joined by
    single spaces).

    Null text has zero words, and no words are removed from a text shorter than the window. Rows with
    a null id cannot be ordered, so they are excluded from matching and keep all their words. Rows
    that share an id count as one document, so duplicate rows do not match each other. Long texts
    are not truncated. Extra columns are ignored regardless of name. Empty input yields empty output.
    """
    repeats = find_repeated_passages(documents, window, seed_window, block_bytes)
    removal_spans = repeats.groupBy(
        struct("doc_id", "text_hash").alias("document")
    ).agg(
        expr("sort_array(collect_set(struct(start, start + n_words AS stop))) AS cuts")
    )
    texts = documents.select(
        struct(*document_key_columns()).alias("document"),
        coalesce("text", lit("")).alias("text"),
    )
    joined = texts.join(removal_spans, "document", "left").select(
        "document.doc_id",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        coalesce("cuts", array()).alias("cuts"),
    )
    gaps_expr = """zip_with(
        array_prepend(cuts.stop, 0L), array_append(cuts.start, bigint(size(words))),
        (start, stop) -> named_struct('start', start, 'stop', stop))"""
    spans = joined.selectExpr(
        "doc_id", "words", f"filter({gaps_expr}, s -> s.start < s.stop) AS kept_spans"
    )
    return spans.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "aggregate(kept_spans, bigint(size(words)), (n, s) -> n - (s.stop - s.start)) AS n_removed",
        "kept_spans",
        "array_join(flatten(transform(kept_spans, s -> slice(words, s.start + 1, s.stop - s.start))), ' ') AS text",
    )
