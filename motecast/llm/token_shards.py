"""Write a corpus as binary token shards, pre-shuffled into training order.

1. Documents are assigned to *packs* of about a thousand by a keyed hash. Each pack is tokenized and
   split into fixed-length sequences; only its last sequence is padded.
2. Sequences are numbered consecutively, and a ``FeistelPermutation`` maps each to its global *slot*.
3. Sequences are range-partitioned by slot and written as raw little-endian token ids at a fixed stride.
   Slot s is in shard ``s // sequences_per_shard``, so a trainer reads sequentially and resumes with one seek.

Shards are committed by rename and the manifest is written last. Task retries are idempotent, and the
output depends only on the documents and settings, not on the cluster or the input partitioning.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import batched, count, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from motecast import filesystem
from motecast.llm.arrays import sizes_to_offsets
from motecast.llm.documents import document_key_columns
from motecast.llm.feistel import FeistelPermutation
from motecast.llm.frames import materialize
from motecast.llm.vocabulary import Vocabulary
from motecast.session import get_shuffle_partitions
from motecast.sinks.whole_files import resolve_filesystem, replacing

MANIFEST_FILENAME = "manifest.json"

_SEQUENCES_PER_BATCH = 512
_SEQUENCE_SCHEMA = (
    "part long, number long, n_tokens long, doc_ids array<long>, tokens binary"
)
_INDEX_SCHEMA = "slot long, file string, byte_offset long, n_tokens long, doc_ids array<long>, sha256 string"


@dataclass(frozen=True)
class ShardSettings:
    """Shard settings. ``key`` seeds the order; writing in ``waves`` passes divides the shuffle space required."""

    sequence_tokens: int = 2048
    sequences_per_shard: int = 4096
    documents_per_pack: int = 1024
    key: str = "epoch-0"
    waves: int = 2

    def __post_init__(self) -> None:
        if (
            min(
                self.sequence_tokens,
                self.sequences_per_shard,
                self.documents_per_pack,
                self.waves,
            )
            < 1
        ):
            raise ValueError("all sizes of a shard set must be positive")


def shard_filename(shard: int) -> str:
    """Return the file name for a shard number."""
    return f"shard-{shard:08d}.bin"


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _SEQUENCES_PER_BATCH):
            yield from batch[start : start + _SEQUENCES_PER_BATCH].to_pylist()


def _rows_to_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _SEQUENCES_PER_BATCH):
        column_types = dict.fromkeys(chunk[0]) | {"doc_ids": pa.list_(pa.int64())}
        yield pa.record_batch(
            {
                name: pa.array([row[name] for row in chunk], dtype)
                for name, dtype in column_types.items()
            }
        )


def _chunk_into_sequences(
    documents: Iterable[dict], vocabulary: Vocabulary, length: int
) -> Iterator[dict]:
    sequence = np.empty(length, vocabulary.dtype)
    n_tokens = 0
    doc_ids = []
    for document in documents:
        tokens = vocabulary.encode(document["text"])
        while len(tokens):
            chunk = tokens[: length - n_tokens]
            tokens = tokens[length - n_tokens :]
            sequence[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
            doc_ids.append(document["doc_id"])
            if n_tokens == length:
                yield {
                    "n_tokens": n_tokens,
                    "doc_ids": doc_ids,
                    "tokens": sequence.tobytes(),
                }
                n_tokens, doc_ids = 0, []
    if n_tokens:
        sequence[n_tokens:] = vocabulary.end_id
        yield {"n_tokens": n_tokens, "doc_ids": doc_ids, "tokens": sequence.tobytes()}


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int
) -> Iterator[pa.RecordBatch]:
    for partition_id, documents in groupby(
        _batches_to_rows(batches), itemgetter("part")
    ):
        counter = count()
        for _, pack in groupby(documents, itemgetter("pack")):
            sequences = _chunk_into_sequences(pack, vocabulary, length)
            yield from _rows_to_batches(
                {"part": partition_id, "number": next(counter), **sequence}
                for sequence in sequences
            )


def _build_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    settings: ShardSettings,
    n_partitions: int,
) -> DataFrame:
    """Tokenize and pack documents into sequences, numbered within each partition (``part``, a range of packs)."""
    n_packs = max(ceil(documents.count() / settings.documents_per_pack), 1)
    texts = documents.select(
        *document_key_columns(), make_valid_utf8("text").alias("text")
    ).where("text != ''")
    partitioned = (
        texts.withColumn("lot", xxhash64(lit(settings.key), "doc_id", "text_hash"))
        .withColumn("pack", pmod("lot", n_packs))
        .withColumn("part", expr(f"int(pack * {n_partitions} DIV {n_packs})"))
        .repartitionById(n_partitions, "part")
    )
    # Within a pack, sort all first occurrences before any duplicate rows to keep duplicates far apart.
    occurrence = row_number().over(
        Window.partitionBy("part", "lot").orderBy("doc_id", "text_hash")
    )
    ordered = partitioned.withColumn("copy", occurrence).sortWithinPartitions(
        "pack", "copy", "lot"
    )
    pack_fn = partial(
        _pack_sequences, vocabulary=vocabulary, length=settings.sequence_tokens
    )
    return materialize(
        ordered.select("part", "pack", "doc_id", "text").mapInArrow(
            pack_fn, _SEQUENCE_SCHEMA
        ),
        "sequences",
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, per_shard: int
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    for shard, sequences in groupby(
        _batches_to_rows(batches), lambda sequence: sequence["slot"] // per_shard
    ):
        filename, index_rows = shard_filename(shard), []
        with replacing(fs, f"{root}/{filename}") as file:
            for sequence in sequences:
                slot, tokens = sequence.pop("slot"), sequence.pop("tokens")
                location = {
                    "slot": slot,
                    "file": filename,
                    "byte_offset": slot % per_shard * len(tokens),
                }
                index_rows.append(
                    location | sequence | {"sha256": hashlib.sha256(tokens).hexdigest()}
                )
                file.write(tokens)
        yield from _rows_to_batches(index_rows)


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Write the shards and their manifest to ``folder``, which must be accessible to PyArrow on every executor.

    Returns the index, one row per sequence: ``slot``, ``file``, ``byte_offset``, ``n_tokens``
    (excluding padding), its ``doc_ids`` in order, and the ``sha256`` of its bytes. Each document
    ends with the vocabulary's ``end_id``, which is also the padding token. Long texts span as many
    sequences as needed. Null and empty texts are skipped, null ids are listed as null, and rows are
    not deduplicated. Empty input produces a manifest with no shards. Raises ``FileExistsError`` if
    the folder already has a manifest; partial output from an interrupted run can be overwritten.
    """
    spark = documents.sparkSession
    per_shard = settings.sequences_per_shard
    folder = filesystem.qualified(spark, folder)
    n_partitions = get_shuffle_partitions(spark)
    if filesystem.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} already holds a finished set of shards")
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)

    sequences = _build_sequences(documents, vocabulary, settings, n_partitions)
    sizes = np.zeros(n_partitions, np.int64)
    for partition_id, size in sequences.groupBy("part").count().collect():
        sizes[partition_id] = size
    offsets = sizes_to_offsets(sizes)
    permutation = FeistelPermutation(int(sizes.sum()), settings.key)

    @arrow_udf("long")
    def compute_slot(partition_id: pa.Array, local_index: pa.Array) -> pa.Array:
        return pa.array(
            permutation.slots(
                offsets[np.asarray(partition_id)] + np.asarray(local_index)
            )
        )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each wave's filter.
    slot_col = compute_slot.asNondeterministic()("part", "number")
    with_slots = sequences.select(
        slot_col.alias("slot"), "n_tokens", "doc_ids", "tokens"
    )
    write_fn = partial(_write, folder=folder, per_shard=per_shard)
    n_shards = ceil(permutation.size / per_shard)
    index_dfs = []
    shards_per_wave = max(ceil(n_shards / settings.waves), 1)
    for first_shard in range(0, max(n_shards, 1), shards_per_wave):
        # Slots are contiguous, so balanced range partitions can be computed without a sampling pass.
        n_ranges = min(shards_per_wave, n_partitions)
        shard_expr = f"(slot DIV {per_shard} - {first_shard})"
        wave_df = with_slots.where(f"{shard_expr} BETWEEN 0 AND {shards_per_wave - 1}")
        wave_df = wave_df.repartitionById(
            n_ranges, expr(f"int({shard_expr} * {n_ranges} DIV {shards_per_wave})")
        )
        index_dfs.append(
            materialize(
                wave_df.sortWithinPartitions("slot").mapInArrow(
                    write_fn, _INDEX_SCHEMA
                ),
                "shard-index",
            )
        )

    vocab_metadata = {
        "vocabulary": vocabulary.name,
        "end_id": vocabulary.end_id,
        "dtype": vocabulary.dtype.str,
    }
    with replacing(fs, f"{root}/{MANIFEST_FILENAME}") as file:
        file.write(
            json.dumps(
                {"n_sequences": permutation.size, **vocab_metadata, **asdict(settings)},
                indent=1,
            ).encode()
        )
    return reduce(DataFrame.union, index_dfs).withMetadata("file", {"folder": folder})


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of a completed shard set in training order, starting at ``first_slot``."""
    fs, root = resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILENAME}") as file:
        manifest = json.loads(file.read())
    dtype = np.dtype(manifest["dtype"])
    per_shard = manifest["sequences_per_shard"]
    stride = manifest["sequence_tokens"] * dtype.itemsize
    for shard, slots in groupby(
        range(first_slot, manifest["n_sequences"]), lambda slot: slot // per_shard
    ):
        with fs.open_input_file(f"{root}/{shard_filename(shard)}") as file:
            file.seek(max(first_slot - shard * per_shard, 0) * stride)
            for batch in batched(slots, _SEQUENCES_PER_BATCH):
                yield from np.frombuffer(file.read(len(batch) * stride), dtype).reshape(
                    len(batch), -1
                )
