"""Helpers for keying, filtering and mapping over documents."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motecast.llm.frames import broadcast_if_small, materialize
from motecast.llm.words import MAX_SLICE_BYTES, iter_text_slices

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps an array of non-null texts to one sequence of values per result column.
TextKernel = Callable[[pa.Array], Sequence]


def text_hash(text: Column | str = "text") -> Column:
    """Return the xxHash64 of the text, aliased as ``text_hash``."""
    return xxhash64(text).alias("text_hash")


def document_key_columns() -> list[Column]:
    """Return the composite key that identifies a document in results: ``doc_id`` and ``text_hash``."""
    return [col("doc_id").cast("long").alias("doc_id"), text_hash()]


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = materialize(
        keys.select(struct("doc_id", "text_hash").alias("key")).distinct(),
        "listed-documents",
    )
    join_key = struct(
        documents["doc_id"].cast("long").alias("doc_id"), text_hash(documents["text"])
    )
    return documents.join(
        broadcast_if_small(distinct_keys), join_key == distinct_keys["key"], how
    )


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose (``doc_id``, ``text_hash``) is not in ``keys``, preserving all columns."""
    return _join_on_document_key(documents, keys, "left_anti")


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose (``doc_id``, ``text_hash``) is in ``keys``, preserving all columns."""
    return _join_on_document_key(documents, keys, "left_semi")


def map_texts(
    documents: DataFrame,
    keep_cols: Sequence[Column | str],
    kernel: TextKernel,
    result_schema: str,
    max_slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the texts, returning one row per document with ``keep_cols`` and the ``result_schema`` columns.

    The kernel receives whole texts in slices of about ``max_slice_bytes``. Null texts are passed as empty strings.
    """
    inputs = documents.select(
        *keep_cols, coalesce(make_valid_utf8("text"), lit("")).alias("text")
    )
    schema = StructType(
        [*inputs.schema[:-1], *StructType.fromDDL(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], max_slice_bytes):
                *passthrough, texts = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough, *kernel(texts)], schema=arrow_schema
                )
        # The Python worker outlives the task and may sit idle while other stages need all of the executor's memory.
        pa.default_memory_pool().release_unused()

    return inputs.mapInArrow(process_batches, schema)
