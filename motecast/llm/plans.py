"""Entry points that run each corpus operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from motecast.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    license_scan,
    mixing,
    prefix_trie,
    quality,
    simhash_dedup,
    substring_dedup,
    token_shards,
    toxicity,
    whitening,
)
from motecast.llm.license_templates import DEFAULT_TEMPLATES, COMMON_NAME_TEMPLATES
from motecast.llm.vocabulary import load_vocabulary
from motecast.sinks.scratch import new_scratch_path

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
MIX_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.MixSettings(budget=1.5, max_repeats=2.0)
TOXICITY_THRESHOLD = 0.7
NUM_WHITENED_COMPONENTS = 4
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings``, ``conversations``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier in the corpus, and hash the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = language_id.identify_languages(
        documents, language_id.fit_language_id_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("spans").alias("n_spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash_dedup.find_near_duplicates(
        documents, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = quality.classify_quality(
        documents, labels, host=col("source"), path=col("lang")
    )
    rounded = (
        F.round(name, 6).alias(name)
        for name in ("score", "evidence", "host_rate", "prior")
    )
    return scored.select("doc_id", "keep", *rounded)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def resolve_vocabulary_path(vocabulary_file: str | None = None) -> str:
    """Return ``vocabulary_file``, defaulting to ``VOCABULARY_FILE`` in ``TOKENIZER_DIR``. Raise if it does not exist."""
    path = vocabulary_file or os.path.join(
        os.environ.get("TOKENIZER_DIR", ""), VOCABULARY_FILE
    )
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"there is no vocabulary at {path}; TOKENIZER_DIR names the default one's folder"
        )
    return path


def shard_documents(
    documents: DataFrame, output: str | None = None, vocabulary_file: str | None = None
) -> DataFrame:
    """Write documents as token shards and return the shard index, with the directory in the ``file`` column's metadata.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    spark = documents.sparkSession
    vocabulary = load_vocabulary(spark, resolve_vocabulary_path(vocabulary_file))
    return token_shards.write_token_shards(
        documents, vocabulary, output or new_scratch_path(spark, "token-shards")
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order, and return one row per sequence."""
    return shard_documents(read_corpus_table(spark, data_dir, "documents"), output)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(
        documents, mixing.build_cyclic_weights(MIX_WEIGHTS), MIX_SETTINGS
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out of training for evaluation.

    ``predicted`` uses a single global threshold, while ``rejected`` uses the calibrated per-language thresholds.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(3, 1)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.classify_toxicity(documents, labels.where(~held_out))
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report its best match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(documents, benchmark)


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per node of the conversation prefix trie, keyed by its smallest conversation id and its depth."""
    nodes = prefix_trie.with_terminal_checksums(
        prefix_trie.build_trie(turns, conversations)
    )
    metric_columns = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *metric_columns, "ends_sha256"
    )


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix, how many conversations share it, and the tokens saved by deduplicating it."""
    return build_trie_report(read_corpus_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and where it mentions any of the four most common ones."""
    scan = license_scan.scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), DEFAULT_TEMPLATES
    )
    is_common = col("template").isin(
        list(map(DEFAULT_TEMPLATES.index, COMMON_NAME_TEMPLATES))
    )
    position = when(is_common, col("first_word"))
    label = when(is_common, col("label"))
    mention_stats = (
        count(position).alias("n_base"),
        F.min(position).alias("first_word"),
        F.max(position).alias("last_word"),
    )
    return scan.summary(
        *mention_stats, sort_array(collect_set(label)).alias("base_labels")
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "score",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings and return each vector's projection onto the top four principal components.

    ``deviation`` overflows 64 bits at around ten million vectors and becomes null; ``deviation_text`` stays exact.
    """
    result = whitening.whiten_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), NUM_WHITENED_COMPONENTS
    )
    return result.vectors.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (index, whitened)"
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(result.model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        lit(result.model.explained.tolist())
        .cast("array<double>")[col("index")]
        .alias("explained"),
        lit(result.identity_error).alias("identity_error"),
        col("deviation").cast("string").alias("deviation_text"),
    )
