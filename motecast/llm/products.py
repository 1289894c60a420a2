"""Plans that output prepared datasets, as opposed to the reports in ``plans``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from motecast import filesystem
from motecast.llm.conversation_packing import pack, unpack
from motecast.llm.license_policy import (
    PERMISSIVE_LICENSES,
    LicensePolicy,
    filter_by_license,
)
from motecast.llm.plans import read_corpus_table
from motecast.llm.prefix_trie import build_trie
from motecast.llm.whitening import apply_whitening, whiten_embeddings
from motecast.llm.whitening_files import load_whitening, save_whitening


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the conversations so that each shared prefix is stored once."""
    return pack(build_trie(read_corpus_table(spark, data_dir, "conversations")))


def unpacked_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the conversations from the packed_conversations table."""
    return unpack(read_corpus_table(spark, data_dir, "packed_conversations"))


def permitted_documents(
    spark: SparkSession,
    data_dir: str,
    allowed: Sequence[str] = PERMISSIVE_LICENSES,
    require_license: bool = False,
) -> DataFrame:
    """Filter out documents that mention a license outside the allowlist."""
    policy = LicensePolicy(allowed, require_license=require_license)
    return filter_by_license(read_corpus_table(spark, data_dir, "documents"), policy)


def whitened_vectors(
    spark: SparkSession, data_dir: str, model: str, n_components: int | None = None
) -> DataFrame:
    """Whiten the embeddings with a saved model, fitting and saving one first if it does not exist.

    ``n_components`` is used only when fitting. The result is itself a valid embeddings table.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    if not filesystem.exists(spark, model):
        save_whitening(spark, whiten_embeddings(embeddings, n_components).model, model)
    return apply_whitening(embeddings, load_whitening(spark, model)).selectExpr(
        "vec_id", "whitened AS embedding"
    )
