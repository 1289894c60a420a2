"""Pipeline that converts raw documents into token shards in training order.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <shard folder>

Each stage processes the full output of the previous stage, and all but the last preserve the input
columns regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from motecast.llm import decontamination, mixing, plans, simhash_dedup, toxicity
from motecast.llm.frames import materialize, working_tables
from motecast.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on all labels and drop documents whose toxicity score is at or above their language's threshold.

    Null and empty texts are scored as having no words. Identical rows are all kept or all dropped, even without an id.
    """
    return toxicity.drop_toxic(docs, plans.read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null ids sort last, and identical rows are deduplicated.
    """
    return simhash_dedup.drop_near_duplicates(
        docs, plans.SIMHASH_SHINGLE_WORDS, plans.SIMHASH_MAX_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match. Identical rows are all kept or all dropped, even without an id.
    """
    return decontamination.decontaminate(
        docs, plans.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each document zero, one or two times.

    Null is treated as its own source, and texts without words are dropped. Ties are broken with a fixed seed.
    """
    return mixing.mix_documents(
        docs, mixing.build_cyclic_weights(plans.MIX_WEIGHTS), plans.MIX_SETTINGS
    )


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token shards, by default under ``spark.checkpoint.dir``, and return one row per sequence.

    Null and empty texts add no tokens. A repeated row is written each time, and a null id is listed as null.
    """
    return plans.shard_documents(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing intermediate results as Parquet, and return the shard index."""
    # Fail fast on a missing vocabulary: only the last stage needs it, which may be hours into the run.
    plans.resolve_vocabulary_path()
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (_, last_stage) = STAGES
    previous_tables = ExitStack()
    for name, stage in selection_stages:
        with working_tables() as stage_tables:
            docs = materialize(stage(spark, docs, sf_dir), name)
        # Delete the previous stage's tables, now unused, so at most two copies of the corpus exist at a time.
        previous_tables.close()
        previous_tables = stage_tables
    return (
        last_stage(spark, docs, sf_dir, output)
        if output
        else last_stage(spark, docs, sf_dir)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards in training order."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the shards, their manifest and their index"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output).write.parquet(
        f"{arguments.output}/index"
    )
