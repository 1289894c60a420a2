"""End-to-end tests for the corpus pipeline stages on synthetic cases. The offensive word is fictitious."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from motecast.llm.token_shards import read_sequences
from tests.builders import make_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text("item", 30, "lo")
CLEAN_DOCS = [(n, generate_text(n, 60), "ka", f"source-{n % 4}") for n in range(120)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grobnak {generate_text(-n, 30)}", "ka", "source-0")
    for n in range(200, 230)
]
DUPLICATE_DOCS = [
    (300, generate_text(0, 60).upper(), "ka", "source-1"),
    (301, f"{generate_text('long', 120_000)} more", "ka", "source-2"),
]
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 40)} {BENCHMARK_ITEM}", "ka", "source-3")
]


def write_corpus(folder: Path, rows: list[tuple]) -> str:
    labels = [
        {"doc_id": row[0], "toxic": int(row in TOXIC_DOCS)}
        for row in CLEAN_DOCS[:90] + TOXIC_DOCS[:20]
    ]
    make_documents_df(*rows).write.parquet(str(folder / "documents.parquet"))
    make_df("doc_id bigint, toxic int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    items = [{"item_id": 1, "text": BENCHMARK_ITEM}]
    make_df("item_id bigint, text string", items).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, *args):
            assert docs.dtypes == make_documents_df().dtypes
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, *args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    folder = write_corpus(
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            *make_edge_case_rows(),
        ],
    )
    index = corpus_pipeline.run(spark, folder, str(tmp_path / "shards")).collect()

    raw, non_toxic, deduplicated, decontaminated, mixed = stage_inputs
    assert raw - non_toxic == Counter(range(200, 230))
    assert non_toxic - deduplicated == Counter([300, 9002, 9003, 9004, 9007, None])
    assert deduplicated - decontaminated == Counter([400])
    assert decontaminated != mixed <= decontaminated + decontaminated
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(mixed)
    assert len(list(read_sequences(str(tmp_path / "shards")))) == len(index)


def test_empty_corpus_writes_empty_shard_set_to_checkpoint_dir(spark, tmp_path):
    index = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    folder = index.schema["file"].metadata["folder"]
    assert index.isEmpty() and not list(read_sequences(folder))
    assert urlparse(folder).path.startswith(spark.conf.get("spark.checkpoint.dir"))
