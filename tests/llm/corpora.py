"""Builders for small test corpora. All languages, texts and offensive terms are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ki ku ta ti na no mi ra shi".split(),
    "lo": "lor em ip sum dol or sit am et us".split(),
    "zü": "zü brä sch öck wurz pf gru nz ich ß".split(),
}

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "text_hash salt node key document row words label score size weight target taken block part pack rank lot "
    "fingerprint component_id kept host path page n_words start evidence threshold n_copies col "
    "conversation depth digest place prefix slot n_tokens word template position origin steps entry whitened"
).split()


def generate_text(seed: object, n_words: int, lang: str = "ka") -> str:
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with an operator's own columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_df_from_tuples(schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the given schema from tuples."""
    column_names = StructType.fromDDL(schema).names
    return make_df(schema, [dict(zip(column_names, row)) for row in rows])


def run_corpus_sql(sql: str, folder: Path, table_name: str) -> pa.Table:
    """Run a query in DuckDB against one table in ``folder``."""
    with duckdb.connect() as conn:
        conn.read_parquet(str(folder / f"{table_name}.parquet")).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def make_documents_df(*rows: tuple) -> DataFrame:
    """Build documents from (doc_id, text, lang, source) tuples and add conflicting columns. Trailing values are optional."""
    return add_conflicting_columns(
        make_df(
            DOCUMENTS_SCHEMA,
            [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows],
        )
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (9001, None, "ka", "a"),
        (9002, "", None, "a"),
        (9003, " \t\r\n\x0b\x0c", "ka", None),
        (9004, generate_text("long", 120_000), "ka", "b"),
        (9005, "x" * 100_000, None, "b"),
        (9006, "12 + 34 = 46 \U0001f642 \x00", None, None),
        *[(9007, generate_text("twice", 40), "ka", "a")] * 2,
        (9007, generate_text("same id", 40), "ka", "a"),
        (None, generate_text("no id", 40), "ka", "a"),
        (None, None, None, None),
    ]
