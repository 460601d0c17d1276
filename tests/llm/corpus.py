"""Synthetic documents for tests. Their languages and any personal data they contain are fictitious."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXTS_DDL = "doc_id bigint, text string"

SYLLABLES = {
    "north": "th an ing st wh er ou ed sh on".split(),
    "south": "ción la que ñ os rr ie mi do ga".split(),
    "east": "ж да ко ни ре ст лю бо ша чи".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "node",
    "chunk",
    "component",
    "label",
    "ordinal",
    "length",
    "start",
    "task",
    "run",
    "place",
    "vector",
    "score",
    "identity",
    "repeat",
    "luck",
    "line",
    "block",
    "floor",
    "_id",
    "_origin",
    "odd.name",
)

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}


def words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with newly generated ones."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = "".join(words(rng, 3))
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
            if name not in df.columns
        ),
    )


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write the given rows to a source folder by table name. Unspecified tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()
