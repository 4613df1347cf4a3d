"""Small test corpora. All words and texts are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "sha", "ri"],
    "bb": ["berg", "sch", "ung", "eit", "öl", "zw", "ach"],
    "cc": ["да", "ну", "ск", "ов", "при", "же"],
}

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "words",
    "score",
    "count",
    "label",
    "start",
    "owner",
    "pool",
    "_key",
    "_value",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "x",
    "X",
    "É",
    "é",
    "a\u00a0b",
    "a b",
    "\x00",
    "😀 😀",
    "1 2 3",
    "w" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(seed: int, n_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    return " ".join(words(seed, n_words, language))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with edge-case and very long texts, and with null, boundary and duplicate IDs."""
    doc_ids = [None, None, -(2**63), 2**63 - 1, first_id, first_id]
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)], first_id + 1),
        *(
            (doc_id, generate_text(seed, 30))
            for seed, doc_id in enumerate(doc_ids, 100)
        ),
        *[
            (first_id - 1, generate_text(2, 40)),
            (None, generate_text(3, 40)),
            (None, None),
        ]
        * 2,
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that must not interfere with the operators."""
    extra_cols = (
        create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        spark.createDataFrame(to_table(rows, schema), schema)
        .repartition(3)
        .select("*", *extra_cols)
    )


def to_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_types = {
        "long": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
    }
    arrow_schema = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_table(data_dir: Path, name: str, rows: Sequence[tuple], schema: str) -> None:
    pq.write_table(to_table(rows, schema), data_dir / f"{name}.parquet")


def min_doc_id(doc_ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
