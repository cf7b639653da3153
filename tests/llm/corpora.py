"""Helpers for on-disk and in-memory test corpora. All texts and credentials here are synthetic."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Names that the operators use for their internal columns, plus one that needs quoting.
CLASHING_NAMES = "key count size rank digest words start length first total at _key _Found _salt _cell a.b".split()
LEAKED_SENTENCE = (
    "Whoever counts the seven grey herons at dawn will find just six of them by noon"
)


class Corpus:
    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> Corpus:
        """Write each table as three Parquet files, so that it is read by multiple tasks."""
        for name, rows in tables.items():
            (folder / f"{name}.parquet").mkdir(parents=True)
            for part in range(3):
                table = pa.Table.from_pylist(rows[part::3], SCHEMAS[name])
                pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
        return cls(folder)

    @cache
    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, three sentences per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu vas shi po del na gri om".split()
    text = ""
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 5)))
        text += word.capitalize() if i % 9 == 0 else word
        text += ".\n" if i % 27 == 26 else ". " if i % 9 == 8 else " "
    return text.strip()


def make_edge_case_documents() -> list[dict]:
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "ONE",
        "one  two",
        "12 34 -- 56",
        "ÉCOLE école İstanbul ΟΔΟΣ Straße Kelvin é ́x no break line \x1c \x85 \x00 end",
        "😀 𝒳 日本語のテキスト \U00011db0\U000323b0x ﻿�",
        "I'll say it's <|endoftext|> or<|startoftext|>x <|ENDOFTEXT|> DON'T   stop  \n\n  now ",
        "a" * 30_001 + " " * 999 + "ab" * 5_000 + "=" * 777,
        generate_prose(1, 30_000),
        generate_prose(1, 30_000) + " one more",
        f"😀 {LEAKED_SENTENCE.upper()}; again: {LEAKED_SENTENCE.replace(' ', ', ')}!",
        f"{generate_prose(2, 30)} {' '.join(LEAKED_SENTENCE.split()[:9])}",
        "la " * 25 + "Straße für Ölmühlen, STRASSE für ölmühlen",
        f"😀é token = \"{'0a' * 20}\" AKIA{'Q7' * 8} akia{'Q7' * 8} AKIASHORT API_KEY':'abcdefgh' passwd=short",
        f"token=token: abcdefghij Secret  =  x/y+z_.=-1 toKen=abcdefghij {'f' * 31} {'f' * 32}G{'1' * 64}",
        f"ghp_{'x' * 36} xoxb-1234567890-abc " + f"apikey={'k' * 8} " * 700,
    ]
    rows = [(10_000 + i, text) for i, text in enumerate(texts)]
    rows += [
        rows[14],
        rows[17],
        rows[0],
        (None, generate_prose(3, 50)),
        (None, f"{LEAKED_SENTENCE} password=abcdefgh"),
        (None, None),
    ]
    rows += [
        (-5, generate_prose(3, 50)),
        (2**62, generate_prose(4, 40)),
        (2**62, f"{generate_prose(5, 40)} {LEAKED_SENTENCE}"),
    ]
    return [
        {"doc_id": doc_id, "text": text, "lang": None, "source": None, "n_chars": None}
        for doc_id, text in rows
    ]


def make_edge_case_benchmark() -> list[dict]:
    items = [
        (900, LEAKED_SENTENCE),
        (1000, LEAKED_SENTENCE),
        (900, LEAKED_SENTENCE),
        (901, None),
        (902, " ?! "),
        (903, "Straße, für Ölmühlen"),
    ]
    return [
        {"item_id": item_id, "text": text}
        for item_id, text in [*items, (None, "la " * 12)]
    ]


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with IDs from 0, plus extra columns that clash with the operators' internal names."""
    table = pa.table(
        {"doc_id": pa.array(range(len(texts))), "text": pa.array(texts, pa.string())}
    )
    return add_clashing_columns(spark.createDataFrame(table))


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_and_check(result: DataFrame, order_by: str = "doc_id") -> list[dict]:
    """Collect and sort the rows, asserting that the clashing columns are unchanged."""
    rows = sorted(collect_rows(result), key=lambda row: row[order_by])
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    return rows
