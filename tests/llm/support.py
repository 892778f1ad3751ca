"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_dicts, df_from_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  spaces   around  ",
    "no\u00a0break\u2003here\u0085either \x1c\x00 and on",
    "ÀÉÎ Straße İstanbul ΣΊΣΥΦΟΣ 漢字 かな 😀👩\u200d👩\u200d👧 e\u0301",
    "\ufeffmarked\r\nlines\r\n\r\nlines\r\n",
    "x" * 70_000,
]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of documents with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts)).repartition(partitions)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return df_from_tuples(spark, "doc_id bigint, text string", rows)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_dicts(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate `num_words` words in sentences and lines. Different seeds share no passages."""
    rng = random.Random(seed)
    syllables = (
        "an ble ea ed en er es ha he in ing ly nd nt on or ou re sh st th ti".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )
