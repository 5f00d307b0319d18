"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ta ri mo ka lu ne".split(),
    "bb": "sch ein ung über ach keit".split(),
    "cc": "ция ова при ско ем ды".split(),
    "unseen": "xq zy wj vf qq yx".split(),
}
# Names that the operators use for intermediate columns.
COLLIDING_COLUMNS = (
    "id version row count line lines position group root node weight label language stratum host "
    "wrapper folder finding passage term spans phrase candidates features good shard block vector "
    "rank score held_out n_words"
).split()


def random_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate random sentences totalling roughly ``n_words`` words."""
    sentences = (
        " ".join(random_words(rng, rng.randint(4, 12), language))
        for _ in range(n_words // 8 + 1)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(spark, texts, ids=None, **extra_columns):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``; ids default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def with_colliding_columns(df):
    """Add columns whose names may collide with an operator's intermediate columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*COLLIDING_COLUMNS, "a.b c"]}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def read_corpus_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the named Arrow tables and return the result."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))
