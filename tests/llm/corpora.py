"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two words",
    " Ünï cödé 中文 😀\x00\x01 İ ",
    "12 345 ... !!!",
]

CONFLICTING_COLUMNS = """shard region owner start length size words score rank kept spans row_key document epoch position
    n_words component_id content_key draw payload dimensions repeated text_crc""".split()


def generate_text(
    seed: object,
    num_words: int,
    syllables: str = "ba ke di lo mu sa té ri no vu pel gor",
) -> str:
    """Generate random words with occasional commas and periods."""
    rng = random.Random(str(seed))
    vocab = syllables.split()
    return " ".join(
        "".join(rng.choices(vocab, k=rng.randint(1, 4)))
        + rng.choice([""] * 10 + [",", "."])
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def write_data_dir(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
