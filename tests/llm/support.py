"""Small test corpora and pure-Python reference implementations of logic shared by several operators."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row version lost lines key number size rate count shard kind payload set_id own document others cell vector "
    "section rendered language _key_doc_id _key_source a.b"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def get_shingles(words: list[str], shingle_size: int) -> set[tuple]:
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def generate_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return make_df(
        spark, f"doc_id bigint, text string{extra_columns_ddl}", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert table.num_rows and all(
        set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMN_NAMES
    )


def read_parquet_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
