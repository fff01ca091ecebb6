"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewmill.llm.chunks import Chunk, arrow_schema, record_batch
from viewmill.session import create_local_dataframe

Texts = Mapping[int, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket component_id content count distance group ids keep_id kept label length n_words name "
    "offset parts root row salt score shard start starts tile weight with.dot"
).split()


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random words; long n-grams are unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words, rng = text.split(" "), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    """Return null, blank, periodic, non-ASCII and very long texts, keyed by edge-case ids."""
    return {
        -(2**63): None,
        -7: "",
        -6: " \t\r\n\x0b\x0c ",
        -5: "a" * 3000,
        -4: "ab " * 700,
        -3: "Größe ÉTÉ 数据 \U0001f600\u00a0nbsp\u2028line \x00nul " * 30,
        -2: "one",
        2**63 - 1: random_text(30_000, seed=99),
    }


def documents(spark: SparkSession, texts: Texts, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of the texts with conflicting columns, a null id and two duplicate ids."""
    rows = [*texts.items(), (None, "no id")] if texts else []
    rows += [*rows[:1], *((doc_id, None) for doc_id, _ in rows[-2:-1])]
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions, "text"
    )
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def make_chunk(texts: Iterable[str]) -> Chunk:
    """Build the `Chunk` a task would receive for these texts. Requires an active SparkSession."""
    texts = [text.encode() for text in texts]
    columns = {"doc_id": range(len(texts)), "text": texts}
    return Chunk.of(record_batch(columns, arrow_schema("doc_id long, text binary")))


def read_column(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace."""
    encoded = (text or "").encode()
    return re.findall(rb"[^ \t-\r]+", encoded.lower() if lower else encoded)


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()
