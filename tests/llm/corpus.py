"""Small test corpora. All texts, names, addresses and numbers in this folder are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\x0b\x0c\r",
    "one",
    "Two words",
    " a b c ",
    "a a a a",
    "x y z x y z\nx y z\nx y z\n \n \nx y z \r\n",
    "no\u00a0break \u00a0 \u2028 line\u3000 wide\x1c\x85 end\x00nul",
    "ÀÉÎ İstanbul ΟΔΟΣ STRAßE e\u0301 \u0301x 日本語 😀😀 \ufeffbom",
    "it's we'LL 'd 12345 3.14 #*$%&|<> ... <|endoftext|>\n <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "a  b   c \n d\n\n  e\t f ",
    "12 34 !!",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ne sul ka vi do pe lan"
) -> str:
    """Generate random words of one to three syllables with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
