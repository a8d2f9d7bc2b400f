"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import os
import random
import re
import zlib
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.made_up import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "x",
        "two words",
        "12 345.6 !?",
        "\0 nul\x1fbytes\x7f",
        "\u0301 lone accent e\u0301.",
    ),
    *(
        "It's Anna'S; they'RE here,'tis so.",
        "ΟΔΥΣΣΕΥΣ İstanbul STRASSE ẞ",
        "木の盆。 🎁🎁 no\xa0break\xa0 \u2003\n\nend",
    ),
    *("a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.", "w" * 5000),
]


def generate_text(
    seed: Hashable, n_words: int, syllables: str = "ka lo mi ren tu sha ve dor ib qua"
) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicates, null ids and an id with two texts."""
    rows = [
        (3 * i - 5, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)])
    ]
    return (
        rows
        + [(100, generate_text(1, 40))] * 2
        + [
            (100, generate_text(2, 30)),
            (None, generate_text(1, 40)),
            (None, generate_text(3, 9)),
        ]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA).repartition(3), *conflicting_columns
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return the token ids from encoding the full text directly with the ``tokenizers`` library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(id_bytes(ids))


def plain_words(text: str | None) -> list[str]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
