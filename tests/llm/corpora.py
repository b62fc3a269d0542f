"""Test document builders. All texts are synthetic, including any insults and credentials."""

import itertools
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

VOCABULARY = [
    "".join(parts)
    for parts in itertools.product(
        ["ka", "lo", "mi", "ré", "su", "tö", "Ne", "vi"], repeat=3
    )
]
# Column names that collide with the operators' output or intermediate columns, or that need quoting.
CLASHING_COLUMNS = (
    "score size shard slot key row part count kept digest label words spans runs start length bucket anchor "
    "repeated draw hex position _salt a.b"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."])
        for word in rng.choices(VOCABULARY, k=num_words)
    )


def replace_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new random tokens."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows with nulls, empty and very long texts, and duplicate texts, rows and ids. Ids are negative or huge."""
    rng = random.Random(0)
    plain_text = random_text(rng, 80)
    long_text = random_text(rng, 40_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n "),
        (-4, "one"),
        (-5, "ONE"),
        (-6, long_text),
        (-7, replace_words(rng, long_text, 3)),
        (-8, plain_text),
        (-8, plain_text),
        (-9, plain_text),
        (-10, "an earlier text"),
        (-10, "the greatest text"),
        (-10, None),
        (None, plain_text),
        (None, None),
        (-11, "a" * 70_000),
        (
            -12,
            "É ΣΑΣ İ \U0001f33e e\u0301 \u0301x\u00a0 y\u2003 z\x85 \x00 'll <|endoftext|> 日本語 \r\n  end ",
        ),
        (-13, "é σας"),
        (-14, "É ΣΑΣ"),
        (2**63 - 1, "ab " * 200),
        (-(2**63), "ab " * 100),
    ]


def with_doc_ids(texts: Iterable[str]) -> Rows:
    return list(enumerate(texts))


def make_documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with extra, partly null columns to expose column name collisions."""
    ids = pa.array([row[0] for row in rows], "int64")
    texts = pa.array([row[1] for row in rows], "str")
    extra_columns = dict.fromkeys(
        CLASHING_COLUMNS,
        pa.array([None if (row[0] or 0) % 2 else "x" for row in rows], "str"),
    )
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )


def make_labels(
    spark: SparkSession, rows: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.table([[row[0] for row in rows], [row[1] for row in rows]], schema=schema)
    )


def texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, in id order. Null texts become empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
