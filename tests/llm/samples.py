"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  two\tTHREE",
    "one two three",
    "1234 ?! ...",
    "nul\0inside \x1c\x85 and\u00a0odd\u2003spaces \u3000 here",
    "İstanbul ǅ ß ſ K ﬁ 漢字かな 🙂👍🏽 e\u0301",
    "<s> </s> <unk>  <|endoftext|> ▁ ▁▁x\n\n  y's  'll   ",
    "x" * 30_000,
    " " * 5000 + "end",
    random_text(1, 60_000),
]

# The edge-case texts, plus a duplicate row, a duplicate key with different text, and two null keys.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (2000, "said twice over and over again"),
    (2000, "said twice over and over again"),
    (2000, "the same key with other words"),
    (None, "no key at all on this one"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant string columns with the given names, plus one whose name needs quoting."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*names, "odd.`name`")]
    )


def assert_columns_preserved(result_df: DataFrame, *names: str) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged and all column names are unique."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert result_df.select(*names, "`odd.``name```").distinct().collect() == [
        ("mine",) * (len(names) + 1)
    ]
