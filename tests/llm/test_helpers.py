"""Test the batch slicing, word splitting and sampling helpers."""

import pyarrow as pa

from eventledger.llm import workers
from eventledger.llm.sampling import bounded_sample
from eventledger.llm.words import WHITESPACE_WORD_RULE, ALPHANUMERIC_WORD_RULE
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import rows


def test_slices_are_bounded_and_preserve_all_texts(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = ["abcd", "", "abcd", "x" * 25, "abcd", "abcd"]
    assert [chunk.to_pylist() for chunk in workers.iter_slices(pa.array(texts))] == [
        texts[:4],
        texts[4:],
    ]


def test_word_splitting_respects_text_boundaries():
    texts = ["skipped", *(text or "" for text in EDGE_CASE_TEXTS), ""]
    for rule, pattern in (
        (WHITESPACE_WORD_RULE, brute_force.WHITESPACE_TOKEN_PATTERN),
        (ALPHANUMERIC_WORD_RULE, brute_force.NORMALIZED_WORD_PATTERN),
    ):
        words = rule.split(pa.array(texts)[1:])
        expected = [brute_force.words(text, pattern) for text in texts[1:]]
        assert (
            words.stretches(words.offsets[:-1], words.offsets[1:]).to_pylist()
            == expected
        )


def test_sample_is_bounded_per_group_and_ignores_order_and_duplicates(spark):
    numbers_df = spark.range(5000).selectExpr("id", "if(id < 7, NULL, 'large') AS kind")
    sample_df = bounded_sample(numbers_df, 200, per="kind")
    sizes = dict(sample_df.groupBy("kind").count().collect())
    assert sizes[None] == 7 and 190 <= sizes["large"] <= 200
    assert rows(
        bounded_sample(numbers_df.union(numbers_df).repartition(5), 200, per="kind")
    ) == rows(sample_df)
