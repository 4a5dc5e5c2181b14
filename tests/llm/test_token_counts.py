"""Test token counts against the SentencePiece library."""

import random
from unittest import mock

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from eventledger.llm import token_counts
from eventledger.llm.corpus import resolve_tokenizer_path
from eventledger.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

MODEL = resolve_tokenizer_path("piece_bpe_32k.model")


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 1, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


@pytest.mark.parametrize("spans_words", [False, True])
def test_counts_match_sentencepiece_on_random_texts(spans_words):
    model = ModelProto.FromString(MODEL.read_bytes())
    if spans_words:
        model.pieces.add(piece="▁the▁the", score=-50.5)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )
    counter = TokenCounter(model.SerializeToString())
    rng = random.Random(2)
    fragments = [
        " ",
        "   ",
        " the",
        "ing",
        "a",
        "aa",
        "▁",
        "\n",
        "\t",
        "\0",
        "é",
        "漢",
        "𓀀",
        "<s>",
        "<0x41>",
        "42",
        "==",
        "ion",
    ]
    pieces = [piece.piece for piece in model.pieces]
    texts = [
        "".join(rng.choices(vocabulary, k=rng.randrange(25)))
        for vocabulary in (fragments, pieces)
        for _ in range(3000)
    ]
    for batch in (texts, [], [""], ["", "a", ""]):
        assert counter.count(pa.array(batch, pa.string())).tolist() == [
            len(tokenizer.encode(text)) for text in batch
        ]


def test_merges_are_computed_once_per_word_regardless_of_context():
    counter = TokenCounter(MODEL.read_bytes())
    with mock.patch.object(
        token_counts, "count_merges", wraps=count_merges
    ) as merge_spy:
        counter.count(pa.array(["river, river. river\n river7"]))
        counter.count(pa.array(["river?"]))
    assert [
        call.args[0] for call in merge_spy.call_args_list if "river" in call.args[0]
    ] == ["▁river"]


def test_handles_edge_cases_empty_tables_and_conflicting_columns(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    counts_df = count_tokens(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "N_TOKENS", "source"
        ),
        MODEL,
    )
    expected = [
        (key, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for key, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)
    assert_columns_preserved(counts_df, "source")
    assert count_tokens(documents(spark, []), MODEL).count() == 0


def test_rejects_non_bpe_model(spark, tmp_path):
    model = ModelProto.FromString(MODEL.read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        count_tokens(documents(spark, []), tmp_path / "other.model")
