"""Test that token shard writes are atomic and idempotent across failed and repeated task attempts."""

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from eventledger.llm import corpus
from eventledger.llm.token_store import TokenStore, _write_shard

TEXTS = ["The first text.", "", "And the last one, with some more words."]
BATCHES = [
    pa.record_batch({"key": [key], "text": [text]}) for key, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def definition() -> str:
    return corpus.resolve_tokenizer_path(corpus.TRAINING_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture
def attempt(definition, tmp_path, monkeypatch):
    """Return a factory for attempts to write shard 7. Each attempt is a generator that processes one batch per step."""
    monkeypatch.setattr(TaskContext, "get", lambda: mock.Mock(partitionId=lambda: 7))
    return lambda batches: _write_shard(
        TokenStore(str(tmp_path), "<u2", 0),
        definition,
        corpus.EOS_TOKEN_ID,
        iter(batches),
    )


def read_shards(store_dir: Path) -> dict[str, list[int]]:
    return {
        file.name: np.fromfile(file, "<u2").tolist()
        for file in (store_dir / "shards").iterdir()
    }


def test_input_failure_leaves_no_partial_file(attempt, tmp_path):
    def iter_failing_batches():
        yield BATCHES[0]
        raise ConnectionError("lost on purpose")

    with pytest.raises(ConnectionError):
        list(attempt(iter_failing_batches()))
    assert read_shards(tmp_path) == {}


def test_concurrent_and_cancelled_attempts_leave_one_complete_shard(
    attempt, definition, tmp_path
):
    encodings = Tokenizer.from_str(definition).encode_batch(
        TEXTS, add_special_tokens=False
    )
    expected = [
        token
        for encoding in encodings
        for token in (*encoding.ids, corpus.EOS_TOKEN_ID)
    ]

    slow_attempt = attempt(BATCHES)
    cancelled_attempt = attempt(BATCHES)
    next(slow_attempt)
    next(cancelled_attempt)
    assert "0000007.ids" not in read_shards(tmp_path)
    list(attempt([pa.concat_batches(BATCHES)]))
    assert read_shards(tmp_path)["0000007.ids"] == expected
    list(slow_attempt)
    cancelled_attempt.close()
    assert read_shards(tmp_path) == {"0000007.ids": expected}
