"""Test writing, indexing and reading token ids, using the tokenizers library as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventledger.llm import perfect_hash, token_encoding
from eventledger.llm.corpus import resolve_tokenizer_path
from eventledger.llm.token_store import TokenStore, write_tokens
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")
ROWS = [
    *EDGE_CASE_ROWS,
    *[(key, random_text(key, 20)) for key in range(-5, 60)],
    *[(7, "a hot repeated row")] * 60,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("token store")


@pytest.fixture(scope="module")
def store(spark, folder):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "key", "shard", "content"
    )
    return write_tokens(
        docs_df, str(folder), TOKENIZER, end_id=2, shard_text_bytes=30_000
    )


@pytest.mark.parametrize("keys", [0, 1, 2, 3, 17, 20_000])
def test_perfect_hash_is_minimal(keys):
    first_hashes, second_hashes = np.random.default_rng(keys).integers(
        1 << 64, size=(2, keys), dtype=np.uint64
    )
    pilots = perfect_hash.find_pilots(first_hashes, second_hashes)[
        perfect_hash.bucket_of(first_hashes, keys)
    ]
    assert sorted(
        perfect_hash.slot_of(first_hashes, second_hashes, pilots, keys)
    ) == list(range(keys))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(token_encoding, "_MEMORY_SLOTS", 4096)
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    rng = random.Random(4)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = token_encoding.Encoder(tokenizer_json, "<u2")
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
        "\ufeff",
        "the",
    ]
    fragments += ["'s", "'", "ll", "é", "漢", "🙂", "12", "!?", "<", "<|endoftext|>"]
    for fragment_limit in range(1, 60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(100)
        ]
        for text, token_bytes in zip(
            texts, encoder.encode(pa.array(texts), 2).to_pylist(), strict=True
        ):
            assert np.frombuffer(token_bytes, "<u2").tolist() == [
                *tokenizer.encode(text, add_special_tokens=False).ids,
                2,
            ]


def test_all_rows_are_stored_in_key_order_and_indexed(spark, store, folder):
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    fetched = store.fetch(store.catalog(spark)).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]
    expected = [
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for key, text in ROWS
    ]
    assert_same_rows(
        [(row.key, row_tokens) for row, row_tokens in zip(fetched, token_ids)], expected
    )
    assert [row.key for row in fetched] == sorted(
        (key for key, _ in ROWS), key=lambda key: (key is None, key)
    )
    assert [row.start for row in fetched] == np.cumsum([0, *map(len, token_ids)])[
        :-1
    ].tolist()
    assert [row.occurrence for row in fetched if row.key == 7] == list(range(61))

    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(folder.glob("shards/*.ids"))
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for row_tokens in token_ids for token in row_tokens
    ]
    reopened = TokenStore.open(str(folder))
    assert [
        reopened.get(row.key, row.occurrence).tolist() for row in fetched
    ] == token_ids


def test_duplicate_rows_are_distributed_across_shards(spark, store, folder):
    assert (
        spark.read.parquet(f"{folder}/catalog")
        .filter("key = 7")
        .select("shard")
        .distinct()
        .count()
        >= 3
    )


def test_fingerprints_reject_unknown_keys(spark, store):
    assert all(store.get(key) is None for key in range(100, 400))
    requests_df = table(
        spark,
        [(3, 0), (3, 0), (3, 1), *[(key, 0) for key in range(100, 400)]],
        "key bigint, occurrence int",
    )
    assert rows(store.fetch(requests_df), "key", "occurrence") == [(3, 0)]


def test_handles_empty_input_wide_ids_and_string_keys_and_rejects_existing_store(
    spark, tmp_path
):
    empty_store = write_tokens(
        documents(spark, []), f"{tmp_path}/empty", TOKENIZER, end_id=2
    )
    assert (
        empty_store.fetch(empty_store.catalog(spark)).count() == 0
        and empty_store.get(1) is None
    )

    string_key_df = table(spark, [("", ""), (None, "a")], "name string, text string")
    wide_id_store = write_tokens(
        string_key_df, f"{tmp_path}/wide", TOKENIZER, end_id=70_000, key="name"
    )
    assert (wide_id_store.get("").tolist(), wide_id_store.get(None).tolist()) == (
        [70_000],
        [64, 70_000],
    )
    with pytest.raises(FileExistsError):
        write_tokens(string_key_df, f"{tmp_path}/wide", TOKENIZER, end_id=2, key="name")
