"""Test the named corpus queries and the pipeline on realistic tables extended with synthetic edge-case rows."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from eventledger.crosscheck import build_crosscheck_sql
from eventledger.llm import corpus, queries
from eventledger.sources import files
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "HTTP://WWW.Example.NET/en/?a=b://c",
    "http://example.com",
    "://#",
    "x://net/",
]
# Columns omitted from a row default to null.
ADDED_ROWS = {
    "documents": [
        {"doc_id": key, "text": text}
        for key, text in enumerate(EDGE_CASE_TEXTS, 1 << 40)
    ],
    "benchmark": [
        {"item_id": 9000},
        {"text": "odd spaces"},
        *[{"item_id": 10_000, "text": "Two, three."}] * 2,
    ],
    "pages": [
        {"page_id": key, "url": url} for key, url in enumerate(EDGE_CASE_URLS, 1 << 40)
    ],
    "labels": [{"doc_id": 1 << 40, "toxic": 0}],
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, added_rows in ADDED_ROWS.items():
        base_table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        extended_table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(added_rows, base_table.schema)]
        )
        pq.write_table(extended_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_parquet_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple]:
    return sorted(
        (key, text or "")
        for key, text in read_parquet_rows(folder, "documents", "doc_id", "text")
    )


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_url_verdicts(spark, folder):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{folder}/pages.parquet"))
        expected = connection.sql(build_crosscheck_sql("url_rule_matches")).fetchall()
    results = queries.url_verdicts(spark, folder).collect()
    assert_same_rows([row[:4] for row in results], expected)
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.block_score > 0.5 else "allow")
        for row in results
    )


def test_secret_findings(spark, folder, texts):
    def compute_expected(text: str) -> tuple:
        spans = brute_force.find_generic_secrets(text)
        counts = Counter(kind for kind, _, _ in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(":".join(map(str, span)) for span in spans),
        )

    findings_df = queries.secret_findings(spark, folder).drop("spans")
    assert rows(findings_df) == [(key, *compute_expected(text)) for key, text in texts]


def test_token_counts(spark, folder, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(corpus.resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    counts = [
        (key, len(text.encode()), len(tokenizer.encode(text))) for key, text in texts
    ]
    assert rows(queries.token_counts(spark, folder)) == [
        (*row, row[2] > 4096) for row in counts
    ]


def test_benchmark_overlap(spark, folder, texts):
    matches = brute_force.contamination(
        [text for _, text in texts],
        read_parquet_rows(folder, "benchmark", "item_id", "text"),
    )
    word_counts = [
        len(brute_force.words(text, brute_force.NORMALIZED_WORD_PATTERN))
        for _, text in texts
    ]
    assert rows(queries.benchmark_overlap(spark, folder)) == [
        (
            key,
            word_count,
            len(hit_positions),
            len(item_ids),
            sha256(sorted(map(str, item_ids))),
            bool(hit_positions),
        )
        for (key, _), word_count, (hit_positions, item_ids) in zip(
            texts, word_counts, matches
        )
    ]


def test_token_shards(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(corpus.resolve_tokenizer_path(corpus.TRAINING_TOKENIZER))
    )
    expected = []
    offset = 0
    for key, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((key, offset, len(token_ids), zlib.crc32(token_ids.tobytes())))
        offset += len(token_ids)
    assert rows(queries.token_shards(spark, folder)) == expected


def test_toxicity_scores_are_independent_of_held_out_labels(spark, folder, tmp_path):
    labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    held_out_ids = {key for key in labels if zlib.crc32(str(key).encode()) % 4 == 2}
    flipped_labels = [
        1 - toxic if key in held_out_ids else toxic for key, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")

    scored_rows = queries.toxicity_scores(spark, folder).collect()
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect(), scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def test_languages(spark, folder, texts):
    labels = dict(read_parquet_rows(folder, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, folder).collect()
    assert len(predictions) == len(labels)
    held_out_rows = [row for row in predictions if row.held_out and labels[row.doc_id]]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) >= 0.98
    )
    ids_without_letters = {
        key for key, text in texts if not any(map(str.isalpha, text))
    }
    assert {
        row.doc_id for row in predictions if row.lang_pred == "und"
    } == ids_without_letters


def test_source_mix(spark, folder, texts):
    source_by_id = dict(read_parquet_rows(folder, "documents", "doc_id", "source"))
    mix = queries.source_mix(spark, folder).collect()
    assert sorted(row[:2] for row in mix) == [
        (key, len(brute_force.words(text))) for key, text in texts
    ]
    normalized_targets, targets = [], []
    for i, source in enumerate([*sorted(set(source_by_id.values()) - {None}), None]):
        source_rows = [row for row in mix if source_by_id[row.doc_id] == source]
        size, target = sum(row.size for row in source_rows), source_rows[0].target
        assert all(
            row.source_size == size and row.taken in (0, row.size, 2 * row.size)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        targets.append(target)
        normalized_targets += [target / (3, 1, 2)[i % 3]] if target != 2 * size else []
    assert sum(targets) == pytest.approx(1.5 * sum(row.size for row in mix))
    assert max(normalized_targets) == pytest.approx(min(normalized_targets))


def test_quality_verdicts(spark, folder, texts):
    results = rows(queries.quality_verdicts(spark, folder))
    assert [row[:6] for row in results] == [
        (key, *brute_force.text_statistics(text)) for key, text in texts
    ]
    for _, n_words, _, _, _, n_repeat_words, base_failed, kept, _ in results:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words) and not (
            base_failed and kept
        )


def test_near_duplicate_groups(spark, folder, texts):
    assert rows(queries.near_duplicate_groups(spark, folder)) == [
        row[:3] for row in brute_force.cluster_near_duplicates(texts)
    ]


def test_each_pipeline_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs_df = corpus.read_table(spark, folder, "documents").unionByName(
        documents(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    outputs = [
        with_conflicting_columns(
            docs_df, "row", "toxicity", "contaminated", "copies", "content", "drawn_for"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            files.materialize(stage(spark, outputs[-1], folder), str(tmp_path))
        )
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    _, non_toxic, deduplicated, decontaminated, mixed = (
        rows(output, "doc_id", "text") for output in outputs[:-1]
    )

    non_toxic_ids = {key for key, _ in non_toxic}
    assert (
        np.mean(
            [
                (key in non_toxic_ids) != toxic
                for key, toxic in read_parquet_rows(folder, "labels", "doc_id", "toxic")
            ]
        )
        >= 0.98
    )
    assert {key for key, _ in deduplicated} == {
        row[2] for row in brute_force.cluster_near_duplicates(non_toxic)
    }
    matches = brute_force.contamination(
        [text for _, text in deduplicated],
        read_parquet_rows(folder, "benchmark", "item_id", "text"),
    )
    assert (
        decontaminated
        == [
            row
            for row, (hit_positions, _) in zip(deduplicated, matches)
            if not hit_positions
        ]
        != deduplicated
    )
    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    assert rows(outputs[-1], "doc_id") == [(key,) for key, _ in mixed]


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
