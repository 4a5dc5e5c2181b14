"""Test text statistics against brute force, and isolation forest predictions on held-out documents."""

import numpy as np

from eventledger.llm.corpus import read_table
from eventledger.llm.isolation_forest import IsolationForest
from eventledger.llm.quality_rules import QualityModel, with_text_statistics
from eventledger.session import cached
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def test_statistics_match_brute_force(spark):
    texts = [
        "a b c x A b c a b c",
        "a a a a",
        "x\n \n \nx\nx \nx\r\n#<é>|",
        *[random_text(n, n, 3) for n in range(60)],
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(key, *brute_force.text_statistics(text)) for key, text in records]
    assert expected[:3] == [
        (0, 10, 10, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 5, 9, 4, 1, 4),
    ]
    assert_same_rows(
        rows(with_text_statistics(documents(spark, records)), *columns), expected
    )


def test_outlier_has_higher_anomaly_score_than_inliers():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 9, 9]]])
    scores = IsolationForest.grow(points, 100, 256).anomaly(points)
    assert scores[-1] > 0.75 > scores[:-1].max() and np.median(scores) < 0.5
    for degenerate_points in (points[:0], points[:1], np.zeros((50, 3))):
        assert np.allclose(
            IsolationForest.grow(degenerate_points, 10, 256).anomaly(points), 0.5
        )


def test_calibrated_forest_classifies_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    with cached(
        with_text_statistics(docs_df).drop("text").join(labels_df, "doc_id", "left")
    ) as stats_df:
        model = QualityModel.fit(stats_df).calibrated(stats_df.filter("doc_id < 500"))
        held_out_df = model.judge(stats_df).filter("doc_id >= 500 AND NOT base_failed")
        kept_counts = dict(
            held_out_df.groupBy("quality").agg({"kept": "count_if"}).collect()
        )
        label_counts = dict(held_out_df.groupBy("quality").count().collect())
    assert (
        kept_counts[1] >= 0.95 * label_counts[1]
        and kept_counts[0] <= 0.1 * label_counts[0]
    )


def test_only_base_rules_apply_without_labels(spark):
    half_repeated = f"{random_text(2, 25)} a {random_text(2, 25)} {random_text(3, 49)}"
    texts = [
        random_text(1, 49),
        random_text(1, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
        None,
    ]
    stats_df = with_text_statistics(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "N_WORDS", "Kept", "anomaly", "good"
        )
    )
    model = QualityModel.fit(stats_df).calibrated(
        stats_df.selectExpr("*", "NULL AS quality")
    )
    assert [kept for _, kept in rows(model.judge(stats_df), "doc_id", "kept")] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert_columns_preserved(model.judge(stats_df), "good")

    empty_df = with_text_statistics(documents(spark, []))
    assert QualityModel.fit(empty_df).judge(empty_df).count() == 0
