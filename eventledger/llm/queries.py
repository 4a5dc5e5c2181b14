"""Queries that apply each corpus operator to a full table in a data directory and return a compact result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm import corpus
from eventledger.llm.corpus import held_out, read_table
from eventledger.llm.decontamination import find_contamination
from eventledger.llm.frames import sanitize_text
from eventledger.llm.jaccard_join import JaccardJoin
from eventledger.llm.language_id import LanguageModel
from eventledger.llm.quality_rules import QualityModel, with_text_statistics
from eventledger.llm.secret_scan import GENERIC_RULES, find_secrets
from eventledger.llm.token_counts import count_tokens
from eventledger.llm.url_filter import UrlModel, UrlRule, apply_rules, filter_urls
from eventledger.llm.words import WHITESPACE_WORD_RULE, ALPHANUMERIC_WORD_RULE
from eventledger.sources import files

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs matched by a rule are the model's training data."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = UrlModel.fit(
        apply_rules(pages, URL_RULES).selectExpr("url", "verdict = 'block' AS blocked")
    )
    return filter_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of generic-rule matches, and the spans of all matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        _read_document_texts(spark, data_dir),
        corpus.resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap benchmark passages, and a digest of the matched items."""
    docs = _read_document_texts(spark, data_dir).withColumn(
        "n_words", ALPHANUMERIC_WORD_RULE.count(sanitize_text("text"))
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store all documents as token IDs, then read each back by key and return its location, length and checksum."""
    return corpus.round_trip_token_store(
        _read_document_texts(spark, data_dir), tokenizer_dir=tokenizer_dir
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% held-out split."""
    docs = _read_document_texts(spark, data_dir)
    scored = corpus.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    prediction = (
        (F.col("toxicity") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        prediction,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out().alias("held_out")
    )
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.selectExpr(
        "doc_id", "held_out", "language AS lang_pred", "confidence AS score", "family"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        WHITESPACE_WORD_RULE.count(sanitize_text("text")).alias("size"),
        F.xxhash64("text").alias("content"),
    )
    doc_sizes = files.materialize(docs, files.new_work_path(spark, "sizes"))
    mix = corpus.build_source_mix(doc_sizes, F.col("size"), ("doc_id", "content"))
    join_condition = mix.documents["source"].eqNullSafe(mix.sources["source"])
    return mix.documents.join(F.broadcast(mix.sources), join_condition).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is kept, with the threshold calibrated on ``labels.quality``."""
    stats_df = files.materialize(
        with_text_statistics(_read_document_texts(spark, data_dir)).drop("text"),
        files.new_work_path(spark, "statistics"),
    )
    labels = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    scored = (
        QualityModel.fit(stats_df)
        .calibrated(stats_df.join(labels, "doc_id"))
        .judge(stats_df)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest ``doc_id`` in its near-duplicate group."""
    return (
        JaccardJoin()
        .groups(_read_document_texts(spark, data_dir))
        .select("doc_id", "n_shingles", "component_id")
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
