"""Corpus table helpers and default settings shared by the named queries and the pipeline."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.mixing import Mix, mix_sources
from eventledger.llm.sampling import bounded_sample
from eventledger.llm.token_store import write_tokens
from eventledger.llm.toxicity import MAX_EXAMPLES, ToxicityModel
from eventledger.sources import files

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, where ``name`` is ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split excluded from training. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train a classifier for the ``toxic`` label on documents outside the holdout split.

    Labels are sampled before the join, so the broadcast is bounded in size and no text is shuffled.
    """
    train_labels_df = labels_df.filter(~held_out()).select("doc_id", "toxic").dropna()
    sampled_df = bounded_sample(
        train_labels_df.join(
            docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
        ),
        MAX_EXAMPLES,
    )
    return ToxicityModel.fit(
        docs_df.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    )


def build_source_mix(
    docs_df: DataFrame, size: Column, identity_columns: tuple[str, ...]
) -> Mix:
    """Build a mix by assigning ``SOURCE_WEIGHTS`` to the ordered sources round-robin."""

    def assign_weights(sources: list) -> dict:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(
        docs_df,
        assign_weights,
        size,
        identity=identity_columns,
        budget=MIX_BUDGET,
        max_epochs=MIX_EPOCHS,
    )


def round_trip_token_store(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, by default to a new shared directory, and read every document back through its index.

    Return each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and CRC-32 of its token IDs.
    """
    spark = docs_df.sparkSession
    output_dir = output_dir or files.new_work_path(spark, "tokens")
    store = write_tokens(
        docs_df,
        output_dir,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        end_id=EOS_TOKEN_ID,
    )
    return store.fetch(store.catalog(spark)).selectExpr(
        "key AS doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
