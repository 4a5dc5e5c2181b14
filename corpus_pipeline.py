"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's full output and the corpus table directory. Its output is
materialized as Parquet in the shared directory to avoid recomputation. Every stage except the last preserves its input
columns, regardless of their names.

All stages process the full text, treat null text as empty and a null source as a distinct source, and return empty
output for empty input. Duplicate rows and rows with a null or duplicate ``doc_id`` are processed as regular documents.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm import corpus
from eventledger.llm.decontamination import find_contamination
from eventledger.llm.frames import sanitize_text
from eventledger.llm.jaccard_join import JaccardJoin
from eventledger.llm.words import WHITESPACE_WORD_RULE
from eventledger.sources import files

TOKEN_FOLDER_CONFIG_KEY = "spark.eventledger.tokenFolder"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and keep documents that are empty or score below the threshold."""
    model = corpus.train_toxicity_model(
        *(corpus.read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return _unpack_rows(
        model.score(_pack_rows(docs, "text")).filter(
            F.col("toxicity") < corpus.TOXICITY_THRESHOLD
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest ``doc_id`` per group. Documents with no words are always kept."""
    return JaccardJoin().drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    flagged_docs = find_contamination(
        _pack_rows(docs, "text"), corpus.read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged_docs.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word count. Upsampled documents get one row per copy."""
    packed_docs = _pack_rows(docs, "doc_id", "source", "text").withColumn(
        "content", F.xxhash64("text")
    )
    return _unpack_rows(
        corpus.build_source_mix(
            packed_docs,
            WHITESPACE_WORD_RULE.count(sanitize_text("text")),
            ("doc_id", "content"),
        ).expanded()
    )


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each row's location, length and checksum.

    The output directory is set by ``TOKEN_FOLDER_CONFIG_KEY`` and defaults to a new path under the shared directory.
    """
    return corpus.round_trip_token_store(
        docs, spark.conf.get(TOKEN_FOLDER_CONFIG_KEY, None)
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with files.scratch_folder(spark, "pipeline") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = files.materialize(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
            )
        return files.materialize(
            final_stage(spark, docs, sf_dir), files.new_work_path(spark, final_name)
        )


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a struct, so operator output cannot overwrite the original columns."""
    return docs.select(F.struct("*").alias("row"), *input_cols)


def _unpack_rows(packed_docs: DataFrame) -> DataFrame:
    return packed_docs.select("row.*")
