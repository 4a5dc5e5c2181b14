"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each benchmark item is split into sliding *windows* of words, each represented by its shingles and their offsets.

1. Count the benchmark's shingles across the corpus and rank each window's shingles by ascending frequency.
2. Select each window's *prefix*: the ``m - needed + 1`` rarest of its ``m`` shingles. Any span containing ``needed`` of
   the window's shingles must contain one from the prefix. For exact matching, the prefix is a single shingle.
3. Join occurrences of prefix shingles in documents to the prefixes. A common phrase generates no candidates unless a
   window consists only of common phrases, since it is otherwise in no prefix.
4. Apply length and position filters: drop a candidate if its document is shorter than the window, or if the window
   would extend outside the document when aligned to the shingle.
5. Verify the remaining candidates word by word over a window-length span. Later stages identify the window by a short
   key, so a passage quoted by many documents is not shuffled again for each of its words.

Only size-bounded Bloom filters are broadcast, so the benchmark table can be arbitrarily large.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm.bloom import BloomFilter
from eventledger.llm.frames import left_join_by_key, fingerprint, sanitize_text
from eventledger.llm.words import ALPHANUMERIC_WORD_RULE, Words, to_list_array
from eventledger.llm.workers import with_arrow_columns, compute_partial_aggregates
from eventledger.operators.joins import lookup_join
from eventledger.sources import files

_PROBES_SCHEMA = "probes array<struct<shingle: bigint, position: bigint, length: bigint, lead: int, context: array<string>>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    shingle_words: int = 3,
    percent: int = 100,
) -> DataFrame:
    """Add ``spans``, ``n_hit``, ``items`` and ``contaminated`` columns describing each document's benchmark matches.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is ``window_words``
    consecutive words of an item; a shorter item yields one window, and an item with no words yields none. A window
    matches where at least ``percent`` percent of its shingles appear at their offsets, so matching is exact by default.

    ``spans`` contains the maximal runs of matched words as ``start`` (inclusive) and ``end`` (exclusive) word indices,
    and ``n_hit`` is the number of matched words. ``items`` lists the distinct keys of matched items in ascending order;
    an item with a null key contributes matches but is not listed. Both arrays are empty for uncontaminated, null or
    empty documents, and for all documents if the benchmark is empty. Duplicate items count once, duplicate documents
    each get a result, and input columns with any of the four output names are overwritten.
    """
    if not (0 < shingle_words <= window_words and 0 < percent <= 100):
        raise ValueError(
            "A window must hold a whole shingle, and percent must be from 1 to 100."
        )
    spark = docs_df.sparkSession
    with files.scratch_folder(spark, "decontamination") as scratch_dir:
        items_df = benchmark_df.select(
            F.col(quoted(item_key)).alias("item"),
            sanitize_text(item_text).alias("text"),
        )
        item_windows_df = files.materialize(
            _build_item_windows(items_df, window_words, shingle_words), scratch_dir
        )
        windows_df = files.materialize(
            item_windows_df.drop("item").distinct(), scratch_dir
        )
        shingles_df = windows_df.select(
            "window_key", F.size("shingles"), F.posexplode("shingles")
        )
        shingles_df = shingles_df.toDF("window_key", "size", "offset", "shingle")

        widths = (
            windows_df.select(F.least(F.size("window"), F.lit(shingle_words)))
            .distinct()
            .collect()
        )
        make_search = partial(
            _ShingleSearch,
            tuple(width for (width,) in widths) or (shingle_words,),
            window_words,
        )
        count_search = make_search(BloomFilter.of(shingles_df, "shingle"))
        counts_df = compute_partial_aggregates(
            docs_df,
            sanitize_text(text),
            count_search.counts,
            "shingle bigint, count bigint",
        )
        prefixes_df = _select_prefix_shingles(shingles_df, counts_df, percent).join(
            windows_df.drop("shingles"), "window_key"
        )
        prefixes_df = files.materialize(prefixes_df, scratch_dir)

        texts_df = docs_df.select(sanitize_text(text).alias("text"))
        probed_df = with_arrow_columns(
            texts_df,
            F.col("text"),
            make_search(BloomFilter.of(prefixes_df, "shingle")).probes,
            _PROBES_SCHEMA,
        )
        keyed_probes_df = probed_df.select(
            fingerprint(F.col("text")).alias("text_key"), "probes"
        )
        candidates_df = keyed_probes_df.select("text_key", F.inline("probes")).join(
            prefixes_df, "shingle"
        )
        matches_df = files.materialize(
            _verify_candidates(candidates_df, shingle_words, percent).distinct(),
            scratch_dir,
        )
        contamination_df = files.materialize(
            _aggregate_matches(matches_df, item_windows_df),
            files.new_work_path(spark, "contamination"),
        )

    return left_join_by_key(
        docs_df, fingerprint(sanitize_text(text)), contamination_df, "text_key"
    ).withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "items": F.coalesce("items", F.array()),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


@dataclass(frozen=True)
class _ShingleSearch:
    """Find shingles in a batch of documents that pass the ``wanted`` Bloom filter.

    Benchmark items shorter than a shingle require additional ``widths``.
    """

    widths: tuple[int, ...]
    window_words: int
    wanted: BloomFilter

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct candidate shingles and their occurrence counts."""
        return np.unique(
            self._find(ALPHANUMERIC_WORD_RULE.split(texts))[1], return_counts=True
        )

    def probes(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's candidate shingle occurrences with their surrounding words.

        ``context`` includes every word an enclosing window could cover, ``lead`` of which precede the shingle.
        """
        words = ALPHANUMERIC_WORD_RULE.split(texts)
        positions, shingles = self._find(words)
        text_indices = words.text_at(positions)
        text_starts = words.offsets[text_indices]
        text_ends = words.offsets[text_indices + 1]
        num_preceding = np.minimum(positions - text_starts, self.window_words - 1)
        context = words.stretches(
            positions - num_preceding,
            np.minimum(positions + self.window_words, text_ends),
        )
        probe_structs = pa.StructArray.from_arrays(
            [
                shingles,
                positions - text_starts,
                text_ends - text_starts,
                num_preceding,
                context,
            ],
            ["shingle", "position", "length", "lead", "context"],
        )
        return [
            to_list_array(
                probe_structs, np.bincount(text_indices, minlength=len(texts))
            )
        ]

    def _find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.stack([words.shingles(width) for width in self.widths], axis=1)
        is_complete = words.remaining()[:, None] >= np.array(self.widths)
        is_candidate = (
            self.wanted.may_hold(shingles.ravel()).reshape(shingles.shape) & is_complete
        )
        return np.nonzero(is_candidate)[0], shingles[is_candidate]


def _build_item_windows(
    items_df: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Explode each ``item`` into one row per sliding ``window``, with its ``shingles`` and ``window_key``."""

    def tokenize_and_shingle(texts: pa.Array) -> list[pa.Array]:
        words = ALPHANUMERIC_WORD_RULE.split(texts)
        word_strings = words.vocabulary.take(words.ids)
        return [
            to_list_array(word_strings, words.counts),
            to_list_array(words.shingles(shingle_words), words.counts),
        ]

    tokenized_df = with_arrow_columns(
        items_df,
        F.col("text"),
        tokenize_and_shingle,
        "words array<string>, hashes array<bigint>",
    )
    nonempty_df = tokenized_df.filter("size(words) > 0").withColumn(
        "span", F.least(F.size("words"), F.lit(window_words))
    )
    windows_df = nonempty_df.withColumn(
        "start", F.expr("explode(sequence(1, size(words) - span + 1))")
    ).selectExpr(
        "item",
        "slice(words, start, span) AS window",
        f"slice(hashes, start, greatest(span - {shingle_words} + 1, 1)) AS shingles",
    )
    return windows_df.withColumn("window_key", fingerprint(F.concat_ws(" ", "window")))


def _select_prefix_shingles(
    shingles_df: DataFrame, counts_df: DataFrame, percent: int
) -> DataFrame:
    """Select enough of each window's rarest shingles to guarantee that every match contains at least one."""
    frequencies_df = counts_df.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    window_spec = Window.partitionBy("window_key").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked_df = lookup_join(
        shingles_df, frequencies_df, ["shingle"], "left"
    ).withColumns(
        {
            "rank": F.row_number().over(window_spec),
            "needed": F.expr(f"(size * {percent} + 99) div 100"),
        }
    )
    return ranked_df.filter("rank <= size - needed + 1").select(
        "shingle", "window_key", "offset", "size", "needed"
    )


def _verify_candidates(
    candidates_df: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the ``text_key``, ``window_key``, ``start`` and ``end`` of candidates that meet the match threshold."""
    aligned_df = candidates_df.withColumn("start", F.col("position") - F.col("offset"))
    in_bounds_df = aligned_df.filter(
        "length >= size(window) AND start BETWEEN 0 AND length - size(window)"
    )
    width = F.least(F.size("window"), F.lit(shingle_words))
    candidate_words = F.slice(
        "context",
        F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1,
        F.size("window"),
    )

    def shingle_matches(position: Column) -> Column:
        return F.slice(candidate_words, position, width) == F.slice(
            "window", position, width
        )

    if percent == 100:
        # All shingles match if and only if all words do, and avoiding a lambda lets Spark use codegen.
        is_match = candidate_words == F.col("window")
    else:
        is_match = F.size(
            F.filter(F.sequence(F.lit(1), "size"), shingle_matches)
        ) >= F.col("needed")
    return in_bounds_df.filter(is_match).selectExpr(
        "text_key", "window_key", "start", "start + size(window) AS end"
    )


def _aggregate_matches(matches_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Aggregate to one row per contaminated text. The collected sets are bounded by text length and benchmark size."""
    words_df = matches_df.selectExpr(
        "text_key", "explode(sequence(start, end - 1)) AS word"
    )
    matched_windows_df = matches_df.select("text_key", "window_key").distinct()
    items_df = lookup_join(
        matched_windows_df,
        item_windows_df.select("window_key", "item").distinct(),
        ["window_key"],
    ).drop("window_key")
    aggregated_df = (
        words_df.unionByName(items_df, allowMissingColumns=True)
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    starts_expr = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    inclusive_ends_expr = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_expr = f"zip_with({starts_expr}, {inclusive_ends_expr}, (first, last) -> named_struct('start', first, 'end', last + 1))"
    return aggregated_df.selectExpr(
        "text_key", f"{spans_expr} AS spans", "bigint(size(hit)) AS n_hit", "items"
    )
