"""Detects benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as the set of its word shingles and their offsets. A
document span of the same length matches the window if it has the required fraction of them. A span
that may miss m shingles must contain one of any m + 1, so only each window's m + 1 rarest shingles
(its prefix) need to be joined (Chaudhuri et al., ICDE 2006; Xiao et al., WWW 2008).

The first scan counts the benchmark's shingles over the whole corpus. The second emits each
occurrence of a prefix shingle with its context. After the join, length and positional filters prune
the candidates, and the rest are verified against the actual words. The corpus is never shuffled,
and the benchmark is never broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.arrays import lengths_to_offsets, concat_ranges, iter_batch_slices
from staycast.llm.frames import select_id_and_text, join_aggregate, broadcast_with_code
from staycast.llm.hash_filter import HashFilter
from staycast.llm.words import Words, make_translation_table
from staycast.operators.columns import with_column_evaluated_once
from staycast.sources.scratch import materialize

_ALPHANUMERIC_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_PROBE_SCHEMA = (
    "doc_id long, row_key long, n_words long, token long, position long, context string"
)
_PROBE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "row_key", "n_words", "token", "position"], pa.int64())
    | {"context": pa.string()}
)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination matching settings. A containment of 1 requires an exact window match."""

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit a window, and containment must lie in (0, 1]"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond one of its shingles."""
        return self.window_words - self.shingle_words


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `item_ids` and `contaminated` for each document.

    `hit_words` holds the zero-based positions of the words covered by any matching window, and
    `item_ids` lists the matching benchmark items. Words are runs of ASCII letters, digits and any
    non-ASCII characters, with A-Z lowercased. An item shorter than a window forms a single window.

    Null text has no words. Items without words or without an `item_id` never match, and rows that
    share an `item_id` are treated as one item. Every document row is returned and evaluated on its
    own text, even if its id is null or duplicated. Either input may be empty. Other columns are
    ignored.
    """
    # The row key distinguishes different texts that share a doc_id.
    documents = select_id_and_text(documents).withColumn("row_key", F.xxhash64("text"))
    windows = materialize(_build_benchmark_windows(benchmark, config), "windows")
    distinct_windows = windows.select("words", "tokens", "shingle_words").distinct()
    shingle_sizes = [
        row[0] for row in windows.select("shingle_words").distinct().collect()
    ]
    prefixes = materialize(
        _select_prefix_tokens(distinct_windows, documents, shingle_sizes, config),
        "prefixes",
    )
    probes = materialize(
        _build_probes(documents, prefixes.select("token"), shingle_sizes, config),
        "probes",
    )

    matches = _verify_candidates(probes.join(prefixes, "token"), config)
    items_by_window = windows.groupBy("words").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    hits = (
        join_aggregate(matches, items_by_window, "words")
        .groupBy("doc_id", "row_key")
        .agg(*[_collect_array_union(name) for name in ("hit_words", "item_ids")])
        .withColumnsRenamed({"doc_id": "hit_id", "row_key": "hit_key"})
    )
    return (
        probes.filter("token IS NULL")
        .join(hits, F.expr("doc_id <=> hit_id AND row_key = hit_key"), "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit_words, array()) AS hit_words",
            "coalesce(item_ids, array()) AS item_ids",
            "hit_key IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop every row with a contaminated `doc_id` (compared null-safely), keeping all columns.

    The contaminated ids are materialized first so that Spark knows their size. If they fit the
    broadcast threshold no text is shuffled; otherwise both sides of the join are.
    """
    report = detect_contamination(documents, benchmark, config)
    contaminated_ids = materialize(
        report.filter("contaminated").select("doc_id").distinct(), "leaks"
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "anti",
    )


def _collect_array_union(col_name: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
        col_name
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per window with `item_id`, `words` and ordered shingle hashes as `tokens`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                words = Words(batch["text"][batch_slice], _ALPHANUMERIC_TRANSLATION)
                window_sizes = words.counts.clip(1, config.window_words)
                shingle_sizes = words.counts.clip(1, config.shingle_words)
                hashes, hash_offsets = words.shingles(shingle_sizes)
                n_windows = np.maximum(words.counts - window_sizes + 1, 0)
                item_idx = np.repeat(np.arange(len(shingle_sizes)), n_windows)
                start = concat_ranges(0, n_windows)
                n_tokens = (window_sizes - shingle_sizes + 1)[item_idx]
                tokens = hashes.view(np.int64)[
                    concat_ranges(hash_offsets[item_idx] + start, n_tokens)
                ]
                first_word = words.first[item_idx] + start
                columns = {
                    "item_id": batch["item_id"][batch_slice].take(item_idx),
                    "words": words.phrases(
                        first_word, first_word + window_sizes[item_idx]
                    ),
                    "tokens": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_tokens), tokens
                    ),
                    "shingle_words": shingle_sizes[item_idx].astype(np.int32),
                }
                yield pa.record_batch(columns)

    items = benchmark.select("item_id", F.col("text").cast("string")).dropna()
    schema = f"item_id {items.dtypes[0][1]}, words string, tokens array<long>, shingle_words int"
    return items.mapInArrow(extract_windows, schema).withColumn(
        "words", F.split("words", " +")
    )


def _select_prefix_tokens(
    windows: DataFrame,
    documents: DataFrame,
    shingle_sizes: Sequence[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return each window's rarest tokens, their `offset` and the required match count (`needs`)."""
    window_tokens = windows.select(
        "words",
        "shingle_words",
        F.size("tokens").alias("n_tokens"),
        F.ceil(F.round(F.size("tokens") * config.containment, 9)).alias("needs"),
        F.posexplode("tokens").alias("offset", "token"),
    )
    frequencies = _count_token_frequencies(
        documents, window_tokens.select("token"), shingle_sizes
    )
    by_frequency = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "token", "offset"
    )
    return (
        join_aggregate(window_tokens, frequencies, "token", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter("rank <= n_tokens - needs + 1")
        .drop("frequency", "rank")
    )


def _count_token_frequencies(
    documents: DataFrame, tokens: DataFrame, shingle_sizes: Sequence[int]
) -> DataFrame:
    """Count the occurrences of the given tokens across the whole corpus."""
    token_filter = broadcast_with_code(documents.sparkSession, HashFilter.of(tokens))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                words = Words(batch["text"][batch_slice], _ALPHANUMERIC_TRANSLATION)
                for size in shingle_sizes:
                    hashes = words.shingles(size)[0].view(np.int64)
                    token_counts = np.unique(
                        hashes[token_filter.value.passing(hashes)], return_counts=True
                    )
                    yield pa.record_batch(list(token_counts), ["token", "n"])

    partial_counts = documents.select("text").mapInArrow(
        count_tokens, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _build_probes(
    documents: DataFrame,
    tokens: DataFrame,
    shingle_sizes: Sequence[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return one row per occurrence of the given tokens, plus one null-token row per document."""
    token_filter = broadcast_with_code(documents.sparkSession, HashFilter.of(tokens))

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                words = Words(batch["text"][batch_slice], _ALPHANUMERIC_TRANSLATION)
                doc_columns = [
                    batch["doc_id"][batch_slice],
                    batch["row_key"][batch_slice],
                    pa.array(words.counts),
                ]
                yield pa.record_batch(
                    doc_columns + [[None] * len(words.counts)] * 3,
                    schema=_PROBE_ARROW_SCHEMA,
                )
                for size in shingle_sizes:
                    hashes, hash_offsets = words.shingles(size)
                    match_idx = token_filter.value.passing(hashes.view(np.int64))
                    row_idx = hash_offsets.searchsorted(match_idx, "right") - 1
                    position = match_idx - hash_offsets[row_idx]
                    start = np.maximum(position - config.reach, 0)
                    stop = np.minimum(
                        position + size + config.reach, words.counts[row_idx]
                    )
                    context = words.phrases(
                        words.first[row_idx] + start, words.first[row_idx] + stop
                    )
                    columns = [column.take(row_idx) for column in doc_columns]
                    columns += [hashes.view(np.int64)[match_idx], position, context]
                    yield pa.record_batch(columns, schema=_PROBE_ARROW_SCHEMA)

    return documents.mapInArrow(emit_probes, _PROBE_SCHEMA)


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep the candidates whose document span contains enough of the window's shingles."""
    span_expr = f"""slice(split(context, ' +'),
        int(least(position, {config.reach})) - offset + 1, size(words))"""
    overlap_expr = """size(filter(sequence(1, n_tokens),
        i -> slice(stretch, i, shingle_words) = slice(words, i, shingle_words)))"""
    in_bounds = (
        candidates.filter("n_words >= size(words)")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start BETWEEN 0 AND n_words - size(words)")
    )
    verified = with_column_evaluated_once(
        in_bounds, "stretch", F.expr(span_expr)
    ).filter(f"{overlap_expr} >= needs")
    hit_words_expr = "sequence(start, start + size(words) - 1) AS hit_words"
    return verified.selectExpr("doc_id", "row_key", "words", hit_words_expr)
