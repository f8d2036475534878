"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end token, which also serves
as the context of the first word. A null text is treated as empty and contains only the end token.

Every n-gram in the training texts is counted under a 64-bit hash. The upper 32 bits select a shard, which is built by
a single task, and the lower 32 bits are the fingerprint inserted into that shard's filter. Shard size stays constant
as the corpus grows, so fingerprint collisions are far rarer than the filter's false positives. Only unigrams, whose
exact counts are also stored, are shuffled with all 64 bits.

If the shards fit within a size limit, they are broadcast and scoring needs no shuffle. Otherwise the lookup keys are
shuffled to the shards, which gives the same result.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    monotonically_increasing_id,
    octet_length,
)

from cohortmap.frames import union_all
from cohortmap.llm.batches import (
    CHUNK_BYTES,
    as_lists,
    flatten_list_array,
    map_batches,
    map_text_chunks,
    offsets,
    pieces,
    ragged_indices,
)
from cohortmap.llm.bloom_counts import (
    MIN_LOG_BASE,
    build_bloom_filter,
    level_count_estimates,
    probe_levels,
)
from cohortmap.llm.documents import select_text_columns
from cohortmap.llm.words import TokenizedTexts, combine_hashes
from cohortmap.sources.workspace import materialize, prompt_shuffle_cleanup

_END_TOKEN = 1 << 63
_SMOOTHING_COUNT = 0.5
_TEXT_BYTES_PER_SHARD, _LEAST_SHARDS = 4 << 20, 64
_KEYS_AT_ONCE = 1 << 19

_KEYS_SCHEMA = "shard long, tokens array<long>, ngrams array<int>"
_COUNTS_SCHEMA = f"{_KEYS_SCHEMA}, token_counts array<int>, ngram_counts array<int>"
_SHARDS_SCHEMA = "shard long, filter binary, tokens array<long>, counts array<long>, token_total long"
_CHUNKS_SCHEMA = "piece long, documents array<struct<doc_id: long, text: string>>"
_LOOKUP_RESULTS_SCHEMA = "piece long, shard long, token_counts array<long>, token_levels array<short>, ngram_levels array<short>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class _LookupResult(NamedTuple):
    """Exact counts for the requested tokens, and Bloom filter levels for the tokens and higher-order n-grams."""

    token_counts: np.ndarray
    token_levels: np.ndarray
    ngram_levels: np.ndarray


# Takes the sorted, distinct token keys and the sorted, distinct higher-order n-gram keys.
CountLookup = Callable[[np.ndarray, np.ndarray], _LookupResult]


@dataclass(frozen=True)
class Settings:
    """Model metadata needed by each task. `tokens` is the training token count and `types` is the vocabulary size."""

    order: int
    base: float
    shard_count: int
    tokens: int
    types: int


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model. Each `shards` row holds a Bloom `filter` and, for the baseline, exact `counts` of its `tokens`."""

    shards: DataFrame
    settings: Settings
    size_bytes: int

    def score(
        self,
        documents: DataFrame,
        context_weight: float = 0.3,
        broadcast_bytes: int = 192 << 20,
    ) -> DataFrame:
        """Score the full text of every row, including duplicates and null ids. Empty input produces empty output.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities. `base_score`
        uses exact unigram counts with add-0.5 smoothing. `score` applies the same formula to the filter's counts, then
        interpolates the relative frequency given each longer known context, weighted by `context_weight`.
        """
        if not 0 <= context_weight < 1:
            raise ValueError("context_weight must be at least 0 and below 1")
        texts = select_text_columns(documents)
        settings = self.settings
        score_fn = partial(
            _score_documents, settings=settings, context_weight=context_weight
        )
        if self.size_bytes > broadcast_bytes:
            return _score_by_shuffle(texts, self.shards, settings, score_fn)
        broadcast_tables = texts.sparkSession.sparkContext.broadcast(
            _build_lookup_tables(self.shards.toLocalIterator())
        )

        def score_with_broadcast(rows: pa.RecordBatch) -> dict:
            return score_fn(
                rows, partial(_lookup_counts, broadcast_tables.value, settings)
            )

        return map_text_chunks(texts, score_with_broadcast, _SCORES_SCHEMA)


def train_language_model(
    documents: DataFrame, order: int = 2, base: float = 1.5
) -> LanguageModel:
    """Count all n-grams of up to `order` tokens and store the counts on a log scale with the given `base`.

    Duplicate rows are counted each time. A model trained on empty input assigns probability 1 to every token.
    """
    if order < 1 or base < MIN_LOG_BASE:
        raise ValueError(f"order must be at least 1, and base at least {MIN_LOG_BASE}")
    texts = select_text_columns(documents).select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(
        _LEAST_SHARDS, max(order - 1, 1) * text_bytes // _TEXT_BYTES_PER_SHARD
    )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_shard(batches, base)

    partial_counts = map_text_chunks(
        texts,
        partial(_count_ngrams, order=order, shard_count=shard_count),
        _COUNTS_SCHEMA,
        2 * CHUNK_BYTES,
    )
    with prompt_shuffle_cleanup(documents.sparkSession):
        shards = materialize(
            partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARDS_SCHEMA)
        )
    n_tokens, vocab_size, size_bytes = shards.selectExpr(
        "sum(token_total)",
        "sum(size(tokens))",
        "sum(24L + octet_length(filter) + 16L * size(tokens))",
    ).first()
    return LanguageModel(
        shards,
        Settings(order, base, shard_count, n_tokens or 0, vocab_size or 0),
        size_bytes or 0,
    )


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per n), a validity mask and token counts per text."""
    words = TokenizedTexts(texts, lower=True)
    keys = [np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)]
    for _ in range(1, order):
        keys.append(combine_hashes(np.roll(keys[-1], 1), keys[0]))
    positions = ragged_indices(words.counts + 1)[1]
    return np.stack(keys), positions >= np.arange(order)[:, None] - 1, words.counts + 1


def _get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition keys into shards, so that sorted keys are also sorted by shard."""
    return (((keys >> 32) * shard_count) >> 32).view(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def _pack_by_shard(tokens: np.ndarray, ngrams: np.ndarray, shard_count: int) -> dict:
    """Pack sorted keys into one row per non-empty shard."""
    key_shard_ids = [_get_shard_ids(keys, shard_count) for keys in (tokens, ngrams)]
    shard_ids = np.union1d(*key_shard_ids)
    token_sizes, ngram_sizes = (
        np.diff(np.searchsorted(ids, shard_ids, "right"), prepend=0)
        for ids in key_shard_ids
    )
    return {
        "shard": shard_ids,
        "tokens": as_lists(tokens.view(np.int64), token_sizes),
        "ngrams": as_lists(_fingerprints(ngrams).view(np.int32), ngram_sizes),
    }


def _split_key_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of packed keys into slices to keep intermediate arrays small."""
    key_counts = (
        flatten_list_array(rows["tokens"])[1] + flatten_list_array(rows["ngrams"])[1]
    )
    return (rows[row_slice] for row_slice in pieces(key_counts, _KEYS_AT_ONCE))


def _count_ngrams(documents: pa.RecordBatch, order: int, shard_count: int) -> dict:
    """Pre-aggregate a chunk's n-gram counts before the shuffle."""
    keys, is_valid, _ = _hash_ngrams(documents["text"], order)
    (tokens, token_counts), (ngrams, ngram_counts) = _count_values(
        keys[0]
    ), _count_values(keys[1:][is_valid[1:]])
    packed = _pack_by_shard(tokens, ngrams, shard_count)
    return packed | {
        "token_counts": pa.ListArray.from_arrays(
            packed["tokens"].offsets, token_counts.astype(np.int32)
        ),
        "ngram_counts": pa.ListArray.from_arrays(
            packed["ngrams"].offsets, ngram_counts.astype(np.int32)
        ),
    }


def _merge_counts(
    totals: tuple[np.ndarray, np.ndarray], keys: pa.ListArray, counts: pa.ListArray
) -> tuple:
    """Merge new counts into the running totals, returning the sorted distinct keys and their updated totals."""
    existing_keys, existing_counts = totals
    merged_keys, key_idx = np.unique(
        np.r_[existing_keys, flatten_list_array(keys)[0].view(existing_keys.dtype)],
        return_inverse=True,
    )
    return merged_keys, np.bincount(
        key_idx, np.r_[existing_counts, flatten_list_array(counts)[0]]
    ).astype(np.int64)


def _build_shard(batches: Iterator[pa.RecordBatch], base: float) -> pa.RecordBatch:
    """Build a shard's Bloom filter, summing counts incrementally so that memory scales with its distinct keys."""
    token_totals, ngram_totals = (
        (np.zeros(0, key_type), np.zeros(0, np.int64))
        for key_type in (np.uint64, np.uint32)
    )
    for batch in batches:
        for rows in _split_key_batch(batch):
            token_totals = _merge_counts(
                token_totals, rows["tokens"], rows["token_counts"]
            )
            ngram_totals = _merge_counts(
                ngram_totals, rows["ngrams"], rows["ngram_counts"]
            )
    (tokens, token_counts), (ngrams, ngram_counts) = token_totals, ngram_totals
    return pa.record_batch(
        {
            "shard": batch["shard"][:1],
            "filter": [
                build_bloom_filter(
                    np.r_[_fingerprints(tokens), ngrams],
                    np.r_[token_counts, ngram_counts],
                    base,
                )
            ],
            "tokens": as_lists(tokens.view(np.int64), [len(tokens)]),
            "counts": as_lists(token_counts, [len(tokens)]),
            "token_total": [token_counts.sum()],
        }
    )


def _build_lookup_tables(shards: Iterable[Mapping]) -> dict[str, np.ndarray]:
    """Concatenate shards into lookup arrays. The sorted shard and token arrays each end with a sentinel."""
    sentinel_id = np.iinfo(np.int64).max
    filters = bytearray()
    filter_locations = [(sentinel_id, 0, 0)]
    tokens = {sentinel_id: np.array([2**64 - 1], np.uint64)}
    counts = {sentinel_id: np.zeros(1, np.uint8)}
    for shard in shards:
        shard_id = shard["shard"]
        filter_locations.append((shard_id, len(filters), len(shard["filter"])))
        filters += shard["filter"]
        tokens[shard_id] = np.array(shard["tokens"], np.int64).view(np.uint64)
        counts[shard_id] = np.array(
            shard["counts"], np.min_scalar_type(max(shard["counts"], default=0))
        )
    return {
        "filters": np.frombuffer(filters, np.uint8),
        "places": np.array(sorted(filter_locations)).T.copy(),
        "tokens": np.concatenate([tokens.pop(shard_id) for shard_id in sorted(tokens)]),
        "counts": np.concatenate([counts.pop(shard_id) for shard_id in sorted(counts)]),
    }


def _lookup_counts(
    tables: Mapping[str, np.ndarray],
    settings: Settings,
    tokens: np.ndarray,
    ngrams: np.ndarray,
) -> _LookupResult:
    return _probe_shards(
        tables,
        settings,
        tokens,
        _fingerprints(ngrams),
        _get_shard_ids(ngrams, settings.shard_count),
    )


def _probe_shards(
    tables: Mapping[str, np.ndarray],
    settings: Settings,
    tokens: np.ndarray,
    ngram_fingerprints: np.ndarray,
    ngram_shard_ids: np.ndarray,
) -> _LookupResult:
    """Look up tokens by key, and higher-order n-grams by fingerprint and shard id."""

    def get_levels(fingerprints: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        stored_ids, starts, sizes = tables["places"][
            :, np.searchsorted(tables["places"][0], shard_ids)
        ]
        return probe_levels(
            tables["filters"],
            starts,
            np.where(stored_ids == shard_ids, sizes, 0),
            fingerprints,
            settings.base,
        )

    token_idx = np.searchsorted(tables["tokens"], tokens)
    exact_counts = tables["counts"][token_idx].astype(np.int64) * (
        tables["tokens"][token_idx] == tokens
    )
    return _LookupResult(
        exact_counts,
        get_levels(_fingerprints(tokens), _get_shard_ids(tokens, settings.shard_count)),
        get_levels(ngram_fingerprints, ngram_shard_ids),
    )


def _score_documents(
    documents: pa.RecordBatch,
    look_up: CountLookup,
    settings: Settings,
    context_weight: float,
) -> dict:
    keys, is_valid, doc_lengths = _hash_ngrams(documents["text"], settings.order)
    tokens, token_idx = np.unique(keys[0], return_inverse=True)
    ngrams, ngram_idx = np.unique(keys[1:], return_inverse=True)
    result = look_up(tokens, ngrams)
    levels = np.vstack([result.token_levels[token_idx], result.ngram_levels[ngram_idx]])
    counts = level_count_estimates(settings.base)[levels] * is_valid
    token_counts = result.token_counts[token_idx]

    smoothed_total = settings.tokens + _SMOOTHING_COUNT * (settings.types + 1)
    probs = np.minimum((counts[0] + _SMOOTHING_COUNT) / smoothed_total, 1)
    for context_length in range(1, settings.order):
        context_counts = (
            np.roll(counts[context_length - 1], 1) * is_valid[context_length]
        )
        # An n-gram cannot be more frequent than its prefix or suffix. Capping its count removes most false positives.
        counts[context_length] = np.minimum(
            counts[context_length],
            np.minimum(context_counts, counts[context_length - 1]),
        )
        probs += (
            context_weight
            * (context_counts > 0)
            * (counts[context_length] / np.maximum(context_counts, 1) - probs)
        )

    sum_per_document = partial(np.add.reduceat, indices=offsets(doc_lengths)[:-1])
    return {
        "doc_id": documents["doc_id"],
        "n_tokens": doc_lengths,
        "n_known": sum_per_document((token_counts > 0).astype(np.int64)),
        "base_score": sum_per_document(
            np.log10((token_counts + _SMOOTHING_COUNT) / smoothed_total)
        ),
        "score": sum_per_document(np.log10(probs)),
    }


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, settings: Settings, score_fn: Callable
) -> DataFrame:
    """Score texts by shuffling each chunk's distinct keys to their shards and joining the counts back to the chunk."""

    def pack_chunk(rows: pa.RecordBatch) -> dict:
        documents = rows.select(["doc_id", "text"]).to_struct_array()
        return {
            "piece": rows["row_no"][:1],
            "documents": as_lists(documents, [len(rows)]),
        }

    def build_lookup_requests(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk_id, documents in zip(batch["piece"].to_pylist(), batch["documents"]):
            keys, _, _ = _hash_ngrams(documents.values.field("text"), settings.order)
            packed = _pack_by_shard(
                _count_values(keys[0])[0],
                _count_values(keys[1:])[0],
                settings.shard_count,
            )
            yield packed | {"piece": np.full(len(packed["shard"]), chunk_id)}

    def score_chunk(chunk: pa.Table, chunk_results: pa.Table) -> pa.Table:
        rows, chunk_results = pa.RecordBatch.from_struct_array(
            chunk["documents"][0].values
        ), chunk_results.sort_by("shard")
        result = _LookupResult(
            *(
                flatten_list_array(chunk_results[name])[0]
                for name in _LookupResult._fields
            )
        )
        return pa.table(score_fn(rows, lambda tokens, ngrams: result))

    numbered = texts.withColumn("row_no", monotonically_increasing_id())
    chunks = materialize(
        map_text_chunks(numbered, pack_chunk, _CHUNKS_SCHEMA, 2 * CHUNK_BYTES)
    )
    lookup_requests = map_batches(
        chunks, build_lookup_requests, f"piece long, {_KEYS_SCHEMA}"
    )
    lookup_results = (
        union_all([shards, lookup_requests])
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("piece"))
        .mapInArrow(
            partial(_process_shard_lookups, settings=settings), _LOOKUP_RESULTS_SCHEMA
        )
    )
    with prompt_shuffle_cleanup(texts.sparkSession):
        lookup_results = materialize(lookup_results)
    return (
        chunks.groupBy("piece")
        .cogroup(lookup_results.groupBy("piece"))
        .applyInArrow(score_chunk, _SCORES_SCHEMA)
    )


def _process_shard_lookups(
    batches: Iterator[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    """Resolve lookup requests from a stream sorted by shard, where each shard's model row precedes its requests."""
    shard_slices = (
        sub_batch
        for batch in batches
        for start, end in pairwise(offsets(_count_values(batch["shard"].to_numpy())[1]))
        for sub_batch in _split_key_batch(batch[start:end])
    )
    for shard_id, shard_batches in groupby(
        shard_slices, key=lambda rows: rows["shard"][0].as_py()
    ):
        tables = _build_lookup_tables([])
        for rows in shard_batches:
            if rows["filter"][0].is_valid:
                tables, rows = _build_lookup_tables(rows[:1].to_pylist()), rows[1:]
            (tokens, token_sizes), (fingerprints, ngram_sizes) = flatten_list_array(
                rows["tokens"]
            ), flatten_list_array(rows["ngrams"])
            result = _probe_shards(
                tables,
                settings,
                tokens.view(np.uint64),
                _fingerprints(fingerprints),
                np.full(len(fingerprints), shard_id),
            )
            result_columns = map(
                as_lists, result, (token_sizes, token_sizes, ngram_sizes)
            )
            yield pa.record_batch(
                [rows["piece"], rows["shard"], *result_columns],
                ["piece", "shard", *_LookupResult._fields],
            )
