"""Detect benchmark contamination in training documents using greedy string tiling.

Tiling marks the longest token run shared by a document and a benchmark item, then repeats on the unmarked tokens.
Tiles can appear in any order, so an item is detected even if its sentences were reordered or interleaved with other
text. A single long tile is sufficient, so quotes from an item are detected too. Tokens are words, ignoring case,
punctuation and Unicode normalization form.

Only candidate pairs are tiled. Documents and items are joined on seeds (n-grams of ``min_match`` tokens), and a pair
is a candidate if its shared seeds cover enough of the item, or enough of them are consecutive in the item. Tiles
consist of these seeds, so no overlap is missed. Boilerplate seeds are excluded from the join, so a template shared
by many items and documents generates no candidate pairs.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sessionlens.llm.batches import Batches, text_chunks, text_udf, to_utf8_bytes
from sessionlens.llm.columns import document_key, edit_documents, let
from sessionlens.llm.sequences import RollingHash, hash_tokens, scope_hashes
from sessionlens.plans.bloom import BloomFilter
from sessionlens.plans.reuse import materialize, materialize_counted

# The Bloom filter that prunes most document seeds before the join is capped at 32 MiB. For larger benchmarks,
# more false positives reach the join, but the result is unchanged.
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 256
_PROBE_SHIFTS = (36, 8)

_TILES = pa.list_(
    pa.struct({"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()})
)


@dataclass(frozen=True)
class Tiling:
    """Thresholds for contamination detection.

    A document is contaminated if tiles of at least ``min_match`` tokens cover ``min_coverage`` of an item's
    non-boilerplate tokens, or if a single tile contains ``min_quote`` of them, regardless of coverage. Boilerplate
    tokens are those covered by seeds that occur more than ``common_seed_count`` times in the benchmark's distinct
    texts. If excluding boilerplate leaves an item too few tokens for two tiles, only a full copy counts as a match.
    """

    min_match: int = 4
    min_coverage: float = 0.6
    common_seed_count: int = 16
    min_quote: int = 13

    def __post_init__(self) -> None:
        if self.min_match < 1 or self.min_quote < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match and min_quote must be positive, and min_coverage above 0 and at most 1."
            )


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, settings: Tiling = Tiling()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with its ``coverage`` and ``tiles`` measured in tokens.

    Texts are not truncated. Null texts, and items or documents with fewer than ``min_match`` tokens, never match.
    Rows with null or duplicate ids are evaluated on their own text, and duplicate rows are reported once. Other
    columns are ignored. The result is empty if either input is empty.
    """
    return (
        _compute_overlaps(documents, benchmark, settings)
        .select("key.doc_id", "item_id", "coverage", "tiles")
        .distinct()
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: Tiling = Tiling()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``contaminated`` flag, with the ``item_id`` and ``coverage`` of its best match.

    The best match has the highest coverage, with ties broken by lowest item id. Clean rows have a coverage of 0.
    """
    best_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"].alias(
        "item_id"
    )
    best_matches = (
        _compute_overlaps(documents, benchmark, settings)
        .groupBy("key")
        .agg(best_item_id, F.max("coverage").alias("coverage"))
    )
    return (
        documents.select(document_key().alias("key"))
        .join(materialize(best_matches), "key", "left")
        .selectExpr(
            "key.doc_id",
            "coverage IS NOT NULL AS contaminated",
            "item_id",
            "nvl(coverage, 0D) AS coverage",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: Tiling = Tiling()
) -> DataFrame:
    """Return the rows that have no match in ``find_overlaps``, preserving all columns."""
    contaminated_keys = (
        _compute_overlaps(documents, benchmark, settings).select("key").distinct()
    )
    return edit_documents(
        documents, contaminated_keys, lambda df, keys: df.join(keys, "key", "left_anti")
    )


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_match: int) -> list[Tile]:
    """Return the tiles of two token sequences, longest first. Ties are broken by item offset, then document offset."""
    item_state = _UnmarkedTokens(item)
    doc_state = _UnmarkedTokens(document)

    def has_common_run(length: int) -> bool:
        return bool(
            np.isin(doc_state.runs(length)[1], item_state.runs(length)[1]).any()
        )

    tiles = []
    upper_bound = min(len(item), len(document))
    while upper_bound >= min_match:
        # Binary search for the longest common run. Verbatim copies are the common case, so try the upper bound first.
        longest, probe_len = min_match - 1, upper_bound
        while longest < upper_bound:
            longest, upper_bound = (
                (probe_len, upper_bound)
                if has_common_run(probe_len)
                else (longest, probe_len - 1)
            )
            probe_len = (longest + upper_bound + 1) // 2
        if longest >= min_match:
            tiles += _mark_runs(item_state, doc_state, longest)
        upper_bound = min(longest - 1, int((~item_state.marked).sum()))
    return tiles


class _UnmarkedTokens:
    """Tracks which tokens of a text are not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of all unmarked runs of the given length."""
        cumulative_marked = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return starts, self._hashes.windows(length)[starts]


def _mark_runs(
    item_state: _UnmarkedTokens, doc_state: _UnmarkedTokens, length: int
) -> Iterator[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item_state.runs(
        length
    ), doc_state.runs(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    doc_spans_by_hash = defaultdict(deque)
    for start, run_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        doc_spans_by_hash[run_hash].append(slice(start, start + length))
    for start, run_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_span = slice(start, start + length)
        doc_spans = doc_spans_by_hash[run_hash]
        while doc_spans and doc_state.marked[doc_spans[0]].any():
            doc_spans.popleft()
        if (
            doc_spans
            and not item_state.marked[item_span].any()
            and np.array_equal(
                item_state.tokens[item_span], doc_state.tokens[doc_spans[0]]
            )
        ):
            item_state.marked[item_span] = doc_state.marked[doc_spans[0]] = True
            yield Tile(start, doc_spans[0].start, length)


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, settings: Tiling
) -> DataFrame:
    items = benchmark.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"), "text"
    )
    items = materialize(_with_seeds(materialize(items.distinct()), settings))
    item_seeds, num_seeds = materialize_counted(_item_seeds(items))
    full_match_items = items.filter("is_whole_only")
    # Full copies are only checked at offsets where a document contains the item's first seed.
    filter_seeds = item_seeds.select("seed").union(
        full_match_items.select("first_seed")
    )
    bloom = documents.sparkSession.sparkContext.broadcast(
        _bloom_filter(filter_seeds, num_seeds)
    )
    lengths = [
        length for (length,) in full_match_items.select("tokens").distinct().collect()
    ]

    texts = documents.select(document_key().alias("key"), "text")
    find_seeds = partial(
        _document_seeds, bloom=bloom, whole_lengths=lengths, settings=settings
    )
    may_reach_coverage = col("shared") / col("own") >= settings.min_coverage
    candidates = materialize(
        texts.mapInArrow(
            find_seeds,
            f"key {texts.schema['key'].dataType.simpleString()}, seed bigint",
        )
        .join(item_seeds, "seed")
        .groupBy("key", "item", "own", "is_whole_only")
        .agg(
            _count_covered_tokens(collect_set("start"), settings).alias("shared"),
            _may_contain_quote(collect_set("rank"), settings).alias("may_quote"),
        )
        .filter(col("is_whole_only") | may_reach_coverage | col("may_quote"))
        .select("key", "item")
        .join(items, "item")
        .groupBy("key")
        .agg(
            collect_list(struct("item.item_id", "text", "own", "boilerplate")).alias(
                "items"
            )
        )
    )

    @arrow_udf("array<array<struct<item_start: int, doc_start: int, length: int>>>")
    def compute_tiles(document_texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        tilings = []
        for text, candidate_texts in zip(to_utf8_bytes(document_texts), item_texts):
            tokens = hash_tokens([text, *to_utf8_bytes(candidate_texts.values)])
            document, *candidate_items = np.split(tokens.values, tokens.bounds[1:-1])
            tilings.append(
                [
                    greedy_tiles(item, document, settings.min_match)
                    for item in candidate_items
                ]
            )
        return pa.array(tilings, pa.list_(_TILES))

    candidate_docs = (
        BloomFilter(candidates, ["key"], candidates.count())
        .probably_in(texts)
        .join(candidates, "key")
    )
    tiled = candidate_docs.select(
        "key",
        inline(arrays_zip("items", compute_tiles("text", "items.text"))).alias(
            "item", "tiles"
        ),
    )
    token_counts = transform(
        "tiles",
        lambda tile: _count_non_boilerplate_tokens(tile, col("item.boilerplate")),
    )
    coverage = aggregate(token_counts, lit(0), lambda acc, x: acc + x) / col("item.own")
    overlaps = tiled.filter(
        (coverage >= settings.min_coverage)
        | (array_max(token_counts) >= settings.min_quote)
    )
    return overlaps.select("key", "item.item_id", coverage.alias("coverage"), "tiles")


def _with_seeds(items: DataFrame, settings: Tiling) -> DataFrame:
    """Add each item's ``seeds`` (common ones last), ``boilerplate`` offsets and non-boilerplate token count (``own``).

    Items flagged ``is_whole_only`` have no boilerplate, since a match must contain all of their ``tokens`` anyway.
    """
    hash_udf = text_udf(
        partial(_item_hashes, settings=settings),
        "seeds array<bigint>, tokens bigint, whole bigint",
    )
    hashed = items.select("item", inline(array(hash_udf("text"))))
    seeds = materialize(
        hashed.select(
            "item", "tokens", "whole", posexplode("seeds").alias("start", "seed")
        )
    )
    seed_counts = seeds.groupBy("seed").agg(
        count_distinct("item.text_hash", "start").alias("count")
    )
    common_seeds = materialize(
        seed_counts.filter(col("count") > settings.common_seed_count)
    )
    is_common = col("count").isNotNull()
    boilerplate_offsets = when(
        is_common, sequence("start", col("start") + settings.min_match - 1)
    )
    non_boilerplate_count = col("tokens") - size("boilerplate")
    return (
        seeds.join(common_seeds, "seed", "left")
        .groupBy("item", "tokens", "whole")
        .agg(
            array_distinct(flatten(collect_list(boilerplate_offsets))).alias(
                "boilerplate"
            ),
            sort_array(
                collect_list(struct(is_common.alias("is_common"), "start", "seed"))
            ).alias("seeds"),
            min_by("seed", "start").alias("first_seed"),
        )
        .withColumn(
            "is_whole_only",
            non_boilerplate_count < least("tokens", lit(2 * settings.min_match)),
        )
        .withColumn(
            "boilerplate", F.filter("boilerplate", lambda _: ~col("is_whole_only"))
        )
        .withColumn("own", non_boilerplate_count)
        .join(items, "item")
    )


def _item_seeds(items: DataFrame) -> DataFrame:
    """Return each non-common ``seed`` with its ``start`` and ``rank``, or the full item hash if ``is_whole_only``."""
    full_item_seed = expr(
        "array(struct(false AS is_common, 0 AS start, whole AS seed))"
    )
    seeds = posexplode(
        when(col("is_whole_only"), full_item_seed).otherwise(col("seeds"))
    ).alias("rank", "it")
    exploded = items.select("item", "own", "is_whole_only", seeds).filter(
        "NOT it.is_common"
    )
    return exploded.select(
        "item", "own", "is_whole_only", "rank", "it.start", "it.seed"
    )


def _may_contain_quote(ranks: Column, settings: Tiling) -> Column:
    """Check whether the distinct seed ranks include enough consecutive values to form a minimum-length quote."""
    lookahead = max(settings.min_quote - settings.min_match, 0)

    def has_consecutive_ranks(sorted_ranks: Column) -> Column:
        spans = transform(
            sorted_ranks,
            lambda rank, index: get(sorted_ranks, index + lookahead) - rank,
        )
        return exists(spans, lambda span: span.eqNullSafe(lookahead))

    return let(sort_array(ranks), has_consecutive_ranks)


def _count_non_boilerplate_tokens(tile: Column, boilerplate: Column) -> Column:
    """Count a tile's tokens, excluding those at the item's ``boilerplate`` offsets."""
    start, length = tile["item_start"], tile["length"]
    return length - size(
        F.filter(boilerplate, lambda offset: offset.between(start, start + length - 1))
    )


def _count_covered_tokens(starts: Column, settings: Tiling) -> Column:
    """Count the tokens covered by the union of the seeds at these distinct start offsets."""

    def sum_covered_tokens(sorted_starts: Column) -> Column:
        gaps = transform(
            sorted_starts, lambda start, index: start - get(sorted_starts, index - 1)
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(settings.min_match))
        )

    return let(sort_array(starts), sum_covered_tokens)


def _item_hashes(texts: list[bytes], settings: Tiling) -> pa.Array:
    tokens = hash_tokens(texts)
    (seeds,) = tokens.grams(settings.min_match)
    full_hashes = np.zeros(len(texts), np.uint64)
    non_empty = tokens.lengths > 0
    full_hashes[non_empty] = RollingHash(tokens.values).spans(
        tokens.bounds[:-1][non_empty], tokens.bounds[1:][non_empty]
    )
    seed_lists = pa.ListArray.from_arrays(
        seeds.bounds.astype(np.int32), seeds.values.view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [seed_lists, tokens.lengths, full_hashes.view(np.int64)],
        ["seeds", "tokens", "whole"],
    )


def _bloom_filter(item_seeds: DataFrame, count: int) -> np.ndarray:
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * max(count, 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        item_seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(expr("bit div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _document_seeds(
    batches: Batches, bloom: Broadcast, whole_lengths: list[int], settings: Tiling
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds and candidate full-item hashes that pass the benchmark's Bloom filter."""
    bitset = bloom.value

    def apply_bloom_filter(
        hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for shift in _PROBE_SHIFTS:
            bit_indices = (hashes.view(np.int64) >> shift) & (64 * len(bitset) - 1)
            hits = np.flatnonzero((bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1)
            hashes, starts = hashes[hits], starts[hits]
        return hashes, starts

    for chunk in text_chunks(batches):
        tokens = hash_tokens(to_utf8_bytes(chunk["text"]))
        rolling_hash = RollingHash(tokens.values)
        doc_indices = tokens.owners()
        starts = tokens.window_starts(settings.min_match).values
        candidates = [
            apply_bloom_filter(rolling_hash.windows(settings.min_match)[starts], starts)
        ]
        candidate_starts = candidates[0][1]
        for length in whole_lengths:
            starts = candidate_starts[
                candidate_starts + length
                <= tokens.bounds[doc_indices[candidate_starts] + 1]
            ]
            candidates.append(
                apply_bloom_filter(rolling_hash.spans(starts, starts + length), starts)
            )
        seeds, starts = map(np.concatenate, zip(*candidates))
        unique_indices = np.unique(
            scope_hashes(seeds, doc_indices[starts]), return_index=True
        )[1]
        keys = chunk["key"].take(doc_indices[starts[unique_indices]])
        yield pa.record_batch(
            {"key": keys, "seed": seeds[unique_indices].view(np.int64)}
        )
