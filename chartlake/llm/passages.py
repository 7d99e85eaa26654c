"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text. In every sliding window of words, a chunk boundary is placed
before the word with the highest hash. Boundaries depend only on nearby words, so a passage yields the same chunks
regardless of its offset or earlier insertions. Chunks are deduplicated by digest, keeping the first occurrence.

Chunks are only a few words long, so little is missed at the edges of a passage. Such short phrases repeat by
chance, so each digest covers a run: a chunk plus as many following chunks as are needed to reach `min_words`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    pmod,
    rank,
    when,
    xxhash64,
)

from chartlake.llm.arrays import hash_uint64
from chartlake.llm.corpus import (
    pack_rows,
    row_key,
    unpack_rows,
    limit_arrow_batch_size,
    utf8_bytes,
    join_results,
)
from chartlake.operators.frames import union_all
from chartlake.session import as_scratch_table

# A random 16-bit value for each byte. The hash shifts one bit per byte, so it depends only on the last 16 bytes.
GEAR_TABLE = hash_uint64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16

# Text without spaces is split into words of about six bytes, starting wherever the hash is below the current
# byte's threshold. Thresholds scale with UTF-8 character width and are 0 for continuation bytes.
_WORD_BOUNDARY_THRESHOLDS = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16]).astype(
    np.uint16
) * np.uint16(2**16 // 6)

# Digests are 96 bits, stored in two fields. With 64 bits, some of the 10**12 chunks of a large corpus would collide.
_RUN_DTYPE = np.dtype(
    [
        ("digest", np.int64),
        ("digest_tail", np.int32),
        ("start", np.int32),
        ("bytes", np.int32),
    ]
)
_RUN_SCHEMA = "struct<digest: long, digest_tail: int, start: int, bytes: int>"

# Sample one in `_SCOUTED_ONE_IN` documents to detect hot digests, then salt each into `_PARTS` buckets for ranking.
_SCOUTED_ONE_IN, _PARTS = 64, 1024
# Hot digests are mapped to this many hash slots. Only the slots are broadcast, which bounds the broadcast size.
_NUM_SLOTS = 2**20


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk size and minimum duplicate length.

    Attributes:
        max_words: maximum words per chunk. The average is about half of this.
        min_words: minimum length of a duplicate to remove.
        runs_per_task: a digest found in about this many batches is salted across tasks. Does not affect results.
    """

    max_words: int = 8
    min_words: int = 20
    runs_per_task: int = 2**14

    def certain_words(self) -> int:
        """Return the word count at which a duplicate passage is always detected, regardless of content or context.

        This allows for the hash window to fill, a first boundary, and a last boundary with the words it depends on.
        """
        return _GEAR_WINDOW_BYTES // 2 + self.min_words + 3 * self.max_words - 2


def drop_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return every row of `docs` (`doc_id`, `text`), removing passages that occur earlier in the corpus.

    The corpus is ordered by document ID (nulls last), then by offset in the text. Adds `removed`, the deleted
    UTF-8 byte ranges [`start`, `end`), and `removed_bytes`, their total length. By default, all duplicates of
    50 or more words are detected, and none under 20. A passage of whole lines is removed completely; if it
    starts or ends mid-line, about one chunk remains. After 16 bytes without whitespace, as in Chinese text or
    a URL, roughly every six bytes count as a word.

    Null, empty and short texts are unchanged. Rows with the same ID and text count as one document, not as
    duplicates; different texts with the same ID are ordered by hash. Other columns pass through unless their
    names clash with an output column, and empty input returns no rows. Texts of any length are chunked in
    full, using memory proportional to their size. Duplicates within a single text are also removed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter("text != ''").select(
        row_key().alias("key"), utf8_bytes("text").alias("text")
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, runs array<{_RUN_SCHEMA}>, repeats array<array<int>>"
    chunked = as_scratch_table(
        texts.mapInArrow(partial(_chunk_batches, chunking=chunking), schema)
    )
    joined = join_results(
        pack_rows(docs, key=row_key()),
        _merge_ranges(_find_duplicate_ranges(chunked, chunking)),
    )
    # Wrap the bytes in a one-element array so they are copied once rather than once per segment.
    retained_segments = expr("""transform(array(binary(row.text)), bytes -> zip_with(
            array_prepend(removed.end, 0),
            array_append(removed.start, length(bytes)),
            (first, last) -> string(substring(bytes, first + 1, last - first))
        ))[0]""")
    return unpack_rows(
        joined,
        text=when(isnull("removed"), col("row.text")).otherwise(
            array_join(retained_segments, "")
        ),
        removed_bytes=expr(
            "coalesce(aggregate(removed, 0L, (sum, range) -> sum + range.end - range.start), 0L)"
        ),
        removed=coalesce("removed", array()),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at each byte, using recursive doubling to avoid a per-byte loop."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_runs(text: bytes, chunking: ChunkingConfig = ChunkingConfig()) -> np.ndarray:
    """Return the shortest chunk runs reaching `min_words`: one starting at each boundary, one ending at each line end.

    Each run has the fields `digest`, `digest_tail`, `start` and `bytes`. Runs never start or end with whitespace
    or in the middle of a character.
    """
    data = np.frombuffer(text, np.uint8)
    hashes = gear_hashes(data)
    word_starts, word_ends = _find_word_boundaries(data, hashes)
    if len(word_starts) < chunking.min_words:
        return np.empty(0, _RUN_DTYPE)
    line_breaks = np.append(
        np.searchsorted(word_starts, np.flatnonzero(data == ord("\n"))),
        len(word_starts),
    )
    is_boundary = np.append(
        _is_window_max(hashes[word_starts], chunking.max_words), True
    )
    is_boundary[0] = is_boundary[line_breaks] = True
    bounds = np.flatnonzero(is_boundary)
    start_bounds = bounds[bounds + chunking.min_words <= bounds[-1]]
    end_bounds = line_breaks[line_breaks >= chunking.min_words]
    first_words = np.append(
        start_bounds,
        bounds[np.searchsorted(bounds, end_bounds - chunking.min_words, "right") - 1],
    )
    last_words = (
        np.append(
            bounds[np.searchsorted(bounds, start_bounds + chunking.min_words)],
            end_bounds,
        )
        - 1
    )
    starts, ends = np.divmod(
        np.unique(word_starts[first_words] * 2**32 + word_ends[last_words]), 2**32
    )
    run_texts = (
        text[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    digests = np.fromiter(map(xxhash.xxh3_128_digest, run_texts), "V16", len(starts))
    runs = np.empty(len(starts), _RUN_DTYPE)
    runs["digest"], runs["digest_tail"] = (
        digests.view("<i8")[::2],
        digests.view("<i4")[2::4],
    )
    runs["start"], runs["bytes"] = starts, ends - starts
    return runs


def _find_word_boundaries(
    data: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on whitespace, or by hash where the hash window contains none."""
    is_word_byte = np.concatenate([[False], data > ord(" "), [False]])
    no_space_in_window = is_word_byte[:-1].copy()
    for shift in (1, 2, 4, 8):
        no_space_in_window[shift:] &= no_space_in_window[:-shift]
    is_split = np.append(
        no_space_in_window[1:] & (hashes < _WORD_BOUNDARY_THRESHOLDS.take(data)), False
    )
    prev_in_word = is_word_byte[:-1]
    in_word = is_word_byte[1:]
    return np.flatnonzero(is_split | (in_word & ~prev_in_word)), np.flatnonzero(
        is_split | (prev_in_word & ~in_word)
    )


def _is_window_max(values: np.ndarray, width: int) -> np.ndarray:
    """Flag the maximum of each sliding window of `width` values. Ties all count, so periodic text gets boundaries."""
    num_windows = max(len(values) - width + 1, 0)
    window_max = np.maximum.reduce(
        [values[offset : offset + num_windows] for offset in range(width)]
    )
    is_max = np.zeros(len(values), bool)
    for offset in range(width):
        is_max[offset : offset + num_windows] |= (
            values[offset : offset + num_windows] == window_max
        )
    return is_max


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each batch, yielding each document's first-seen `runs` and duplicate ranges (`repeats`)."""
    for batch in batches:
        batch = batch.take(
            pc.sort_indices(batch["key"], [("id", "ascending"), ("hash", "ascending")])
        )
        keys = batch["key"].to_pylist()
        batch = batch.filter(
            [key != prev_key for key, prev_key in zip(keys, [None, *keys])]
        )
        runs_by_doc = [chunk_runs(text.as_py(), chunking) for text in batch["text"]]
        runs, offsets = np.concatenate(runs_by_doc), np.cumsum(
            [0, *map(len, runs_by_doc)]
        )
        order = np.lexsort([runs["digest_tail"], runs["digest"]])
        digests = runs[["digest", "digest_tail"]][order]
        is_duplicate = np.zeros(len(runs), bool)
        is_duplicate[order[1:]] = digests[1:] == digests[:-1]
        first_indices = np.flatnonzero(~is_duplicate)
        unique_runs = pa.StructArray.from_arrays(
            [runs[name][first_indices] for name in _RUN_DTYPE.names], _RUN_DTYPE.names
        )
        duplicate_ranges = [
            _covered_ranges(doc_runs[mask])
            for doc_runs, mask in zip(
                runs_by_doc, np.split(is_duplicate, offsets[1:-1])
            )
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(first_indices, offsets).astype(np.int32),
                    unique_runs,
                ),
                "repeats": pa.array(duplicate_ranges, pa.list_(pa.list_(pa.int32()))),
            }
        )


def _covered_ranges(runs: np.ndarray) -> list[list[int]]:
    """Merge runs from one text into [start, end) ranges. Assumes both starts and ends are in ascending order."""
    if not len(runs):
        return []
    starts = runs["start"]
    ends = runs["start"] + runs["bytes"]
    is_gap = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]]
    ).tolist()


def _find_duplicate_ranges(chunked: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the `range` of every run except the first per digest. Each batch shuffles a given digest only once."""
    cross_batch_ranges = _find_duplicate_runs(chunked, chunking).selectExpr(
        "struct(id IS NULL AS unnamed, id, hash) AS key",
        "array(start, start + bytes) AS range",
    )
    duplicate_ranges = cross_batch_ranges.unionByName(
        chunked.selectExpr("key", "explode(repeats) AS range")
    )
    return duplicate_ranges.selectExpr(
        "key", "struct(range[0] AS start, range[1] AS end) AS range"
    )


def _find_duplicate_runs(chunked: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return runs whose digest occurs earlier. Hot digests are salted, and only each bucket's first run is re-ranked.

    Salting never changes which run is first, so misclassifying a digest as hot or rare does not affect the result.
    """
    slot = pmod("digest", lit(_NUM_SLOTS))
    sampled_runs = _explode_runs(
        chunked.filter(pmod(xxhash64("key"), lit(_SCOUTED_ONE_IN)) == 0)
    )
    digest_counts = sampled_runs.groupBy(slot.alias("slot"), "digest").count()
    hot_digests = digest_counts.filter(
        col("count") * _SCOUTED_ONE_IN >= chunking.runs_per_task
    )
    hot_slots = as_scratch_table(hot_digests.select("slot").distinct())
    if hot_slots.isEmpty():
        return _ranked(_explode_runs(chunked)).filter("place > 1")
    salt_lookup = broadcast(hot_slots.withColumn("parts", lit(_PARTS)))
    joined = (
        _explode_runs(chunked)
        .withColumn("slot", slot)
        .join(salt_lookup, "slot", "left")
    )
    salted = joined.withColumn("part", pmod(F.hash("id", "hash"), "parts")).drop(
        "slot", "parts"
    )
    ranked = as_scratch_table(
        _ranked(salted, "part").filter("place > 1 OR part IS NOT NULL")
    )
    return union_all([ranked, _ranked(ranked.filter("place = 1"))]).filter("place > 1")


def _explode_runs(chunked: DataFrame) -> DataFrame:
    return chunked.selectExpr("key.id", "key.hash", "inline(runs)")


def _ranked(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `place`, each run's rank in corpus order, partitioned by digest and any extra `partition_cols`."""
    window = Window.partitionBy("digest", "digest_tail", *partition_cols).orderBy(
        asc_nulls_last("id"), "hash", "start"
    )
    return runs.withColumn("place", rank().over(window))


def _merge_ranges(duplicate_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per document. Sorting starts and ends separately preserves coverage."""
    ranges = duplicate_ranges.groupBy("key").agg(collect_set("range").alias("ranges"))
    endpoints = ranges.selectExpr(
        "key", "sort_array(ranges.start) AS starts", "sort_array(ranges.end) AS ends"
    )
    starts_sql = (
        "filter(starts, (first, at) -> coalesce(get(ends, at - 1) < first, true))"
    )
    ends_sql = "filter(ends, (last, at) -> coalesce(get(starts, at + 1) > last, true))"
    merged_sql = f"zip_with({starts_sql}, {ends_sql}, (first, last) -> named_struct('start', first, 'end', last))"
    return endpoints.selectExpr("key", f"{merged_sql} AS removed")
