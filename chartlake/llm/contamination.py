"""Detect benchmark contamination in training documents using winnowing, in pure Spark SQL.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003): each
sliding window is fingerprinted by its k-gram with the minimum hash. A window shared by a document and a benchmark
item selects the same k-gram in both, so joining on fingerprints has no false negatives. Each candidate is then
expanded to its surrounding windows, which are verified word for word. The result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from chartlake.llm.corpus import (
    ascii_lower,
    bloom_prefilter,
    pack_rows,
    row_key,
    unpack_rows,
    join_results,
    word_count,
)
from chartlake.operators.frames import lookup_join
from chartlake.session import as_scratch_table

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A packed fingerprint (column `mark`) stores a k-gram's hash in the high bits and its position in these low bits.
_POSITION_MASK = 2**30 - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find `window`-word overlaps between each row of `docs` (`doc_id`, `text`) and `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a matching window), `spans` (contiguous matches, as word
    positions [`start`, `end`)), the sorted `item_ids`, and `contaminated`. Matching is ASCII case-insensitive. An
    item shorter than `window` is treated as a single window. `gram` affects performance only, not the result.

    Null and empty texts have no words and match nothing. Items with a null id still match but are not listed,
    and duplicate item ids are listed once. Each document row gets the result for its own text, even if its id is
    null or duplicated. Other columns are ignored. With an empty benchmark all documents are clean, and an
    empty `docs` returns no rows. Documents and items are never truncated.
    """
    doc_stats = docs.select(
        "doc_id",
        row_key().alias("key"),
        word_count("text", WORD_PATTERN).alias("n_words"),
    )
    return lookup_join(
        doc_stats, _find_overlaps(docs, benchmark, window, gram), ["key"], "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, preserving all columns."""
    flagged = _find_overlaps(docs, benchmark, window, gram).select(
        "key", lit(True).alias("contaminated")
    )
    return unpack_rows(
        join_results(pack_rows(docs, key=row_key()), flagged).filter(
            "contaminated IS NULL"
        )
    )


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0).alias("words")


def _pack_fingerprint(gram_hash: Column, position: Column) -> Column:
    return gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_fingerprint(df: DataFrame) -> DataFrame:
    packed = col("mark")
    parts = {
        "fingerprint": packed.bitwiseAND(~_POSITION_MASK),
        "position": packed.bitwiseAND(_POSITION_MASK).cast("int"),
    }
    return df.withColumns(parts).drop("mark")


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return every `window` of every item as text, with its `length`, `fingerprint` and that k-gram's `position`."""
    windows = (
        benchmark.filter(col("text").rlike(WORD_PATTERN))
        .select("item_id", _extract_words())
        .withColumn(
            "first",
            explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1)))),
        )
        .select("item_id", F.slice("words", "first", window).alias("words"))
        .withColumns(
            {
                "hashes": transform("words", lambda word: xxhash64(word)),
                "length": size("words"),
            }
        )
    )
    positions = sequence(lit(0), greatest(col("length") - gram, lit(0)))
    packed = transform(
        positions,
        lambda pos: _pack_fingerprint(xxhash64(F.slice("hashes", pos + 1, gram)), pos),
    )
    window_text = concat_ws(" ", "words").alias("window")
    return _unpack_fingerprint(
        windows.select(
            "item_id", "length", window_text, array_min(packed).alias("mark")
        )
    ).distinct()


def _winnow(docs: DataFrame, lengths: list[int], gram: int) -> DataFrame:
    """Return one row per document `fingerprint` and `position`, covering every window of the given lengths."""

    def map_windows(array_col: str, width: int, combine) -> Column:
        starts = F.slice(array_col, 1, greatest(size(array_col) - width + 1, lit(0)))
        return transform(
            starts,
            lambda first, i: combine(
                [first, *(get(array_col, i + offset) for offset in range(1, width))], i
            ),
        )

    def window_min(fingerprints: list[Column], _: Column) -> Column:
        return least(*fingerprints) if len(fingerprints) > 1 else fingerprints[0]

    df = docs.filter("text IS NOT NULL").select(
        row_key().alias("key"), _extract_words(), array().alias("kept")
    )
    df = df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    # A shorter window selects a superset of a longer one's fingerprints, so use the shortest for each k-gram size.
    for k, length in {
        min(length, gram): length for length in sorted(lengths, reverse=True)
    }.items():
        df = df.withColumn(
            "marks",
            map_windows(
                "hashes", k, lambda hashes, i: _pack_fingerprint(xxhash64(*hashes), i)
            ),
        )
        df = df.withColumn(
            "kept",
            array_union("kept", map_windows("marks", length - k + 1, window_min)),
        )
    # With a plain explode, Spark would add a non-empty filter that evaluates the whole array a second time.
    return _unpack_fingerprint(
        df.select("key", "words", explode_outer("kept").alias("mark"))
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return `n_hit`, `spans` and `item_ids` per `key` for documents that contain a benchmark window."""
    windows = as_scratch_table(_build_benchmark_windows(benchmark, window, gram))
    lengths = windows.agg(collect_set("length")).first()[0] or [window]
    # Offsets of each k-gram in the windows that select it. A fingerprint can have many windows but only a few offsets.
    offsets = windows.selectExpr(
        "fingerprint", "position AS before", "length"
    ).distinct()
    candidates = bloom_prefilter(
        _winnow(docs, lengths, gram), windows, "fingerprint"
    ).selectExpr(
        "key",
        "fingerprint",
        "position",
        f"greatest(position - {window}, 0) AS origin",
        f"slice(words, origin + 1, {2 * window}) AS context",
    )
    candidate_windows = (
        lookup_join(candidates, offsets, ["fingerprint"])
        .filter("position >= before")
        .selectExpr(
            "key",
            "position - before AS start",
            "concat_ws(' ', slice(context, start - origin + 1, length)) AS window",
        )
    )
    matches = (
        lookup_join(
            candidate_windows, windows.select("window", "length", "item_id"), ["window"]
        )
        .groupBy("key")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1))))) AS hit"
            ),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    span_starts = "filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1)"
    spans = f"zip_with({span_starts}, {span_ends}, (first, last) -> named_struct('start', first, 'end', last + 1))"
    return matches.selectExpr(
        "key", "bigint(size(hit)) AS n_hit", f"{spans} AS spans", "item_ids"
    )
