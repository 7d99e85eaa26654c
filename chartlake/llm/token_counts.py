"""Token counts as an exact histogram of document lengths.

Documents are tokenized once and only their lengths are kept. A corpus of T tokens has fewer than
sqrt(2T) + 1 distinct lengths. Cumulative sums over the tail of the histogram give the totals, any quantile,
and the tokens retained under any context limit, all without rereading the text.
Only the tokenizer package for the chosen vocabulary format needs to be installed.
"""

import base64
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from chartlake.llm.corpus import limit_arrow_batch_size, utf8_bytes
from chartlake.llm.vocabularies import resolve_vocabulary_path
from chartlake.operators.frames import sum_or_zero
from chartlake.operators.ordering import scan
from chartlake.session import as_scratch_table

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a piece of about a million characters.
_MAX_SAFE_LENGTH = 400_000

TokenCounter = Callable[[str], int]


def length_histogram(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return one row per distinct token length `n_tokens` of `text`, with sums over documents at least that long.

    | Column | Meaning |
    |---|---|
    | `n_docs` | number of documents of exactly this length |
    | `shorter_length` | next shorter length in the corpus, or null |
    | `docs_at_least`, `tokens_at_least` | document and token counts for documents of at least this length |
    | `total_docs`, `total_tokens` | totals for the whole corpus |
    | `quantile` | fraction of documents of at most this length |
    | `truncated_tokens` | tokens remaining if every document is truncated to this length |

    `vocabulary_path` is a `.tiktoken`, `.json` or `.model` file that only the driver needs access to. It
    defaults to `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`. Texts are encoded in full, without special
    tokens. Null and empty texts have length 0, duplicate rows are all counted, other columns are ignored,
    and empty input returns no rows.
    """
    counts = as_scratch_table(
        _partition_histograms(docs, vocabulary_path)
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    tokens_at_length = col("n_tokens") * col("n_docs")
    total_docs, total_tokens = counts.agg(
        sum_or_zero("n_docs"), sum_or_zero(tokens_at_length)
    ).first()
    cumulative_counts = scan(
        counts.withColumn("longest_first", -col("n_tokens")),
        [],
        ["longest_first"],
        sums={"docs_at_least": col("n_docs"), "tokens_at_least": tokens_at_length},
        following={"shorter_length": col("n_tokens")},
    )
    return cumulative_counts.selectExpr(
        "n_tokens",
        "n_docs",
        "shorter_length",
        "docs_at_least",
        "tokens_at_least",
        f"{total_docs}L AS total_docs",
        f"{total_tokens}L AS total_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each `share` in [0, 1], return the smallest `n_tokens` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(probability) for probability in probabilities]))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut` (documents over the limit), `tokens_lost` and `tokens_kept` for each `context_limit`."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(context_limits)).cast("array<long>"))
    )
    exceeds_limit = col("n_tokens") > col("context_limit")
    tail_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias("docs_cut"),
        F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0)).alias(
            "their_tokens"
        ),
    )
    return tail_totals.selectExpr(
        "context_limit",
        "docs_cut",
        "their_tokens - docs_cut * context_limit AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
    )


def _partition_histograms(docs: DataFrame, vocabulary_path: str | None) -> DataFrame:
    """Compute a partial token length histogram for each partition."""
    path = resolve_vocabulary_path(vocabulary_path, DEFAULT_VOCABULARY)
    loaders = {
        ".tiktoken": _build_tiktoken_counter,
        ".json": _build_huggingface_counter,
        ".model": _build_sentencepiece_counter,
    }
    if path.suffix not in loaders:
        raise ValueError(
            f"A vocabulary file must end in one of {', '.join(loaders)}: {path}"
        )
    load_counter = loaders[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def build_histogram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = load_counter(content.value)
        lengths = Counter(
            count_tokens(text.as_py().decode(errors="replace"))
            for batch in batches
            for text in batch[0]
        )
        if lengths:
            yield pa.record_batch(
                {"n_tokens": list(lengths), "n_docs": list(lengths.values())}
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(utf8_bytes("text").alias("text")).mapInArrow(
        build_histogram, "n_tokens long, n_docs long"
    )


def _build_tiktoken_counter(content: bytes) -> TokenCounter:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encodings: dict[str, tiktoken.Encoding] = {}

    def encoded_length(text: str, pattern: str) -> int:
        if pattern not in encodings:
            encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return len(encodings[pattern].encode_ordinary(text))

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_SAFE_LENGTH:
            return encoded_length(text, SPLIT_PATTERN)
        return sum(
            encoded_length(match[0], r"(?s).+")
            for match in regex.finditer(SPLIT_PATTERN, text)
        )

    return count_tokens


def _build_huggingface_counter(content: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
