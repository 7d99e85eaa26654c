"""Corpus queries that run each operator with its production settings. Each takes `(spark, folder)`.

The folder contains the `documents`, `benchmark`, `pages` and `embeddings` tables as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from chartlake.llm.contamination import find_contamination
from chartlake.llm.language import identify_languages, fit_language_filters
from chartlake.llm.line_templates import drop_template_lines
from chartlake.llm.mixing import round_robin_weights, plan_mix
from chartlake.llm.near_duplicates import near_duplicates
from chartlake.llm.page_text import extract_main_text
from chartlake.llm.passages import drop_repeated_passages
from chartlake.llm.sentence_pieces import decode_ids, encode_texts, load_model
from chartlake.llm.token_counts import length_histogram
from chartlake.llm.url_filter import classify_urls
from chartlake.llm.vector_duplicates import find_similar_vectors
from chartlake.operators.frames import literal_df
from chartlake.sources.tables import read_table

# Mixing weights, assigned to the sources in round-robin order.
WEIGHT_CYCLE = (3, 1, 2)

URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)

# A host is a blocked seed if its name contains any of these as a whole word.
BLOCKED_WORDS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return near_duplicates(read_table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated token total at each length."""
    return length_histogram(read_table(spark, folder, "documents"))


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its boilerplate lines removed, along with the templates they matched."""
    return drop_template_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to take from each document for a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, round_robin_weights(docs, WEIGHT_CYCLE))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to its host's trust and distrust scores."""
    rules = literal_df(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, folder, "pages"), rules, BLOCKED_WORDS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as `held_out`."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    filters = fit_language_filters(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster and its number of neighbours with cosine similarity >= 0.95."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding its host's boilerplate."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return drop_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count (including EOS) and digests of its ids and decoded text."""
    model = load_model()
    encoded = encode_texts(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        model,
        add_end=True,
    )
    return decode_ids(encoded.drop("text"), model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
