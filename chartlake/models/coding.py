"""Condition code suggestions for free text, trained on the display text of coded conditions.

The model is a table of features: character n-grams of a text's sorted words, which are robust to typos
and word order. Each feature maps to its most strongly associated code, with a weight for its reliability.
A text is assigned the code with the highest total weight across its features. Since each feature has one
row in the model, scoring is a lookup join and never compares a text with every code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lower,
    md5,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from chartlake.models.holdout import is_held_out
from chartlake.operators.frames import lookup_join
from chartlake.session import materialize

NGRAM_LENGTHS = (3, 4, 5, 7)


def extract_features(texts: DataFrame) -> DataFrame:
    """Explode each `text` into one row per distinct hashed feature (`clue`), keeping the other columns."""
    words_expr = r"sort_array(regexp_extract_all(text, '[\\p{L}\\p{M}\\p{N}]+', 0))"
    ngram_exprs = (
        f"regexp_extract_all(spaced, '(?=(.{{{length}}}))', 1)"
        for length in NGRAM_LENGTHS
    )
    return (
        texts.withColumn(
            "spaced", expr(f"concat(' ', array_join({words_expr}, ' '), ' ')")
        )
        .withColumn(
            "clue",
            explode(
                expr(f"array_distinct(concat(array(spaced), {', '.join(ngram_exprs)}))")
            ),
        )
        .withColumn("clue", xxhash64("clue"))
        .drop("spaced", "text")
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit a model with one row per feature (`clue`) from (`text`, `code`) pairs and their counts in `rows`."""
    support = (
        extract_features(examples)
        .groupBy("clue", "code")
        .agg(sqrt(F.sum("rows")).alias("support"))
    )
    return support.groupBy("clue").agg(
        F.max(struct("support", "code"))["code"].alias("code"),
        F.pow(F.max("support") / F.sum("support"), 3).alias("weight"),
    )


def predict(model: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `suggested_code` for each `text_id` whose `text` has at least one feature in the model."""
    # Decimal addition is order-independent, so near ties resolve deterministically.
    score = F.sum(col("weight").cast("decimal(8, 7)"))
    votes = (
        lookup_join(extract_features(texts), model, ["clue"])
        .groupBy("text_id", "code")
        .agg(score.alias("score"))
    )
    return votes.groupBy("text_id").agg(
        F.max(struct("score", "code"))["code"].alias("suggested_code")
    )


def suggest_codes(conditions: DataFrame) -> DataFrame:
    """Suggest a code for each current condition that has display text and is either uncoded or held out.

    The held-out conditions are used to measure accuracy. Texts with no known features fall back to
    the most frequent code.
    """
    role = (
        when(isnull("code"), "uncoded")
        .when(is_held_out("resource_id"), "held_out")
        .otherwise("training")
    )
    condition_texts = materialize(
        conditions.filter("code_display != ''").select(
            col("resource_id").alias("condition_id"),
            role.alias("role"),
            "code_display",
            "code",
        )
    ).withColumn("text", lower("code_display"))
    examples = (
        condition_texts.filter("role = 'training'")
        .groupBy("text", "code")
        .agg(count("*").alias("rows"))
    )
    inference_df = condition_texts.filter("role != 'training'").withColumn(
        "text_id", unhex(md5("text"))
    )

    suggestions = predict(
        fit(examples), inference_df.select("text_id", "text").distinct()
    )
    code_counts = examples.groupBy("code").agg(F.sum("rows").alias("rows"))
    most_frequent = code_counts.agg(F.max(struct("rows", "code"))["code"]).scalar()
    return (
        lookup_join(inference_df, suggestions, ["text_id"], "left")
        .withColumn("suggested_code", coalesce("suggested_code", most_frequent))
        .select("condition_id", "role", "code_display", "code", "suggested_code")
    )
