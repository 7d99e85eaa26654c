"""Remove boilerplate lines using a log-template parse tree, in pure Spark SQL.

Based on He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017): tokens that look
like variables are masked with wildcards, and each line is routed to a leaf by its token count and leading
tokens. Drain then matches the lines in a leaf sequentially. This version uses frequency counts instead, so it is
order-independent and never collects a whole leaf: the rest of each line is split into fields, values are counted
per leaf and position, and each line yields a candidate template that keeps its most frequent fields and masks
the others. The line is then assigned to the most frequent candidate, if it is similar enough.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chartlake.llm.corpus import (
    WORD_PATTERN,
    digest,
    bloom_prefilter,
    pack_rows,
    unpack_rows,
    join_results,
)
from chartlake.operators.frames import lookup_join
from chartlake.session import as_scratch_table

WILDCARD = "<*>"

# Matches variable tokens: numbers, dates, email addresses and URLs.
_VARIABLE_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    Attributes:
        min_texts: minimum number of distinct texts that a template must occur in.
        leading_tokens: number of prefix tokens used for routing, i.e. the tree depth below the token count level.
        max_fields: maximum number of fields that the remaining tokens are evenly split into.
        similarity: minimum fraction of a line's fields (and at least two) that must match its template.
        copy_share: if set, a template's lines are kept when common lines make up at least this fraction of the texts
            containing it, on average. Such lines are the body of a widely copied document, better handled by
            near-deduplication.
    """

    min_texts: int = 5
    leading_tokens: int = 2
    max_fields: int = 8
    similarity: float = 0.5
    copy_share: float | None = None


def drop_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines whose template recurs across documents from `text`, keeping every row of `docs`.

    Adds `n_dropped` and `templates`, the template of each dropped line. Text is split on line feeds, and retained
    lines, including blank ones, are unchanged. A line that occurs verbatim in `min_texts` texts always counts as
    recurring, regardless of length. Exact copies and duplicate rows count as one text and get the same
    result. Null and empty texts are unchanged, ids are ignored, and empty input returns no rows. Other columns
    pass through unless they share a name with an output column. Frequency ties go to the later field, and to the
    candidate template with the larger hashes, so the result does not depend on row order.

    Near-duplicates count as distinct texts: a document with `min_texts` of them loses every shared line and may end
    up empty. Deduplicate first, or set `copy_share`.
    """
    key = digest(col("text"))
    parsed = docs.filter("text IS NOT NULL").select(
        key.alias("key"),
        octet_length("text").alias("text_bytes"),
        _parse_lines(col("text"), config).alias("lines"),
    )
    candidates = as_scratch_table(
        _build_candidate_templates(
            as_scratch_table(parsed.dropDuplicates(["key"])), config
        )
    )
    lines = _filter_recurring_lines(
        as_scratch_table(_assign_templates(candidates)), config
    )
    to_drop = lines.groupBy("key").agg(
        sort_array(collect_list(struct("line_no", "places"))).alias("dropped")
    )
    df = join_results(pack_rows(docs, key=key), to_drop)
    df = df.withColumn("lines", when(isnotnull("dropped"), split("row.text", "\n")))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped.line_no")
    templates = transform(
        "dropped",
        lambda line: _format_template(get("lines", line.line_no), line.places, config),
    )
    return unpack_rows(
        df,
        text=coalesce(
            array_join(transform(kept_indices, lambda i: get("lines", i)), "\n"),
            "row.text",
        ),
        n_dropped=zeroifnull(array_size("dropped")).cast("long"),
        templates=coalesce(templates, array()),
    )


def _tokenize_line(line: Column) -> Column:
    """Tokenize a line and mask variables with wildcards. Lines with no non-variable word are left unmasked."""
    tokens = regexp_extract_all(line, lit(WORD_PATTERN), 0)
    has_word = exists(
        tokens, lambda token: token.rlike(r"\p{L}") & ~token.rlike(_VARIABLE_PATTERN)
    )
    masked = transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(token),
    )
    return when(line.rlike(_VARIABLE_PATTERN) & has_word, masked).otherwise(tokens)


def _split_fields(tokens: Column, config: TemplateTreeConfig) -> Column:
    """Group the tokens after the leading ones into field strings, or return one empty field if there are none."""
    n_remaining = greatest(size(tokens) - config.leading_tokens, lit(1))
    n_fields = least(n_remaining, lit(config.max_fields))

    def extract_field(pos: Column) -> Column:
        start, end = (
            floor(bound.cast("long") * n_remaining / n_fields).cast("int")
            for bound in (pos, pos + 1)
        )
        return concat_ws(
            " ", F.slice(tokens, start + config.leading_tokens + 1, end - start)
        )

    return transform(sequence(lit(0), n_fields - 1), extract_field)


def _parse_lines(text: Column, config: TemplateTreeConfig) -> Column:
    """Parse each line into its size in `bytes` and `fields`: a (leaf, position, value) hash each, none if blank."""

    def hash_fields(tokens: Column) -> Column:
        leaf_key = [
            size(tokens),
            *(get(tokens, level) for level in range(config.leading_tokens)),
        ]
        hashes = transform(
            _split_fields(tokens, config),
            lambda value, pos: xxhash64(*leaf_key, pos, value),
        )
        return when(size(tokens) > 0, hashes).otherwise(array())

    def parse_line(line: Column) -> Column:
        # Wrap the tokens in a single-element array so they are evaluated once rather than at every reference.
        fields = transform(array(_tokenize_line(line)), hash_fields)[0]
        return struct(octet_length(line).alias("bytes"), fields.alias("fields"))

    return transform(split(text, "\n"), parse_line)


def _build_candidate_templates(
    texts: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return lines with at least `needed` frequent fields, with their `constants` and the most frequent as `anchor`."""
    occurrences = texts.select(
        explode(array_distinct(flatten("lines.fields"))).alias("field")
    )
    frequent_fields = as_scratch_table(
        occurrences.groupBy("field")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= config.min_texts)
    )
    fields = texts.selectExpr(
        "key", "text_bytes", "posexplode(lines) AS (line_no, line)"
    ).selectExpr(
        "key",
        "line_no",
        "(line.bytes + 1) / (text_bytes + 1) AS share",
        "size(line.fields) AS width",
        "posexplode(line.fields) AS (place, field)",
    )
    min_matches = least(
        "width", greatest(ceil(col("width") * config.similarity), lit(2))
    ).cast("int")
    lines = (
        lookup_join(
            bloom_prefilter(fields, frequent_fields, "field"),
            frequent_fields,
            ["field"],
        )
        .groupBy("key", "line_no", "share", min_matches.alias("needed"))
        .agg(
            sort_array(
                collect_list(struct("votes", "place", "field")), asc=False
            ).alias("ranked")
        )
        .filter("size(ranked) >= needed")
    )
    # Fields nearly as frequent as the last required one are also constants; the gap is due to outliers in the leaf.
    constants = "filter(ranked, field -> 2 * field.votes > ranked[needed - 1].votes) AS constants"
    return lines.selectExpr(
        "key", "line_no", "share", "needed", "ranked[0].field AS anchor", constants
    )


def _assign_templates(candidates: DataFrame) -> DataFrame:
    """Assign each line a `template` and the positions of its constant fields (`places`).

    A line gets the most frequent candidate for its anchor if enough fields match, and its own candidate otherwise.
    """
    lines = candidates.withColumn("own", sort_array("constants.field"))
    counts = lines.groupBy("anchor", "own").count()
    top_candidates = counts.groupBy("anchor").agg(
        expr("max(struct(count, own)).own AS best")
    )
    template_fields = expr("if(size(array_intersect(own, best)) >= needed, best, own)")
    positions = "filter(constants, constant -> array_contains(joined, constant.field)).place AS places"
    lines = lookup_join(lines, top_candidates, ["anchor"]).withColumn(
        "joined", template_fields
    )
    return lines.selectExpr(
        "key", "line_no", "share", positions, "xxhash64(joined) AS template"
    )


def _filter_recurring_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the lines to drop: those whose template recurs and is not exempted by `copy_share`."""
    occurrences = lines.select("template", "key").distinct()
    templates = (
        occurrences.groupBy("template")
        .count()
        .filter(col("count") >= config.min_texts)
        .drop("count")
    )
    recurring = lookup_join(lines, templates, ["template"])
    if config.copy_share is None:
        return recurring
    # Sum as decimals so the result does not depend on row order.
    coverage = lines.groupBy("key").agg(
        F.sum(col("share").cast("decimal(8, 7)")).alias("share")
    )
    avg_coverage = (
        lookup_join(occurrences, coverage, ["key"])
        .groupBy("template")
        .agg(avg("share").alias("typical"))
    )
    return lookup_join(
        recurring, avg_coverage.filter(col("typical") < config.copy_share), ["template"]
    )


def _format_template(
    line: Column, constant_positions: Column, config: TemplateTreeConfig
) -> Column:
    """Format a line's template as a string, given the positions of its constant fields."""

    def render(tokens: Column) -> Column:
        fields = transform(
            _split_fields(tokens, config),
            lambda value, pos: when(
                array_contains(constant_positions, pos), value
            ).otherwise(WILDCARD),
        )
        return rtrim(concat_ws(" ", F.slice(tokens, 1, config.leading_tokens), fields))

    return transform(array(_tokenize_line(line)), render)[0]
