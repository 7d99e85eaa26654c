import random
from collections import Counter, defaultdict

from chartlake.llm.line_templates import TemplateTreeConfig, drop_template_lines
from chartlake.llm.queries import without_template_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def test_generalises_variable_fields_and_drops_only_recurring_templates(spark):
    def make_lines(doc_id):
        author = generate_words(doc_id, 1, "bb")[0] + "x" * doc_id
        return [
            f"Page {doc_id} of 80",
            generate_text(doc_id, 30),
            "",
            f"Posted by {author} in the general forum",
            f"Posted by {generate_text(doc_id, 5, 'cc')}",
            f"{doc_id} {doc_id + 1} {doc_id * 7}",
            "  All rights\treserved.\r",
        ]

    rows = drop_template_lines(
        make_documents_df(
            spark, [(doc_id, "\n".join(make_lines(doc_id))) for doc_id in range(8)]
        )
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: "\n".join(make_lines(doc_id)[i] for i in (1, 2, 4, 5))
        for doc_id in range(8)
    }
    assert {(row.n_dropped, *row.templates) for row in rows} == {
        (
            3,
            "Page <*> of <*>",
            "Posted by <*> in the general forum",
            "All rights reserved.",
        )
    }


def test_line_with_one_extra_variable_field_matches_template(spark):
    lines = [
        f"Posted by {'x' * (i + 1)} in the {'general' if i else 'sports'} forum"
        for i in range(8)
    ]
    rows = (
        drop_template_lines(make_documents_df(spark, enumerate(lines)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.templates for row in rows[:2]] == [
        ["Posted by <*> in the <*> forum"],
        ["Posted by <*> in the general forum"],
    ]


def test_template_requires_minimum_number_of_distinct_texts(spark):
    long_line = generate_text("long line", 5000)
    texts = [
        (i, f"{generate_text(i, 9)}\nin five texts\n{long_line}") for i in range(5)
    ]
    texts += [
        (10 + i, f"{generate_text(10 + i, 9)}\nin only four\nin only four")
        for i in range(4)
    ]
    texts += [(20 + i, "an exact copy\nof two lines") for i in range(9)]
    dropped_counts = {
        row.doc_id: row.n_dropped
        for row in drop_template_lines(make_documents_df(spark, texts)).collect()
    }
    assert dropped_counts == {doc_id: 2 * (doc_id < 5) for doc_id, _ in texts}


def test_copy_share_preserves_body_of_near_duplicates(spark):
    bodies = [
        "\n".join(
            replace_random_words(generate_text(line_no, 60), (i, line_no), 1)
            for line_no in range(4)
        )
        for i in range(12)
    ]
    bodies += [generate_text(i, 50, "bb") for i in range(30)]
    docs = make_documents_df(
        spark,
        [(doc_id, f"{body}\nShare this page") for doc_id, body in enumerate(bodies)],
    )
    result_df = drop_template_lines(docs, TemplateTreeConfig(copy_share=0.75))
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == bodies
    assert drop_template_lines(docs).filter("text = ''").count() >= 8


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    rows = drop_template_lines(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_TEXTS)).selectExpr(
            "*", "7 AS N_Dropped"
        )
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_TEXTS)
    assert all(
        row.n_dropped == 0 and row.templates == [] and has_clashing_columns(row)
        for row in rows
    )


def test_drops_frequent_lines_and_keeps_most_rare_lines_in_sample(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    retained_lines = [
        line
        for row in without_template_lines(spark, str(sample_dir)).collect()
        for line in row.text.split("\n")
    ]
    assert not [
        line
        for line in retained_lines
        if line.strip() and len(texts_by_line[line]) >= 5
    ]
    rare_lines = [
        line
        for text in texts.values()
        for line in text.split("\n")
        if len(texts_by_line[line]) < 5
    ]
    assert len(retained_lines) >= 0.97 * len(rare_lines)


def reference_template_filter(texts: list[list[str]]) -> list[str]:
    """Drop template lines using a dict-based reference implementation of the template tree.

    Assumes six-word lines without digits, so a template needs two of its four fields to be constant.
    """

    def get_fields(line):
        tokens = line.split()
        return [
            (position, *tokens[:2], token) for position, token in enumerate(tokens[2:])
        ]

    field_support = Counter(
        field for lines in texts for field in set().union(*map(get_fields, lines))
    )
    candidates = {}
    for line in set().union(*texts):
        ranked = sorted(
            (
                (field_support[field], field)
                for field in get_fields(line)
                if field_support[field] >= 5
            ),
            reverse=True,
        )
        if len(ranked) >= 2:
            candidates[line] = ranked[0][1], frozenset(
                field for count, field in ranked if 2 * count > ranked[1][0]
            )
    candidate_counts = Counter(
        candidates[line] for lines in texts for line in lines if line in candidates
    )
    templates = {}
    for line, (anchor, constants) in candidates.items():
        _, top_constants = max(
            (candidate for candidate in candidate_counts if candidate[0] == anchor),
            key=candidate_counts.get,
        )
        templates[line] = (
            top_constants if len(constants & top_constants) >= 2 else constants
        )
    template_support = Counter(
        template
        for lines in texts
        for template in set(map(templates.get, lines))
        if template
    )
    return [
        "\n".join(line for line in lines if template_support[templates.get(line)] < 5)
        for lines in texts
    ]


def test_matches_reference_implementation_regardless_of_row_order(spark):
    rng = random.Random(0)
    patterns = [generate_words(("pattern", i), 6) for i in range(25)]

    def generate_line():
        pattern = rng.choice(patterns)
        return " ".join(
            word if rng.random() < 0.8 else generate_text(rng.random(), 1, "bb")
            for word in pattern
        )

    texts = [[generate_line() for _ in range(4)] for _ in range(60)]
    docs = make_documents_df(spark, enumerate(map("\n".join, texts)))
    rows = sorted(drop_template_lines(docs).collect())
    assert [row.text for row in rows] == reference_template_filter(texts) and 40 < sum(
        row.n_dropped for row in rows
    ) < 200
    assert (
        sorted(drop_template_lines(docs.orderBy("text").coalesce(1)).collect()) == rows
    )
