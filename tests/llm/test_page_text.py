import html
import re
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.markup import TextBlock, parse_page
from chartlake.llm.page_text import (
    TemplateDetectionConfig,
    _frequent_classes,
    hash_class_orders,
    extract_main_text,
)
from chartlake.llm.queries import page_articles
from tests.llm.samples import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages):
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def test_infers_template_per_host_without_semantic_class_names(spark):
    def make_blocks(page_id):
        shared_lines = ["A line that several articles quote."] * (page_id % 3 == 1)
        return [
            generate_text(("title", page_id), 4),
            *(generate_text((page_id, n), 60) for n in range(page_id % 5)),
            *shared_lines,
        ]

    def render_page(page_id):
        title, *paragraphs = make_blocks(page_id)
        return f"""<html><body><div class=a>Welcome to our site, home of fine writing since long ago</div>
            <div class=b><div class=c><h1>{title}</h1>{"".join(f"<p>{text}" for text in paragraphs)}
            <p>Please tell your friends about us.</p><div class=d>Print this</div></div>
            <div class=e>{generate_text(("teaser", page_id), 25)}</div></div>
            <div class=f id=box{page_id}>Made in {page_id} ms</div></body></html>"""

    pages = [
        (f"http://one.test/{page_id}", render_page(page_id)) for page_id in range(20)
    ]
    *texts, other_host_text = extract_texts(
        spark, [*pages, ("http://other.test/", render_page(4))]
    )
    assert texts == ["\n\n".join(make_blocks(page_id)) for page_id in range(20)]
    assert (
        "Please tell your friends" in other_host_text
        and "Welcome" not in other_host_text
    )


def test_keeps_all_article_sections_regardless_of_size_links_or_class_name(spark):
    layouts = [
        "<main><section class=intro>{}</section><section class=story>{}</section><div class=conclusion>{}</div></main>",
        "<div><section class=intro>{}</section><section class=story>{}</section><section class=end>{}</section></div>",
        "<div class=post><h1>{}</h1><div class=story><p>{}</div><div class=end>{}</div></div>",
        "<article><h1>{}</h1><p>{}<ul><li><a href=/x>{}</a><li><a href=/>All stories</a></ul></article>",
        "<article><header><h2>{}</h2><p>{}</p></header><p>{}</p></article>",
        "<article><p>{}</p><div class=market-share>{}</div><div class='social-science'>{}</div></article>",
        "<article><h1>{}</h1><div class=public-comments><p>{}<p>{}</div><div class=comments>Nice</div></article>",
        "<article><h1>{}</h1><div class=post-share-content><p>{}<p>{}</div></article>",
        "<div class=content-sidebar-wrap><article><h2>{}</h2><p>{}<p>{}</article></div>",
    ]
    articles = [
        [generate_text((i, size), size) for size in (30, 100, 29)] for i in range(20)
    ]
    pages = [
        (
            f"http://{host}.test/",
            f"<div>Welcome</div>{layout.format(*blocks)}<div>Imprint</div>",
        )
        for host, layout in enumerate(layouts)
        for blocks in articles
    ]
    assert extract_texts(spark, pages) == [
        "\n\n".join(blocks) for blocks in articles
    ] * len(layouts)


def test_extraction_requires_host_template_when_class_names_are_opaque(spark):
    layouts = [
        "<div class=q><p>{fixed}</div><div class=z><p>{0}<p>{1}</div>",
        "<article class=k><p>{fixed}<p>{0}<div class=u><a href=/>Start</a></div><p>{1}</article>",
        "<table><tr><td class=m>{fixed}<td class=n><h2>{0}</h2>{1}<p>Printed on demand</table>",
    ]
    articles = [[generate_text((i, size), size) for size in (5, 40)] for i in range(8)]
    pages = [
        (f"http://{host}.test/", layout.format(*blocks, fixed=generate_text(host, 200)))
        for host, layout in enumerate(layouts)
        for blocks in articles
    ]
    expected = ["\n\n".join(blocks) for blocks in articles] * len(layouts)
    texts = extract_texts(spark, pages + [(None, page) for _, page in pages])
    assert texts[: len(pages)] == expected and not set(texts[len(pages) :]) & set(
        expected
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    def make_page_tokens(page_id):
        page = (
            f"<h1>{page_id}</h1><p>Always"
            + "<ul><li>Item</ul>" * (page_id % 3)
            + "<dl><dt>Even</dl>" * (page_id % 2)
        )
        nodes = parse_page(
            page + "<p>Sometimes" * (page_id < 6) + "<pre>Rare</pre>" * (page_id < 3)
        )
        return [
            (node.token, 1) if isinstance(node, TextBlock) else (node.path, -1)
            for node in nodes
        ]

    page_tokens = [make_page_tokens(page_id) for page_id in range(12)]
    tokens_by_vector = defaultdict(set)
    for token in set().union(*page_tokens):
        tokens_by_vector[tuple(page.count(token) for page in page_tokens)].add(token)
    expected = [
        sorted(token for token, _ in tokens)
        for vector, tokens in tokens_by_vector.items()
        if 12 - vector.count(0) >= (4 if any(kind < 0 for _, kind in tokens) else 11)
    ]
    rows = [
        ("host", page_id, *map(list, zip(*page)))
        for page_id, page in enumerate(page_tokens)
    ]
    tokens_df = spark.createDataFrame(
        rows, "host string, page long, tokens array<long>, prose array<int>"
    )
    tokens_by_class = defaultdict(list)
    for token, class_id in (
        _frequent_classes(tokens_df, TemplateDetectionConfig()).first().classes
    ):
        tokens_by_class[class_id].append(token)
    assert (
        sorted(map(sorted, tokens_by_class.values())) == sorted(expected)
        and len(expected) == 4
    )


def test_single_page_host_falls_back_to_markup_heuristics(spark):
    page = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>"</p><p>no"</script><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies</div>
        <div class="with-sidebar"><main><article><header><h1>A &amp;amp; B</h1><p>By someone</p></header>
        <p title="a > b">One  <b>bo</b>ld\n line<br>goes&nbsp;on &#x1F600; 1 < 2 <!-- <p>hidden --></p>
        <div class="ad">Buy</div><ul><li>first<li>see <a href=/x>this</a> page</ul><form><p>Sign up</p></form>
        <p><a href=/y>A paragraph that is a link</a><div><a href=/1>Older</a> <a href=/2>Newer</a></div>
        <section class="comments"><article><p>Nice post, and a rather long remark too.</p></article></section>
        </article></main><aside>Elsewhere</aside></div><footer>Imprint</footer>"""
    blocks = [
        "A &amp; B",
        "By someone",
        "One bold line goes on 😀 1 < 2",
        "first",
        "see this page",
    ]
    blocks.append("A paragraph that is a link")
    assert extract_texts(spark, [("http://lone.test/", page)]) == ["\n\n".join(blocks)]


def test_boilerplate_markers_on_wrappers_do_not_drop_article(spark):
    article_html = "<p>The story itself, at some length.</p>"
    pages = [
        f"<form><nav>Home</nav><div><h1>Title</h1>{article_html}</div></form>",
        f"<div class=sidebar><h1>Links</h1>More</div><div><div class=post-header><h1>Title</h1></div>{article_html}</div>",
        f"<header><h1>Site</h1></header><h1>Title</h1><div>{article_html}</div>",
    ]
    assert (
        extract_texts(spark, [(None, page) for page in pages])
        == ["Title\n\nThe story itself, at some length."] * 3
    )


def test_topic_classes_feature_classes_and_heading_anchors_are_not_boilerplate_markers(
    spark,
):
    article_html = "<h2>Title</h2><p>The story itself, at some length.</p>"
    pages = [
        f"<div>Site</div><article class='post category-social tag-ads'>{article_html}</article>",
        f"<div>Site</div><div class='post has-comments'>{article_html}</div>",
        f"<div>Site</div><div class='content noSidebar'>{article_html}</div>",
        f"<article><section id=social-effects>{article_html.replace('<h2>', '<h2 id=related-work>')}</section></article>",
        f"<div role=dialog>Accept?</div><div role=main>{article_html}</div><div><p>{generate_text('remark', 20)}</p></div>",
    ]
    assert (
        extract_texts(spark, [(None, page) for page in pages])
        == ["Title\n\nThe story itself, at some length."] * 5
    )


def test_removes_boilerplate_inside_article_and_keeps_lead_paragraph(spark):
    body_text = generate_text("story", 40)
    page = f"""<div class=post><h1>Title</h1><div class=lead>The lead.</div><div class=body><p>{body_text}</p>
        <p>A <span hidden>se<span>cr</span>et</span>line <a class="textAd" href=/x>Buy</a> <img class=ad>goes on
        <p>Cut <span class=advert>off<p><span class=comment># code</span><label>open</p><video>No video</video>
        <label>Email</label><fieldset><legend>Poll</legend></fieldset><div class=cookieBanner>We use cookies</div>
        <section id=reader-comments><p>Nice post.</p></section></div></div>"""
    assert extract_texts(spark, [(None, page)]) == [
        f"Title\n\nThe lead.\n\n{body_text}\n\nA line goes on\n\nCut\n\n# code"
    ]


def test_article_repeated_on_every_page_of_host_is_not_treated_as_template(spark):
    page = "<body><div>Visitor {}</div><article><h1>Title</h1><p>The only story.</p></article></body>"
    texts = extract_texts(
        spark, [("http://one.test/", page.format(i)) for i in range(6)]
    )
    assert texts == ["Title\n\nThe only story."] * 6


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 100_000)
    cases = [
        (None, None, None, ""),
        (1, "http://a.test/", "", ""),
        (1, "http://a.test/", "<script>never closed", ""),
        (2, "no host", "bare text", "bare text"),
        (2, "no host", "bare text", "bare text"),
        (3, None, f"<p>{long_text}", long_text),
        (
            4,
            "http://a.test/",
            "<div>" * 5000 + "deep" + "</span></p>" * 5000 + "<a href='",
            "deep",
        ),
        (5, "http://a.test/", "&#" + "9" * 5000 + ";", "�"),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert Counter(map(tuple, extract_main_text(pages_df).collect())) == Counter(
        (*case[:2], case[3]) for case in cases
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    sample_dir = data_dir / "sf0.01"
    expected = {
        row.page_id: extract_article(row.html)
        for row in spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    }
    rows = page_articles(spark, str(sample_dir)).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_equivalence_classes_must_be_ordered_and_nested():
    def get_valid_classes(tokens):
        order_hashes = hash_class_orders(tokens, {1: 9, 2: 9, 3: 9, 4: 5, 5: 5})
        return {
            class_id
            for class_id, order_hash in order_hashes.items()
            if order_hash is not None
        }

    assert (
        get_valid_classes([1, 4, 5, 4, 5, 2, 3])
        == get_valid_classes([4, 1, 2, 3, 5])
        == {5, 9}
    )
    assert (
        get_valid_classes([1, 4, 2, 5, 3])
        == get_valid_classes([4, 1, 5, 2, 3])
        == get_valid_classes([1, 4, 5, 5, 4, 2, 3])
        == {9}
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div </div> <li> <svg> <!-- --> = ' & x <a href=x> <h1> </html>".split()
        )
    )
)
def test_parses_malformed_html_with_parents_before_children(fragments):
    nodes = parse_page(" ".join(fragments))
    assert all(node.parent in nodes[:i] for i, node in enumerate(nodes) if i)
