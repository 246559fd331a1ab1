"""All pages in this module are synthetic."""

from collections import Counter

import pytest

from fleetsift.llm import queries
from fleetsift.llm.markup import parse
from fleetsift.llm.templates import infer_templates, extract_main_text, extract_slots
from tests.llm.corpus import LONG_TEXT, generate_text, table, write_tables
from tests.support import collect_rows


def unmarked_page(number):
    """Return a page row and its expected main text.

    The page has no semantic tags or classes, so boilerplate is only detectable by comparing the host's pages.
    """
    paragraphs = [
        generate_text((number, i), 4 if number == 0 else 60)
        for i in range(1 + number % 4)
    ]
    title = generate_text(("title", number), 3)
    promo = "<ul><li>Sale ends soon</li></ul>" * (number % 2)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = f"""<html><body><div><a href="/">Home</a> <a href="/a">About</a></div>
        <div><h1>{title}</h1><p>Pass this story on!</p>{body}{promo}</div>
        <div><h3>What readers say</h3><p>{generate_text(("reader", number), 250)}</p></div></body></html>"""
    return (number, f"https://user@News.example:8080/{number}", html), " ".join(
        [title, *paragraphs]
    )


MARKUP_CASES = {
    """<!DOCTYPE html><html><head><title>Site</title><script>if (a < b) x = "</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li>One<li>Two</ul></nav><!-- <p>old</p> -->
    <div class="cookie-notice">Agree?</div>
    <div class="page has-sidebar"><article><header><h1>Fish &amp; chips</h1><p>By someone</p></header>
    <p><b>Bo</b>ld<br>and \n\t caf&eacute;&#33; <a title="a > b" href=x>Link</a><p>1 &lt; 2 < 3 &amp;lt;
    <div class="adBox">Buy</div><table><tr><td>a<td>b</table><form><p>Sign up</form><span hidden>no</span>
    <section id="comments"><article>First!</article></section></article><aside>More</aside></div><footer>Bye""": (
        "Fish & chips Bold and café! Link 1 < 2 < 3 &lt; a b"
    ),
    "<form><div class='sidebar-layout'><main><p>Wrapped</p></main></div></form>": "Wrapped",
    "<h1>Title</h1><div><p>Words and words and words and words.</p><p><a href=/>Back</a></p></div>": (
        "Title Words and words and words and words."
    ),
    "<main><h1>Title</h1><article><p>Story</p></article></main>": "Title Story",
    "<header><h1>Site</h1></header><article><p>Untitled</p></article>": "Untitled",
    "<div class=post><div class=post-header><h2>Title</h2><p>Monday</div><p>Story</p></div>": "Title Story",
    "<nav>Only</nav><article></article><footer>furniture</footer>": "",
    "<article><pre><span class='token comment'># why</span> x = 1</pre></article>": "# why x = 1",
    "<article><h1>Title</h1><h2 class=section-header>One</h2><section><header><h2>Two</h2><p>Monday</header><p>End": (
        "Title One Two End"
    ),
    f"<article><h1>Title</h1><p>Short</p></article><div><p>{generate_text(1, 400)}</div>": "Title Short",
    "<div>Words around it all</div><div role=main>Story<ins class=adsbygoogle>Buy</ins></div>": "Story",
    "<iframe src=x /><article>Story</article>": "Story",
    f"<p>&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};": "\ufffd A \ufffd",
    "just </div> text <unfinished": "just text",
    "<div>" * 5000 + "deep": "deep",
    f"<article><p>{LONG_TEXT}</p></article>": LONG_TEXT,
    "": "",
    None: "",
}


def extract_page_texts(spark, rows):
    pages_df = table(spark, rows, "pages")
    return collect_rows(
        extract_main_text(pages_df, infer_templates(pages_df)).select("page_id", "text")
    )


def test_template_removes_boilerplate_without_semantic_markup(spark, any_limits):
    rows, articles = zip(*map(unmarked_page, range(12)))
    assert extract_page_texts(spark, [*rows, *[rows[5]] * 30]) == Counter(
        [*enumerate(articles), *[(5, articles[5])] * 30]
    )


def test_infers_nested_classes_and_aligns_slots_across_pages(spark):
    pages_df = table(spark, [unmarked_page(number)[0] for number in range(12)], "pages")
    templates_df = infer_templates(pages_df)
    (root,) = templates_df.filter("parent IS NULL").collect()
    (child,) = templates_df.filter("parent IS NOT NULL").collect()
    assert (root.host, root.pages, len(root.article_tokens)) == ("news.example", 12, 1)
    assert (child.parent, child.pages, len(child.tokens)) == (root.class_id, 6, 5)
    titles = extract_slots(pages_df, templates_df).filter("position = 0").collect()
    assert len({row.slot for row in titles}) == 1
    assert {row.page_id: row.text for row in titles} == {
        n: generate_text(("title", n), 3) for n in range(12)
    }


def test_inconsistently_ordered_tokens_form_no_valid_class(spark):
    headings = ["<h2>Left</h2>", "<h3>Right</h3>"]
    orders = [headings, headings[::-1], []] * 4
    rows = [
        (
            n,
            "//a.example",
            f"<article>{''.join(order)}<p>{generate_text(n, 9)}</article>",
        )
        for n, order in enumerate(orders)
    ]
    assert extract_page_texts(spark, rows) == Counter(
        (n, ["Left Right ", "Right Left ", ""][n % 3] + generate_text(n, 9))
        for n in range(12)
    )


def test_near_duplicate_pages_are_not_treated_as_template(spark):
    rows = [
        (
            n,
            "a.example/x",
            f"<div class=ad>{n}</div><article><h1>Same</h1><p>Same story</article>",
        )
        for n in range(5)
    ]
    assert extract_page_texts(spark, rows) == Counter(
        (n, "Same Same story") for n in range(5)
    )


def test_edge_case_markup_on_single_page_hosts(spark, tmp_path):
    rows = [
        (n, f"http://host{n}.example/", html) for n, html in enumerate(MARKUP_CASES)
    ] + [(None, None, "<p>a")] * 2
    result_df = queries.main_text(spark, write_tables(spark, tmp_path, pages=rows))
    expected_texts = [*MARKUP_CASES.values(), "a", "a"]
    assert collect_rows(result_df) == Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )


def test_no_pages(spark):
    assert not extract_page_texts(spark, [])


@pytest.mark.parametrize(
    "piece",
    ["<a b='", "<!--", "<script ", "<iframe ", "<", "</p>", '<a b="" c=', "<p>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert len(parse(piece * 100_000).blocks) <= 1
