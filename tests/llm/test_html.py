"""Tags that are written wrongly, and articles with links. The pages are made up for the tests."""

import pytest

from courtsync.llm.html import Page, extract_text, layout_model, main_texts


@pytest.mark.parametrize("source, texts", [
    ("<p title=Bob's>one</p><p>two</p>", ["one", "two"]),
    ('<p class="a"">one</p><p>two', ["one", "two"]),
    ('<a href="x>one</a> two', ["one two"]),
    ("a < b <br/>c</>d", ["a < b cd"]),
    ("<!-->one<!-- no --!> two", ["one two"]),
    ("<p>one <b", ["one"]),
    ("<p a='1 > 0' b=\"<p>\">one", ["one"]),
])
def test_malformed_tags_neither_lose_text_nor_show(source, texts):
    assert [t for t in Page(source).text if t] == texts


def test_only_class_id_and_role_describe_an_element():
    assert Page('<div data-id="nav" class=main title="class=ad">x</div>').words[1] == {"main"}


def test_a_paragraph_that_is_only_a_link_belongs_to_the_article(spark):
    first, last = "Some words of text, and more. " * 9, "Closing words of the text. " * 6
    page = (f'<body><nav class="menu"><a href=1>Home</a> <a href=2>News</a></nav><article><h1>Title of it</h1><p>{first}</p>'
            f'<p><a href="/r">The full report is here</a></p><p>{last}</p></article><footer>Copyright</footer></body>')
    wanted = "\n".join(["Title of it", first.strip(), "The full report is here", last.strip()])
    assert main_texts([page], layout_model()) == [wanted]
    rows = spark.createDataFrame([(1, page), (1, page), (2, None), (3, "")], "page_id long, html string")
    assert sorted((r.page_id, r.main_text) for r in extract_text(rows).collect()) == [(1, wanted), (1, wanted), (2, ""), (3, "")]
    assert extract_text(rows.limit(0)).count() == 0
