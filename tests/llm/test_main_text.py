"""Parts of an article whose names or tags resemble those of its surroundings."""

from __future__ import annotations

import time

import pytest

from citelake.llm.main_text import extract_main_text

PARTS = (
    "<h1>Title</h1><p>The first paragraph of the article has many words in it.</p>"
    "<section id='related-work'><h2 id='search'>Search</h2><p>Others have looked at this before, at length.</p></section>"
    "<div class='notice-period'><p>The notice period is three months for everyone.</p></div>"
    "<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p>"
)
WANT = [
    "Title",
    "The first paragraph of the article has many words in it.",
    "Search",
    "Others have looked at this before, at length.",
    "The notice period is three months for everyone.",
    "So a=2 holds.",
]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_inside_an_article_lose_no_text(tag):
    page = f"<body><nav><a href=x>Home</a></nav><div class='ad'>Buy this</div><{tag}>{PARTS}</{tag}><footer>(c)</footer></body>"
    assert extract_main_text(page).split("\n\n") == WANT


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_adverts_notices_and_comments_inside_an_article_go(tag):
    parts = (
        "<p>The first paragraph of the article has many words in it.</p><div class='ad'>Buy this now</div>"
        "<div class='cookie-notice'><p>We use cookies</p></div><section id=related-work><p>Others have written more words.</p></section>"
        "<div id='comments'><p>Reader says hello, and a lot more than that, in many words.</p></div>"
    )
    page = f"<body><div class=ad>Buy</div><{tag}><h1>T</h1>{parts}</{tag}></body>"
    want = ["T", "The first paragraph of the article has many words in it.", "Others have written more words."]
    assert extract_main_text(page).split("\n\n") == want


def test_a_marked_article_keeps_sections_whose_name_may_be_a_topic():
    page = "<body><div class=ad>Buy</div><article><h1>T</h1><p>Some words.</p><section id=related><p>More words.</p></section></article></body>"
    assert extract_main_text(page) == "T\n\nSome words.\n\nMore words."


@pytest.mark.parametrize("tags", ["<span>", "<div>", "<p><b>", "<ul><li><span>", "</b><i>", "<form>"])
def test_many_unclosed_tags_take_little_time(tags):
    page = "<body><article><p>Some words." + tags * 100_000 + "</article>"
    begin = time.process_time()
    assert extract_main_text(page) == "Some words."
    assert time.process_time() - begin < 5
