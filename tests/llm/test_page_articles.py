"""Articles with reader comments, plain sections and short texts. All pages are made up for the tests."""

import random

import pytest

from cinerank.llm.page_text import main_text

DRAW = random.Random(1)
MENU, FOOT = "<nav><a>Home</a><a>News</a></nav>", "<footer>&copy; site</footer>"


def paragraphs(n, least, most):
    return [" ".join("".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 9))) for _ in range(DRAW.randint(least, most)))
            for _ in range(n)]


def blocks(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("name", ["comments", "comment-list", "replies"])
@pytest.mark.parametrize("n, words, comments, comment_words", [(6, (15, 40), 4, (60, 120)), (8, (5, 14), 1, (150, 300)),
                                                               (1, (3, 6), 5, (20, 80))])
def test_comments_go_and_the_article_stays(name, n, words, comments, comment_words):
    for _ in range(40):
        article = ["Head line", *paragraphs(n, *words)]
        said = f"<section class='{name}'><h3>Said</h3>{blocks(paragraphs(comments, *comment_words))}</section>"
        text = "<h1>Head line</h1>" + blocks(article[1:])
        for page in (f"<article>{text}{said}</article>", f"<article>{text}</article>{said}", f"<div>{text}</div>{said}",
                     f"<div class='with-sidebar'>{text}{said}</div>"):
            assert main_text(f"<body>{MENU}{page}{FOOT}</body>").split("\n\n") == article


@pytest.mark.parametrize("tag", ["section", "div"])
def test_all_sections_of_a_plain_block_stay(tag):
    for _ in range(60):
        article = paragraphs(9, 8, 70)
        parts = "".join(f"<{tag}><h2>Part</h2>{blocks(article[i:i + 3])}</{tag}>" for i in (0, 3, 6))
        got = main_text(f"<body>{MENU}<div><h1>Head line</h1>{parts}</div><div class=sidebar><p>Ten more words</p></div></body>")
        assert [t for t in got.split("\n\n") if t != "Part"] == ["Head line", *article]


def test_an_advert_beside_a_short_article_goes():
    page = "<div class=ad>Buy our very good and very cheap things here today.</div><article><h1>Hi</h1><p>Two words.</p></article>"
    assert main_text(f"<body>{MENU}{page}{FOOT}</body>") == "Hi\n\nTwo words."


def test_names_count_for_blocks_only():
    page = ("<body><div><header class='entry-header'><h1>A title</h1></header><p>See the <a class=related>related work"
            "</a> on <math><mi>x</mi><mo>+</mo><mi>y</mi></math> in this long and detailed line of text.</p></div></body>")
    assert main_text(page) == "A title\n\nSee the related work on x+y in this long and detailed line of text."
