"""Main text of pages whose markup says little, or misleads, about what is text. The pages are made up."""

import time

import pytest

from patrolstat.llm.html_text import extract_main_text, main_text

FIRST = "The first paragraph tells, at some length, what happened in the town; it has several clauses, and ends here."
STORY = f"<h1>A headline</h1><p>{FIRST}</p>"
TEXT = f"A headline\n\n{FIRST}"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="home has-sidebar"><article>{STORY}</article></body>',
        f'<body class="header"><article class="comments">{STORY}</article></body>',
        f'<body><div class="site header-fixed"><article>{STORY}</article></div></body>',
        f'<body><article class="post comments-open">{STORY}</article></body>',
        f'<body><div class="sidebar"><main>{STORY}</main></div></body>',
        f'<body><form id="search"><article>{STORY}</article></form></body>',
        f'<body class="has-sidebar"><div class="nav-open">{STORY}</div></body>',
        f'<body><article>{STORY}</article><div id="comments"><article class="reply"><p>Nice, very nice!</p></article></div></body>',
        f'<body><div class="site-footer"><p>Imprint, terms, contact.</p></div><article>{STORY}</article></body>',
    ],
)
def test_role_words_hide_only_parts_beside_the_text(page):
    assert main_text(page) == TEXT


LONG = " ".join([FIRST] * 12)
PARTS = f"""<h2>What to take</h2><ul><li>Two apples</li><li>A map</li></ul><p>{LONG}</p><p>{LONG}</p>
<table><tr><th>Day</th><th>Km</th></tr><tr><td>1</td><td>12</td></tr></table><p>{LONG}</p><div class="box"><ol><li>Go</li></ol></div>"""
WHOLE = "\n\n".join(["What to take", "Two apples", "A map", LONG, LONG, "Day", "Km", "1", "12", LONG, "Go"])


@pytest.mark.parametrize("element", ["article", "main", "div", 'div class="story"', "section"])
def test_lists_and_tables_between_long_paragraphs_stay(element):
    beside = '<nav><a href="/">Home</a></nav><div class="tools"><ul><li>Print</li><li>Send</li></ul></div>'
    page = f"<body>{beside}<{element}>{PARTS}</{element.split()[0]}><footer>End.</footer></body>"
    assert main_text(page) == WHOLE


def test_lists_and_tables_of_a_bare_page_stay():
    assert main_text(f"<body>{PARTS.split('<div')[0]}</body>") == WHOLE.removesuffix("\n\nGo")


@pytest.mark.parametrize(
    "page",
    [
        f'<article title="The hidden valley">{STORY}</article>',
        f'<article class="post hidden lg:block">{STORY}</article>',
        f'<body><svg class="i"/><div><iframe src="x"/>{STORY}</div></body>',
        f'<article>{STORY}<p hidden>Not shown.</p><p style="color: red; display:none">Nor this.</p></article>',
        f"<article>{STORY}<div class=ad>Buy it, now.</div><div id=comments><p>Nice, very nice.</p></div></article>",
        f'<article data-a="1 > 0" data-b=\'</article>\'>{STORY}</article>',
        f"<ARTICLE>{STORY}<SCRIPT>if (a < b) c = '</p>'</SCRIPT ></ARTICLE><!-- <p>no</p> -->",
        f"<article>{STORY}</article><a href=",
    ],
)
def test_attributes_and_unusual_markup_hide_no_text(page):
    assert main_text(page) == TEXT


def test_sections_inside_the_text_may_be_about_anything():
    page = f'<article>{STORY}<h2 id="legal">Legal matters</h2><section id="search"><p>How to search.</p></section></article>'
    assert main_text(page) == f"{TEXT}\n\nLegal matters\n\nHow to search."


NEUTRAL = f"""<body><div class="c1"><ul><li><a href="/">Start</a></li><li><a href="/n">What is new, what is not</a></li></ul></div>
<div class="c2">{STORY}<p>{FIRST}</p></div><div class="c3"><p><a href="/b">A bridge opens, and many come to see it.</a></p><p>12 May</p></div></body>"""


def test_path_ratios_tell_text_from_neutrally_named_parts(monkeypatch):
    assert main_text(NEUTRAL) == f"{TEXT}\n\n{FIRST}"
    monkeypatch.setattr("patrolstat.llm.html_text.LEAST_SHARE", 0.0)
    assert "12 May" in main_text(NEUTRAL)


@pytest.mark.parametrize("part", ["<a", "<div>", "<div class='x", '<p title="', "<!--", "</section><section><div>", "<svg>", "<script", "&#", "<a href=x'>", "<li><ul>"])
def test_a_million_characters_of_malformed_markup_take_seconds(part):
    begin = time.process_time()
    main_text(STORY + part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 10


def test_rows_that_are_odd(spark):
    page = f"<article>{STORY}</article>"
    pages = spark.createDataFrame([(1, "u", page, "x")] * 2 + [(None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(row.text for row in extract_main_text(pages).collect()) == ["", TEXT, TEXT]
    assert extract_main_text(pages.where("false")).count() == 0
