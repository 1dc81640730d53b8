"""Main text of pages made up for the test."""

from __future__ import annotations

import pytest

from kindred.llm.page_text import extract_pages, main_text

LONG = "This is a long sentence of the article, with commas, and it goes on for a while. " * 3
CLEAN = LONG.strip()


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<html><body><nav><a href=x>Home</a></nav></body></html>", ""),
    (f"<body><header><h1>Site</h1></header><article><h1>Title</h1><p>{LONG}<p>Short.<section class='comments'><p>{LONG}</section></article><footer>(c)</footer>", f"Title\n{CLEAN}\nShort."),
    (f"<body><div class='menu'><ul><li><a href=a>A</a><li><a href=b>B</a></ul></div><div id=main><h2>A &amp; B</h2><p>{LONG}</p><p>x&nbsp; y<br>z</p></div><div class='side sidebar'>{LONG}</div>", f"A & B\n{CLEAN}\nx y z"),
    (f"<article><p>{LONG}</p><script>if (a < b) '</p>'</script><style>p{{}}</style><!-- <p>no</p> --><form>Mail <input></form><p>a < b</p></article>", f"{CLEAN}\na < b"),
    (f"<article><p>{LONG}</p><div style='display: none'>{LONG}</div><div class=\"cookie-notice\">{LONG}</div></article>", CLEAN),
    (f"<body class='has-sidebar'><main class='content with-sidebar'><article class='post comments-open'><h1>Title</h1><p>{LONG}</p></article></main></body>", f"Title\n{CLEAN}"),
    (f"<body><article><div class='entry no-sidebar'><h1>Title</h1><p>{LONG}</p><p>Short.</p></div><div class='share-this'><p>Send</p></div></article></body>", f"Title\n{CLEAN}\nShort."),
    (f"<body><h1>Title</h1><p>{LONG}</p><ul><li>One<li>Two<li>Three<li>Four</ul><p>{LONG}</p><footer>(c)</footer></body>", f"Title\n{CLEAN}\nOne\nTwo\nThree\nFour\n{CLEAN}"),
    (f"<body><div><h1>Title</h1></div><div><p>{LONG}</p></div><div><h2>More</h2><ul><li>One<li>Two<li>Three</ul></div><div><p>{LONG}</p></div></body>", f"Title\n{CLEAN}\nMore\nOne\nTwo\nThree\n{CLEAN}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<article><p>é{LONG}</p></article>", 7), (2, None, None, 8), (2, None, None, 8)], "page_id long, url string, html string, n_chars long")
    rows = sorted(map(tuple, extract_pages(pages).select("page_id", "text", "n_chars").collect()))
    assert rows == [(1, "é" + CLEAN, len(CLEAN) + 1), (2, "", 0), (2, "", 0)]
