"""Main text of pages with odd markup, unfamiliar names and great length, all made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from restwave.llm import web_text

PAGE = "<body><nav><a>Home</a><a>News</a></nav><article><h1>Title {0}</h1><p>{1}</p><p>More of {0}</p></article><footer>Legal notes</footer>"
UNFAMILIAR = "<body><div class=menu><a>Home</a><a>News</a></div><div id=story><h1>Title {0}</h1><p>{1}</p></div><div class=copyright>Legal notes</div>"


def sentence(seed: int, size: int = 20) -> str:
    return " ".join(np.random.default_rng(seed).choice("the river town water bridge old new people said year".split(), size))


@pytest.fixture(scope="module")
def labeller():
    return web_text.fit_labeller([PAGE.format(i, sentence(i)) for i in range(80)])


def test_unknown_sections_are_comments():
    for html in ("<p>a</p><![foo[x]]><p>b</p>", "<p>a</p><![ 1 ><p>b</p>", "<p>a</p><![if IE]><p>b</p>", "<p>a</p><!x><p>b</p>"):
        assert [text for _, text in web_text.read_blocks(html)] == ["a", "b"]


def test_any_markup_is_read():
    rng = np.random.default_rng(3)
    parts = ["<", ">", "<!", "<![", "]]>", "[", "]", "--", "<!--", "-->", "</", "<?", "p", "a ", "=", '"', "'", "&", "&#", ";", "x1", "/", "CDATA[", "<script>", "\n", "\0"]
    for _ in range(20_000):
        web_text.read_blocks("".join(rng.choice(parts, rng.integers(1, 12))))


def test_names_that_the_sample_lacks_are_known(labeller):
    text = sentence(500)
    assert web_text.main_texts(labeller, [UNFAMILIAR.format(7, text)]) == [f"Title 7 {text}"]


def test_a_page_of_a_megabyte_is_read_whole(labeller):
    long = PAGE.format(1, "</p><p>".join(["word"] * 90_000))
    assert len(long) > 900_000
    first, second = web_text.main_texts(labeller, [long, PAGE.format(2, "short")])
    assert second == "Title 2 short More of 2"
    assert first.count("word") > 89_000


def test_odd_rows_and_repeated_ids(frame):
    pages = [(i, "u", PAGE.format(i, sentence(i)), "x") for i in range(30)]
    odd = [(None, None, None, None), (3, "u", "", "x"), (3, "u", pages[3][2], "x"), (99, "u", "<![ 1 >", "x")]
    rows = frame(pages + odd, "page_id long, url string, html string, key string")
    found = web_text.extract_text(rows).collect()
    assert len(found) == 34
    assert sorted(r["text"] for r in found if r["page_id"] in (None, 3)) == ["", "", *[f"Title 3 {sentence(3)} More of 3"] * 2]
    assert web_text.extract_text(rows.where("false")).count() == 0
