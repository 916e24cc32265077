"""Pages with odd markup: tags left out or never closed, elements inside sentences, and reader comments."""

from __future__ import annotations

import time

import pytest

from shelterlake.llm.pages import default_chain, main_text, read_blocks


@pytest.mark.parametrize("begin", ["<body>", "", "<img src=x>"])
def test_head_without_end_tag(begin):
    html = f"<head><meta charset=utf-8><title>T</title>{begin}<article><p>Fish and chips, as ever.<p>Second part.</article>"
    assert main_text(html, default_chain()) == "Fish and chips, as ever.\nSecond part."


def test_text_ends_the_head():
    assert [b.text for b in read_blocks("<head> <title>T</title>\n<style>p {}</style>Bare text")] == ["Bare text"]


@pytest.mark.parametrize("odd", ["<![x y>", "<![ >", "<![CDATA[x]]>", "<!-- a -->", "<!x>", "<?x y>", "</>", "<!-->", "<![if IE]>"])
def test_odd_declarations_are_comments(odd):
    assert [b.text for b in read_blocks(f"<p>Fish {odd}and chips.</p><p>More.</p>")] == ["Fish and chips.", "More."]


@pytest.mark.parametrize(
    "inside",
    [
        "<button>now</button>", "<picture><source srcset=a><img src=b></picture>", "<svg><g><path d=x></path></g><title>t</title></svg>",
        "<script>let a = '<p>';</script>", "<select><option>1<option>2</select>", "<input name=q>", "<iframe src=x></iframe>",
        "<object><p>No player</p></object>",
    ],
)
def test_elements_inside_a_sentence_leave_it_whole(inside):
    assert [b.text for b in read_blocks(f"<p>Pick {inside} one.</p><p>More.</p>")] == ["Pick one.", "More."]


def test_unclosed_unseen_element_ends_with_its_block():
    assert [b.text for b in read_blocks("<div>Pick <button>now</div><p>More.</p>")] == ["Pick", "More."]


@pytest.mark.parametrize("piece", ["<a ", "<span>", "<div>", "<!--", "<li><span>", "<", "&", "</p>", "<![", "<p><b>", "</a "])
def test_time_grows_in_step_with_length(piece):
    begin = time.perf_counter()
    read_blocks("<p>Text.</p>" + piece * 40_000)
    assert time.perf_counter() - begin < 10


# Reader comments made up for the test, in layouts that the training pages lack.
@pytest.mark.parametrize(
    "comments",
    [
        "<div id=disqus_thread><div><p>I liked this one a lot.</p></div></div>",
        "<div class=reply><p>I liked this one a lot.</p></div>",
        "<div class=responses><div><span>Ann</span><div>I liked this one a lot.</div></div></div>",
        "<section class='post-comments'><dl><dt>Ann</dt><dd>I liked this one a lot. So did my friends.</dd></dl></section>",
        "<table id=guestbook><tr><td>Ann</td><td>I liked this one a lot.</td></tr></table>",
    ],
)
@pytest.mark.parametrize("around", ["<article>{}</article>{}", "<main>{}{}</main>", "<div class=entry-content>{}</div>{}"])
def test_comments_are_left_out(around, comments):
    article = "<h1>On fish</h1><p>Fish and chips, as ever. They come with peas.</p><p>Second part.</p>"
    html = f"<body>{around.format(article, comments)}</body>"
    assert main_text(html, default_chain()) == "On fish\nFish and chips, as ever. They come with peas.\nSecond part."
