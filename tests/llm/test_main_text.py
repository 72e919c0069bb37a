"""Main texts: exact messages on small trees, held-out pages, broken markup."""

from itertools import product
from math import exp

import pytest

from fieldtally.llm import main_text as mt


def test_messages_match_a_sum_over_all_labellings():
    parents, scores, bond = [-1, 0, 0, 1, 1, 4], [0.5, -1.0, 2.0, 0.3, -0.2, 1.5], 0.8
    total, chances, agreeing = 0.0, [0.0] * 6, 0.0
    for labels in product((0, 1), repeat=6):
        same = sum(labels[i] == labels[parents[i]] for i in range(1, 6))
        weight = exp(sum(s * y for s, y in zip(scores, labels, strict=True)) + bond * same)
        total, agreeing = total + weight, agreeing + weight * same
        chances = [c + weight * y for c, y in zip(chances, labels, strict=True)]
    got, expected = mt.content_chances(parents, scores, bond)
    assert got == pytest.approx([c / total for c in chances]) and expected == pytest.approx(agreeing / total)


def _truth(html):
    page = mt.parse(html)
    return [(text, page.labels[node]) for node, text, _ in page.blocks]


def test_held_out_pages_are_mostly_right():
    pages = mt.labelled_pages()
    right = total = 0
    for k, held_out in enumerate(pages):
        model = mt.fit(pages[:k] + pages[k + 1 :])
        found = model.main_text(held_out).split("\n\n")
        for text, label in _truth(held_out):
            right += len(text) * ((text in found) == bool(label))
            total += len(text)
    assert right / total > 0.85


# Invented pages with unclosed elements, character references and cut ends.
PAGES = [
    ('<html><body><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="ad">Buy  now!</div><article><h1>A &amp; B</h1>'
     "<p><b>First line.<br><p>One\n two&nbsp;&#228; &lt;b&gt;<p>c<i>d</i>e &amp</article><footer>&copy; x</footer>", "A & B\n\nFirst line.\n\nOne two ä <b>\n\ncde &"),
    ('<article><script>var a = "<p>no</p>";</script><style>p{}</style><p title="a > b">Yes.</p><!-- <p>no</p> --><p>End</article><foo', "Yes.\n\nEnd"),
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
]


def test_broken_markup_and_odd_rows(spark):
    rows = [(i, f"u{i}", html, i) for i, (html, _) in enumerate(PAGES)]
    rows += [(None, None, PAGES[0][0], 0), (0, "u0", PAGES[0][0], 0), (9, "long", "<article>" + "<p>word</p>" * 20000, 0)]
    got = mt.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = "\n\n".join(["word"] * 20000) if r.page_id == 9 else PAGES[r.page_id or 0][1]
        assert (r.text, r.n_chars) == (expected, len(expected))
    assert mt.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
