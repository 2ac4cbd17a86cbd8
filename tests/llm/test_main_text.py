"""Main text of pages: held-out layouts, and pages written for the tests with odd markup."""

import pytest

from salescope.llm import main_text, page_examples


@pytest.fixture(scope="module")
def model(spark):
    return main_text.learn_layouts(main_text.example_pages(spark))


def test_held_out_layouts(model):
    right = whole = 0
    for number in range(10_000, 10_300):
        tree = main_text.PageTree(page_examples.example_page(number))
        for text, label, chance in zip(tree.texts, tree.labels(), model.main_probabilities(tree)):
            if text is not None:
                whole += len(text)
                right += len(text) * ((label == main_text.MAIN) == (chance >= 0.5))
    assert right / whole > 0.99


def test_messages_equal_a_sum_over_all_labellings(model):
    from itertools import product
    tree = main_text.PageTree("<nav><a>Home</a></nav><div>Some text here.<p>More of it.</p></div>")
    own = [model._own(looks) for looks in tree.looks]
    sums = [0.0] * len(own)
    total = 0.0
    for labels in product(range(3), repeat=len(own)):
        weight = model.root[labels[0]]
        for node, label in enumerate(labels):
            weight *= own[node][label] * (model.steps[labels[tree.parents[node]]][label] if node else 1)
        total += weight
        for node, label in enumerate(labels):
            sums[node] += weight * (label == main_text.MAIN)
    assert model.main_probabilities(tree) == pytest.approx([s / total for s in sums])


STORY = """<!DOCTYPE html><title>A &amp; B</title><script>var a = "<p>no</p>";</script><body>
<ul class="menu"><li><a href="/">Home</a><li><a href="/x">News &amp; more</a></ul>
<div class="cookie-notice">We use cookies to improve this site. <button>Fine</button></div>
<article><h1>Rain &amp; wind</h1>
<p>It rained   all\tnight, and the <b>river</b>\nrose by two&nbsp;feet.
<p>Then the wind came.<br>Trees fell &lt;everywhere&gt;. <a href="/w">The weather office</a> had warned of it.
<div class="share"><a>Post</a> <a>Mail</a></div>
<p>Nobody was hurt.</article>
<section id="comments"><h2>Comments</h2><p>I saw the river myself, and it was even higher than that.</p></section>
<footer>&copy; Example</footer>"""


def test_written_page(model):
    assert model.text(STORY).split("\n") == [
        "Rain & wind", "It rained all night, and the river rose by two\xa0feet.",
        "Then the wind came. Trees fell <everywhere>. The weather office had warned of it.", "Nobody was hurt."]


def test_odd_pages(spark, model):
    deep = "<div>" * 3000 + "<p>Deep inside there is a sentence. And another one.</p>"
    long = "<article>" + "<p>One more paragraph of the story.</p>" * 20_000 + "</article>"
    pages = [(1, None), (2, ""), (3, " \n"), (4, "<nav><a>Home</a></nav>"), (5, "</p></div><<>&#xZ;<p"), (6, deep), (7, long), (7, long)]
    frame = spark.createDataFrame(pages, "page_id int, html string").selectExpr("*", "'own' AS label", "'own' AS text")
    found = main_text.extract_text(frame, model).collect()
    assert len(found) == len(pages) and all(row.label == "own" for row in found)
    texts = {row.page_id: row.text for row in found}
    assert texts[1] == texts[2] == texts[3] == texts[4] == "" and texts[5] is not None and texts[6] is not None
    assert texts[7].count("\n") == 19_999
    assert main_text.extract_text(frame.limit(0), model).count() == 0
