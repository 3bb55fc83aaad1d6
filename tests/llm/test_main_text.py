import time

import pytest

from roadrisk.llm import main_text
from roadrisk.llm.labelled_pages import labelled_pages

# Pages made up for the test, with the text that should come out.
CASES = [
    ("<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>one\n two<p>thr<b>ee</b></article><footer>&copy; me</footer>", "A & B one two three"),
    ("<p>just text<p>more", "just text more"),
    ("only text", "only text"),
    ("<article><p>x&nbsp;&lt;y&gt;</p><script>var t='</p>';</script><style>p{}</style></article>", "x <y>"),
    ("<body><div class='cookie notice'><p>We use cookies</p></div><article><p>story</p></article><div class=comments><p>nice one</p></div></body>", "story"),
    ("<body><main><h1>T</h1><p>aa bb</p><aside>side note bar</aside><p>cc</p><form><p>fill in</p></form></main></body>", "T aa bb cc"),
    ("<article><p>text</p><p><a href=x>linked text</a></p></article>", "text linked text"),
    ("<body><nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>Tools</h1><p>Some we like:</p><ul><li><a href=x>saw</a></li><li><a href=y>big hammer</a></li></ul><p>That is all of them.</p></article></body>", "Tools Some we like: saw big hammer That is all of them."),
    ("<article><p>first part</p><button>Share<p>second part</p><p>third</p></article>", "first part second part third"),
    ("<article><p>first part</p><button><div>Share</div></button><p>second part</p></article>", "first part second part"),
    ("<body><article><p>the story itself</p></article><div id=disqus_thread><p>I think so too</p><p>me as well</p></div></body>", "the story itself"),
    ("<body><article><p>the story itself</p></article><ol class=commentlist><li>I think so too</li><li>me as well</li></ol></body>", "the story itself"),
    ("<article><ul><li>one<ul><li>two<li>three</ul><li>four</ul><table><tr><td>a<td>b<tr><td>c</table></article>", "one two three four a b c"),
    ("<p>so 3 < 4 & more <a href=", "so 3 < 4 & more"),
    ("", ""),
    (None, ""),
    ("<article><p>" + "long words " * 20_000 + "</p></article>", ("long words " * 20_000).strip()),
]


def test_pages(spark):
    df = spark.createDataFrame([(i, html, "label", "main") for i, (html, _) in enumerate(CASES)], "page_id long, html string, label string, main string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(df).collect()}
    assert found == {i: text for i, (_, text) in enumerate(CASES)}
    assert main_text.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<li><div>", "<p><button>", "<table><tr>", "</div", "<b"])
def test_time_grows_with_length_only(piece):
    model = main_text.MainTextModel(labelled_pages(50))
    seconds = []
    for count in (10_000, 40_000):
        start = time.process_time()
        model.main_text("text" + piece * count)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 10 * seconds[0] + 0.2


def test_held_out_labelled_pages():
    model = main_text.MainTextModel(labelled_pages())
    right = total = 0
    for page in labelled_pages(200, seed=99):
        elements = main_text.PageTree(page).elements
        for element, likely in zip(elements[1:], model.probabilities(elements)[1:]):
            right += (likely > 0.5) == element.main
            total += 1
    assert right > 0.97 * total


def test_messages_give_exact_marginals():
    model = main_text.MainTextModel(labelled_pages(50))
    elements = main_text.PageTree("<body><div class=ad>a b</div><article><p>c</p><p>d e</p></article></body>").elements
    import itertools
    import math

    weights = [0.0] * len(elements)
    total = 0.0
    for labels in itertools.product((0, 1), repeat=len(elements)):
        log = model.first[labels[0]] + sum(model.looks.get(f, (0, 0))[labels[i]] for i, x in enumerate(elements) for f in x.features())
        for i, x in enumerate(elements[1:], 1):
            log += model.steps.get(x.tag, model.steps["any"])[2 * labels[x.parent] + labels[i]]
        total += math.exp(log)
        weights = [w + math.exp(log) * label for w, label in zip(weights, labels)]
    assert model.probabilities(elements) == pytest.approx([w / total for w in weights])
