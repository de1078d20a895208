import pytest

from vitalspark.llm.main_text import decode, features_of, fit, labelled_pages, main_texts, train
from vitalspark.llm.page_blocks import blocks_of
from vitalspark.llm.page_layouts import labelled_page

# Web pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Bees</title><style>p{margin:0}</style></head><body class="has-sidebar">
<div id="topNav" class="menu"><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></div><!-- <p>old</p> -->
<div class="post-content"><h1>Bees &amp; flowers</h1><p>Bees<b>wax</b> is
 sold<br>by&nbsp;weight.<div class="advert">Buy our honey today.</div><p>Some keep &lt;ten&gt; hives.
<script>var t = "</p><p>no";</script></div><section class="comments"><h3>1 reply</h3><p>I like bees a lot, thank you.</p></section>
<form action="/s"><p>Tell us more.</p><input name=q></form><footer>&copy; 2020 The hive.</footer></body></html>"""
TEXT = "Bees & flowers\nBeeswax is sold by weight.\nSome keep <ten> hives."


@pytest.fixture(scope="module")
def model(spark):
    return train(labelled_pages(spark, 600))


def test_parts_around_an_article_go(spark, model):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<p>Only this line, and no more.</p>"),
            (4, "u", " \n<br><!--"), (5, "u", "<article>" + "<p>Many of them.</p>" * 30_000)]
    pages = spark.createDataFrame([(*r, "x", "x") for r in rows], "page_id long, url string, html string, id string, text string")
    found = [(r.id, r.url, r.text) for r in main_texts(pages.coalesce(1), model).collect()]
    assert found == [(1, "u", TEXT), (1, "u", TEXT), (2, None, ""), (3, "u", ""), (None, "u", "Only this line, and no more."),
                     (4, "u", ""), (5, "u", "\n".join(["Many of them."] * 30_000))]
    assert main_texts(pages.limit(0), model).count() == 0


def test_labels_of_unseen_pages(model):
    blocks = [(label, b.main) for seed in range(10_000, 10_300) for page in [list(blocks_of(labelled_page(seed)))]
              for label, b in zip(decode(model, page), page)]
    assert sum(x == y for x, y in blocks) > 0.98 * len(blocks)


def test_decoding_finds_the_best_of_all_label_sequences(model):
    page = list(blocks_of(labelled_page(7)))[:10]

    def score(labels):
        own = sum(model.features.get(f, 0) for b, main in zip(page, labels) if main for f in features_of(b))
        return own + model.start * labels[0] + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

    every = [[bool(n >> i & 1) for i in range(len(page))] for n in range(1 << len(page))]
    assert decode(model, page) == max(every, key=score)


def test_no_pages_teach_nothing():
    assert decode(fit([]), list(blocks_of("<p>x"))) == [False]
    assert decode(fit([([], [])]), []) == []


@pytest.mark.parametrize("html", ["<a b='", "<div class=q>", "<!--", "<script>", "<a =", "x<li>", "&amp", "</p>x<p>", "<i>"])
def test_long_broken_markup_is_read_in_time(html):
    assert sum(len(b.text) for b in blocks_of(html * 100_000)) <= 600_000
