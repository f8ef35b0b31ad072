import random

import numpy as np
from pyspark.sql import functions as F

from stationlab.llm import main_text, quality
from stationlab.llm.page_layouts import example_page
from stationlab.llm.page_tree import read_page


def test_quality_on_held_out_texts(spark, words):
    # Texts made up for the test; poor ones have marks after their words.
    rng = random.Random(3)
    rows = []
    for i in range(900):
        good = rng.random() < 0.7
        mark = "" if good else rng.choice(("!!", "***", "$$"))
        rows.append((i, " ".join(w + mark for w in rng.choices(words, k=rng.randint(2, 200))), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"), updates=200)
    judged = quality.scores(table, network).where(quality.held_out(F.col("doc_id")))
    right = judged.where((F.col("score") >= 0.5).cast("int") == F.col("quality"))
    assert judged.count() > 200 and right.count() > 0.97 * judged.count()
    assert quality.drop_poor(table, network).columns == table.columns


def test_scores_cover_whole_texts_and_odd_rows(docs, empty):
    network = quality.ByteNetwork()
    rows = quality.scores(docs, network).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.scores(empty, network).count() == 0
    untrained = quality.train(empty, empty.selectExpr("doc_id", "1 AS quality"))
    assert 0 <= untrained.score([b""])[0] <= 1
    text = bytes(range(1, 256)) * 5
    cut = quality.chunks(text)
    runs = {bytes(c[i : i + quality.WIDTH]) for c in cut for i in range(quality.STEP)}
    assert {text[i : i + quality.WIDTH] for i in range(len(text) - quality.WIDTH + 1)} <= runs


def test_gradients_match_differences():
    network = quality.ByteNetwork(1)
    rng = np.random.default_rng(1)
    rows, sizes, labels = rng.integers(0, 256, (5, quality.CHUNK)), np.array([2, 3]), np.array([0.0, 1.0])
    network.learning = True

    def loss():
        p = network.combine(network.respond(rows)[0], np.cumsum(sizes) - sizes, sizes)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    gradients = network._gradients(rows, sizes, labels)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weight.shape)
        kept, step = weight[at], 1e-2
        weight[at] = kept + step
        up = loss()
        weight[at] = kept - step
        down = loss()
        weight[at] = kept
        assert np.isclose((up - down) / (2 * step), gradients[name][at], rtol=0.1, atol=1e-4), name


def test_main_text_of_unseen_layouts():
    model, rng, right = main_text.train(), random.Random(11), 0
    for _ in range(100):
        source, unwanted = example_page(rng)
        article = source
        for a, b in reversed(unwanted):
            article = article[:a] + article[b:]
        right += main_text.extract([source], model)[0] == "\n".join(t for _, t in read_page(article).blocks)
    assert right >= 75


# Pages made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav><article><h1>A &amp; B</h1>
<p><b>First  part,
with a break.<br><p>Second&nbsp;part &lt;here&gt;, which goes on for a while. It has sentences.</p></article>
<footer>&copy; example</footer>"""


def test_main_text_of_one_page(spark):
    rows = [(1, PAGE, "x"), (2, None, "y"), (3, "", "z"), (4, "no markup &amp; no tags", "w"), (5, "<p", None), (1, PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = main_text.main_texts(pages).collect()
    want = "A & B\nFirst part, with a break.\nSecond part <here>, which goes on for a while. It has sentences."
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, want), (1, want), (2, ""), (3, ""), (4, "no markup & no tags"), (5, ""),
    ]
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_text_without_an_element_is_judged_like_any_other():
    model = main_text.train()
    one = "The river rose again in spring, and the mill stood still. Nobody had seen so much water since the flood."
    two = "In summer it fell, as it always does, and the wheel turned. The miller wrote down every day of it, year by year."
    menu = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul>'
    for source, want in (
        (f"<body>{one}<hr>{two}</body>", [one, two]),
        (f"<body><h1>The old mill</h1>{one}</body>", ["The old mill", one]),
        (f"<body><p>{one}</p>{two}</body>", [one, two]),
        (f"<body>{menu}{one}<hr>{two}<p>{one}</p></body>", [one, two, one]),
        (f'<body><a href="/">Home</a> <a href="/b">News</a> <a href="/c">Map</a><hr>{one}<p>{two}', [one, two]),
    ):
        assert main_text.extract([source], model) == ["\n".join(want)]


def test_a_headline_in_the_header_of_an_article_stays():
    text = "The river rose again in spring, and the mill stood still. Nobody had seen so much water since the flood."
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    article = f"<article><header><h1>The mill</h1></header><p>{text}</p></article>"
    source = f"<body>{menu}{article}<footer><p>Example</p></footer></body>"
    assert main_text.extract([source], main_text.train()) == [f"The mill\n{text}"]


def test_links_inside_an_article_stay():
    text = "The river rose again in spring, and the mill stood still. Nobody had seen so much water since the flood."
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    names = ["The flood of 1910", "Mills on the river", "A map"]
    links = "<ul>" + "".join(f'<li><a href="/x">{n}</a></li>' for n in names) + "</ul>"
    model = main_text.train()
    for article, want in (
        (f"<article><h1>The mill</h1><p>{text}</p>{links}<p>{text}</p></article>", ["The mill", text, *names, text]),
        (f"<main><p>{text}</p><h2>Sources</h2>{links}</main>", [text, "Sources", *names]),
        (f'<article><p>{text}</p><div class="related"><h2>More</h2>{links}</div></article>', [text]),
    ):
        source = f"<body>{menu}{article}<footer><p>Example</p></footer></body>"
        assert main_text.extract([source], model)[0].split("\n") == want
