"""Main text of made-up pages in layouts that the model was not trained on."""

from __future__ import annotations

import itertools
import random

from quarry.llm.labelled_pages import labelled_pages
from quarry.llm.main_text import PageModel, extract_main_text, main_text, parse_page

LONG = "The harbour was quiet that morning and the boats lay still while the town slowly woke up. " * 3


def test_marginals_equal_a_sum_over_all_labels():
    model = PageModel(labelled_pages())
    tree = parse_page("<body><nav><a href=x>one two</a></nav><div class=post><p>" + LONG + "<p>short</div><footer>end</footer>")
    n, weight, total = len(tree.parents), 0.0, [0.0] * len(tree.parents)
    for labels in itertools.product((0, 1), repeat=n - 1):
        y, w = (0, *labels), 1.0
        for node in range(1, n):
            w *= model.links[tree.seen[tree.parents[node]][1]][y[tree.parents[node]]][y[node]]
            for f in tree.seen[node]:
                w *= model.potentials.get(f, (1, 1))[y[node]]
        weight += w
        total = [t + w * label for t, label in zip(total, y)]
    assert all(abs(t / weight - m) < 1e-9 for t, m in zip(total, model.marginals(tree)))


def test_other_layouts():
    model = PageModel(labelled_pages())
    pages = {
        "<div class='site-header'><a href=/>Home</a></div><div class=article-text><h1>Big news</h1><p>" + LONG + "</p><p>Yes.</p><p>A &lt; B&nbsp;&amp; C</p></div>"
        "<div class='comments-area'><p>" + LONG + "</p></div>": f"Big news {LONG}Yes. A < B & C",
        "<html><head><title>T</title></head><body><nav><ul><li><a href=a>x</a><li><a href=b>y</a></ul></nav><main><h2>On\n boats</h2>" + LONG +
        "<script>if (a<b) '</p>'</script><p>Last <b>wo</b>rds<br>here</main><aside><p>" + LONG + "</aside><div id=cookie-consent><p>We use cookies on this site today.</div>":
            f"On boats {LONG}Last words here",
    }
    for html, text in pages.items():
        assert main_text(html, model) == text


def test_junk_inside_the_article():
    model = PageModel(labelled_pages())
    long, short = "Please read these terms of the site with care before you go on to the next part. " * 5, "Sign up for more of this today."
    shapes = ["<p class='notice'>{}</p>", "<div class='advert'>{}</div>", "<div class='advert'><p>{}</p><p>More here.</p></div>", "<aside>{}</aside>",
              "<aside><h4>More</h4><p>{0}</p></aside>", "<div class='comments'><p>{0}</p><p>{0}</p></div>", "<footer><p>{}</p></footer>", "<form><p>{}</p></form>",
              "<section id='comments'><h3>Comments</h3><div class='comment'><p>{0}</p></div><div class='comment'><p>{0}</p></div></section>"]
    for junk, article in itertools.product([s.format(t) for s in shapes for t in (long, short)], ["<article>{}</article>", "<div class='post'>{}</div>"]):
        for body in (f"<h1>Big news</h1><p>{LONG}</p>{junk}<p>{LONG}</p><p>Yes.</p>", f"<h1>Big news</h1><p>{LONG}</p><p>{LONG}</p><p>Yes.</p>{junk}"):
            assert main_text(f"<body>{article.format(body)}</body>", model) == f"Big news {LONG}{LONG}Yes.", junk[:60]
    for header in (f"<header><h1>Big news</h1><p>{short}</p></header>", f"<header><p>{long}</p></header><h1>Big news</h1>"):
        assert main_text(f"<article>{header}<p>{LONG}</p></article>", model) == f"Big news {LONG}".strip()


def test_text_after_empty_drawings_and_custom_elements():
    model = PageModel(labelled_pages())
    for tag in ("<svg class='i'/>", "<svg/>", "<svg-icon></svg-icon>", "<button-bar>", "<svg a='/>'><text>no</text></svg>", "<button>no</button>"):
        assert main_text(f"<article><p>{LONG}{tag}</p><p>{LONG}</p></article>", model) == f"{LONG}{LONG}".strip(), tag


def test_odd_pages(spark):
    rng = random.Random(3)
    odd = [None, "", "no markup at all", "<", "<p", "</p></div>", "<div>" * 20000, "</div>" * 20000, "<!--" * 9000, "<a " + "'" * 9001, "<p>" + "x " * 200000]
    odd += ["".join(rng.choices(["<p>", "</p>", "<div class='x'>", "</div>", "<b", ">", "&amp", "a ", "<!--", "'", "\""], k=60)) for _ in range(300)]
    df = spark.createDataFrame([(i, h, "old") for i, h in enumerate(odd)] * 2, "page_id long, html string, text string")
    got = extract_main_text(df).collect()
    assert len(got) == 2 * len(odd) and all(r.text is not None for r in got) and not got[0].text
    assert extract_main_text(df.limit(0)).count() == 0
