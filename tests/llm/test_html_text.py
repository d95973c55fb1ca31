"""Main text of made-up pages, and of the corpus pages against their article element."""

import os
import re
import time
from html import unescape

import pyarrow.parquet as pq

import pytest

from yardbook.llm.html_text import LABELLED_PAGES, extract_text, fit, learn_layout, page_texts, parse

# Made-up pages of layouts that the tables lack.
UNTAGGED = """<div class="top-nav"><a>Home</a></div><div class="cookie-banner">We keep data</div><div class="post"><h1>Cats &amp; dogs</h1>
<p>One  <b>bold</b>
 word &copy <p>Two<script>if (a < b) "</p>"</script></div><div id="comments"><p>Nice post, thank you.</p></div>"""


# Made-up pages of layouts that nothing is learned from, each with its main text.
HELD_OUT = {
    "frame named for its sidebar": (
        """<body><div id='content' class='with-sidebar'><h1>Tides</h1><p>The sea rises twice a day on this coast.</p><p>Spring tides are
        higher.</p></div><div class='sidebar'><a>Boats</a></div></body>""",
        "Tides\nThe sea rises twice a day on this coast.\nSpring tides are higher.",
    ),
    "article that has comments": (
        """<body><nav><a>Home</a></nav><article class='post has-comments'><h1>Bread</h1><p>Knead it for ten minutes, then let it rest.</p></article>
        <div id='comments'><p>Mine came out flat.</p></div></body>""",
        "Bread\nKnead it for ten minutes, then let it rest.",
    ),
    "readers' discussion": (
        """<body><div class='story'><h1>Port strike</h1><p>Ships wait outside the harbour for a third day.</p><p>Talks go on tonight.</p></div>
        <div class='discussion'><p>They should be paid more.</p><p>I disagree.</p></div></body>""",
        "Port strike\nShips wait outside the harbour for a third day.\nTalks go on tonight.",
    ),
    "chapter called discussion": (
        """<body><article><h1>Bees in towns</h1><p>We counted hives on forty roofs.</p><section id='discussion'><h2>Discussion</h2><p>Gardens feed
        them longer than fields do.</p></section></article><footer>Publisher</footer></body>""",
        "Bees in towns\nWe counted hives on forty roofs.\nDiscussion\nGardens feed them longer than fields do.",
    ),
    "form around the page": (
        """<body><form action='/'><div class='nav'><a>A</a> <a>B</a></div><div class='main'><h2>Permit rules</h2><p>Apply two weeks before you build,
        with a plan.</p><p>Sheds are free.</p></div><div class='legal'>Imprint and terms</div></form></body>""",
        "Permit rules\nApply two weeks before you build, with a plan.\nSheds are free.",
    ),
    "names in one word": (
        """<body><div id='topNav'><a>Home</a><a>Blog</a></div><div id='mainContent'><h1>Maps</h1><p>North is up on most of them, though not on
        all.</p></div><div id='pageFooter'>Made by us</div></body>""",
        "Maps\nNorth is up on most of them, though not on all.",
    ),
    "names that say nothing": (
        """<body><div class='a1'><a>Cars</a><a>Bikes</a><a>Vans</a></div><div class='b7'><h1>Chain care</h1><p>Wipe it after each wet ride and oil every
        link.</p><p>Replace it when it has stretched.</p></div><div class='q'><a>About</a> <a>Mail</a></div></body>""",
        "Chain care\nWipe it after each wet ride and oil every link.\nReplace it when it has stretched.",
    ),
    "article in a list of wrappers": (
        """<body class='has-sidebar'><div id='wrap'><div id='inner'><main id='main'><article class='entry'><h1>Owls</h1><p>They hunt by ear, even under
        snow.</p><div class='share-buttons'><a>Send</a></div></article></main><aside><p>Also read: bats</p></aside></div></div></body>""",
        "Owls\nThey hunt by ear, even under snow.",
    ),
    "longer comments than text": (
        """<body><header><a>Site</a></header><article class='post'><p>Shop closed today.</p></article><section class='comments'><article class='comment'>
        <p>What a pity, I came all the way from the other end of town to buy a lamp.</p></article><article class='comment'><p>Same here, and it
        rained the whole way back, so thank you very much indeed.</p></article></section></body>""",
        "Shop closed today.",
    ),
    "notice before the text": (
        """<body><div class='consent-overlay'><p>We and our partners store data on your device. Agree?</p></div><div class='article-body'><p>The museum
        shows clocks from five centuries.</p><p>Entry is free on Sundays.</p></div></body>""",
        "The museum shows clocks from five centuries.\nEntry is free on Sundays.",
    ),
    "table layout": (
        """<body><table><tr><td class='menu'><a>Index</a><br><a>Links</a></td><td class='text'><p>This page is about steam engines of the valley line.
        </p><p>Two still run.</p></td></tr></table></body>""",
        "This page is about steam engines of the valley line.\nTwo still run.",
    ),
    "list in the text": (
        """<body><nav><ul><li><a>Top</a></li></ul></nav><div class='post'><h1>Packing list</h1><ul><li>A warm hat</li><li>Dry socks</li></ul><p>Leave the
        rest at home.</p></div><footer><ul><li><a>Terms</a></li></ul></footer></body>""",
        "Packing list\nA warm hat\nDry socks\nLeave the rest at home.",
    ),
}


@pytest.fixture(scope="module", params=["labelled pages only", "simple pages", "pages of the corpus"])
def model(request, data_root):
    if request.param == "pages of the corpus":
        pages = pq.read_table(os.path.join(data_root, "sf0.01", "pages.parquet")).column("html").to_pylist()
        return fit([page for page in pages if page])
    simple = [f"<nav><a>{i}</a></nav><article><h1>Title</h1><p>Words {i}.</p></article><footer>end</footer>" for i in range(100)]
    return fit(simple if request.param == "simple pages" else [])


@pytest.mark.parametrize("layout", HELD_OUT)
def test_layouts_not_learned_from(model, layout):
    page, text = HELD_OUT[layout]
    assert model.extract(page) == text


def test_lines_are_blocks():
    model = fit([])
    pieces = ["<picture><source srcset=x><img src=y></picture>", "<ruby>a<rt>b</rt></ruby>", "<my-icon>c</my-icon>", "<wbr>", "<!-->", "<!--->", "<!-- x --!>"]
    for piece in pieces:
        text = re.sub("<!--.*?>|<[^>]*>", "", piece)
        page = f"<article><p>One line {piece} of words.</p><p>Another one.</p></article>"
        assert model.extract(page) == " ".join(f"One line {text} of words.".split()) + "\nAnother one.", piece


def test_stray_end_tags_take_linear_time():
    page = "<div>" * 200_000 + "words" + "</section>" * 200_000
    started = time.monotonic()
    parse(page)
    assert time.monotonic() - started < 20


def test_pages_match_their_articles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.page_id: r for r in page_texts(spark, folder).collect()}
    pages = pq.read_table(os.path.join(folder, "pages.parquet")).to_pylist()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)</article>", page["html"], re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1|br)>", article)]
        text = "\n".join(x for x in blocks if x)
        assert (got[page["page_id"]].text, got[page["page_id"]].n_chars) == (text, len(text))


def test_layouts_without_telling_tags():
    model = fit([f"<nav><a>{i}</a></nav><article><h1>Title</h1><p>Words {i}.</p></article><footer>end</footer>" for i in range(30)])
    assert model.extract(UNTAGGED) == "Cats & dogs\nOne bold word ©\nTwo"
    texts = [model.extract(page) for page in LABELLED_PAGES]
    assert all(texts)
    assert not any(word in " ".join(texts) for word in ("Related", "liked", "Copyright", "agree", "Buy", "Imprint"))


def test_text_after_icons_and_custom_elements():
    model = fit([])
    names = "script style noscript template textarea title iframe svg select".split()
    icons = ["<svg/>", '<svg class="icon" />', "<SVG aria-label='a > b'/>", "<svg><path d='M0 0'/></svg>"]
    for tag in [*icons, *(f"<{name}-box></{name}-box>" for name in names), *(f"<{name} id=x>no</{name}>" for name in names)]:
        page = f"<article><p>Words before.</p>{tag}<p>Words after, at the end.</p></article>"
        assert model.extract(page) == "Words before.\nWords after, at the end.", tag


def test_odd_pages(spark):
    # Made-up broken markup; none of it may fail or take long.
    odd = [None, "", "  ", "no tags", "<", "<p", "<!-- open", "<script>x", "</p></div>", "<a href='" * 20000, "<div>" * 3000 + "x", "&#0; &bad; &am"]
    rows = [(i, None, page, "clash") for i, page in enumerate(odd)] + [(None, "u", "<article><p>a</p></article>", "")] * 2
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(df, learn_layout(df)).collect()
    assert len(got) == len(rows)
    assert [r.text for r in got if r.page_id is None] == ["a", "a"]
    assert all(r.text == "" and r.n_chars == 0 for r in got if r.page_id in (0, 1, 2))
    assert extract_text(df.limit(0), learn_layout(df.limit(0))).collect() == []
