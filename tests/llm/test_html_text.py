import random
import time

from orgledger.llm.html_text import extract_main_text, main_text

PARAGRAPH = "A paragraph of the story that is long enough to stand out among short lines."

# Pages made up for the tests.
FURNITURE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p > b</style></head><body class="with-sidebar">
<header><h1>The site</h1></header><nav><a href="/">Home</a></nav><div class="top-menu"><a>News</a> <a>Sport</a></div>
<div id="cookie-notice">{PARAGRAPH}</div>
{{}}
<div class="sidebar"><p>{PARAGRAPH}</p></div><form><p>{PARAGRAPH}</p><select><option>A<option>B</select></form>
<section id="comments"><article class="comment"><p>{PARAGRAPH}</p></article></section>
<script>document.write("<p>{PARAGRAPH}</p>")</script><footer>&copy; {PARAGRAPH}</footer></body></html>"""


def test_article_without_furniture():
    story = f"<article><header><h1>Title</h1></header><p>{PARAGRAPH}<p>No.<div class='ad'>{PARAGRAPH}</div><ul><li>one<li>t<b>w</b>o</ul></article>"
    assert main_text(FURNITURE.format(story)) == f"Title\n\n{PARAGRAPH}\n\nNo.\n\none\n\ntwo"


def test_plain_divisions():
    story = f"<div class='page'><h2>Title</h2><div>{PARAGRAPH}<br>{PARAGRAPH}<p>Short.</p></div></div>"
    assert main_text(FURNITURE.format(story)) == f"Title\n\n{PARAGRAPH} {PARAGRAPH}\n\nShort."


def test_short_cells_and_sections_of_the_main_text():
    long = "Many words. " * 25
    cells = "".join(f"<tr><td>a{i:03}</td><td>b{i:03}</td></tr>" for i in range(20))
    more = "<section><h2>Steps</h2><ul><li>one<li>two</ul></section><div>Short.</div>"
    words = main_text(f"<body><div><a>Home</a></div><div>{f'<p>{long}</p>' * 10}<table>{cells}</table>{more}</div></body>").split("\n\n")
    assert words == [long.strip()] * 10 + [f"{c}{i:03}" for i in range(20) for c in "ab"] + ["Steps", "one", "two", "Short."]
    parts = f"<section>{f'<p>{long}</p>' * 10}</section><section><p>Short.</p><p>End.</p></section>"
    assert main_text(f"<body><div>{parts}</div></body>").endswith("\n\nShort.\n\nEnd.")


def test_names_made_from_titles():
    parts = f'<h2 id="login">Login</h2><p class="share-price">Up.</p><section id="related-work"><h3>Related work</h3><p>{PARAGRAPH}</p></section>'
    story = f"<p>{PARAGRAPH}</p>{parts}<section id='discussion'><p>End.</p></section><div class='comments'>{PARAGRAPH}</div>"
    expected = f"{PARAGRAPH}\n\nLogin\n\nUp.\n\nRelated work\n\n{PARAGRAPH}\n\nEnd."
    assert main_text(FURNITURE.format(f"<article>{story}</article>")) == expected
    assert main_text(f"<div><h2 id='login'>Login</h2><p class='share-price'>{PARAGRAPH}</p></div>") == f"Login\n\n{PARAGRAPH}"


def test_much_text_outweighs_a_name():
    widgets = "".join(f"<div class='text-box widget'>{f'<p>{PARAGRAPH}</p>' * 8}</div>" for _ in range(3))
    assert main_text(f"<body><div class='share'>Share this</div>{widgets}</body>") == "\n\n".join([PARAGRAPH] * 24)
    articles = f"<div class='widget'><article>{f'<p>{PARAGRAPH}</p>' * 8}</article></div>" * 2
    assert main_text(f"<body>{articles}</body>") == "\n\n".join([PARAGRAPH] * 16)


def test_forms_around_text():
    controls = "<label>Name</label><input name='q'><select><option>A</select><button>Go</button>"
    for story in (f"<article><p>{PARAGRAPH}</p></article>", f"<div><p>{PARAGRAPH}</p></div>"):
        assert main_text(f"<body><form id='aspnetForm'><nav>Home</nav>{controls}{story}<footer>End</footer></form></body>") == PARAGRAPH
    assert main_text("<body><form><table><tr><td>a1<td>b1<tr><td>a2<td>b2</table></form></body>") == "a1\n\nb1\n\na2\n\nb2"
    quiz = f"<article><p>{PARAGRAPH}</p><form>{f'<p>{PARAGRAPH}</p>' * 3}{controls}</form><form><p>Sign up.</p>{controls}</form></article>"
    assert main_text(quiz) == "\n\n".join([PARAGRAPH] * 4)


def test_references_and_white_space():
    assert main_text("<p> caf&eacute;&nbsp;&#233;\n\t &lt;b&gt; &amp;amp; </p>") == "café é <b> &amp;"


def test_broken_markup():
    assert main_text(f"<article><p><b>Title<br><p>{PARAGRAPH}</i></p></article><footer>end") == f"Title\n\n{PARAGRAPH}"
    assert main_text("no markup at all") == "no markup at all"


def test_pages_without_text(spark):
    rows = [(1, None), (2, ""), (3, "<nav>menu</nav>"), (4, "<p>text</p>" * 3), (5, "<div><a>only</a> <a>links</a></div>")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    assert [r[0] for r in df.select(extract_main_text(df.html)).collect()] == ["", "", "", "text\n\ntext\n\ntext", ""]
    assert df.limit(0).select(extract_main_text(df.html)).collect() == []


def test_a_very_long_page():
    assert main_text("<article>" + f"<p>{PARAGRAPH}</p>" * 20_000).count("\n\n") == 19_999
    assert main_text("<div>" * 5000 + PARAGRAPH) == PARAGRAPH


def test_pieces_of_a_line_named_like_furniture():
    code = "<pre><code>x = 1 <span class='token comment'># add one</span>\n<span class='hljs-comment'># so</span></code></pre>"
    story = f"<article><p>{PARAGRAPH} <math><mi>x</mi><mo>+</mo><mn>1</mn></math> <span class='ad'>Buy</span></p>{code}</article>"
    assert main_text(FURNITURE.format(story)) == f"{PARAGRAPH} x+1\n\nx = 1 # add one # so"


def test_furniture_inside_and_right_before_an_article():
    inside = [f"<div class='{name}'><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>" for name in ("sidebar", "newsletter", "share", "related")]
    form = f"<form><p>{PARAGRAPH} {PARAGRAPH} {PARAGRAPH}</p><input></form>"
    text = f"<p>{PARAGRAPH}</p>" * 12
    page = f"<body><div>The site</div><div>News and more for all who read</div><article><h1>Title</h1>{text}{''.join(inside)}{form}{text}</article></body>"
    assert main_text(page) == "\n\n".join(["Title"] + [PARAGRAPH] * 24)


def test_stray_end_tags_take_linear_time():
    start = time.process_time()
    assert main_text(f"<article><p>{PARAGRAPH}" + "<i></x>" * 100_000 + "</article>") == PARAGRAPH
    assert time.process_time() - start < 20


def test_nested_pages_with_known_text():
    """Pages made up of known text and furniture, nested at random."""
    draw = random.Random(4)

    def words(n):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(n))

    def furniture():
        text = words(draw.randrange(1, 30))
        return draw.choice(("<nav><a>{}</a></nav>", "<aside>{}</aside>", "<div class='ad'>{}</div>", "<form>{}<input></form>", "<div class='cookie-notice'>{}</div>", "<script>{}</script>", "<footer>{}</footer>")).format(text)

    def content(depth, known):
        html = ""
        for _ in range(draw.randrange(2, 6)):
            kind = draw.randrange(5)
            if kind == 0 and depth:
                html += draw.choice(("<div>{}</div>", "<section>{}</section>", "<blockquote>{}</blockquote>")).format(content(depth - 1, known))
            elif kind == 1:
                html += furniture()
            elif kind == 2:
                items = [words(2) for _ in range(3)]
                known += items
                html += "<ul>" + "".join(f"<li>{i}" for i in items) + "</ul>"
            else:
                known.append(words(draw.randrange(15, 60)))
                html += f"<p>{known[-1]}" + draw.choice(("", "</p>"))
        return html

    for _ in range(200):
        known = [words(40)]
        story = f"<article><p>{known[0]}</p>{content(3, known)}</article>"
        for _ in range(draw.randrange(3)):
            story = draw.choice(("<div>{}</div>", "<main>{}</main>", "<form>{}</form>", "<div class='page'><div>{}</div></div>")).format(story)
        page = f"<html><body><header>{words(5)}</header>{furniture()}{story}{furniture()}{furniture()}</body></html>"
        assert main_text(page) == "\n\n".join(known), page
