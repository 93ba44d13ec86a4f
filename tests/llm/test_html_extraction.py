"""Tests for HTML main text extraction. All pages, hosts and reader comments are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from bylines.llm.html_extraction import extract_main_text, vote_on_paths
from tests.llm.corpus import prose, with_clashing_columns
from tests.support.comparison import to_sorted_tuples

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{noise}</p></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{noise}</aside><footer>{noise}</footer>
        <article><p>{long}</p></article></article></main><form><p>{noise}</p></form>""",
    "named": """<div class="page has-sidebar"><div id="cookieBanner"><p>{notice}</p></div>
        <div class="post post-{number}"><h1 class="title">{title}</h1><div class="entry-content">
        {body}<div class="ad-slot">{noise}</div></div></div><div class="sidebar"><p>{long}</p></div>
        <div id="comments"><div class="content"><p>{long}</p></div></div></div>""",
    "wrapped": """<form id="all"><div class="layout-sidebar-left"><div>{menu}</div><div class="c">
        <h1>{title}</h1>{body}<div><h3>More</h3>{menu}</div></div></div></form>""",
    "nameless": """<div class="qa">{menu}</div><div class="qb"><p>{notice}</p><p>{notice}</p></div>
        <div class="qc"><h1>{title}</h1>{body}<div class="qd">Try our app today.</div></div>
        <div class="qe"><div><b>Ann</b><p>{noise}</p></div>
        <div><b>Bo</b><p>{noise}</p></div></div>""",
    "machine-made": """<title>{title} | Site</title><div class="x1"><h1>Site</h1></div>
        <div class="x2"><div class="x3"><p>{noise}</p></div><div class="x4ad"><h2>{title}</h2>{body}
        <div>Advertisement<br>{noise}</div></div><div class="x5"><ol><li>{noise} {noise}</ol></div>
        <div class="x6"><h3>1 Comment</h3><p>{long}</p></div></div>""",
    "split": """<title>{title}</title><div id="top">{menu}</div><div id="story-{number}"><header>
        <h1>{title}</h1></header><div class="part">{opening}</div><div class="promo">{long}</div>
        <div class="part">{rest}</div></div><div id="end"><p>{noise}</p></div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<p>{noise}<td><h1>{title}</h1>{body}
        <tr><td>{noise}</table>""",
}


def make_pages_df(spark, rows: list[tuple]):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def test_extracts_article_from_every_layout(spark):
    rng, rows, expected = random.Random(0), [], []

    def make_sentence(length: int) -> str:
        return " ".join(prose(rng, length))

    notice = make_sentence(200)
    menu = (
        "<ul>" + "".join(f'<li><a href="/{w}">{w}</a>' for w in prose(rng, 9)) + "</ul>"
    )
    for page_id in range(12 * len(LAYOUTS)):
        host, layout = list(LAYOUTS.items())[page_id % len(LAYOUTS)]
        title, paragraphs = make_sentence(5), [
            make_sentence(25) for _ in range(rng.randint(1, 5))
        ]
        first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
        content = {
            "opening": first,
            "rest": "".join(rest),
            "body": "".join([first, *rest]),
        }
        boilerplate = {
            "menu": menu,
            "notice": notice,
            "noise": make_sentence(12),
            "long": make_sentence(300),
        }
        html = layout.format(title=title, number=page_id, **content, **boilerplate)
        rows.append((page_id, f"https://{host}.example/{page_id}", html))
        expected.append((page_id, "\n".join([title, *paragraphs])))
    assert (
        to_sorted_tuples(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_boilerplate_like_sections_and_links_in_article_unless_repeated_on_host(
    spark, tag
):
    rng, rows, expected = random.Random(3), [], []
    for page_id in range(12):
        title, first_link, second_link, *paragraphs = (
            " ".join(prose(rng, n)) for n in (5, 3, 3, 30, 30, 30, 30)
        )
        comment = f"<div><div>Ann</div><p>{paragraphs[3]}</p></div>"
        html = f"""<{tag} class="story"><h1>{title}</h1><h2 id="side-effects">Side effects</h2>
            <p>{paragraphs[0]}</p><h2 id="search">Binary search</h2>
            <p>The <span class="legal-term">fair</span> rule.</p>
            <section id="discussion"><p>{paragraphs[1]}</p></section>
            <section id="cookies"><h2>Cookies</h2><p>{paragraphs[2]}</p></section>
            <ul><li><a href="/1">{first_link}</a><li><a href="/2">{second_link}</a></ul>
            <ol><li><a href="/">Home</a><li><a href="/all">All stories</a></ol>
            <div class="meta">Posted on day {page_id}</div>
            <div class="discussion">{comment}{comment}</div></{tag}>"""
        rows.append((page_id, f"https://journal.example/{page_id}", html))
        lines = [
            title,
            "Side effects",
            paragraphs[0],
            "Binary search",
            "The fair rule.",
            paragraphs[1],
        ]
        expected.append(
            (
                page_id,
                "\n".join([*lines, "Cookies", paragraphs[2], first_link, second_link]),
            )
        )
    assert (
        to_sorted_tuples(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )


def test_container_votes_match_brute_force(spark):
    rng, rows, votes = random.Random(4), [], Counter()
    hosts = {"tied": [{"b": 9, "a": 3}, {"b": 3, "a": 9}]}
    hosts["busy"] = [
        {"story": 8, **dict.fromkeys(prose(rng, 5, "qxz"), 10)} for _ in range(2)
    ]
    hosts["mixed"] = [{name: rng.randint(1, 30) for name in "uvwxyz"} for _ in range(2)]
    for host, layouts in hosts.items():
        for sizes in layouts:
            texts = {
                name: "".join(rng.choices("abcd", k=10 * n))
                for name, n in sizes.items()
            }
            containers = (
                f'<td><div class="{name}"><p>{text}</td>'
                for name, text in texts.items()
            )
            rows.append((0, f"//{host}", "".join(containers)))
            max_size = max(sizes.values())
            votes.update(
                {
                    (host, f"body>td>div.{name}"): n / max_size
                    for name, n in sizes.items()
                }
            )
    expected = sorted(
        (host, -round(n, 4), path) for (host, path), n in votes.items() if n > 1
    )
    result = to_sorted_tuples(
        vote_on_paths(make_pages_df(spark, rows)), "host", "rank", "votes", "path"
    )
    assert [(host, -round(n, 4), path) for host, _, n, path in result] == expected


def test_host_vote_overrides_longest_container_on_outlier_page(spark):
    rng = random.Random(1)

    def make_page(article_length: int, other_length: int) -> str:
        containers = (
            ("x", prose(rng, article_length)),
            ("y", prose(rng, other_length)),
        )
        return "".join(
            f'<div class="{name}"><p>{" ".join(text)}</div>'
            for name, text in containers
        )

    outlier_html = make_page(3, 200)
    rows = [
        (i, f"HTTP://user@Host.example:80/{i}", make_page(80, 10)) for i in range(5)
    ]
    rows += [
        (5, "//host.example?q", outlier_html),
        (6, "http://alone.example", outlier_html),
    ]
    paths = vote_on_paths(make_pages_df(spark, rows))
    assert to_sorted_tuples(paths, "host", "path") == [
        ("alone.example", "body>div.y"),
        ("host.example", "body>div.x"),
    ]
    next_batch = make_pages_df(
        spark, [*rows[5:], (7, "http://host.example", "<main><p>Another layout")]
    )
    result = to_sorted_tuples(extract_main_text(next_batch, paths), "page_id", "path")
    assert result == [(5, "body>div.x"), (6, "body>div.y"), (7, "body>main")]


@pytest.mark.parametrize("layouts", [20, 70])
def test_extracts_article_without_boilerplate_for_host_with_many_layouts(
    spark, layouts
):
    rng = random.Random(2)
    rows = [(0, "//plain.example", "<p>x")]
    expected = [(0, "x")]
    for name in (f"q{word}" for word in prose(rng, layouts, "qxz")):
        for article_length, other_length in [(80, 10)] * 5 + [(20, 200)]:
            article, other = (
                " ".join(prose(rng, length))
                for length in (article_length, other_length)
            )
            html = f"""<div class="{name}"><p>{article}</p><div class="qd">Try our app.</div></div>
                <div class="{name}y"><p>{other}</p></div>"""
            expected.append((len(rows), article))
            rows.append((len(rows), "https://varied.example/", html))
    assert (
        to_sorted_tuples(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )


EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just text": "just text",
    "<nav>only</nav><footer>furniture</footer>": "",
    "<P>a &amp;lt; b&#233;&#x21; &copy\n\t x<b>y</b> </P><p> <p>1 < 2": "a &lt; bé! © xy\n1 < 2",
    "<p>a<script>x = '</p><p>no'</script>b<!-- <p>no -->c<style>p{}</style>": "abc",
    '<p title="a > b">one<br>two<span class="ad">no</span><p hidden>no': "one\ntwo",
    '<p>see <a href="/x">the link</a>.</div></span><ul><li>a<li>b</ul>': "see the link.\na\nb",
    "<p>cut off<a href='": "cut off",
    "<p>kept<script>never closed": "kept",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>long</p>" * 100_000: "\n".join(["long"] * 100_000),
}


@pytest.mark.parametrize("url", ["https://{}.example/", None])
def test_handles_edge_case_markup_and_rows(spark, url):
    rows = [
        (i, url and url.format(i), html) for i, html in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    result = extract_main_text(make_pages_df(spark, [(None, None, "<p>x")] * 2 + rows))
    assert to_sorted_tuples(result, "page_id", "text") == [(None, "x")] * 2 + list(
        enumerate(EXPECTED_TEXT_BY_HTML.values())
    )
