"""Tests for HTML main text extraction. All sites and pages, including malformed ones, are synthetic."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm.alignment import lcs_positions
from kerbflow.llm.extraction import extract_main_text
from kerbflow.llm.html_lines import Role, extract_lines
from tests.llm.corpus import documents, prose

SCHEMA = "page_id BIGINT, url STRING, html STRING"
SEQUENCES = st.lists(st.integers(0, 4), max_size=20)
MARKUP_FRAGMENTS = [
    *'<>&x9 "=',
    "</",
    "<p",
    "<![",
    "<!--",
    "-->",
    "<script>",
    "&#",
    "<a ",
    "<li>",
    "<?",
]


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><p>a &amp;lt; b&#33;&nbsp;\n c",
            "a &lt; b! c",
        ),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<!-- not this --></p>AT&T",
            "unbroken line next AT&T",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f",
            "text",
        ),
        (
            "<div>out</div><article><header><h1>title</h1></header><p>in</p><footer>tags</footer></article>",
            "title in",
        ),
        (
            "<main><p>in</p><div id='userComments'><article>reply</article></div></main><p>out",
            "in",
        ),
        (
            "<body class='sidebar'><div class='has-sidebar shadow'>in</div><p class='cookie-notice'>out<p>in",
            "in in",
        ),
        ("<form><div class='sidebar-wrap'><main>in</main></div></form>", "in"),
        (
            "<p>one <span class='ad'>buy</span> two<span hidden>no</span><button><div>no</div></button>",
            "one two",
        ),
        ("<ul><li><a href='/'>Home</a><li>see <a href='/'>this</a></ul>", "see this"),
        (
            "<article><pre>x <span class='comment'># why</span></pre></article>",
            "x # why",
        ),
        ("<![odd[ section ]]>text<a href='cut", "text"),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="endless reference"),
    ],
)
def test_detects_boilerplate_from_markup_alone(html, expected):
    assert (
        " ".join(text for text, role in extract_lines(html) if role != Role.FURNITURE)
        == expected
    )


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_non_empty_trimmed_lines(html):
    assert all(
        text and text == " ".join(text.split()) for text, _ in extract_lines(html)
    )


def page(site: str, *paragraphs: str) -> str:
    """Build a page whose template boilerplate cannot be detected from markup alone."""
    return "".join(
        f"<div>{line}</div>"
        for line in (f"Welcome to {site}", *paragraphs, f"{site} thanks you")
    )


def collect_extracted_texts(spark, rows) -> Counter:
    extracted_df = extract_main_text(
        documents(spark, [row[:3] for row in rows], SCHEMA)
    )
    return Counter(map(tuple, extracted_df.select("page_id", "url", "text").collect()))


def expected_texts(rows) -> Counter:
    return Counter((page_id, url, text) for page_id, url, _, text in rows)


def test_removes_unmarked_boilerplate_when_host_spans_many_partitions(either_path):
    """Each section has two pages and its own template, so detection requires comparing with the nearest URL."""
    rows = [
        (
            n,
            f"https://{'BIG' if n % 2 else 'big'}.example/s{n // 2:03}/{n}#top",
            page(f"s{n // 2}", prose(n)),
            prose(n),
        )
        for n in range(600)
    ]
    assert collect_extracted_texts(either_path, rows) == expected_texts(rows)


def test_handles_duplicates_shared_quotes_single_page_hosts_and_edge_cases(spark):
    article = prose("article")
    quote_template = (
        "<article><p>{}</p><p>A quote.</p><div>Tell a friend</div></article>"
    )
    single_page_text = "Welcome to a alone a thanks you"
    lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, "http://a.example/1", page("a", article), article),
        (1, "http://a.example/1", page("a", article), article),
        (2, "http://a.example/1?ref=feed", page("a", article), article),
        (3, "http://a.example/0", page("a", prose(0)), prose(0)),
        (None, "http://a.example/2", page("a", *lines), " ".join(lines)),
        (5, "http://other.example/1", page("a", "alone"), single_page_text),
        (6, None, page("a", "alone"), single_page_text),
        (7, "no address", page("a", "alone"), single_page_text),
        (
            8,
            "http://q.example/1",
            quote_template.format("First story."),
            "First story. A quote.",
        ),
        (
            9,
            "http://q.example/2",
            quote_template.format("Second story."),
            "Second story. A quote.",
        ),
        (10, "http://empty.example/1", None, ""),
        (11, "http://empty.example/2", "", ""),
    ]
    assert collect_extracted_texts(spark, rows) == expected_texts(rows)
