"""Test that extraction keeps main text and removes boilerplate detected by markup or repetition."""

import itertools
from collections import Counter

import pytest

from holdfast.llm.boilerplate import MainTextExtractor
from holdfast.llm.markup import parse_page
from holdfast.llm.unique_runs import HostStats, extract_main_text
from holdfast.operators.frames import create_small_table
from tests.llm.corpora import (
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# All pages are synthetic, and some are deliberately malformed.
SEMANTIC_MARKUP_CASES = {
    "<nav>m</nav><article><h1>T</h1><p><b>a<br><p>b&amp;amp;</article><p>beside": "T a b&amp;",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><p>un<i>broken</i>": "unbroken",
    "<header>h</header><main><p>a\n\t b</p><aside>s</aside></main><footer>f</footer>": "a b",
    "<article><header><h1>T</h1>by me</header><p class=ad>buy<p>a<form>b</form></article>": "T a",
    "<article>a</article><div id=readerComments><article>first!</article></div>": "a",
    "<body class=sidebar><form><div class=has-sidebar><article>a</article>b</div></form>": "a",
    "<div class=cookie-notice>c</div><div class=post-body>&eacute;&#x4e2d;</div>x": "é中",
    "<p hidden>h</p><p style='display: none'>h</p><!-- c --><![odd[ x ]]><p>1 < 2": "1 < 2",
    "<pre><span class=comment># kept</span></pre></div></b><ul><li>a<li>b</ul>": "# kept a b",
    "<div>" * 20_000 + "deep": "deep",
    "<P title='a>b' ID=x/>a<svg/>b<SCRIPT src=x />c<Style>p<q</STYLE >d<!-->e<a href=/>": "a bcde",
    "a<textarea><p>t</textarea>b &lt;p&gt; <3<!-- open <p>c": "a b <p> <3",
    "open" + "<a x='" * 50_000: "open",
    f"&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\ufffd",
    "": "",
}
# Layouts whose main text is {0} {1} {2}, although their markup suggests otherwise.
MISLEADING_MARKUP_TEMPLATES = [
    "<div class=content-sidebar-wrap><main><article>{0}<p>{1}<p>{2}</article></main>{furniture}",
    "<main><div class=content-sidebar-wrap><article>{0}<p>{1}<p>{2}</article>{furniture}</div>",
    "<div class='layout sidebar-left'><div><h1>{0}</h1><p>{1}<p>{2}</div>{furniture}</div>",
    "<div><h1>{0} {1}</h1>{2}</div><div><h3>2 Comments</h3><p>{1} {teaser}<p>{0}</div>{furniture}",
    "<article class='post comments-open'><h1>{0}</h1><p>{1}<p>{2}</article>{furniture}",
    "<form id=aspnetForm><div id=content><p>{0}<p>{1}<p>{2}</div>{furniture}</form>",
    "<main><p>{0}<p>{1}<p>{2}</main><article><h2>More</h2>{teaser}</article>{furniture}",
    "<main><h1>{0}</h1><p>{1}<p>{2}<article><h2>More</h2>{teaser}</article></main>{furniture}",
    "<article><p>{0} <span class=share-price>{1}</span> {2}</article>{furniture}",
    "<article><p>{0}<section id=related-work><h2>{1}</h2><p>{2}</section></article>{furniture}",
    "<header><article><h1>{0}</h1>{1} <b class=ad>{2}</b><p><b class=ad>{teaser}</b>{furniture}",
]


def make_sentence(seed, length=25):
    return " ".join(random_words(seed, length))


def make_unmarked_page(page_number, paragraphs, teasers=3):
    """Build a page whose markup does not distinguish the article from its boilerplate."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>Home</div><div>News</div><div><p>{make_sentence(-1)}</p></div><div>{article}</div>"
        f"<div><p>{make_sentence(-10 - page_number % teasers)}</p></div>"
        f"<div>{make_sentence(-2)} page {page_number}</div>"
    )


def extract(spark, rows, **settings):
    pages_df = create_small_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return MainTextExtractor(**settings).extract(
        with_conflicting_columns(pages_df, "host", "text", "part")
    )


@pytest.mark.parametrize(
    "html", SEMANTIC_MARKUP_CASES, ids=range(len(SEMANTIC_MARKUP_CASES))
)
def test_removes_boilerplate_identified_by_markup(html):
    page = parse_page(html)
    word_counts = [len(block.text.split()) for block in page.blocks]
    assert (
        extract_main_text(
            page, word_counts, [0] * len(word_counts), HostStats(1, sum(word_counts))
        )
        == SEMANTIC_MARKUP_CASES[html]
    )


def test_keeps_articles_with_misleading_markup_on_single_and_multi_page_hosts(spark):
    rows, expected = [], []
    for template_index, template in enumerate(MISLEADING_MARKUP_TEMPLATES):
        for n, host in enumerate(["alone", "brief", *["many"] * 6]):
            seed, length = 1_000 * template_index + 10 * n, 3 if host == "brief" else 40
            parts = [make_sentence(seed + part, length) for part in range(3)]
            boilerplate = f"<div class=sidebar>{make_sentence(seed + 3)}</div><footer>{make_sentence(9)}"
            html = template.format(
                *parts, teaser=make_sentence(seed + 4, 2), furniture=boilerplate
            )
            rows.append((seed, f"//{host}{template_index}", html))
            expected.append((*rows[-1][:2], " ".join(parts)))
    assert_rows_equal(extract(spark, rows), expected)


def test_repetition_overrides_class_names_and_confirms_weak_hints(spark):
    rows, expected = [], []
    for n in range(8):
        article = make_sentence(100 + n, 60)
        sitewide_text = make_sentence(1, 60)
        occasional_text = make_sentence(2 + n // 2)
        for host, html, text in [
            (
                "//classifieds",
                f"<div class=ad>{article}</div><div>{sitewide_text}</div>",
                article,
            ),
            (
                "//empty",
                f"<div class=ad>{sitewide_text}</div><a href=x>next{n}</a>",
                "",
            ),
            (
                "//labels",
                f"<article>{article}<div>Advertisement</div>{n}</article>",
                f"{article} {n}",
            ),
            (
                "//blog",
                f"<article>{article}<p class=share-this>{occasional_text}</article>",
                article,
            ),
        ]:
            rows.append((n, host, html))
            expected.append((n, host, text))
    assert_rows_equal(extract(spark, rows), expected)
    markup_only_rows = extract(spark, rows, min_pages=10**9).collect()
    assert set(map(tuple, markup_only_rows)).isdisjoint(expected)


def reference_repetition(rows, ngram_size=6):
    def tokenize(page):
        for block_index, block in enumerate(page.blocks):
            kind = page.elements[block.element].kind
            yield None, ("open", kind)
            yield from ((block_index, word) for word in block.text.split())
            yield from [(None, ("close", kind))] * max(
                ngram_size - 1 - len(block.text.split()), 1
            )

    def get_ngrams(page):
        tokens = [token for _, token in tokenize(page)]
        return [
            tuple(tokens[pos : pos + ngram_size])
            for pos in range(len(tokens) - ngram_size + 1)
        ]

    parsed = [(page_id, url, parse_page(html)) for page_id, url, html in rows]
    for host in {url for _, url, _ in rows}:
        pages = {page_id: page for page_id, url, page in parsed if url == host}
        distinct_pages = {
            tuple(block.text for block in page.blocks): page for page in pages.values()
        }
        page_counts = Counter(
            ngram for page in distinct_pages.values() for ngram in set(get_ngrams(page))
        )
        for page_id, page in pages.items():
            block_indices, common_threshold = [
                block_index for block_index, _ in tokenize(page)
            ], max(2, 0.75 * len(distinct_pages))
            max_counts, common_boundary_blocks = Counter(), set()
            for pos, count in enumerate(map(page_counts.get, get_ngrams(page))):
                max_counts |= Counter(
                    dict.fromkeys(range(pos, pos + ngram_size), count)
                )
                pairs = itertools.pairwise(block_indices[pos : pos + ngram_size])
                common_boundary_blocks.update(
                    *(
                        pair
                        for pair in pairs
                        if None in pair and count >= common_threshold
                    )
                )
            word_counts, repeated_counts, common_counts = (
                Counter(
                    block_index
                    for pos, block_index in enumerate(block_indices)
                    if max_counts[pos] >= threshold
                )
                for threshold in (0, 2, common_threshold)
            )
            blocks = [
                (
                    block.text,
                    word_counts[n],
                    repeated_counts[n],
                    common_counts[n] * (n in common_boundary_blocks),
                )
                for n, block in enumerate(page.blocks)
            ]
            yield page_id, host, blocks


@pytest.mark.parametrize("settings", [{"waves": 1}, {"part_bytes": 90_000}])
def test_repetition_counts_match_per_host_reference(spark, like_a_cluster, settings):
    def make_page(seed):
        blocks = (
            " ".join(random_words(9 * seed + n, seed % 7 * 4 + n, vocabulary=4))
            for n in range(3)
        )
        return f"<div>{make_sentence(seed % 4 // 3, 5)}</div><p>" + "<p>".join(blocks)

    rows = [
        (n, f"//{'aaabbc'[n % 6]}", make_page(n if n % 5 else 1)) for n in range(120)
    ]
    pages_df = create_small_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    assert_rows_equal(
        MainTextExtractor(**settings).repetition(pages_df), reference_repetition(rows)
    )


def test_spreads_duplicate_pages_across_partitions(spark, like_a_cluster):
    pages_df = create_small_table(
        spark, [(1, "//a", "same")] * 600, "page_id long, url string, html string"
    )
    partitioned_df = MainTextExtractor(part_bytes=100_000)._by_host(
        pages_df, primer=b""
    )
    assert (
        max(
            Counter(
                partitioned_df.selectExpr("spark_partition_id()").collect()
            ).values()
        )
        < 200
    )


@pytest.mark.parametrize("settings", [{}, {"part_bytes": 400_000}])
def test_detects_unmarked_template_by_repetition(spark, like_a_cluster, settings):
    articles = [
        [make_sentence(100 + 2 * n), make_sentence(101 + 2 * n)] for n in range(200)
    ]
    for article in articles[::4]:
        article.append(make_sentence(99))
    articles += [
        articles[1],
        [" ".join(replace_random_words(articles[2][0].split(), 1, 1)), articles[2][1]],
    ]
    urls = [
        f"http{'s' * (n % 2)}://{'Aa'[n % 2]}.example:80/{n}"
        for n in range(len(articles))
    ]
    rows = [
        (n, urls[n], make_unmarked_page(n, article))
        for n, article in enumerate(articles)
    ]
    expected = [(n, urls[n], " ".join(article)) for n, article in enumerate(articles)]
    other_host_row = (999, "http://b.example/", make_sentence(-1))
    assert_rows_equal(
        extract(spark, [*rows, other_host_row], **settings), [*expected, other_host_row]
    )


@pytest.mark.parametrize("settings", [{}, {"part_bytes": 60_000}])
def test_removes_teaser_shared_by_two_pages_regardless_of_partitioning(
    spark, like_a_cluster, settings
):
    articles = [
        [make_sentence(100 + 2 * n), make_sentence(101 + 2 * n)] for n in range(60)
    ]
    rows = [
        (n, "//a", make_unmarked_page(n, article, teasers=30))
        for n, article in enumerate(articles)
    ]
    expected = [(n, "//a", " ".join(article)) for n, article in enumerate(articles)]
    assert_rows_equal(extract(spark, rows, **settings), expected)


def test_counts_duplicate_pages_once_across_partitions(spark):
    html = f"<div><p>{make_sentence(1)}</div><ul><li>{make_sentence(2, 9)}</ul>"
    unique_rows = [(n, "//a", make_sentence(n)) for n in range(20, 40)]
    duplicate_rows = [(n, "//a", html) for n in range(20)]
    expected = [
        (n, "//a", f"{make_sentence(1)} {make_sentence(2, 9)}") for n in range(20)
    ]
    assert_rows_equal(
        extract(spark, duplicate_rows + unique_rows, part_bytes=200_000),
        expected + unique_rows,
    )


def test_removes_unique_text_far_from_title(spark):
    rows, expected = [], []
    for n in range(3):
        title, lead, item, teaser, comment = (
            make_sentence(10 * n + part, 9) for part in range(5)
        )
        body = make_sentence(100 + n, 40)
        article = f"<div><h1>{title}</h1><p>{lead}</div><div><p>{body}<ul><li>{item}</ul></div>"
        html = f"<div>{teaser}</div><div>{article}</div><div><h3>Said</h3><p>{comment}</div>"
        rows.append((n, "//a", html))
        expected.append((n, "//a", f"{title} {lead} {body} {item}"))
    assert_rows_equal(extract(spark, rows), expected)


def test_removes_only_sitewide_boilerplate_from_articles_for_any_host_size(spark):
    bodies = [
        [make_sentence(n + 10, 60), *[make_sentence(1)] * (n % 2)] for n in range(10)
    ]
    near_duplicates = [
        [make_sentence(3, 60), make_sentence(n + 30, 5)] for n in range(10)
    ]
    hosts = [(f"//a{size}", bodies[:size], make_sentence(2)) for size in range(2, 11)]
    hosts += [(f"//b{size}", near_duplicates[:size], "") for size in range(2, 11)]
    rows, expected = [], []
    for host, pages, boilerplate in hosts:
        for n, paragraphs in enumerate(pages):
            rows.append(
                (
                    n,
                    host,
                    f"<article><p>{'<p>'.join(paragraphs)}<p>{boilerplate}</article>",
                )
            )
            expected.append((n, host, " ".join(paragraphs)))
    assert_rows_equal(extract(spark, rows), expected)


def test_keeps_shared_paragraph_when_pages_have_no_common_template(spark):
    texts = [f"{make_sentence(10 + n, 60)}<p>{make_sentence(1)}" for n in range(2)]
    rows = [
        (n, "//a", f"<article>{texts[n]}</article><footer>{make_sentence(2 + n)}")
        for n in (0, 1)
    ]
    assert_rows_equal(
        extract(spark, rows), [(n, "//a", texts[n].replace("<p>", " ")) for n in (0, 1)]
    )


def test_returns_text_for_every_edge_case_row(spark):
    long_text = make_sentence(1, 300_000)
    rows = [
        (None, None, None),
        (1, "", "<p>a"),
        (1, "", "<p>a"),
        (2, "//a", ""),
        (3, "//a", None),
    ]
    rows += [
        (4, "no url", "<a href=x>just a link</a>"),
        (5, "//b", long_text),
        (6, "//b", long_text),
    ]
    expected_texts = ["", "a", "a", "", "", "", long_text, long_text]
    assert_rows_equal(
        extract(spark, rows),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract(spark, []).collect() == []
