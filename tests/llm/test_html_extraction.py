"""Tests for HTML extraction on held-out, hand-written and malformed pages, with a brute-force check of decoding."""

import html
import random
import re
from itertools import compress, product
from statistics import fmean

import numpy as np
import pytest

from guildbook.llm import queries
from guildbook.llm.boosting import fit_trees
from guildbook.llm.corpus import PAGES
from guildbook.llm.dom import read_page
from guildbook.llm.html_extraction import (
    SYNTHETIC_PAGES,
    decode,
    default_extractor,
    extract_main_text,
    labels_of,
    extract_text_batch,
    load_or_train_extractor,
    train_extractor,
)
from guildbook.llm.practice_pages import practice_page
from tests.llm.sample_pages import ARTICLE, LAYOUTS, PARAGRAPHS, TITLE
from tests.llm.support import (
    LONG_TEXT,
    sort_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_tuples


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#99;&#x64;\n\te</p><p>f<br>g<hr>h",
            "a &lt; b cd e f g h",
        ),
        (
            "<div>un<b>broken</b> <span class='ad'>wo</span>rd<p>next</div>loose",
            "unbroken word next loose",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><svg><text>s</text></svg>a",
            "a",
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000}; &#xD800;",
            "A \ufffd \ufffd",
            id="impossible references",
        ),
        ('<p>a <a href="x>b</a></p>c &amp<!-- <p>never closed', "a b c &"),
        ('<p>cut off</p><img src="x', "cut off"),
        (
            "<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d<tr><td>e</table>",
            "a b c d e",
        ),
        ("<![odd[ x ]]><b><p>a</b>b</p>1 < 2<select><option>no</select>", "ab 1 < 2"),
    ],
)
def test_parses_malformed_html(source, text):
    page = read_page(source)
    assert page.text([True] * len(page.blocks)) == text


def test_decode_finds_optimal_consistent_labeling():
    rng = random.Random(1)
    page = read_page(
        "<div><p>a</p><div>b<p>c</p><p>d</p></div></div><ul><li>e<li>f</ul>"
    )

    def is_consistent(mask) -> bool:
        containers = (block for block in page.blocks if block.children)
        return all(
            mask[block.index] == any(mask[child.index] for child in block.children)
            for block in containers
        )

    valid_masks = list(
        filter(is_consistent, product([False, True], repeat=len(page.blocks)))
    )
    for _ in range(300):
        log_odds = [rng.gauss(0, 2) for _ in page.blocks]
        assert tuple(decode(page, log_odds)) == max(
            valid_masks, key=lambda mask: sum(compress(log_odds, mask))
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((6000, 5), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    predicted = (
        fit_trees(features[:5000], labels[:5000], trees=40, depth=3).log_odds(
            features[5000:]
        )
        > 0
    )
    assert np.mean(predicted == labels[5000:]) > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(layout):
    assert extract_text_batch([LAYOUTS[layout]], default_extractor()) == [ARTICLE]


SECTION_STYLES = {
    "section": '<section id="{slug}"><h2>{title}</h2><p>{text}</p></section>',
    "numbered": '<div id="sec-{slug}"><h3><span>2.</span> {title}</h3><p>{text}</p><p>{text}</p></div>',
    "heading": '<h2 id="{slug}">{title}</h2><p>{text}</p>',
    "wiki": '<h2><span id="{snake}">{title}</span></h2><p>{text}</p>',
}


@pytest.mark.parametrize("style", SECTION_STYLES)
@pytest.mark.parametrize(
    "title",
    ["Discussion", "Related work", "Social impact", "Binary search", "Legal notice"],
)
def test_keeps_sections_with_heading_derived_ids_and_drops_user_comments(style, title):
    slug, (first, middle, last) = title.lower().replace(" ", "-"), PARAGRAPHS
    section = SECTION_STYLES[style].format(
        slug=slug, snake=title.replace(" ", "_"), title=title, text=middle
    )
    content = f"<h1>{TITLE}</h1><p>{first}</p>{section}<p>{last}</p>"
    related = (
        '<div id="related-posts"><h3>Related posts</h3><ul>'
        + '<li><a href="/">Beavers build a dam</a>' * 3
    )
    comments = f'<section id="comments"><h2>Comments</h2><p>{middle}</p><p>{first}</p></section>'
    page = f'<nav><a href="/">Home</a></nav><article>{content}{related}</ul></div>{comments}</article>'
    assert extract_text_batch([page], default_extractor()) == [
        " ".join(re.sub("<[^>]*>", " ", content).split())
    ]


def test_keeps_comments_chapter_and_code_comments_in_documentation():
    code = '<pre><code class="lang-menu">x = 1 <span class="comment"># set the counter</span></code></pre>'
    chapters = "".join(
        f'<section id="{title.lower()}"><h2>{title}</h2><p>{text}</p>{code}</section>'
        for title, text in zip(["Names", "Comments", "Loops"], PARAGRAPHS)
    )
    content = f"<h1>{TITLE}</h1>{chapters}"
    page = f'<main>{content}</main><div class="comments"><p>{PARAGRAPHS[0]}</p></div>'
    assert extract_text_batch([page], default_extractor()) == [
        " ".join(re.sub("<[^>]*>", " ", content).split())
    ]


def test_loads_saved_model_without_retraining(spark, monkeypatch):
    fitted = default_extractor()
    load_or_train_extractor(spark)
    monkeypatch.delattr("guildbook.llm.html_extraction.default_extractor")
    loaded = vars(load_or_train_extractor(spark))
    for name, values in vars(fitted).items():
        np.testing.assert_array_equal(loaded[name], values, strict=True)


def test_exact_match_rate_on_held_out_synthetic_pages():
    sources = [
        practice_page(seed) for seed in range(SYNTHETIC_PAGES, SYNTHETIC_PAGES + 500)
    ]
    expected = [page.text(labels_of(page)) for page in map(read_page, sources)]
    extracted = extract_text_batch(
        [re.sub(' data-main="[a-z]+"', "", source) for source in sources],
        default_extractor(),
    )
    assert (
        fmean(
            actual_text == expected_text
            for actual_text, expected_text in zip(extracted, expected)
        )
        > 0.9
    )


def test_extracts_articles_from_sample_pages(spark, large_dir):
    def extract_article_text(source: str) -> str:
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", source)[0]
                )
            ).split()
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_rows(large_dir, "pages")
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.page_texts(spark, large_dir), "page_id", "text"
            )
        )
        == expected
    )


def test_trains_site_specific_extractor_from_labelled_pages(spark):
    def build_page(seed: int, label: str) -> str:
        return f"<article><p>{prose(seed, 60)}</p></article><footer {label}><p>Note {seed}.</p></footer>"

    labelled_df = create_dataframe(
        spark,
        "html string",
        [(None,), *((build_page(seed, 'data-main="yes"'),) for seed in range(80))],
    )
    assert extract_text_batch(
        [build_page(99, "")],
        train_extractor(labelled_df, max_pages=50, practice_pages=0),
    ) == ["Note 99."]


def test_edge_case_rows(spark):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        *[(2, "u", "<p>Twice 😀</p>", "Twice 😀")] * 2,
        (3, "u", "<div>" * 5000 + "<p>Deep down.</p>", "Deep down."),
        (4, "u", '<nav><a href="/">Home</a></nav>', ""),
        (5, "u", long_page, " ".join(LONG_TEXT.split())),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, PAGES, [case[:3] for case in cases])
    ).selectExpr("*", "1 AS text")
    expected = sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert sort_rows(collect_sorted_tuples(extract_main_text(pages_df))) == expected


def test_empty_input(spark):
    assert extract_main_text(create_dataframe(spark, PAGES, [])).isEmpty()
