"""Test main-text extraction on synthetic pages, with and without semantic markup."""

import pytest

from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import get_executed_plan, collect_tuples
from tillflow.llm.main_text import extract_main_text

PAGE_SCHEMA = "name string, html string"
ONE, TWO, THREE = (
    f"{generate_text(seed, 25)}, {generate_text(-seed, 20)}. {generate_text(seed + 9, 30)}."
    for seed in (1, 2, 3)
)
LINKS = "".join(f"<li><a href='/{i}'>{generate_text(i, 6)}</a>" for i in range(30))

CASES = {
    "declared furniture": (
        f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style><script>let a = "</p><p>";</script></head>
        <body class="has-sidebar"><header>Shop news.</header><nav><ul>{LINKS}</ul></nav><!-- <p>hidden</p> -->
        <div class="ad">{THREE}</div><div id="cookie-notice"><p>{THREE}</p></div>
        <article><h1>Title</h1><p>{ONE}</p><div class="ad_slot">Buy now!</div><p>{TWO}</p></article>
        <section class="comments"><article><p>{THREE} {THREE}</p></article></section><aside><p>{THREE}</p></aside>
        <form><label>Mail</label><input name=a><p>Sign up.</p></form><footer>&copy; Us.</footer></body></html>""",
        ["Title", ONE, TWO],
    ),
    "only paths tell": (
        f"""<div class=a><ul>{LINKS}</ul></div><div class=b><div>Sign in, or register.</div></div>
        <div class=c><h2>Title</h2><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>{THREE}</p><ul>{LINKS}</ul></div>
        <div class=d><div><p>Nice post!</p></div><div><p>Thanks, all.</p></div></div>
        <div class=e>Made in 2020.</div>""",
        ["Title", ONE, "Yes.", TWO, THREE],
    ),
    "lists and quotations inside": (
        f"<main><p>{ONE}<h2>Steps</h2><ul><li>Stir<li>Wait<li>Serve</ul><p>{TWO}<blockquote><p>Well.</blockquote>",
        [ONE, "Steps", "Stir", "Wait", "Serve", TWO, "Well."],
    ),
    "table layout": (
        f"<table><tr><td class=l><ul>{LINKS}</ul><td class=r><p>{ONE}<p>{TWO}</table>",
        [ONE, TWO],
    ),
    "page inside a form": (
        f"<form><nav>Home</nav><main><p>{ONE}</p></main></form>",
        [ONE],
    ),
    "article inside a named wrapper": (
        f"""<div class="content-sidebar-wrap"><article><p>{ONE}<div class=ad>{THREE}</div><p>{TWO}</article>
        <div class=sidebar><p>{THREE}</div><div id=comments><article><p>{THREE}</article></div></div>
        <ul>{LINKS}</ul><div>Made in 2020.</div>""",
        [ONE, TWO],
    ),
    "article inside a form": (
        f"<form><nav>Home</nav><article><p>{ONE}</p></article></form>",
        [ONE],
    ),
    "paragraphs inside a form": (
        f"<form><ul>{LINKS}</ul><div><p>{ONE}<p>{TWO}</div><div class=comments><p>{THREE}</div></form>",
        [ONE, TWO],
    ),
    "article with a misleading name": (
        f"<ul>{LINKS}</ul><article class='comments-open'><p>{ONE}</article>",
        [ONE],
    ),
    "teaser in a sidebar": (
        f"<div><p>{ONE}<p>{TWO}</div><div class=sidebar><article><p>{THREE}</div>",
        [ONE, TWO],
    ),
    "hidden article": (
        f"<div hidden><article><p>{ONE}</div><template><article><p>{TWO}</template>",
        [],
    ),
    "markup and references": (
        "<p>  A <b>bo</b>ld\n\t<a href='x>y'>link</a> &amp;amp; &lt;i&gt; &#233;&#x1F600;<br>end </p><p hidden>no</p>",
        ["A bold link &amp; <i> é😀 end"],
    ),
    "broken markup": (
        f"</div><P><b>{ONE}<br><p>{TWO}</i></p><![odd]><![if x]><p>1 < 2",
        [ONE, TWO, "1 < 2"],
    ),
    "endless number": (f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;</p>", ["a\ufffdbA"]),
    "open anchor": (
        f"<a name=top><article class='post tag-social'><p>{ONE}</p></article>",
        [ONE],
    ),
    "endless tags": (ONE + "<a " * 100_000, [ONE]),
    "endless comments": (ONE + "<!-- " * 100_000, [ONE]),
    "tied paths": (
        "<div class=a>One two.</div><div class=b>Six ten.</div>",
        ["One two.", "Six ten."],
    ),
    "plain text": ("just words", ["just words"]),
    "very long": (f"<p>{ONE}</p>" * 5000, [ONE] * 5000),
    "very deep": ("<div><b>" * 20_000 + ONE, [ONE]),
    "no article": (f"<ul>{LINKS}</ul><footer>Us.</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict:
    pages = make_df(
        spark, ((name, html) for name, (html, _) in CASES.items()), PAGE_SCHEMA
    )
    return {
        name: result
        for name, *result in collect_tuples(
            extract_main_text(pages), "name", "text", "n_chars"
        )
    }


@pytest.mark.parametrize("case", CASES)
def test_extracts_only_main_text(extracted, case):
    expected = "\n\n".join(CASES[case][1])
    assert extracted[case] == [expected, len(expected)]


def test_preserves_duplicates_and_extra_columns_without_shuffle(spark):
    pages = with_conflicting_columns(
        make_df(spark, [(None, "<p>Hi.</p>")] * 2, PAGE_SCHEMA), "text", "n_chars"
    )
    result = extract_main_text(pages)
    assert result.columns == pages.columns and "Exchange" not in get_executed_plan(
        result
    )
    assert (
        collect_tuples(result, "name", "text", "n_chars", "row")
        == [(None, "Hi.", 3, "extra")] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []
