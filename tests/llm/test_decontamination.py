"""Test contamination detection on synthetic benchmark questions: copied, re-parameterised, edited or merely similar."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillflow.llm.decontamination import drop_contaminated, find_contamination
from tillflow.operators.joins import BROADCAST_LIMIT_SETTING

ITEM_SCHEMA = "item_id long, text string"
WALK_TEMPLATE = "{} walks {} {} to the market and meets {} there. If {} then walks {} {} back with {}, how far did she go?"
QUESTION = WALK_TEMPLATE.format("Mia", 3, "miles", "Tom", "Mia", 3, "miles", "Tom")
LONG_ITEM_WORDS = generate_text("item", 50).split()
PENS_TEMPLATE = "{} buys {} pens at the old corner shop. {} buys {} pens at the old corner shop. Does {} have more than {}?"
CAKE_TEMPLATE = "{} cuts {} of {} cake at {} and {} gives {} slices to {} aunt on the {} day. How much does {} keep for {}?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, " ".join(LONG_ITEM_WORDS)),
    (3, "which gas do green plants absorb?"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 and Ann Bob Cy"),
    (5, QUESTION),
    (6, WALK_TEMPLATE.format("Eve", 1, "km", "Eve", "Eve", 1, "km", "Eve")),
    (None, generate_text("unnumbered", 20)),
    (7, None),
    (8, ""),
    (9, PENS_TEMPLATE.format("Ann", 3, "Joe", 5, "Ann", "Joe")),
    (
        10,
        CAKE_TEMPLATE.format(
            "Lea", 0.5, "her", 9, "she", 4, "her", "2nd", "she", "herself"
        ),
    ),
]


def embed_in_document(passage: str) -> str:
    return f"{generate_text('before', 30)} {passage} {generate_text('after', 30)}"


# Case name -> (text, expected contamination flag, expected item ID).
CASES = {
    "copy": (embed_in_document(QUESTION), True, 1),
    "upper case": (embed_in_document(QUESTION.upper()), True, 1),
    "title case": (embed_in_document(QUESTION.title()), True, 1),
    "copied slots": (embed_in_document(BENCHMARK_ITEMS[3][1]), True, 4),
    "other layout": (QUESTION.lower().replace(" ", " |\n").replace(",", ""), True, 1),
    "new values": (
        embed_in_document(
            WALK_TEMPLATE.format(
                "Zoë", "1,200.5", "km", "Li", "Zoë", "1,200.5", "km", "Li"
            )
        ),
        True,
        1,
    ),
    "written number": (
        WALK_TEMPLATE.format(
            "Ada", "seven", "yards", "Bo", "Ada", "seven", "yards", "Bo"
        ),
        True,
        1,
    ),
    "unrelated values": (
        WALK_TEMPLATE.format("Ada", 4, "feet", "Bo", "Cy", 9, "hours", "Di"),
        False,
        1,
    ),
    "repeated wording": (
        embed_in_document(PENS_TEMPLATE.format("Raj", 12, "Ida", 7, "Raj", "Ida")),
        True,
        9,
    ),
    "other forms": (
        CAKE_TEMPLATE.format(
            "Al", "3/4", "his", "7:30", "he", "Forty-one", "his", "5th", "he", "him"
        ),
        True,
        10,
    ),
    "edited": (
        " ".join(
            "edit" if i % 10 == 9 else word for i, word in enumerate(LONG_ITEM_WORDS)
        ),
        True,
        2,
    ),
    "thirteen words": (embed_in_document(" ".join(LONG_ITEM_WORDS[20:33])), True, 2),
    "twelve words": (embed_in_document(" ".join(LONG_ITEM_WORDS[20:32])), False, 2),
    "distant phrases": (
        embed_in_document(" ".join(LONG_ITEM_WORDS[:8]))
        + " "
        + embed_in_document(" ".join(LONG_ITEM_WORDS[30:38])),
        False,
        2,
    ),
    "short item": (embed_in_document("which gas do green plants absorb"), True, 3),
    "item without id": (generate_text("unnumbered", 20), True, None),
    "only slots": (" ".join(map(str, range(50, 80))) + " and Di Ed Flo", False, None),
    "end of a long text": (f"{generate_text('long', 50_000)} {QUESTION}", True, 1),
    "clean": (generate_text("clean", 300), False, None),
    **{f"odd {i}": (text, False, None) for i, text in enumerate(EDGE_CASE_TEXTS)},
}


@pytest.fixture(scope="module")
def findings(spark) -> dict:
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _, _ in CASES.values()]),
        "item_id",
        "tokens",
    )
    return dict(
        zip(
            CASES,
            sorted(
                find_contamination(
                    docs, make_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
                ).collect()
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_distinguishes_contamination_from_similar_text(findings, case):
    assert (findings[case].contaminated, findings[case].item_id) == CASES[case][1:]


def test_findings_report_match_metrics(findings):
    assert findings["copy"][3:] == (25, 0, 1.0)
    assert findings["new values"][3:] == (25, 8, 1.0)
    assert findings["unrelated values"][3:] == (25, 8, 0.0)
    assert findings["clean"][3:] == (0, 0, None)


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_matches_items_sharing_a_template_by_slot_pattern(
    spark, setting, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    swapped = WALK_TEMPLATE.format("Ben", 2, "km", "Kim", "Kim", 2, "km", "Ben")
    items = [(1, QUESTION), (2, swapped), (3, swapped.replace("Ben", "Dov"))]
    texts = [
        embed_in_document(
            WALK_TEMPLATE.format("Ada", 4, "feet", "Bo", "Ada", 4, "feet", "Bo")
        ),
        embed_in_document(
            WALK_TEMPLATE.format("Ada", 4, "feet", "Bo", "Bo", 4, "feet", "Ada")
        ),
        embed_in_document(
            WALK_TEMPLATE.format("Ada", 4, "feet", "Bo", "Cy", 9, "hours", "Di")
        ),
    ]
    findings_df = find_contamination(
        make_documents(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    actual = sorted(
        collect_tuples(
            findings_df, "doc_id", "contaminated", "item_id", "slot_consistency"
        )
    )
    assert actual == [(0, True, 1, 1.0), (1, True, 2, 1.0), (2, False, 1, 0.0)]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_detects_slot_heavy_questions_with_substituted_values(
    spark, setting, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    money_template = "{} has ${} and {} has ${}. How much do they have together?"
    # Every window of this question has fewer than four non-slot tokens.
    race_template = "{} walks {} miles in {} minutes. {} runs {} miles in {} minutes. Does {} beat {}?"
    items = [
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[3],
        (11, money_template.format("Tom", 12, "Ann", 30)),
    ]
    items.append((12, race_template.format("Mia", 3, 50, "Tom", 5, 45, "Mia", "Tom")))
    race_variant = race_template.format("Ada", 2, 35, "Bo", 8, 70, "Ada", "Bo")
    expected_matches = {
        money_template.format("Raj", 7, "Ida", 45): (11, 15),
        embed_in_document(
            "21 22 23 24 25 26 27 28 " + money_template.format("Raj", 7, "Ida", 45)
        ): (11, 15),
        embed_in_document(race_variant): (12, 18),
        embed_in_document(race_variant.replace("runs", "runs about")): (12, 18),
    }
    hard_negatives = [
        race_template.format("Ada", 2, 35, "Bo", 8, 70, "Cy", "Di"),
        " ".join([*LONG_ITEM_WORDS[:8], *map(str, range(50, 80))]),
        "50 51 52 53 54 and Di Ed Flo " * 500,
    ]
    findings_df = find_contamination(
        make_documents(spark, [*expected_matches, *hard_negatives]),
        make_df(spark, items, ITEM_SCHEMA),
    )
    actual = [
        (row.item_id, row.matched_tokens) if row.contaminated else None
        for row in sorted(findings_df.collect())
    ]
    assert actual == [*expected_matches.values(), None, None, None]


def test_preserves_clean_duplicates_and_columns_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    rows = [
        (None, None),
        (1, "fine"),
        (1, "fine"),
        (1, QUESTION),
        *((doc_id, QUESTION) for doc_id in range(2, 300)),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "contaminated", "text_key")
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    assert sorted(collect_tuples(clean_df, "doc_id", "text"), key=str) == sorted(
        rows[:3], key=str
    )


def test_handles_empty_benchmark_or_corpus(spark):
    findings_df = find_contamination(
        make_documents(spark, [QUESTION]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_tuples(findings_df, "contaminated") == [(False,)]
    assert (
        find_contamination(
            make_documents(spark, []), make_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
