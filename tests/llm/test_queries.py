"""Tests for the corpus queries on generated tables, using exact results where possible and held-out accuracy otherwise."""

import hashlib
import html
import re
import zlib
from functools import partial

import duckdb
import pandas as pd
import pytest

from tests.llm.test_quality import plain_measures
from tests.llm.test_simhash import plain_fingerprint, brute_force_components
from tests.support import assert_same_rows
from tillflow.llm import sql
from tillflow.llm.__main__ import main
from tillflow.llm.queries import QUERIES
from tillflow.runtime import run_concurrently

# Secret type -> (regex, capture group to check, minimum length of that group).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def output(spark, shop_dir, tmp_path_factory):
    """Run every query through the CLI and return the output directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    names = [query.__name__ for query in QUERIES]
    run_concurrently(
        spark,
        (
            partial(main, [name, f"--data={shop_dir}", f"--output={output_dir / name}"])
            for name in names
        ),
    )
    return output_dir


@pytest.fixture(scope="module")
def docs(shop_dir) -> pd.DataFrame:
    texts, labels = (
        pd.read_parquet(f"{shop_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return texts.merge(labels, how="left").assign(
        crc=[zlib.crc32(str(doc_id).encode()) for doc_id in texts.doc_id]
    )


@pytest.fixture
def beside_docs(output, docs):
    def join_result_to_docs(query_name: str) -> pd.DataFrame:
        result = pd.read_parquet(output / query_name)
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return docs.merge(result, on="doc_id")

    return join_result_to_docs


def test_near_duplicate_groups(beside_docs):
    df = beside_docs("near_duplicate_groups")
    fingerprints = [int(value, 16) for value in df.fingerprint]
    assert fingerprints[:200] == list(map(plain_fingerprint, df.text[:200]))
    assert df.component_id.tolist() == brute_force_components(
        fingerprints, df.doc_id, 3
    )


def test_page_main_text(output, shop_dir):
    df = pd.read_parquet(f"{shop_dir}/pages.parquet").merge(
        pd.read_parquet(output / "page_main_text"), how="left"
    )
    for row in df.itertuples():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_toxicity_scores(beside_docs):
    df = beside_docs("toxicity_scores")
    assert (
        df.held_out.equals(df.crc % 3 == 1)
        and (df.predicted == (df.score >= 0.7)).all()
    )
    prose_df = df[df.held_out & (df.quality == 1)]
    assert (
        prose_df.predicted[prose_df.toxic == 1].mean() > 0.9
        and prose_df.predicted[prose_df.toxic == 0].mean() < 0.02
    )


def test_language_model_scores(spark, output, docs, beside_docs):
    split_docs = docs.assign(held_out=docs.crc % 10 == 0)
    expected = (
        duckdb.connect()
        .register("documents", split_docs)
        .sql(sql.UNIGRAM_BASELINE)
        .to_arrow_table()
    )
    assert_same_rows(
        spark.read.parquet(str(output / "language_model_scores")).select(
            expected.column_names
        ),
        expected,
    )
    held_out_df = beside_docs("language_model_scores").query("held_out")
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.9


def test_document_languages(beside_docs):
    df = beside_docs("document_languages")
    assert (
        df.held_out.equals(df.crc % 4 == 2)
        and (df.lang_pred == df.lang)[df.held_out].mean() > 0.98
    )


def test_quality_verdicts(beside_docs):
    df = beside_docs("quality_verdicts")
    metrics = df.loc[:, "n_words":"base_failed"].itertuples(index=False)
    assert (
        list(metrics) == list(map(plain_measures, df.text))
        and not df.kept[df.base_failed].any()
    )
    assert (
        df.kept[df.quality == 0].mean() < 0.1
        and df.kept[df.quality.isna()].mean() > 0.83
    )


def test_repeated_passage_removal(spark, output, docs):
    expected = (
        duckdb.connect()
        .register("documents", docs)
        .sql(sql.REPEATED_PASSAGE_REMOVAL)
        .to_arrow_table()
    )
    assert_same_rows(
        spark.read.parquet(str(output / "repeated_passage_removal")), expected
    )


def test_secret_spans(beside_docs):
    for row in beside_docs("secret_spans").itertuples():
        matches = sorted(
            (match.start(), rule_index, f"{secret_type}:{match.start()}:{match.end()}")
            for rule_index, (secret_type, (pattern, group, min_length)) in enumerate(
                SECRET_RULES.items()
            )
            for match in re.finditer(pattern, row.text)
            if len(match[group]) >= min_length
        )
        base_spans = ",".join(span for *_, span in matches)
        assert [row.n_assign, row.n_access, row.n_hex] == list(
            map(base_spans.count, SECRET_RULES)
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == base_spans
        )
        assert bool(row.spans) == bool(base_spans)


def test_source_mix(output, docs):
    mixed_df = pd.read_parquet(output / "source_mix")
    assert mixed_df.shuffle_key.is_monotonic_increasing and len(
        mixed_df
    ) == pytest.approx(len(docs), rel=0.1)
    assert len(mixed_df.merge(docs)) == len(mixed_df) and set(mixed_df.source) == set(
        docs.source
    )


def test_benchmark_contamination(beside_docs, shop_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    df = beside_docs("benchmark_contamination")
    benchmark_texts = pd.read_parquet(f"{shop_dir}/benchmark.parquet").text
    passages = list(map(normalize_text, benchmark_texts))
    is_contaminated = [
        any(passage in text for passage in passages)
        for text in map(normalize_text, df.text)
    ]
    assert any(is_contaminated) and df.contaminated.tolist() == is_contaminated
