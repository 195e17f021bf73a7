"""Test the full pipeline on injected cases, and the operators under executor loss. All texts and keys are synthetic."""

import ast
import pickle
import pickletools
from pathlib import Path

import pytest
from pyspark import cloudpickle

import corpus_pipeline
import tillflow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tests.test_executor_loss import simulate_executor_loss
from tillflow.llm import pitman_yor, simhash, substring_dedup
from tillflow.llm.tables import ScratchTable, bounded_sample
from tillflow.runtime import checkpoint

FULL_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = dict(
    enumerate(
        [
            *(generate_text(seed, 60) for seed in range(40)),
            generate_text("long", 30_000),
            *EDGE_CASE_TEXTS[3:],
            None,
        ]
    )
)
INJECTED_DOCS = {
    100: f"{generate_text('toxic', 30)} you stupid worthless idiot",
    101: CLEAN_DOCS[0],
    102: f"{CLEAN_DOCS[40]} and more",
    103: "",
    104: f"{generate_text('leak', 30)} {BENCHMARK_ITEM}",
    105: f"{generate_text('secret', 30)} password=q7Zk2Xw9Lp4Vb8Nt",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, None, ("web", None)[doc_id % 2], None)
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, [*rows, rows[1], (None,) * 5], FULL_SCHEMA), "toxicity"
        ),
        "labels": make_df(
            spark, [(0, 0), (1, 0), (100, 1), (2, None)], "doc_id long, toxic int"
        ),
        "benchmark": make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_affects_only_its_injected_cases(spark, folder, monkeypatch):
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda session, docs, path: stage(
            session, stage_inputs.setdefault(name, checkpoint(docs)), path
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    initial_ids, *downstream_ids = (
        {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")}
        for docs in stage_inputs.values()
    )
    removed_ids = [
        before - after
        for before, after in zip([initial_ids, *downstream_ids], downstream_ids)
    ]
    assert removed_ids == [{100}, {101, 102, 103, None}, {104}, set()]
    assert all(
        docs.dtypes == stage_inputs["toxicity"].dtypes for docs in stage_inputs.values()
    )

    expected = CLEAN_DOCS | {105: f"{generate_text('secret', 30)} [SECRET]"}
    retained_rows = sorted(
        collect_tuples(stage_inputs["mixing"], "doc_id", "text", "n_chars")
    )
    assert retained_rows == [
        (doc_id, text, text and len(text)) for doc_id, text in expected.items()
    ]
    assert (
        set()
        < set(collect_tuples(mixed_df, "doc_id", "text", "n_chars"))
        <= set(retained_rows)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    docs = make_df(spark, [], FULL_SCHEMA)
    result = stage(spark, docs, folder)
    assert result.collect() == [] and result.dtypes[:5] == docs.dtypes


@pytest.mark.parametrize(
    "operator",
    [
        simhash.near_duplicate_groups,
        substring_dedup.remove_repeated_passages,
        lambda docs: pitman_yor.score_documents(
            docs, sampler=pitman_yor.SamplerConfig(burn_in=1, samples=1)
        ),
    ],
)
def test_result_is_unchanged_by_executor_loss_after_each_step(
    spark, monkeypatch, operator
):
    docs = make_documents(
        spark, [f"{generate_text(seed % 7, 300)} {seed}" for seed in range(30)]
    )
    expected = operator(docs).toArrow()

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for cls, method_name in (
        (type(docs), "checkpoint"),
        (type(docs), "collect"),
        (ScratchTable, "__init__"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    assert_same_rows(operator(docs.repartition(4)), expected)


def test_task_code_does_not_require_package_on_executors():
    pickled = cloudpickle.dumps(simhash.SegmentLayout(3))
    assert pickle.loads(pickled).budget(3) == 2
    assert "_make_skeleton_class" in {arg for _, arg, _ in pickletools.genops(pickled)}


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(3000).selectExpr("greatest(id, 1000) AS value")
    sample = sorted(collect_tuples(bounded_sample(df, 50)))
    assert (
        len(set(sample)) == 50
        and sorted(collect_tuples(bounded_sample(df.distinct().repartition(5), 50)))
        == sample
    )


def test_core_library_does_not_import_llm_package():
    root = Path(tillflow.__file__).parent
    for path in set(root.rglob("*.py")) - set(root.glob("llm/*.py")):
        imports = (
            node
            for node in ast.walk(ast.parse(path.read_bytes()))
            if isinstance(node, (ast.Import, ast.ImportFrom))
        )
        assert not any("llm" in ast.unparse(statement) for statement in imports), path
