import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyarrow.parquet import read_table
from pyspark.sql import functions as F

import corpus_pipeline
from rooftally.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_column, write_tables

REPORT_QUERIES = [
    queries.quality_scores,
    queries.token_digests,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.shard_placement,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.embedding_duplicate_groups,
    queries.language_model_scores,
    queries.archive_round_trip,
    queries.importance_draw,
    queries.secret_findings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir, tmp_path_factory):
    table_names = ("documents", "labels", "embeddings", "pages", "benchmark")
    tables = {
        name: queries.read_corpus_table(spark, data_dir, name).limit(0)
        for name in table_names
    }
    return write_tables(spark, tmp_path_factory.mktemp("empty"), **tables)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path, output):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    edge_case_df = documents(
        spark, [(None, text, None) for text in EDGE_CASE_TEXTS[:3]] * 2
    )
    docs = with_conflicting_columns(
        docs.unionByName(edge_case_df, allowMissingColumns=True)
    )
    input_dir = write_tables(spark, tmp_path, documents=docs, labels=labels)
    tokens_df = corpus_pipeline.run(spark, input_dir, output)

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}/attempt-*") for name in stage_names
    ]
    assert all(
        df.dtypes == docs.dtypes and preserves_conflicting_columns(df)
        for df in stage_dfs
    )
    filtered, deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    passed_ids = {row.doc_id for row in filtered}
    label_matches = [
        row.quality == (row.doc_id in passed_ids) for row in labels.collect()
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
    assert_rows_equal(
        deduped,
        (
            row
            for row, group_row in zip(
                filtered, brute_force_duplicate_groups(filtered, 5)
            )
            if group_row[-1]
        ),
    )
    assert len(deduped) < len(filtered) and set(mixed) < set(deduped)
    assert set(Counter(row for row in mixed if row.doc_id is not None).values()) == {
        1,
        2,
    }
    digests = (
        (n, hashlib.sha256((text or "").encode()).hexdigest()) for n, text in mixed
    )
    assert_rows_equal(tokens_df.select("doc_id", "decoded_sha256"), digests)

    part_files = sorted(Path(output).glob("mixing/attempt-*/part-*"))
    ids_in_file_order = [
        row["doc_id"] for file in part_files for row in read_table(file).to_pylist()
    ]
    assert (
        collect_column(tokens_df.orderBy("shard", "position"), "doc_id")
        == ids_in_file_order
    )


def test_failed_run_resumes_without_rerunning_completed_stages(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        spark, tmp_path, documents=documents(spark, [(1, "a"), (2, "b")])
    )
    calls = []

    def make_flaky_stage(name):
        def fail_on_first_attempt(spark, docs, sf_dir):
            calls.append(name)
            suffix = (
                F.lit(name)
                if calls.count(name) > 1
                else F.raise_error("stopped by the test")
            )
            return docs.withColumn(
                "text", F.concat_ws(" ", "text", suffix.cast("string"))
            )

        return name, fail_on_first_attempt

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_flaky_stage, stage_names))
    )
    for _ in stage_names:
        with pytest.raises(Exception, match="stopped by the test"):
            corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
        assert sorted(collect_column(result_df, "text")) == [
            " ".join([text, *stage_names]) for text in "ab"
        ]
    assert calls == [name for name in stage_names for _ in range(2)]


def test_stages_do_not_truncate_very_long_text(spark, data_dir):
    long_text = prose(random.Random(1), 300_000)
    docs = documents(spark, [(1, long_text), (2, f"{long_text} again"), (3, None)])
    assert set(
        collect_column(corpus_pipeline.filter_by_quality(spark, docs, data_dir), "text")
    ) <= {
        long_text,
        f"{long_text} again",
    }
    deduped_df = corpus_pipeline.deduplicate(spark, docs, data_dir).filter(
        "text IS NOT NULL"
    )
    tokens_df = corpus_pipeline.encode(
        spark, corpus_pipeline.mix(spark, deduped_df, data_dir), data_dir
    )
    digest = hashlib.sha256(long_text.encode()).hexdigest()
    assert_rows_equal(tokens_df.select("doc_id", "decoded_sha256"), [(1, digest)])


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_empty_tables_return_empty_result(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
