"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last return rows of `docs` with the schema unchanged, including any extra columns.
Every stage handles nulls in any column, text of any length and empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rooftally.llm.mixing import mix_sources, with_shard_positions
from rooftally.llm.near_duplicates import drop_near_duplicates
from rooftally.llm.quality import keep_good_documents
from rooftally.llm.queries import (
    encode_and_decode,
    train_default_quality_model,
    read_corpus_table,
    build_default_mixture,
)
from rooftally.sources.folders import Folder
from rooftally.sources.scratch import new_scratch_path

# Make Spark write a `_SUCCESS` marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    return keep_good_documents(docs, train_default_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Duplicate rows collapse to one. Documents with no words are not clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share, in shuffled shards.

    Documents with a null source are treated as one source, and null text counts as zero words.
    """
    return mix_sources(docs, build_default_mixture())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `source` and token ids, with encoding and decoding digests.

    `shard` and `position` preserve the mixture order. Null text yields no tokens, and an upsampled
    document appears once per copy.
    """
    sharded_df = with_shard_positions(docs).select(
        "doc_id", "source", "shard", "position", "text"
    )
    return encode_and_decode(sharded_df)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is checkpointed as Parquet to `<output>/<name>/attempt-<id>` and read back by the
    next. A rerun with the same `output` skips completed stages and retries an incomplete one as a
    new attempt. Without `output`, checkpoints go to the shared scratch directory and are kept until
    the application exits.
    """
    root = Folder(spark, output or new_scratch_path(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not find_completed_stage_path(root, name):
            attempt_path = f"{root.location}/{name}/attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                attempt_path
            )
        docs = spark.read.parquet(find_completed_stage_path(root, name))
    return docs


def find_completed_stage_path(root: Folder, name: str) -> str | None:
    """Return the output path of a stage's successful attempt under `root`, or None."""
    marker = root.last(f"{name}/attempt-*/_SUCCESS")
    return marker and f"{root.location}/{marker.removesuffix('/_SUCCESS')}"
