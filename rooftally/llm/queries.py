"""Predefined reports that run each corpus operator on a full input table with default settings."""

import datetime as dt
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.llm import bpe, quality, sharding, warc
from rooftally.llm.boosting import BoostedTrees
from rooftally.llm.diagonals import PeriodicRun
from rooftally.llm.embedding_duplicates import find_embedding_duplicates
from rooftally.llm.language_model import score_texts, train_language_model
from rooftally.llm.minhash import MinHashConfig
from rooftally.llm.mixing import MixtureConfig, plan_mix
from rooftally.llm.near_duplicates import find_near_duplicates
from rooftally.llm.neighbours import find_nearest_neighbours
from rooftally.llm.periodic_runs import find_periodic_runs, most_repeated_run
from rooftally.llm.resampling import sample_by_importance
from rooftally.llm.secret_candidates import KINDS, RULE_KINDS, Span
from rooftally.llm.secret_labels import label_findings
from rooftally.llm.secret_scan import scan_secrets, train_secret_model
from rooftally.llm.url_filter import ALLOW, BLOCK, classify_urls
from rooftally.operators.joins import skew_join
from rooftally.schema import DataError
from rooftally.sources.scratch import materialize, new_scratch_path
from rooftally.sources.tables import create_small_df

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, predicted label and `held_out` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, train_default_quality_model(spark, data_dir))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(4).alias("held_out"), "score", predicted)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs.select("doc_id", "text")).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams, with a Jaccard threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHashConfig(shingle_words=2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words `taken` per document in the default mixture, and its source's `target`."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), build_default_mixture()
    )
    words_taken = (F.col("size") * F.size("shards")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", words_taken, "source")


def shard_placement(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document to a byte-balanced `shard`, with its position in the shard as `slot`.

    Placement comes from the stored slot map rather than the id, so `grown_shard` is null: it
    cannot be known until the map is updated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    records = materialize(sharding.compute_record_stats(docs, checksum))
    slot_map = sharding.SlotMapStore(spark, new_scratch_path(spark)).rebalance(
        records, shards
    )
    return sharding.assign_record_positions(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "is_split",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, count=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's duplicate links and group within its label, at cosine >= 0.93."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_language_model(docs.filter(~is_held_out(7)), new_scratch_path(spark))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives, resolving each revisit to its response's payload."""
    archive_dir = new_scratch_path(spark)
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_archives(pages, archive_dir, dt.datetime.now(dt.UTC))
    payload_size = F.length("payload").cast("bigint").alias("payload_bytes")
    meta_cols = [
        "damage",
        "record_id",
        "refers_to",
        "record_type",
        "page_id",
        "payload_digest",
    ]
    records = materialize(
        warc.read_archives(spark, archive_dir).select(*meta_cols, payload_size)
    )
    if corrupt_record := records.filter(F.isnotnull("damage")).first():
        raise DataError(
            f"an archive that was just written is damaged: {corrupt_record.damage}"
        )

    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = records.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")
    )
    joined = skew_join(
        revisits, originals, ["record_id"], "left", is_stored=True, cheap_rows=True
    )
    combined = joined.unionByName(responses.drop("refers_to"), allowMissingColumns=True)
    return combined.select("page_id", *payload_cols, "record_type", "refers_to")


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark and its `rank` in the 25% sample."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return sample_by_importance(docs, target)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret `spans`, with counts and a digest of the rule-based findings.

    A rule's span covers its full match, so an assignment's span starts at the keyword.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_secrets(docs, train_secret_model(label_findings(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        start = secret["match_start"]
        order = F.array_position(F.lit(list(KINDS)), secret["kind"])
        fields = {
            "start": start,
            "place": order,
            "kind": secret["kind"],
            "end": secret["end"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(secrets: Column | str) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        return F.array_join(_format_structs(matches, "%s:%s:%s", Span._fields), ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run and result digests."""
    lines = _format_structs("runs", "%s,%s,%s\n", PeriodicRun._fields)
    runs_df = find_periodic_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn("strongest", most_repeated_run("runs")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def train_default_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labelled documents in three of the four folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.train_quality_model(docs, labels.filter(~is_held_out(4)))


def build_default_mixture() -> MixtureConfig:
    """Build a mixture with a budget of 1.5 times the corpus that uses each source at most twice."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return MixtureConfig(weight, budget=1.5, max_repeats=2)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace `text` with packed `token_ids`, the token count and round-trip digests.

    The rank file is read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    ranks = bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    tokenized = bpe.round_trip_texts(docs, bpe.build_vocabulary(ranks))
    summary_cols = {
        "n_tokens": (F.length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize).cast(
            "bigint"
        ),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return tokenized.withColumns(summary_cols).drop("text", "decoded")


def _format_structs(
    structs: Column | str, template: str, fields: Sequence[str]
) -> Column:
    return F.transform(
        structs, lambda x: F.format_string(template, *map(x.getField, fields))
    )
