"""Queries that run the corpus operators on full tables, given a SparkSession and a data folder."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from gatebook.distributed.workspace import new_scratch_folder, checkpoint_to_parquet
from gatebook.llm import byte_bpe, packing, quality_rules
from gatebook.llm.graph_search import nearest
from gatebook.llm.jaccard_join import near_copy_groups
from gatebook.llm.labels import is_held_out
from gatebook.llm.neighbour_graph import build_graph
from gatebook.llm.quality_classifier import MIN_QUALITY_SCORE, fit_quality_model
from gatebook.llm.style_tree import extract_main_text
from gatebook.llm.token_counts import count_tokens
from gatebook.llm.token_ids import resolve_tokenizer_path
from gatebook.llm.token_store import TokenStore
from gatebook.llm.toxicity import fit_toxicity_model
from gatebook.sources.exports import repartition_small_scan

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and cap the session's Arrow batch size for large rows.

    Text tables with too few input splits to use all cores are repartitioned by id.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    text_cols = {"text", "html"} & {*df.columns}
    return repartition_small_scan(df, df.columns[:1]) if text_cols else df


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference query in ``<name>.sql``, used to cross-check a result."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a co-trained model, holding out a third of the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored_df = fit_quality_model(docs, labels.filter(~is_held_out())).score(docs)
    predictions_df = _with_predictions(scored_df, MIN_QUALITY_SCORE)
    return predictions_df.withColumn("kept", col("predicted") == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity after deobfuscating the text, holding out a third of the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored_df = fit_toxicity_model(docs, labels.filter(~is_held_out())).score(docs)
    return _with_predictions(scored_df, TOXICITY_THRESHOLD)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.75 Jaccard threshold."""
    return near_copy_groups(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(
        build_graph(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed one training sequence."""
    docs = read_table(spark, folder, "documents")
    over_limit = (col("n_tokens") > packing.SEQUENCE_TOKENS).alias("over_limit")
    counts_df = count_tokens(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and their decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip(
        read_table(spark, folder, "documents"), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    docs = read_table(spark, folder, "documents")
    chunks_df = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read them back and checksum their token ids."""
    store = TokenStore(spark, new_scratch_folder(spark, "tokens"))
    docs = read_table(spark, folder, "documents")
    store.write(docs, resolve_tokenizer_path(STORE_TOKENIZER), STORE_END_ID)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics and current policy result from checkpointed metrics."""
    metrics_df = checkpoint_to_parquet(
        quality_rules.compute_quality_metrics(read_table(spark, folder, "documents"))
    )
    return quality_rules.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_any(quality_rules.BASE_RULES).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words that each quality rule filters out under each policy."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.compute_ablations(quality_rules.compute_quality_metrics(docs))


def _with_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    detail_cols = scored_df.drop("doc_id", "score").columns
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *detail_cols
    )
