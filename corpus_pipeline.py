"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is checkpointed to the cluster's shared storage, so no stage is recomputed and the
results survive executor loss.

    spark-submit --py-files gatebook.zip corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gatebook.distributed.workspace import checkpoint_to_parquet
from gatebook.llm.jaccard_join import deduplicate_by_similarity
from gatebook.llm.packing import tokenize_and_split, pack
from gatebook.llm.quality_classifier import fit_quality_model
from gatebook.llm.quality_rules import filter_by_policy
from gatebook.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, read_table
from gatebook.llm.token_ids import resolve_tokenizer_path
from gatebook.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the ``labels`` table."""
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality rule policy. Null and empty texts are dropped."""
    return filter_by_policy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Null ids are dropped."""
    return deduplicate_by_similarity(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its packed token ids, their checksum and its position."""
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is empty if all rows are filtered out."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
