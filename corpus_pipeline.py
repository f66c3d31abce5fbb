"""From raw documents to packed token sequences: filter, clean, deduplicate, mix, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `run` writes a
stage's result as Parquet and reads it back as the next stage's documents.  All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import line_templates, mixing, packing, quality_rules, queries, simhash
from vitrine.plans.inputs import work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_documents(docs, queries.quality_model_for(spark, docs, data_dir))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; `n_chars` follows the text."""
    cleaned = line_templates.without_recurring_lines(docs, queries.TEMPLATE_DOCS, counted=False)
    return cleaned.selectExpr(*["cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources repeats them."""
    return mixing.mixed_documents(docs, queries.MIX_WEIGHTS, queries.MIX_EPOCHS, queries.MIX_SEED)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of 1,024."""
    return packing.packed(packing.encoded(docs, queries.tokenizer_path("byte_bpe_50k.json"), end_id=0), queries.WINDOW)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
