"""The corpus jobs with their production parameters, over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import alignment, chunk_dedup, hash_tree, line_templates, mixing, packing, quality_model, quality_rules, repeated_bytes, simhash, subword_model, token_files, vector_dedup
from vitrine.plans.inputs import work_path

SHINGLE_WORDS = 3
FINGERPRINT_BITS = 3
WINDOW = 1_024
MIX_WEIGHTS = [1, 2, 3]
MIX_EPOCHS = 3
MIX_SEED = 20_260_601
TEMPLATE_DOCS = 3
TRAINING_ROWS = 4_000
TRAINING_SEED = 11
MIN_COSINE = 0.98
MIN_REPEAT_BYTES = 80
REPEATED_STRING = 200


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near duplicates."""
    return simhash.near_duplicate_groups(_documents(spark, data_dir), SHINGLE_WORDS, FINGERPRINT_BITS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    tokens = packing.encoded(_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    pieces = packing.packed(tokens, WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document's ids lie."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.token_digests(spark, path)


def recurring_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    cleaned = line_templates.without_recurring_lines(_documents(spark, data_dir), TEMPLATE_DOCS)
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    times = mixing.mix(_documents(spark, data_dir), MIX_WEIGHTS, MIX_EPOCHS, MIX_SEED)
    return times.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def quality_model_for(spark: SparkSession, docs: DataFrame, data_dir: str):
    """The rules' n-gram model, trained on labelled rows of `docs`."""
    return quality_rules.fit(docs, _quality_labels(spark, data_dir), TRAINING_ROWS, TRAINING_SEED)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain counts of every document, whether they fail it, and whether the calibrated model keeps it."""
    docs = _documents(spark, data_dir)
    judged = quality_rules.judged(docs.select("doc_id", "text"), quality_model_for(spark, docs, data_dir))
    return judged.select("doc_id", "quality.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training to measure accuracy."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_model.fit(docs, _quality_labels(spark, data_dir).where(~held_out), TRAINING_ROWS, TRAINING_SEED)
    scored = quality_model.scored(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with the same label."""
    return vector_dedup.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), MIN_COSINE)


def repeated_chunk_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place already has."""
    return chunk_dedup.without_repeated_chunks(_documents(spark, data_dir), MIN_REPEAT_BYTES)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its bytes that lie in a repeated string of 200 bytes."""
    return repeated_bytes.without_repeated_strings(_documents(spark, data_dir), REPEATED_STRING).drop("kept")


def row_hash_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document against the root of a hash tree by language.

    To show that a changed row is found out, a seventh of the rows is checked as if `n_chars` had grown by one.
    """
    docs = _documents(spark, data_dir)

    def leaf(n_chars: Column) -> Column:
        return hash_tree.digest(*map(hash_tree.field, (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proved = hash_tree.verified_rows(docs, leaf(F.col("n_chars")), F.when(changed, leaf(F.col("n_chars") + 1)), "lang", "doc_id")
    text = {c: hash_tree.as_text(F.col(c)) for c in ("leaf", "subroot", "root", "folded_root")}
    return proved.withColumns(text | {"proof_sha256": F.sha2(hash_tree.as_text(F.col("proof")), 256)}).drop("proof")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common its linked ids are."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return alignment.aligned(_documents(spark, data_dir), *files, hashed=True).withColumnRenamed("groups", "groups_sha256")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out from training."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored, tokens = subword_model.scored(docs, ~held_out, tokenizer_path("piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
