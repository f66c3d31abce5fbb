"""Token ids of a corpus as Parquet files that can be read in parts.

Rows lie in ascending doc_id order, one file per range of ids.  Each row holds
a document's ids as a list column.  Ids are dictionary-encoded (bit-packed, as
vocabularies are small) and fall back to delta encoding where a row group has
too many different ids; doc_id and n_tokens are delta-encoded.  Row groups and
pages are kept small and the files carry page indexes, so a reader that wants a
few documents, or only their lengths, reads those pages alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tables import saved
from vitrine.llm.tokens import encoder

SCHEMA = "doc_id long, n_tokens long, tokens array<int>"
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # allows delta encoding
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append `end_id`, and write the files in ascending doc_id order.

    A null text counts as empty and a null doc_id sorts first; repeated rows are written one by one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                ids = [found + end for found in encoder(tokenizer_file).encode(part.column(1).to_pylist())]
                counts = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                places = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                tokens = pa.ListArray.from_arrays(places, pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), tokens], ["doc_id", "n_tokens", "tokens"])

    wanted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = wanted.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, tokens); filters on doc_id skip row groups and pages."""
    return spark.read.schema(SCHEMA).parquet(path)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document as stored.

    `start` counts the ids of all documents before it.  A running sum goes over
    each file's own documents, and one sum per file over the files.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(1)
            ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            places = tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(places, places[1:])]
            counts = pa.array(np.diff(places).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), counts, pa.array(sums, pa.int64()), batch.column(2)], ["doc_id", "n_tokens", "ids_crc32", "file"]
            )

    stored = read_token_files(spark, path).select("doc_id", "tokens", F.col("_metadata.file_name").alias("file"))
    read = saved(stored.mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long, file string"))
    files = read.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return read.join(files, "file").select(
        "doc_id",
        (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
