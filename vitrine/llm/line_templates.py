"""Dropping lines whose log template recurs across documents.

Lines are parsed into templates as log messages are: a tree of fixed depth
sends a line down by its number of tokens and then by its leading tokens, and
below that variable fields are generalised.  A token that holds a digit is
always a variable field.  So is one run of the line's other tokens: the tokens
behind the leading ones are cut into `FIELDS` runs, and a leaf keeps one
template for each run left open.  Two lines of a leaf share a template if they
differ in one run only.

A template is boilerplate if two documents share it as it is, or `min_docs` share it
with an open run.  Its lines stay in the document with the smallest doc_id and are
dropped everywhere else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import free_name, saved

LEADING_TOKENS = 2
FIELDS = 4
# Lines with fewer tokens have only their exact template: a field would leave too little of them.
FIELD_TOKENS = 8
# Anchored at a token's start and without backtracking, so each token is read once.
_VARIABLE = re.compile(rb"(?<![^ ])[^ 0-9]*+[0-9][^ ]*")


def templates(line: bytes) -> list[int]:
    """Ids of the line's templates, the one without an open run first; none for a blank line.

    An id is odd if it is that of an exact template, and even otherwise.
    """
    plain = _VARIABLE.sub(b"<*>", b" ".join(line.split()))
    if not plain:
        return []
    tokens = plain.split(b" ")
    count = len(tokens)
    found = [b"%d %s" % (count, plain)]
    if count >= FIELD_TOKENS:
        rest = tokens[LEADING_TOKENS:]
        edges = [len(rest) * k // FIELDS for k in range(FIELDS + 1)]
        runs = [b" ".join(rest[a:b]) for a, b in zip(edges, edges[1:])]
        path = b"%d %s" % (count, b" ".join(tokens[:LEADING_TOKENS]))
        found += [b"%s %d< %s" % (path, k, b" ".join(runs[:k] + runs[k + 1 :])) for k in range(FIELDS)]
    ids = [(xxhash.xxh3_64_intdigest(t) & ~1) - (1 << 63) for t in found]
    return [ids[0] + 1, *ids[1:]]


def _lines(text: str | None) -> list[str]:
    return text.split("\n") if text else []


def recurring_templates(docs: DataFrame, min_docs: int) -> DataFrame:
    """(doc_id, drop): for each document the templates that recur and belong to an earlier document."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({t for line in _lines(x) for t in templates(line.encode("utf-8", "replace"))}) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "found"])

    parsed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(parse, "doc_id long, found array<long>")
    lines = saved(parsed.where("doc_id is not null").select("doc_id", F.explode("found").alias("template")))
    enough = F.when(F.col("template").bitwiseAND(1) == 1, min(min_docs, 2)).otherwise(min_docs)
    common = lines.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= enough)
    return (
        lines.join(common, "template").where("doc_id != first").groupBy("doc_id").agg(F.collect_set("template").alias("drop"))
    )


def without_recurring_lines(docs: DataFrame, min_docs: int, counted: bool = True) -> DataFrame:
    """`docs` with recurring lines dropped from `text`, and if `counted` with `n_lines`, `n_dropped` (long).

    Every row stays, even if no line is left.  A null text stays null.  A row
    without a doc_id keeps all lines; rows that repeat a doc_id count as one
    document per row and are treated alike.  The two counts replace columns of
    their names; without them all columns but `text` stay as they are.
    """
    added = ("n_lines", "n_dropped") if counted else ()
    kept = [c for c in docs.columns if c not in added]
    gone, clean_text = free_name(docs, "gone"), free_name(docs, "clean")
    drops = recurring_templates(docs, min_docs)
    joined = docs.select(*kept).join(drops.withColumnRenamed("drop", gone), "doc_id", "left")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(rows):
        import pandas as pd

        out = []
        for text, drop in zip(rows["text"], rows["drop"]):
            lines = _lines(text)
            if drop is None or not lines:
                out.append((text, len(lines), 0))
                continue
            gone = set(drop.tolist())
            left = [x for x in lines if gone.isdisjoint(templates(x.encode("utf-8", "replace")))]
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    cleaned = joined.withColumn(clean_text, clean(F.struct("text", F.col(gone).alias("drop"))))
    columns = [F.col(clean_text)["text"].alias("text") if c == "text" else F.col(f"`{c}`") for c in kept]
    return cleaned.select(*columns, *[F.col(clean_text)[c].alias(c) for c in added])
