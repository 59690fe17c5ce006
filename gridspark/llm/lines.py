"""Removal of lines that stand in several documents, such as menus and footers.

Every text is taken apart into normalised lines. Their hashes are counted over
all documents, and a line that enough of them hold stays only in the one with
the smallest id. The hashes to drop go back to their documents, where the lines
that stay are put together in their order.

Only hashes and ids are grouped, with counts added up before they are shuffled,
so a line that half of the corpus holds is no burden to one task. The join that
sends hashes back has no order to keep, so Spark splits such a line there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import materialize

LEAST_CHARACTERS = 10
LEAST_DOCUMENTS = 2
HASH_BYTES = 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes, least_characters: int) -> bytes | None:
    """Hash of a line without outer white space and with A-Z in lower case; none if that is too short."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < least_characters or len(key.decode()) < least_characters:
        return None
    return blake2b(key, digest_size=HASH_BYTES).digest()


def shared_lines(docs: DataFrame, least_characters: int, least_documents: int) -> DataFrame:
    """``id`` and ``hashes``, the lines to drop, of every document that loses some."""
    kind = docs.schema["id"].dataType.simpleString()

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column(1)[row].cast(pa.binary()).as_py() or b""
                found = {line_hash(line, least_characters) for line in text.split(b"\n")} - {None}
                ids = pa.repeat(batch.column(0)[row], len(found))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["id", "hash"])

    lines = docs.mapInArrow(take_apart, f"id {kind}, hash binary")
    shared = (
        lines.groupBy("hash")
        .agg(F.count("*").alias("documents"), F.min("id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
    )
    dropped = lines.join(materialize(shared), "hash").where("id <> keeper")
    return dropped.groupBy("id").agg(F.collect_set("hash").alias("hashes"))


def drop_shared_lines(
    docs: DataFrame,
    least_characters: int = LEAST_CHARACTERS,
    least_documents: int = LEAST_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every text without the lines that at least ``least_documents`` documents hold.

    Lines end at ``\\n``. They are compared without ASCII white space at both ends
    and with A-Z in lower case; those of fewer than ``least_characters`` characters
    always stay. The document with the smallest id keeps its lines, repeats
    included. Returns one row per input row: the id, ``n_lines``, ``n_dropped`` and
    ``kept``, the remaining lines joined by ``\\n``.

    A null or empty text is one empty line. Rows that share an id count as separate
    documents and are cut alike. A row without an id counts, but stays whole. Other
    columns play no part, whatever their names.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column(1)[row].cast(pa.binary()).as_py() or b""
                dropped = set(batch.column(2)[row].as_py() or ())
                lines = text.split(b"\n")
                kept = [x for x in lines if line_hash(x, least_characters) not in dropped] if dropped else lines
                columns = [[len(lines)], [len(lines) - len(kept)], [b"\n".join(kept).decode()]]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), *arrays], [id_column, "n_lines", "n_dropped", "kept"]
                )

    shared = shared_lines(docs, least_characters, least_documents)
    return docs.join(shared, "id", "left").mapInArrow(
        put_together, f"`{id_column}` {kind}, n_lines bigint, n_dropped bigint, kept string"
    )
