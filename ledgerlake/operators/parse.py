"""Parsing: a table of file bytes to structured documents, one row out per row in.

The only Python stage of the intake: files are decoded inside Arrow batches
on the executors (``mapInArrow``), file metadata passes through, and the
bytes are dropped. Only the columns the decoder needs are selected before
the Python boundary, since column pruning does not reach through it. A file
that cannot be decoded yields an ``error`` row and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)


ELEMENT = StructType([StructField("page", IntegerType()), StructField("position", IntegerType()),
                      StructField("kind", StringType()), StructField("text", StringType())])
PARSED_DOCUMENT = StructType([StructField("page_count", IntegerType()),
                              StructField("elements", ArrayType(ELEMENT)),
                              StructField("error", StringType())])

METADATA = ("document_id", "source_file_path", "source_file_name", "file_extension",
            "file_size_bytes", "source_modified_at", "ingested_at")
PARSED_COLUMNS = (*METADATA, "parsed_document", "parsed_at")


def _decode_batches(decoders, max_decompressed):
    def run(batches):
        import pyarrow as pa

        from ledgerlake.functions.decoders import decode
        for batch in batches:
            exts = batch.column("file_extension").to_pylist()
            contents = batch.column("document_content").to_pylist()
            docs = []
            for ext, data in zip(exts, contents):
                pages, elements, error = decode(ext, data, decoders, max_decompressed)
                docs.append({"page_count": pages,
                             "elements": None if error else [
                                 {"page": p, "position": i, "kind": k, "text": t}
                                 for i, (p, k, t) in enumerate(elements)],
                             "error": error})
            arrays = [batch.column(c) for c in METADATA]
            parsed = pa.array(docs, type=pa.struct([
                ("page_count", pa.int32()),
                ("elements", pa.list_(pa.struct([("page", pa.int32()), ("position", pa.int32()),
                                                 ("kind", pa.string()), ("text", pa.string())]))),
                ("error", pa.string())]))
            yield pa.RecordBatch.from_arrays(arrays + [parsed], names=[*METADATA, "parsed_document"])
    return run


def parse_documents(bronze: DataFrame, decoders: dict | None = None,
                    max_decompressed: int | None = None,
                    parsed_at: Column | None = None) -> DataFrame:
    """``silver_parsed_documents`` from ``bronze_documents`` rows.

    ``decoders`` maps a lower-case extension to ``bytes -> (page_count,
    [(page, kind, text), ...])`` and overrides or adds formats (OCR for
    images, legacy Office readers). Arrow batch size is governed by
    ``spark.sql.execution.arrow.maxRecordsPerBatch``; keep it small when
    files are large.
    """
    narrow = bronze.select(*METADATA, "document_content")
    out_schema = StructType([narrow.schema[c] for c in METADATA]
                            + [StructField("parsed_document", PARSED_DOCUMENT)])
    parsed = narrow.mapInArrow(_decode_batches(decoders, max_decompressed), out_schema)
    return parsed.withColumn("parsed_at", parsed_at if parsed_at is not None
                             else F.current_timestamp()).select(*PARSED_COLUMNS)
