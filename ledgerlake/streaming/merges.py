"""Stream jobs whose results are updated, not only appended.

Each job keeps its state in buckets of keys. A micro-batch reads and rewrites only
the buckets that its rows fall into; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import curated, headers, intake, reconcile, spend
from ledgerlake.sources.tables import read_increment
from ledgerlake.store import TableStore
from ledgerlake.streaming.epochs import hash_bucket, merge_batch, read_epochs, run_batches, write_epoch

BUCKET_SECONDS = 30 * 86_400


# -- monthly vendor spend ---------------------------------------------------

def stream_vendor_spend(spark: SparkSession, extractions_path: str, store: TableStore,
                        name: str = "gold_vendor_spend",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep monthly vendor spend current as extraction rows arrive.

    No watermark: a late document updates its own past month. The state is
    the spend pre-aggregated per (group, document), so distinct document
    counts stay exact across batches. Buckets follow the month, as most
    documents of a batch belong to a few recent months.
    """
    # Seconds since 1970 place a month in the same bucket in any session time zone.
    bucket = F.coalesce(F.floor(F.unix_seconds("spend_month") / BUCKET_SECONDS), F.lit(0)).cast("int")

    def step(batch: DataFrame, epoch: int) -> None:
        parts = spend.spend_parts(curated.valid_documents(headers.build_documents(batch)))
        merge_batch(store, name, epoch, {"parts": parts.withColumn("bucket", bucket)},
                    lambda parts: spend.spend_from_parts(parts).withColumn("bucket", bucket),
                    "Monthly spend per vendor, currency and type.", "gold")

    stream = read_increment(spark, extractions_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(stream, store.checkpoint_path(name, 0), step)
    return store.read(name)


# -- invoice to PO reconciliation ---------------------------------------------

def stream_reconciliation(spark: SparkSession, extractions_path: str, store: TableStore,
                          name: str = "gold_invoice_po_reconciliation",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconcile invoices and POs that arrive in any order.

    Valid invoices and POs seen so far are the state. A batch recomputes the
    pairs of every bucket of PO keys it touches, so an invoice first reported as
    PO_NOT_FOUND gets its matched rows once the PO arrives. Documents without
    a PO number are spread by their id.
    """
    def step(batch: DataFrame, epoch: int) -> None:
        valid = curated.valid_documents(headers.build_documents(batch))
        bucket = hash_bucket(reconcile.po_key(F.col("purchase_order_number")), F.col("document_id"))
        parts = {"invoices": curated.invoices(valid).withColumn("bucket", bucket),
                 "purchase_orders": curated.purchase_orders(valid).withColumn("bucket", bucket)}
        paired = hash_bucket(reconcile.po_key(F.col("invoice_po_number")), F.col("invoice_document_id"))
        merge_batch(store, name, epoch, parts,
                    lambda invoices, orders: reconcile.reconcile(invoices, orders).withColumn("bucket", paired),
                    "Valid invoices paired with the valid POs they cite.", "gold")

    stream = read_increment(spark, extractions_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(stream, store.checkpoint_path(name, 0), step)
    return store.read(name)


# -- current state per path -----------------------------------------------------

def upsert_documents_by_path(spark: SparkSession, files_path: str, store: TableStore,
                             name: str = "bronze_documents_latest",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze metadata with the latest version of every supported path.

    State: one row per (path, modification time) seen, so version counts stay
    exact when a batch is delivered again.
    """
    bucket = hash_bucket(F.col("source_file_path"))

    def step(batch: DataFrame, epoch: int) -> None:
        versions = intake.bronze_metadata(batch).groupBy("source_file_path", "source_modified_at").agg(
            F.max(F.struct("document_id", "source_file_name", "file_extension",
                           "file_size_bytes")).alias("v")).select(
            "source_file_path", "source_modified_at", "v.*")
        merge_batch(store, name, epoch, {"versions": versions.withColumn("bucket", bucket)},
                    lambda seen: intake.latest_version_per_path(seen).select(*intake.LATEST_COLUMNS, bucket.alias("bucket")),
                    "Latest version of every supported file path.", "bronze")

    stream = read_increment(spark, files_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(stream, store.checkpoint_path(name, 0), step)
    return store.read(name)


def upsert_silver_documents(spark: SparkSession, extractions_path: str, store: TableStore,
                            name: str = "silver_documents_current",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current validated state per source path; a later extraction replaces an earlier one."""
    cols = [c for c in headers.VALIDATION_COLUMNS if c not in ("source_file_path", "extracted_at")]
    bucket = hash_bucket(F.col("source_file_path"))

    def current(seen: DataFrame) -> DataFrame:
        merged = seen.groupBy("source_file_path").agg(
            F.max("v").alias("v"), F.sum("rows").alias("extraction_count"))
        return merged.select(
            *[F.col(f"v.{c}").alias(c) if c != "source_file_path" else F.col(c)
              for c in headers.VALIDATION_COLUMNS], "extraction_count", bucket.alias("bucket"))

    def step(batch: DataFrame, epoch: int) -> None:
        per_path = headers.validation_with_text(batch).groupBy("source_file_path").agg(
            F.max(F.struct("extracted_at", "payload_text", *cols)).alias("v"),
            F.count(F.lit(1)).alias("rows"))
        merge_batch(store, name, epoch, {"parts": per_path.withColumn("bucket", bucket)}, current,
                    "Latest validated extraction per source path.", "silver")

    stream = read_increment(spark, extractions_path, max_files_per_trigger=max_files_per_trigger)
    run_batches(stream, store.checkpoint_path(name, 0), step)
    return store.read(name)


# -- path-tracked intake --------------------------------------------------------

BRONZE = "bronze_documents"
BRONZE_COMMENT = "Supported files as they arrived, one row per path, with their bytes."


def ingest_new_files(spark: SparkSession, files: DataFrame, store: TableStore,
                     name: str = BRONZE, paths_unique_per_batch: bool = False,
                     dedupe: bool = False) -> DataFrame:
    """Append newly arrived supported files to ``bronze_documents``, once per path.

    ``files`` is a stream of (path, modificationTime, length, content) rows,
    from :func:`ledgerlake.sources.files.file_stream` or a stored listing.
    A path already ingested is ignored, so a re-upload under an old name
    adds nothing; within a batch the earliest row of a path wins. That
    within-batch step shuffles the rows with their bytes; a folder stream
    already delivers each path once, so pass ``paths_unique_per_batch=True``
    for it and the bytes never leave their scan task until the write. With
    ``dedupe`` a content already ingested under another path is ignored too.

    This is the only writer of the table: the end-to-end job calls it as well,
    so intake-only and full runs may follow each other in any order.
    """
    version = store.current_version(name) or store.next_version(name)
    root = store.version_path(name, version)

    def step(batch: DataFrame, epoch: int) -> None:
        first = intake.register_documents(batch)
        if not paths_unique_per_batch:
            w = Window.partitionBy("source_file_path").orderBy("source_modified_at", "document_id")
            first = first.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn")
        if store.exists(f"{root}/_COMMITTED"):
            seen = read_epochs(spark, root, epoch - 1)
            first = first.join(seen.select("source_file_path"), "source_file_path", "left_anti")
            if dedupe:
                first = first.join(seen.select("document_id").distinct(), "document_id", "left_anti")
        if dedupe:
            w = Window.partitionBy("document_id").orderBy("source_modified_at", "source_file_path")
            first = first.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn")
        write_epoch(first.select(*intake.BRONZE_COLUMNS), root, epoch)
        if not store.exists(f"{root}/_COMMITTED"):
            store.commit(name, version, BRONZE_COMMENT, "bronze")

    run_batches(files, store.checkpoint_path(name, version), step)
    return store.read(name) if store.has(name) else spark.createDataFrame([], "source_file_path string")


DEDUPED = "bronze_documents_deduplicated"


def dedupe_documents_by_content(spark: SparkSession, files: DataFrame, store: TableStore,
                                name: str = DEDUPED) -> DataFrame:
    """Ingest with de-duplication on content: one bronze row per distinct content.

    The first file that carried a content is appended (with its bytes); a
    content seen in any earlier batch is never admitted again, also after a
    restart. ``copies`` counts every supported row with that content, so it
    keeps growing as copies arrive; it is kept per batch (without bytes) and
    summed when the table is read.
    """
    version = store.current_version(name) or store.next_version(name)
    root = store.version_path(name, version)
    counts_root = store.state_path(f"{name}/copies")

    def step(batch: DataFrame, epoch: int) -> None:
        reg = intake.register_documents(batch)
        first = F.min(F.struct("source_modified_at", "source_file_path"))
        per_content = reg.groupBy("document_id").agg(first.alias("f"), F.count(F.lit(1)).alias("rows"))
        write_epoch(per_content.select("document_id", "rows"), counts_root, epoch)
        new = per_content.select("document_id", F.col("f.source_modified_at").alias("source_modified_at"),
                                 F.col("f.source_file_path").alias("source_file_path"))
        if store.exists(f"{root}/_COMMITTED"):
            seen = read_epochs(spark, root, epoch - 1).select("document_id")
            new = new.join(seen, "document_id", "left_anti")
        kept = reg.join(new, ["document_id", "source_modified_at", "source_file_path"], "left_semi")
        kept = kept.dropDuplicates(["document_id"])
        write_epoch(kept.select(*intake.BRONZE_COLUMNS), root, epoch)
        if not store.exists(f"{root}/_COMMITTED"):
            store.commit(name, version, "One bronze row per distinct file content.", "bronze")

    run_batches(files, store.checkpoint_path(name, version), step)
    latest = store.read(name)
    copies = spark.read.option("basePath", counts_root).parquet(counts_root).groupBy(
        "document_id").agg(F.sum("rows").alias("copies"))
    return latest.join(copies, "document_id").select(*intake.DEDUPED_COLUMNS, "copies")
