"""The end-to-end incremental job: new files through every stage table,
then a recomputation of the gold tables that are out of date.

Intake and processing are two chained streams. The first appends newly arrived
files to ``bronze_documents``; the second reads that table as a stream, so it
takes up every file that no run has processed yet, whichever run took it in.
Its stages write a batch's rows into a folder named for the batch and read them
back for the next stage, so a stage's work is done once and a replayed batch
overwrites its own folders instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.files import SUPPORTED_EXTENSIONS, content_id, file_extension
from ledgerlake.operators import extract, headers, lines, parse
from ledgerlake.plans.jobs import CORRECTIONS, GOLD_TABLES, is_stale, refresh_gold_tables
from ledgerlake.schema import ExtractionSchema
from ledgerlake.session import whole_payloads
from ledgerlake.sources.tables import read_increment
from ledgerlake.store import TableStore
from ledgerlake.streaming.epochs import EPOCH, REBUILT, run_batches, write_epoch
from ledgerlake.streaming.merges import BRONZE, BRONZE_COMMENT, ingest_new_files

LATER_STAGES = {
    "silver_parsed_documents": ("Each file decoded to ordered text and table-row elements.", "silver"),
    "silver_extracted_documents": ("The extraction payload of every parsed document.", "silver"),
    "silver_documents": ("Every extracted document, flattened, normalized, typed and validated.", "silver"),
    "silver_document_lines": ("One typed, validated row per line item of every silver document.", "silver"),
}
STAGES = {BRONZE: (BRONZE_COMMENT, "bronze"), **LATER_STAGES}


def _stage_root(spark: SparkSession, store: TableStore, name: str) -> str:
    """The folder that takes a table's batches.

    A table rebuilt by a stream has no batch folders, and readers would not see those added
    to it. Its rows are first copied into a new version, as the batch before all others.
    """
    version = store.current_version(name)
    if version is None:
        return store.version_path(name, 1)
    if EPOCH not in spark.read.parquet(store.version_path(name, version)).columns:
        version = store.replace(store.read(name, version), name, *STAGES[name], batch=REBUILT,
                                built_from=store.properties(name).get("built_from"))
    return store.version_path(name, version)


# What each later stage reads.
LATER_INPUTS = dict(zip(list(LATER_STAGES)[1:], LATER_STAGES))
NO_BATCH = REBUILT - 1


def _last_batch_rebuilt(store: TableStore, name: str) -> int:
    """The last batch whose rows a rebuild of the table has taken from its inputs.

    A batch that broke off before the rebuild is replayed after it and must not add them again.
    """
    built_from = store.properties(name).get("built_from") or {}
    last = (built_from.get(LATER_INPUTS.get(name)) or "").partition(":")[2]
    return int(last) if last else NO_BATCH


def process_documents(spark: SparkSession, files: DataFrame, store: TableStore,
                      decoders: dict | None = None, dedupe: bool = False,
                      tolerance: float = headers.DEFAULT_TOLERANCE,
                      paths_unique_per_batch: bool = False,
                      schema: ExtractionSchema | None = None) -> DataFrame:
    """Run new files end to end; returns (table_name, row_count) of all twelve tables.

    ``files`` is a stream of (path, modificationTime, length, content) rows.
    Files are tracked by path: a re-upload under a known path is ignored.
    With ``dedupe`` a content already ingested under another path is skipped
    too. Files that :func:`~ledgerlake.streaming.merges.ingest_new_files` took in
    before are processed as well, each once. A run that finds no new files leaves
    every table as it was, except that gold tables left out of date by a crash or a
    backfill are recomputed. For a folder stream (one row per path per batch) pass
    ``paths_unique_per_batch=True`` to skip the within-batch step that shuffles file
    bytes. ``schema`` names the fields to extract.
    """
    ingest_new_files(spark, files, store, paths_unique_per_batch=paths_unique_per_batch, dedupe=dedupe)
    with whole_payloads(spark):
        if store.has(BRONZE):
            _process_ingested(spark, store, decoders, tolerance, schema)
        if store.has("silver_documents") and any(is_stale(store, table) for table in GOLD_TABLES):
            refresh_gold_tables(spark, store)
    counts = [(name, store.read(name).count()) for name in (*STAGES, *GOLD_TABLES)
              if store.has(name)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _process_ingested(spark: SparkSession, store: TableStore, decoders: dict | None,
                      tolerance: float, schema: ExtractionSchema | None) -> None:
    """Take the files of ``bronze_documents`` that are not processed yet through the later stages."""
    roots = {name: _stage_root(spark, store, name) for name in LATER_STAGES}
    covered = {name: _last_batch_rebuilt(store, name) for name in LATER_STAGES}
    corrections = store.read(CORRECTIONS) if store.has(CORRECTIONS) else None
    rebuilt_documents = f"{roots['silver_documents']}/{EPOCH}={REBUILT}"

    def step(batch: DataFrame, epoch: int) -> None:
        batch = store.unexpired(batch)
        if batch.isEmpty():
            return

        def put(name: str, df: DataFrame) -> DataFrame:
            if epoch <= covered[name]:
                return df
            write_epoch(df, roots[name], epoch)
            return spark.read.parquet(f"{roots[name]}/{EPOCH}={epoch}")

        parsed = put("silver_parsed_documents", parse.parse_documents(batch, decoders))
        extracted = put("silver_extracted_documents", extract.extract_fields(parsed, schema=schema))
        if covered["silver_documents"] == NO_BATCH and store.exists(rebuilt_documents):
            # A batch that broke off before a backfill is replayed after it, with rows it has.
            known = spark.read.parquet(rebuilt_documents).select("source_file_path")
            extracted = extracted.join(known, "source_file_path", "left_anti").select(*extracted.columns)
        docs = put("silver_documents", headers.build_documents(extracted, tolerance=tolerance, corrections=corrections))
        put("silver_document_lines", lines.build_lines(docs, tolerance))
        for name, (comment, quality) in LATER_STAGES.items():
            if not store.has(name):
                store.commit(name, 1, comment, quality)

    bronze = read_increment(spark, store.version_path(BRONZE, store.current_version(BRONZE)))
    run_batches(bronze, store.checkpoint_path("processed_documents", 0), step)


def trace_files(files: DataFrame, store: TableStore) -> DataFrame:
    """What became of each received file: one row per path of ``files``, dropped files included.

    ``files`` has ``path``, ``modificationTime`` and ``content``. The earliest version of a path counts
    (ties: smallest digest), as in the intake; ``ignored_versions`` counts its other contents. Only
    digests are shuffled, never bytes. ``parse_error`` and ``validation_status`` are null for files that
    the intake drops, ``published`` says whether the document reached the gold tables.
    """
    versions = files.select(F.col("path").alias("source_file_path"), "modificationTime", content_id(F.col("content")).alias("id"))
    paths = versions.groupBy("source_file_path").agg(
        F.min(F.struct("modificationTime", "id")).alias("first"), (F.count_distinct("id") - 1).alias("ignored_versions"))
    parsed = store.read("silver_parsed_documents").select("source_file_path", F.col("parsed_document.error").alias("parse_error"))
    status = store.read("silver_documents").select("source_file_path", "validation_status")
    traced = paths.join(parsed, "source_file_path", "left").join(status, "source_file_path", "left")
    return traced.select(
        "source_file_path", file_extension(F.col("source_file_path")).isin(*SUPPORTED_EXTENSIONS).alias("supported"),
        F.col("first.id").alias("document_id"), "ignored_versions", "parse_error", "validation_status",
        F.coalesce(F.col("validation_status") == "VALID", F.lit(False)).alias("published"))


def processing_runs(store: TableStore, starts: list) -> DataFrame:
    """Which run took in each file and which one processed it.

    ``starts`` are the times at which the runs began, in order; runs are numbered from 1. Returns
    ``source_file_path``, ``document_id``, ``intake_run``, ``processed_run`` and ``validation_status``,
    the last two null for a file that still waits.
    """
    begun = F.array(*[F.lit(start).cast("timestamp") for start in starts])

    def run_of(time: str):
        return F.size(F.filter(begun, lambda start: start <= F.col(time))).cast("int")

    taken = store.read(BRONZE).select("source_file_path", "document_id", run_of("ingested_at").alias("intake_run"))
    done = store.read("silver_documents").select("source_file_path", run_of("processed_at").alias("processed_run"), "validation_status")
    return taken.join(done, "source_file_path", "left")
