"""Streaming ingest and classification of company export lines as they are delivered.

Deliveries arrive as a stream of (arrived_at, source_file, line_no, line). A
line is identified by (source_file, line_no) and carries the same text in every
delivery; lines can be delivered again later, and some arrive days late.

Each micro-batch runs :class:`ArrivalIngest` through ``foreachBatch``:

1. deliveries are collapsed per line (earliest arrival) inside the batch;
2. lines already written by earlier batches are removed by an anti join against
   the written tables, which skips parts of these that hold no source file in the
   range of the batch's;
3. the new lines are parsed with the export rules; company rows go to the
   company table, malformed lines to the quarantine table with their reason,
   and, when a classifier is attached, each new company gets its k-nearest
   vote in a predictions table.

Every write replaces exactly the folder of the batch, so a batch that is run again
after a failure or restart writes the same rows once. A batch makes few files,
however many source files it delivers. Spark's checkpoint records which batches are committed, so a restarted
query resumes after the last committed batch. Lateness never drops a line: no
watermark is used, and the state lives in the written tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.neighbors import NeighborIndex, majority_vote
from ..sources.export import classify_lines

KEY = ["source_file", "line_no"]
ARRIVAL_SCHEMA = "arrived_at timestamp, source_file string, line_no int, line string"
COMPANY_SCHEMA = (
    "source_file string, line_no int, first_arrived_at timestamp, name string, features array<double>, "
    "label string, batch_id long"
)
QUARANTINE_SCHEMA = (
    "source_file string, line_no int, n_fields int, reason string, first_arrived_at timestamp, batch_id long"
)
PREDICTION_SCHEMA = "source_file string, line_no int, label string, prediction string, batch_id long"


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per line: its key, earliest arrival and text (the same text in every delivery)."""
    return deliveries.groupBy(*KEY).agg(
        F.min("arrived_at").alias("first_arrived_at"), F.min("line").alias("line")
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Classify collapsed lines with the export rules (kind, n_fields, name, features, label)."""
    return classify_lines(lines)


def arrival_quarantine(deliveries: DataFrame) -> DataFrame:
    """Delivered lines that are not company rows (blank and header lines skipped), once per line."""
    parsed = parse_deliveries(first_deliveries(deliveries))
    return parsed.where(F.col("kind").isin("short", "bad_amount", "bad_number")).select(
        *KEY, "n_fields", F.col("kind").alias("reason"), "first_arrived_at"
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class StreamClassifier:
    """A prepared neighbour index with the min-max statistics of its training rows."""

    index: NeighborIndex
    lo: list
    hi: list

    def scale(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Scale features with the training statistics (0.0 where a feature is constant)."""
        f = F.col(features_col)
        parts = []
        for i, (lo, hi) in enumerate(zip(self.lo, self.hi)):
            span = hi - lo
            parts.append(F.lit(0.0) if span == 0 else (f[i] - F.lit(lo)) / F.lit(span))
        return df.withColumn(features_col, F.array(*parts))


class ArrivalIngest:
    """The ``foreachBatch`` body: exactly-once company, quarantine and prediction tables under ``out_dir``."""

    def __init__(self, out_dir: str, classifier: StreamClassifier | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.classifier = classifier

    @property
    def companies_path(self) -> str:
        return f"{self.out_dir}/companies"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def predictions_path(self) -> str:
        return f"{self.out_dir}/predictions"

    def _seen(self, spark: SparkSession, first: str, last: str, batch_id: int) -> DataFrame | None:
        seen = None
        for path, schema in ((self.companies_path, COMPANY_SCHEMA), (self.quarantine_path, QUARANTINE_SCHEMA)):
            if not _exists(spark, path):
                continue
            keys = (
                spark.read.schema(schema)
                .parquet(path)
                .where(F.col("source_file").between(first, last) & (F.col("batch_id") < F.lit(batch_id)))
                .select(*KEY)
            )
            seen = keys if seen is None else seen.unionByName(keys)
        return seen

    def _write(self, df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = first_deliveries(batch).persist()
        files = lines.agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).first()
        if files["first"] is None:
            lines.unpersist()
            return
        seen = self._seen(spark, files["first"], files["last"], batch_id)
        new = lines if seen is None else lines.join(seen, on=KEY, how="left_anti")
        parsed = parse_deliveries(new).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        companies = parsed.where(F.col("kind") == "company").select(
            *KEY, "first_arrived_at", "name", "features", "label", "batch_id"
        )
        quarantined = parsed.where(F.col("kind").isin("short", "bad_amount", "bad_number")).select(
            *KEY, "n_fields", F.col("kind").alias("reason"), "first_arrived_at", "batch_id"
        )
        self._write(companies, self.companies_path)
        self._write(quarantined, self.quarantine_path)
        if self.classifier is not None:
            # Classify the rows as written: the batch's own output, independent of
            # the earlier-batch scan that produced them.
            written = (
                spark.read.schema(COMPANY_SCHEMA)
                .parquet(self.companies_path)
                .where(F.col("batch_id") == F.lit(batch_id))
            )
            keyed = written.withColumn("id", F.struct(*KEY))
            query = self.classifier.scale(keyed).select("id", "features")
            votes = majority_vote(self.classifier.index.search(query))
            preds = keyed.join(votes, on="id", how="inner").select(*KEY, "label", "prediction", "batch_id")
            self._write(preds, self.predictions_path)
        parsed.unpersist()
        lines.unpersist()


def start_ingest(
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    classifier: StreamClassifier | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest (and optional classifier) over a streaming DataFrame of deliveries."""
    writer = deliveries.writeStream.foreachBatch(ArrivalIngest(out_dir, classifier)).option(
        "checkpointLocation", checkpoint_dir
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_delivery_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of delivery files (Parquet, one or more per drop) from ``folder``, oldest first.

    With ``files_per_batch`` None, a micro-batch takes all files that are new.
    """
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_companies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested company table: source_file, line_no, first_arrived_at, name, features, label."""
    return spark.read.schema(COMPANY_SCHEMA).parquet(f"{out_dir.rstrip('/')}/companies").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined stream lines: source_file, line_no, n_fields, reason, first_arrived_at."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir.rstrip('/')}/quarantine").drop("batch_id")


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed predictions: source_file, line_no, label, prediction."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{out_dir.rstrip('/')}/predictions").drop("batch_id")
