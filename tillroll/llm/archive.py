"""A content-addressed archive of WARC records.

A record consists of a header (``head``, all bytes before the payload) and a payload. Headers are
stored verbatim in one Parquet table. Payloads are deduplicated and stored in another, keyed by
SHA-256 digest. Joining the two reconstructs the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.steps import steps
from tillroll.sources.folders import Folder
from tillroll.sources.parquet_files import parquet_writer

RECORD_END = b"\r\n\r\n"

_SCHEMAS = {
    "heads": "head binary, digest binary, holds_payload boolean",
    "payloads": "digest binary, checksum long, payload binary",
}


def payload_digest(payload: Column | str) -> Column:
    """Return the binary SHA-256 digest used as a payload's storage key."""
    return F.unhex(F.sha2(payload, 256))


class Archive:
    """An append-only, single-writer archive in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folders = {
            name: (Folder(spark, path) / name).create().path for name in _SCHEMAS
        }

    def heads(self) -> DataFrame:
        """Return one header row per record. ``holds_payload`` is false for reference-only records."""
        return self._read("heads")

    def payloads(self) -> DataFrame:
        return self._read("payloads")

    def add_records(self, records_df: DataFrame) -> None:
        """Append records with ``head`` and ``payload`` columns, treating null payloads as empty."""
        payload = F.coalesce("payload", F.lit(b"")).alias("payload")
        headers_df = records_df.select("head", payload_digest(payload).alias("digest"))
        self.add(
            headers_df.withColumn("holds_payload", F.lit(True)),
            records_df.select(payload),
        )

    def add(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        """Append headers with the :meth:`heads` schema, and each ``payload`` not already stored.

        To detect hash collisions, new payloads are deduplicated by their bytes and match a stored
        payload only if both the digest and an independent checksum agree. A digest collision raises
        ``ValueError``. Headers are written last, so an interrupted job never leaves a record
        without its payload.
        """
        new_payloads_df = (
            payloads_df.select("payload")
            .distinct()
            .select(
                payload_digest("payload").alias("digest"),
                F.xxhash64("payload").alias("checksum"),
                "payload",
            )
        )
        existing_df = self.payloads()
        if not existing_df.isEmpty():
            new_payloads_df = new_payloads_df.join(
                existing_df, ["digest", "checksum"], "left_anti"
            )
        with steps(self.spark):
            self._append("payloads", new_payloads_df)
            if (
                collision := self.payloads()
                .groupBy("digest")
                .count()
                .filter("count > 1")
                .first()
            ):
                raise ValueError(
                    f"Different payloads have the digest {collision.digest.hex()}"
                )
            self._append("heads", headers_df.select("head", "digest", "holds_payload"))

    def records(self) -> DataFrame:
        """Return each record's ``head``, full ``payload`` and original bytes (``record``).

        Payload digests are verified on read. Reading a record whose payload is missing or corrupt
        fails the job. Adaptive query execution handles join skew from widely shared payloads.
        """
        valid_payloads_df = self.payloads().filter(
            payload_digest("payload") == F.col("digest")
        )
        payload_error = F.raise_error(
            F.concat(F.lit("Missing or damaged payload "), F.hex("digest"))
        )
        body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
        return (
            self.heads()
            .join(valid_payloads_df, "digest", "left")
            .withColumn("payload", F.coalesce("payload", payload_error))
            .select(
                "head",
                "payload",
                F.concat("head", body, F.lit(RECORD_END)).alias("record"),
            )
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(self._folders[table])

    def _append(self, table: str, df: DataFrame) -> None:
        parquet_writer(df).mode("append").save(self._folders[table])
