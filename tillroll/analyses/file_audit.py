"""Audit an archive of delivered export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.exports import (
    ENCODING,
    parse_header,
    validate_records,
    without_carriage_return,
)


def audit_export_files(archive: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Validate every archived file against the ingest rules, without writing anything.

    Returns each file's ``status`` (``ok``, ``empty`` or ``bad_header``), its total, accepted and rejected
    record counts, and ``copy_of``: the earliest preceding file with identical bytes, if any.
    """
    lines = F.transform(
        F.split(F.decode("csv_bytes", encoding), "\n"), without_carriage_return
    )
    decoded = archive.select("file_id", F.array_remove(lines, "").alias("lines"))
    with_header = parse_header(decoded.withColumn("header", F.get("lines", 0)))
    exploded = with_header.select(
        *with_header.drop("lines").columns,
        F.posexplode_outer("lines").alias("position", "line")
    )

    is_record = F.col("position") > 0
    status = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("refusal").isNull(), "ok")
        .otherwise("bad_header")
    )
    validation_results = (
        validate_records(exploded)
        .groupBy("file_id", status.alias("status"))
        .agg(
            F.count_if(is_record).alias("n_records"),
            F.count_if(is_record & F.col("reason").isNull()).alias("n_accepted"),
            F.count_if(is_record & F.col("reason").isNotNull()).alias("n_rejected"),
        )
    )

    digests = archive.select(
        "file_id", "file_name", F.sha2("csv_bytes", 256).alias("digest")
    )
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    copy_of = F.when(F.col("original") < F.col("file_id"), F.col("original")).alias(
        "copy_of"
    )
    audited = lookup_join(digests, originals, ["digest"]).join(
        validation_results, "file_id"
    )
    return audited.select(
        "file_id",
        "file_name",
        "status",
        "n_records",
        "n_accepted",
        "n_rejected",
        copy_of,
    )
