"""Store a corpus as a single stream of token ids in Parquet, laid out for selective reads.

``<folder>/tokens`` has one file per shard and one row per document, in ascending ``doc_id`` order:
``doc_id``, ``shard``, ``shard_start`` (the token offset within the shard), ``n_tokens`` and ``token_ids``.
The scalar columns are small and delta-encoded, and the sorted ones let row group statistics and page
indexes skip to a document or an offset. ``<folder>/shards`` holds each shard's offset in the stream.
It is written last, so incomplete output cannot be read.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_batches import clean_text, to_list_array, iter_text_slices
from tillroll.llm.tokenizing import END_ID, Encoder, encoder_factory

TOKENS_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, token_ids array<int>"
SHARDS_SCHEMA = "shard int, first_token bigint, end_token bigint"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings for token ids.

    ``dictionary`` encoding suits text; ``delta`` suits slowly increasing ids or a very large vocabulary.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 512 * 1024
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"unknown encoding {self.encoding!r}; choose dictionary or delta"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder``, which must have no token files yet.

    A null or empty text produces only the end id. Every row is written: a null ``doc_id`` sorts first, and
    rows with the same ``doc_id`` are ordered by text. Other columns are ignored.
    """
    spark = docs.sparkSession
    sorted_docs = docs.select(
        F.col("doc_id").cast("bigint"), clean_text().alias("text")
    )
    sorted_docs = sorted_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encode = partial(_encode_shard, encoder_factory(spark, tokenizer_file), end_id)
    tokens = sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode, TOKENS_SCHEMA
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    shard_sizes = (
        _read_tokens(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    end = F.sum("size").over(Window.orderBy("shard"))
    shards = shard_sizes.select(
        "shard", (end - F.col("size")).alias("first_token"), end.alias("end_token")
    )
    shards.write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's token offset in the stream), ``n_tokens`` and ``token_ids``.

    Column pruning skips ``token_ids`` if unused, and a filter on ``doc_id`` reads only the pages it needs.
    """
    return _with_start_offsets(_read_tokens(spark, folder), _read_shards(spark, folder))


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the documents that overlap the token range ``[start, stop)``, with their ids clipped to that range."""
    tokens = _read_tokens(spark, folder)
    shards = _read_shards(spark, folder)
    overlapping = shards.filter(
        (F.col("end_token") > start)
        & (F.col("first_token") < stop)
        & F.lit(start < stop)
    )
    first, last = overlapping.agg(F.min(F.struct("*")), F.max(F.struct("*"))).first()
    if first is None:
        return _with_start_offsets(tokens, shards).limit(0)

    shard = F.col("shard")
    offset = F.col("shard_start")
    first_doc_candidates = tokens.filter(
        (shard == first.shard) & (offset <= start - first.first_token)
    )
    (first_doc_offset,) = first_doc_candidates.agg(F.max(offset)).first()
    tokens = tokens.filter(
        (shard > first.shard) | ((shard == first.shard) & (offset >= first_doc_offset))
    )
    tokens = tokens.filter(
        (shard < last.shard)
        | ((shard == last.shard) & (offset < stop - last.first_token))
    )

    clipped_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - clipped_start
    ids = F.slice(
        "token_ids",
        (clipped_start - F.col("start") + 1).cast("int"),
        length.cast("int"),
    )
    return _with_start_offsets(tokens, shards).withColumns(
        {"start": clipped_start, "n_tokens": length, "token_ids": ids}
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _with_start_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each document's global ``start`` offset. The broadcast table has only one row per write task."""
    start = F.col("first_token") + F.col("shard_start")
    return tokens.join(F.broadcast(shards), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "token_ids"
    )


def _encode_shard(
    make_encoder: Callable[[], Encoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, shard_offset = None, 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        encoder = encoder or make_encoder()
        ids, offsets = encoder.encode(docs["text"]).ended_with(end_id)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "shard": docs["shard"],
                "shard_start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_list_array(ids.view("<i4"), offsets),
            }
        )
        shard_offset += len(ids)
