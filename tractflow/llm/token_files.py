"""Token ids in compressed blocks with an index of documents.

A table of token blocks is a folder with two Parquet tables. ``dictionary``
holds the zstandard dictionary, trained on serialized id arrays, and its hash.
``blocks`` holds runs of documents in ascending ``doc_id`` order: one zstandard
frame per document, laid end to end, with the documents' ids, token counts and
frame offsets. A short document is read by slicing its own frame.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.llm.encoding import encoder
from tractflow.session import work_dir

BLOCKS = ("part int, part_start long, n_tokens long, dictionary_hash string, doc_ids array<long>, "
          "doc_tokens array<long>, frame_ends array<long>, frames binary")
_BLOCK_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                pa.list_(pa.int64()), pa.binary())
_BLOCK_NAMES = [x.split()[0] for x in BLOCKS.split(", ")]


def train_dictionary(docs: DataFrame, tokenizer: str, documents: int = 500, size: int = 32 << 10) -> bytes:
    """A compression dictionary from the ids of up to ``documents`` documents, 16 KB of each.

    The dictionary only helps short documents to compress; which documents it
    has seen changes no result. Too few documents give an empty dictionary.
    """
    texts = [r["text"][:20_000] for r in docs.select("text").where(F.length("text") > 0).limit(documents).collect()]
    found = [ids[offsets[k] : offsets[k + 1]].tobytes()[: 16 << 10] for _, ids, offsets in
             encoder(tokenizer).encode(pa.array(texts, pa.string())) for k in range(len(offsets) - 1)]
    if sum(map(len, found)) < 20 * size:
        return b""
    return zstandard.train_dictionary(size, found, k=256, d=8).as_bytes()


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                       block_bytes: int = 4 << 20, level: int = 1) -> None:
    """Encode every whole text, close it with ``end_id``, and write the blocks under ``path``.

    A null or empty text is its end id alone. Null ids come first, and rows that
    repeat an id stand side by side. A block closes at ``block_bytes`` of frames.
    """
    spark = docs.sparkSession
    trained = train_dictionary(docs, tokenizer)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=level, write_content_size=True, write_dict_id=False,
                                         dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        end, part, start = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        ids, counts, ends, frames, filled = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            row = (part, start, sum(counts), name, ids, counts, ends, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _BLOCK_TYPES)], _BLOCK_NAMES)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, tokens, offsets in encoder(tokenizer).encode(batch.column("text")):
                data, at = memoryview(tokens).cast("B"), (offsets * 4).tolist()
                for k in range(len(at) - 1):
                    frames.append(press.compress(bytes(data[at[k] : at[k + 1]]) + end))
                    filled += len(frames[-1])
                    ids.append(doc_ids[first + k])
                    counts.append((at[k + 1] - at[k]) // 4 + 1)
                    ends.append(filled)
                    if filled >= block_bytes:
                        yield block()
                        start += sum(counts)
                        ids, counts, ends, frames, filled = [], [], [], [], 0
        if ids:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks"))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the number of ids before each."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each task that wrote, however many documents there are.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total")).collect()
    before, starts = 0, []
    for part, total in sorted(map(tuple, parts)):
        starts.append((part, before))
        before += total
    table = spark.createDataFrame(starts, "part int, before long")
    return blocks.join(F.broadcast(table), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def _dictionary(spark: SparkSession, path: str) -> bytes:
    name, trained = spark.read.schema("hash string, dictionary binary").parquet(f"{path}/dictionary").first()
    if hashlib.sha256(trained).hexdigest() != name:
        raise ValueError(f"{path}: the dictionary doesn't match its hash")
    return bytes(trained)


def _unpacker(trained: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document; only its own frame leaves its block."""
    place = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    found = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", doc_id))
             .withColumn("k", place).withColumn("from", F.when(F.col("k") > 1, F.expr("frame_ends[k - 2]")).otherwise(0))
             .select(F.expr("substring(frames, int(from + 1), int(frame_ends[k - 1] - from))")).first())
    return found and np.frombuffer(_unpacker(_dictionary(spark, path)).decompress(found[0]), "<u4").tolist()


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each written document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from the blocks."""
    trained = _dictionary(spark, path)
    name = hashlib.sha256(trained).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = _unpacker(trained)
        for batch in batches:
            for start, found, ids, ends, frames in zip(*(batch.column(c) for c in (
                    "start", "dictionary_hash", "doc_ids", "frame_ends", "frames"))):
                if found.as_py() != name:
                    raise ValueError(f"{path}: a block was written with another dictionary")
                data, at = memoryview(frames.as_buffer()), [0, *ends.as_py()]
                whole = [unpack.decompress(data[a:b]) for a, b in zip(at, at[1:])]
                counts = np.array([len(x) // 4 for x in whole], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.as_py(), pa.int64()), pa.array(start.as_py() + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array([zlib.crc32(x) for x in whole], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_token_blocks(spark, path).select("start", "dictionary_hash", "doc_ids", "frame_ends", "frames")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def new_folder(spark: SparkSession) -> str:
    """A folder for token blocks in the shared work folder."""
    return f"{work_dir(spark)}/corpus/tokens-{uuid.uuid4().hex}"
