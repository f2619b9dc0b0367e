"""Encoding and decoding of whole texts through a table of distinct words.

1. Texts are split into words, block by block. A block keeps each document's
   word numbers and sends its distinct words, dealt by hash, to the word table.
2. In the word table equal words of all blocks meet; each is encoded once.
3. The ids go back to the blocks, where every document joins them by the
   positions of its words. Pieces are joined to ids in the same way to decode.

A word reaches the table once per block however often it is used, so frequent
words make no large group.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tractflow.llm.encoding import encoder, joined, slices, split_words

BLOCK_BYTES = 48 << 20
#: Bytes of compressed word numbers whose documents are joined at once.
RUN_BYTES = 2 << 20
_ROWS = "block long, shelf int, doc_id long, data binary, counts binary"
_ARROW = pa.schema([("block", pa.int64()), ("shelf", pa.int32()), ("doc_id", pa.int64()), ("data", pa.binary()),
                    ("counts", pa.binary())])
_TEXTS = "doc_id long, ids array<int>, decoded string"
_TEXTS_ARROW = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def _shelved(words: list[str], shelves: int) -> tuple[np.ndarray, np.ndarray]:
    """Shelf of each word in the word table, and the words' order by shelf."""
    shelf = np.fromiter((zlib.crc32(w.encode()) % shelves for w in words), np.int32, len(words))
    return shelf, np.argsort(shelf, kind="stable")


def _split(docs: DataFrame, shelves: int, numbers: bool) -> DataFrame:
    """With ``numbers`` each document's word numbers, else each block's distinct words by shelf."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, press = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for first, texts in slices(batch.column("text"), BLOCK_BYTES):
                words, offsets = split_words(texts)
                distinct = words.dictionary.to_pylist()
                shelf, order = _shelved(distinct, shelves)
                if numbers:
                    place = np.empty(len(order), "<i4")
                    place[order] = np.arange(len(order))
                    placed = place[words.indices.to_numpy()]
                    data = [press.compress(placed[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(data), block)), pa.nulls(len(data), pa.int32()),
                         batch.column("doc_id").slice(first, len(data)), pa.array(data, pa.binary()),
                         pa.nulls(len(data), pa.binary())], schema=_ARROW)
                else:
                    used, starts = np.unique(shelf[order], return_index=True)
                    stops = [*starts[1:], len(order)]
                    data = ["\n".join([distinct[k] for k in order[a:b]]).encode() for a, b in zip(starts, stops)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), block)), pa.array(used, pa.int32()), pa.nulls(len(used), pa.int64()),
                         pa.array(data, pa.binary()), pa.nulls(len(used), pa.binary())], schema=_ARROW)
                block += 1

    return docs.select("doc_id", "text").mapInArrow(split, _ROWS)


def _encode_shelf(tokenizer: str, table: pa.Table) -> pa.Table:
    """Encode the distinct words of a shelf once and answer every block that asked."""
    asked = [bytes(x.as_buffer()).decode().split("\n") for x in table.column("data")]
    distinct = list({w: None for words in asked for w in words})
    tool = encoder(tokenizer)
    known = dict(zip(distinct, tool.coded(pa.array(distinct, pa.large_string())).to_pylist()))
    tool.known = {"": b""}  # no other shelf has these words
    found = [[known[w] for w in words] for words in asked]
    return pa.table([table.column("block"), table.column("shelf"), table.column("doc_id"),
                     pa.array([b"".join(x) for x in found], pa.binary()),
                     pa.array([np.fromiter(map(len, x), "<u4", len(x)).tobytes() for x in found], pa.binary())], schema=_ARROW)


@functools.lru_cache(maxsize=1)
def piece_table(tokenizer: str) -> pa.Array:
    """Pieces by id."""
    tool = encoder(tokenizer).tokenizer
    if tool.decoder is not None:
        raise ValueError(f"{tokenizer}: only tokenizers that decode to their pieces, joined by spaces, are supported")
    by_id = {i: piece for piece, i in tool.get_vocab(with_added_tokens=True).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_string())


def _join_block(tokenizer: str, run_bytes: int, table: pa.Table) -> pa.Table:
    """Join ids and pieces to the documents of a block by word position."""
    answers = table.filter(pc.is_valid(table.column("shelf"))).sort_by("shelf")
    docs = table.filter(pc.is_null(table.column("shelf")))
    ids = np.frombuffer(b"".join(x.as_py() for x in answers.column("data")), "<u4")
    ends = np.r_[0, np.cumsum(np.frombuffer(b"".join(x.as_py() for x in answers.column("counts")), "<u4") // 4)].astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spelled = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), piece_table(tokenizer).take(pa.array(ids))), space)
    spelled = pc.binary_join_element_wise(spelled, pc.if_else(pa.array(np.diff(ends) > 0), space, none), none)
    unpack, batches = zstandard.ZstdDecompressor(), []
    for first, packed in slices(docs.column("data"), run_bytes):
        numbers = [np.frombuffer(unpack.decompress(x.as_py()), "<i4") for x in packed]
        offsets = np.r_[0, np.cumsum([len(x) for x in numbers])].astype(np.int64)
        every = pa.array(np.concatenate(numbers))
        data, at = joined(coded, every, offsets)
        found = pa.ListArray.from_arrays(pa.array((at // 4).astype(np.int32)), pa.array(np.frombuffer(data, "<i4", at[-1] // 4)))
        data, at = joined(spelled, every, offsets)
        texts = [str(data[a : max(a, b - 1)], "utf-8") for a, b in zip(at.tolist(), at[1:].tolist())]
        doc_ids = docs.column("doc_id").slice(first, len(packed)).combine_chunks()
        batches.append(pa.RecordBatch.from_arrays([doc_ids, found, pa.array(texts, pa.string())], schema=_TEXTS_ARROW))
    return pa.Table.from_batches(batches, _TEXTS_ARROW)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Columns: ``doc_id``, ``ids`` (the text's token ids in order) and ``decoded`` (the text
    that these ids decode to). ``tokenizer`` is the tokenizer's file. A null text
    counts as empty; repeated rows are returned each; other columns are ignored.
    ``docs`` is read twice and must give the same rows in the same partitions, as a
    stored table does.
    """
    shelves, run_bytes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), RUN_BYTES

    def encode(shelf: pa.Table) -> pa.Table:
        return _encode_shelf(tokenizer, shelf)

    def join(block: pa.Table) -> pa.Table:
        return _join_block(tokenizer, run_bytes, block)

    answers = _split(docs, shelves, numbers=False).groupBy("shelf").applyInArrow(encode, _ROWS)
    return _split(docs, shelves, numbers=True).unionByName(answers).groupBy("block").applyInArrow(join, _TEXTS)
