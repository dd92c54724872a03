"""Token ids in compact binary files: frequency-ranked, in byte-aligned variable length."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberstar.llm.bpe import read_tokenizer
from emberstar.llm.chunks import PiecewiseEncoder
from emberstar.llm.tables import id_and_text, stored

# A file is a row of blocks. A block is this header, then for its documents the ids (8 bytes
# each), whether the id is null (1) and the number of tokens (4), then the token ids in order
# of falling frequency in the block (4), the control bytes and the data bytes.
HEADER = np.dtype([("magic", "S4"), ("docs", "<u4"), ("ranks", "<u4"), ("tokens", "<u8"), ("data", "<u8")])
MAGIC = b"IDV1"
# For each control byte the lengths of the four numbers that it describes, two bits for each.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
BLOCK_TOKENS = 1 << 21


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers, each in one to four bytes."""
    longer = [(numbers >= limit).view(np.uint8) for limit in (1 << 8, 1 << 16, 1 << 24)]
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = longer[0] + longer[1] + longer[2]
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    kept = np.arange(4, dtype=np.uint8) <= codes[: len(numbers), None]
    return control.tobytes(), numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote: lengths by table lookup, then their bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    numbers = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(lengths > k)
        numbers[more] |= raw[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def write_block(out: BinaryIO, doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
    """Append one block; its most frequent token gets the number 0."""
    frequency = np.bincount(ids)
    ranked = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack(rank[ids])
    header = np.array([(MAGIC, len(counts), len(ranked), len(ids), len(data))], HEADER)
    out.write(header.tobytes())
    out.write(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
    out.write(doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes())
    out.write(counts.astype("<u4").tobytes())
    out.write(ranked.astype("<u4").tobytes())
    out.write(control)
    out.write(data)


def read_blocks(file: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The blocks of a file: document ids, their numbers of tokens, and all token ids."""
    while head := file.read(HEADER.itemsize):
        header = np.frombuffer(head, HEADER)[0]
        if header["magic"] != MAGIC:
            raise ValueError("not a token file")
        docs, ranks, tokens = int(header["docs"]), int(header["ranks"]), int(header["tokens"])
        doc_ids = np.frombuffer(file.read(8 * docs), "<i8")
        missing = np.frombuffer(file.read(docs), np.uint8).astype(bool)
        counts = np.frombuffer(file.read(4 * docs), "<u4")
        ranked = np.frombuffer(file.read(4 * ranks), "<u4")
        control, data = file.read(-(-tokens // 4)), file.read(int(header["data"]))
        yield pa.array(doc_ids, mask=missing), counts, ranked[unpack(control, data, tokens)]


_encoders: dict[int, PiecewiseEncoder] = {}


def _encoder(text: str) -> PiecewiseEncoder:
    """The tokenizer of a JSON text, kept by each worker process with the words it has met."""
    key = hash(text)
    if key not in _encoders:
        tokenizer = Tokenizer.from_str(text)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

        def encode(words: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        _encoders.clear()
        _encoders[key] = PiecewiseEncoder(encode, lambda text: encode([text])[0], special)
    return _encoders[key]


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode every whole text and write the token ids to files in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null or empty text is that id alone. Documents without
    an id come first, rows with equal ids in the order of their text. ``folder`` is a location
    that every executor can write to. Returns one row per file, in order: ``part``, ``path``,
    ``n_docs``, ``n_tokens`` and ``start``, the number of tokens in all files before. A task
    that runs twice writes two files, of which only the successful one is listed.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    filesystem, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    filesystem.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(source.value), TaskContext.get().partitionId()
        path, n_docs, n_tokens, waiting, size = f"{root}/{part:06d}-{uuid.uuid4().hex}.ids", 0, 0, [], 0

        def flush(out: BinaryIO) -> None:
            ids, counts, tokens = zip(*waiting)
            write_block(out, pa.concat_arrays(ids), np.concatenate(counts), np.concatenate(tokens))

        with filesystem.open_output_stream(path) as out:
            for batch in batches:
                done = 0
                for counts, ids in encoder(batch.column(1)):
                    n = len(counts)
                    tokens = np.insert(ids, np.cumsum(counts), end_id)
                    waiting.append((batch.column(0).slice(done, n), counts + 1, tokens))
                    done, n_docs, n_tokens, size = done + n, n_docs + n, n_tokens + len(tokens), size + len(tokens)
                    if size > BLOCK_TOKENS:
                        flush(out)
                        waiting, size = [], 0
            if waiting:
                flush(out)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = id_and_text(docs, id_column, text_column).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.where("n_docs > 0").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read files that ``write_token_files`` lists; one task reads one file, block by block.

    Returns per document ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers).
    """
    filesystem = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with filesystem.open_input_stream(path) as file:
                    for doc_ids, counts, ids in read_blocks(file):
                        ends = np.cumsum(counts, dtype=np.int64)
                        raw = memoryview(ids.astype("<u4").tobytes())
                        sums = [zlib.crc32(raw[4 * (end - n) : 4 * end]) for n, end in zip(counts.tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids, pa.array(start + ends - counts), pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        start += int(ends[-1])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
