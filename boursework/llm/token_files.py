"""Write and read a tokenized corpus as range-coded binary files.

A file is a sequence of independently decodable blocks, each holding whole documents::

    "TKR1"  document count u32  index bytes u32  encoded bytes u64  CRC-32 of the token ids u32
    zlib-compressed index: document ids (i64), then validity flags, then token counts
    encoded token ids (see ``range_coder``)
    CRC-32 of all the above, u32

All numbers are little-endian. The trailing checksum detects corruption before decoding; the header
checksum verifies the decoded token ids.
"""

import string
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boursework.llm import files, range_coder
from boursework.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from boursework.llm.segments import (
    SegmentEncoder,
    make_batch_encoder,
    make_word_encoder,
)
from boursework.llm.tasks import chunks, broadcast_with_worker_cache

BLOCK_TOKENS = 3 << 20

_BYTES_PER_TOKEN = 3
_MANIFEST_SCHEMA = "path string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_MAGIC = b"TKR1"
_HEADER_FORMAT = "<4sIIQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_FORMAT = "<I"
_CHECKSUM_BYTES = struct.calcsize(_CHECKSUM_FORMAT)

_TRAILING_PUNCTUATION = b'.,;:!?")#$%&*'

# A tokenizer that supports per-word encoding gives this text the same ids in both modes.
_VALIDATION_TEXT = (
    "It's one,    Two.\n\n\nthree...\tfour ,5.6 été. \u0301x\r\n <|a|>. end \n\n"
)


class CorruptBlockError(ValueError):
    """Raised when a token file block is truncated or fails checksum validation."""


class TokenBlock(NamedTuple):
    """A batch of documents: their ids, token counts and concatenated tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize documents into a new directory in ascending ``doc_id`` order; return the manifest.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library. The only special token added
    is ``end_id``, after each document. Set ``by_word`` for a tokenizer that drops whitespace:
    each distinct word is then encoded once, which gives the same ids many times faster.

    Null or empty text encodes to just ``end_id``. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are kept. Other columns are ignored. Documents are never
    split, so a very long one produces an oversized block. Empty input writes no token files.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        sample = pa.array([_VALIDATION_TEXT])
        encodings = [
            _build_encoder(per_word, definition).encode(sample)[0]
            for per_word in (False, True)
        ]
        if not np.array_equal(*encodings):
            raise ValueError(f"{tokenizer_path} can't be applied word by word")
    encoder = broadcast_with_worker_cache(
        docs.sparkSession, definition, partial(_build_encoder, by_word)
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    texts = texts.orderBy("doc_id", F.xxhash64("text"))
    files.write_files(
        texts,
        output_dir,
        partial(_write_file, encoder, end_id, block_tokens),
        _MANIFEST_SCHEMA,
    )
    return files.read_manifest(docs.sparkSession, output_dir, _MANIFEST_SCHEMA)


def read_tokens(spark: SparkSession, input_dir: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    With ``packed``, the ids are little-endian 32-bit integers in one binary value, not an array.
    A corrupt or truncated file fails the job, to avoid silently training on bad data.
    """
    # An unpartitioned window is safe here: the manifest has one small row per file.
    preceding_files = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    manifest = files.read_manifest(spark, input_dir, _MANIFEST_SCHEMA)
    with_offsets = manifest.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_files))
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return files.repartition_by_file(with_offsets).mapInArrow(
        partial(_read_files, packed), schema
    )


def pack_block(block: TokenBlock) -> bytes:
    """Serialize a block to bytes."""
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    columns = [block.doc_ids.fill_null(0).to_numpy(), has_id, block.lengths]
    index = zlib.compress(np.array(columns, "<i8"))
    encoded = range_coder.compress(block.tokens)
    checksum = zlib.crc32(block.tokens.astype("<i4", copy=False))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(has_id), len(index), len(encoded), checksum
    )
    return header + index + encoded + _pack_checksum(header, index, encoded)


def read_blocks(stream: BinaryIO, size: int) -> Iterator[TokenBlock]:
    """Validate and decode the blocks in the next ``size`` bytes of a stream."""
    while size:
        header = stream.read(_HEADER_BYTES)
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise CorruptBlockError("a block's header is missing")
        _, n_documents, index_bytes, encoded_bytes, checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        size -= _HEADER_BYTES + index_bytes + encoded_bytes + _CHECKSUM_BYTES
        if size < 0:
            raise CorruptBlockError("a block runs past the end of its file")
        index = stream.read(index_bytes)
        encoded = stream.read(encoded_bytes)
        if stream.read(_CHECKSUM_BYTES) != _pack_checksum(header, index, encoded):
            raise CorruptBlockError("a block doesn't match its checksum")
        tokens = range_coder.decompress(encoded)
        if zlib.crc32(tokens) != checksum:
            raise CorruptBlockError("a block's decoded ids don't match their checksum")
        doc_ids, has_id, lengths = np.frombuffer(zlib.decompress(index), "<i8").reshape(
            3, n_documents
        )
        yield TokenBlock(pa.array(doc_ids, mask=has_id == 0), lengths, tokens)


def _pack_checksum(*parts: bytes) -> bytes:
    return struct.pack(_CHECKSUM_FORMAT, zlib.crc32(b"".join(parts)))


def _build_encoder(by_word: bool, definition: str) -> SegmentEncoder:
    tokenizer = Tokenizer.from_str(definition)
    split_mask = np.zeros((256, 256), bool)
    if not by_word:
        return SegmentEncoder(make_batch_encoder(tokenizer), split_mask, cache_bytes=0)
    split_mask[:, list(b" \n")] = True
    split_mask[
        np.ix_(list(string.ascii_letters.encode()), list(_TRAILING_PUNCTUATION))
    ] = True
    return SegmentEncoder(make_word_encoder(tokenizer), split_mask)


def _write_file(
    encoder: Callable[[], SegmentEncoder],
    end_id: int,
    block_tokens: int,
    prefix: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, object]]:
    tokenized_chunks = _tokenize_batches(
        batches, encoder(), end_id, _BYTES_PER_TOKEN * block_tokens
    )
    blocks = _coalesce_blocks(tokenized_chunks, block_tokens)
    if (first_block := next(blocks, None)) is None:
        return
    entry = {"path": f"{prefix}.tokens", "n_documents": 0, "n_tokens": 0, "n_bytes": 0}
    with files.created(entry["path"]) as out:
        for block in chain([first_block], blocks):
            entry["n_documents"] += len(block.lengths)
            entry["n_tokens"] += len(block.tokens)
            entry["n_bytes"] += out.write(pack_block(block))
    yield entry


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: SegmentEncoder,
    end_id: int,
    chunk_bytes: int,
) -> Iterator[TokenBlock]:
    for batch in batches:
        for chunk in chunks(batch["text"], chunk_bytes):
            tokens, offsets = encoder.encode(batch["text"][chunk])
            terminated_tokens = np.insert(tokens, offsets[1:], end_id)
            yield TokenBlock(
                batch["doc_id"][chunk], np.diff(offsets) + 1, terminated_tokens
            )


def _coalesce_blocks(
    blocks: Iterator[TokenBlock], block_tokens: int
) -> Iterator[TokenBlock]:
    """Merge small blocks until each has about ``block_tokens`` tokens."""
    buffer: list[TokenBlock] = []
    for block in chain(blocks, [None]):
        buffer += [block] if block else []
        if buffer and (
            block is None or sum(len(part.tokens) for part in buffer) >= block_tokens
        ):
            doc_ids, lengths, tokens = zip(*buffer)
            buffer = []
            yield TokenBlock(
                pa.concat_arrays(doc_ids),
                np.concatenate(lengths),
                np.concatenate(tokens),
            )


def _read_files(
    packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with files.open_input_stream(entry["path"]) as stream:
            for doc_ids, lengths, tokens in read_blocks(stream, entry["n_bytes"]):
                offsets = lengths_to_offsets(lengths)
                if packed:
                    token_ids = to_binary_array(tokens, 4 * offsets).cast(pa.binary())
                else:
                    token_ids = to_list_array(tokens, offsets)
                columns = [doc_ids, start + offsets[:-1], lengths, token_ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                start += len(tokens)
