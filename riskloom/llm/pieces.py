"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Text is split wherever no piece contains the two adjacent characters, since no merge can cross such
a boundary. Each distinct segment is merged once, using a priority queue of adjacent pairs ordered
by score, and every result is validated against the sentencepiece library before use.
"""

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, make_valid_utf8
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from riskloom.llm.text import null_to_empty

# Per-task limits: the approximate bytes or token IDs processed at a time, and the segments cached.
_SLICE_SIZE = 1 << 21
_SEGMENT_CACHE_SIZE = 400_000


def get_model_path(name: str, folder: str | None = None) -> str:
    """Return the path of a model in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and, optionally, the round-trip text ``decoded``.

    The model file is read once, on the driver. A null or empty text yields only the requested BOS
    and EOS IDs. Duplicate rows are each encoded. No shuffle is required.
    """
    model, unnormalised_model = load_bpe_model(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PriorityQueueEncoder(model, unnormalised_model)
        for batch in batches:
            for rows in _slice_batch(batch, pc.binary_length(batch["text"])):
                ids = encoder.encode(rows["text"].to_pylist(), add_bos, add_eos)
                decoded = (
                    {"decoded": _decode(encoder.library, ids)} if with_decoded else {}
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": ids, **decoded})

    texts = docs.select("doc_id", make_valid_utf8(null_to_empty("text")).alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    if with_decoded:
        schema.add("decoded", StringType())
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``, ignoring null arrays and null IDs."""
    model = Path(model_path).read_bytes()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for rows in _slice_batch(batch, pc.list_value_length(batch["ids"])):
                text = _decode(processor, rows["ids"])
                yield pa.record_batch({"doc_id": rows["doc_id"], "text": text})

    non_null_ids = array_compact(coalesce("ids", array())).cast("array<int>")
    ids_df = encoded.select("doc_id", non_null_ids.alias("ids"))
    schema = StructType([ids_df.schema["doc_id"]]).add("text", StringType())
    return ids_df.mapInArrow(decode_batches, schema)


class PriorityQueueEncoder:
    """Per-task BPE encoder. ``unnormalised_model`` is used to validate the merge results."""

    def __init__(self, model: bytes, unnormalised_model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._checker = SentencePieceProcessor(model_proto=unnormalised_model)
        self._ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(processor.vocab_size())
            if not (processor.is_control(piece_id) or processor.is_byte(piece_id))
            and not processor.is_unknown(piece_id)
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._known: dict[str, tuple[int, ...]] = {}

        char_bigrams = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        code_points = np.array(
            [(ord(left), ord(right)) for left, right in char_bigrams]
        )
        alphabet = np.unique(code_points)
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[tuple(self._letter[code_points].T)] = True

    def encode(self, texts: list[str], add_bos: bool, add_eos: bool) -> pa.ListArray:
        """Return the token IDs of each text."""
        segments, segment_offsets = self._segments(
            [self.library.normalize(t) for t in texts]
        )
        dict_encoded = segments.dictionary_encode()
        merged = self._merge_all(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        ids = merged.values.to_numpy()
        offsets = merged.offsets.to_numpy()[segment_offsets]
        offset_shifts = np.arange(len(offsets), dtype=np.int32)
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self.library.bos_id())
            offsets = offsets + offset_shifts
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.library.eos_id())
            offsets = offsets + offset_shifts
        return pa.ListArray.from_arrays(offsets, ids)

    def merge(self, segment: str) -> list[int]:
        """Merge the best-scoring adjacent pair, the leftmost on a tie, until no pair is a piece."""
        costs, size = self._costs, len(segment)
        # Symbols are identified by start offset. A symbol merged into its left neighbour has its
        # end set to -1, which marks its heap entries as stale.
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        heap = [
            (costs[pair], left, left + 1, left + 2)
            for left in range(size - 1)
            if (pair := segment[left : left + 2]) in costs
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right], previous[end] = end, -1, left
            if left and (pair := segment[previous[left] : end]) in costs:
                heappush(heap, (costs[pair], previous[left], left, end))
            if end < size and (pair := segment[left : ends[end]]) in costs:
                heappush(heap, (costs[pair], left, end, ends[end]))

        ids, start = [], 0
        while start < size:
            piece, start = segment[start : ends[start]], ends[start]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def _segments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the segments of all texts, and each text's offset into it."""
        joined = "".join(texts)
        char_indices = self._letter[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[char_indices[:-1], char_indices[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        utf8_bytes = joined.encode() + b" "
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        )[boundaries]
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return segments, np.searchsorted(boundaries, text_starts)

    def _merge_all(self, segments: list[str]) -> pa.ListArray:
        if len(self._known) > _SEGMENT_CACHE_SIZE:
            self._known.clear()
        uncached = [segment for segment in segments if segment not in self._known]
        for segment, expected in zip(
            uncached, self._checker.encode(uncached, num_threads=1)
        ):
            ids = self.merge(segment)
            if ids != expected:
                raise RuntimeError(
                    f"sentencepiece encodes {segment[:80]!r} differently"
                )
            self._known[segment] = tuple(ids)
        return pa.array(
            [self._known[segment] for segment in segments], pa.list_(pa.int32())
        )


def load_bpe_model(path: str) -> tuple[bytes, bytes]:
    """Load and validate a BPE model, returning it serialized with and without normalisation."""
    model = Path(path).read_bytes()
    proto = ModelProto.FromString(model)
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE:
        raise ValueError(f"{path} is not a merge-type (BPE) model")
    all_pieces_supported = all(
        piece.type not in (piece.USER_DEFINED, piece.UNUSED) for piece in proto.pieces
    )
    if not (all_pieces_supported and proto.trainer_spec.byte_fallback):
        raise ValueError(
            f"{path} must have byte fallback, and no user-defined or unused pieces"
        )
    proto.normalizer_spec.Clear()
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    return model, proto.SerializeToString()


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [processor.decode(row.values.to_numpy().tolist()) for row in ids], pa.string()
    )


def _slice_batch(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    slice_indices = np.cumsum(sizes.to_numpy(), dtype=np.int64) // _SLICE_SIZE
    _, starts, lengths = np.unique(slice_indices, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)
