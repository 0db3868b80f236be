"""SentencePiece BPE encoding and decoding, vectorised across all words in a chunk.

The distinct words in a chunk are stored in one flat symbol array. Each round finds every word's
lowest pair rank with a segmented minimum, merges the leftmost such pair in all words at once, and
compacts the array. Words with no mergeable pair are removed until none remain.

The sentencepiece library is only used to load the vocabulary. Ids and texts match its output.
"""

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sparestock.llm import ragged
from sparestock.llm.tasks import make_chunked_udf

SPACE_MARK = "▁"
SPACE = ord(" ")

# A merge is packed into an int64: rank in the high 32 bits, merged piece id in the low 32 bits.
NO_MERGE = np.iinfo(np.int64).max
LOW_32_MASK = (1 << 32) - 1

# One round per merge is quadratic in word length, so longer words are merged with a heap instead.
MAX_ROUND_SYMBOLS = 256

# Invalid UTF-8 bytes under surrogateescape. SentencePiece decodes each as a replacement character.
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no input normalisation."""

    end_id: int
    char_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merges: np.ndarray
    surfaces: pa.Array
    is_control: np.ndarray
    is_byte: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load a ``.model`` file. Raise ``ValueError`` if the model type is unsupported."""
        sp = SentencePieceProcessor(model_file=model_file)
        ids = list(range(sp.get_piece_size()))
        is_control = np.array(sp.is_control(ids))
        is_byte = np.array(sp.is_byte(ids))
        normal_ids = np.flatnonzero(
            ~is_control & ~is_byte & ~np.array(sp.is_unknown(ids))
        ).tolist()
        vocab = {sp.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids}
        _validate_model(sp, vocab, is_byte)

        char_ids = np.full(0x110000, -1, np.int32)
        for piece in vocab:
            if len(piece) == 1:
                char_ids[ord(piece)] = vocab[piece]
        _, ranks = np.unique(-np.array(sp.get_score(ids)), return_inverse=True)
        merges = {
            vocab[piece[:split]] << 32
            | vocab[piece[split:]]: int(ranks[merged_id]) << 32
            | merged_id
            for piece, merged_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        byte_ids = [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        fixed_forms = {i: bytes([value]) for value, i in enumerate(byte_ids)}
        fixed_forms[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        inner = fixed_forms | {i: piece.encode() for piece, i in vocab.items()}
        leading = fixed_forms | {
            i: piece.removeprefix(" ").encode() for piece, i in vocab.items()
        }
        return cls(
            end_id=sp.eos_id(),
            char_ids=char_ids,
            byte_ids=np.array(byte_ids, np.int32),
            pairs=pd.Index(list(merges)),
            merges=np.array([*merges.values(), NO_MERGE]),
            surfaces=pa.array(
                [forms.get(i, b"") for forms in (inner, leading) for i in ids]
            ),
            is_control=is_control,
            is_byte=is_byte,
        )

    def encode(self, texts: pa.Array, add_end: bool = True) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        words, word_offsets = _split_words(texts)
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary)
        ids, offsets = ragged.from_binary(
            ragged.concat_binary(encoded_words.take(words.indices), word_offsets), "i4"
        )
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return ragged.to_lists(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        ids, offsets = ragged.from_lists(id_lists)
        vocab_size = len(self.is_byte)
        if ids.dtype.kind != "i" or ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError("an id is null or not in the vocabulary")
        # Strip the prefix space added during encoding from each text's first non-control piece.
        non_control = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_indices = non_control[np.searchsorted(non_control, offsets[:-1])]
        surface_ids = ids.copy()
        surface_ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        parts = self.surfaces.take(surface_ids)
        try:
            ragged.concat_binary(parts, self._run_offsets(ids, offsets)).cast(
                pa.string()
            )
        except pa.ArrowInvalid:
            return self._with_stray_bytes(parts, ids, offsets)
        return ragged.concat_binary(parts, offsets).view(pa.string())

    def _run_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return text boundaries and control piece offsets, which a UTF-8 sequence cannot span."""
        return np.union1d(offsets, np.flatnonzero(self.is_control[ids]))

    def _with_stray_bytes(
        self, parts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        run_offsets = self._run_offsets(ids, offsets)
        runs = ragged.concat_binary(parts, run_offsets).to_pylist()
        decoded = [
            ESCAPED_BYTE.sub("�", run.decode(errors="surrogateescape")) for run in runs
        ]
        texts = ragged.concat_binary(
            pa.array(decoded), np.searchsorted(run_offsets, offsets)
        )
        return texts.view(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode each word as packed piece ids."""
        data, word_starts = ragged.from_binary(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self.char_ids[code_points].astype(np.int64)
        char_offsets = np.searchsorted(char_starts, word_starts)
        lengths = np.diff(char_offsets)

        # Store each piece id at its first byte. Out-of-vocabulary characters use byte fallback.
        is_unknown = np.repeat(symbols < 0, np.diff(char_starts, append=len(data)))
        ids = np.where(is_unknown, self.byte_ids[data], np.int32(-1))
        is_short = lengths <= MAX_ROUND_SYMBOLS
        char_mask = np.repeat(is_short, lengths)
        self._merge_in_rounds(
            symbols[char_mask], char_starts[char_mask], lengths[is_short], ids
        )
        for word_index in np.flatnonzero(~is_short):
            char_slice = slice(char_offsets[word_index], char_offsets[word_index + 1])
            ids[char_starts[char_slice]] = np.maximum(
                self._merge_from_heap(symbols[char_slice]), ids[char_starts[char_slice]]
            )
        piece_starts = np.flatnonzero(ids >= 0)
        return ragged.to_binary(
            ids[piece_starts], np.searchsorted(piece_starts, word_starts)
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merges[self.pairs.get_indexer(left << 32 | right)]

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Apply BPE merges to all words and write the final symbols to ``ids`` at ``positions``."""
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = ragged.lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = NO_MERGE
            # Pack the position into the low 32 bits so that rank ties resolve to the leftmost pair.
            best = np.minimum.reduceat(
                merges & ~LOW_32_MASK | np.arange(len(merges)), offsets[:-1]
            )
            best &= LOW_32_MASK
            has_merge = merges[best] != NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active & (symbols >= 0))
            ids[positions[finished]] = symbols[finished]

            left = best[has_merge]
            symbols[left] = merges[left] & LOW_32_MASK
            merges[left - 1] = self._merge_of(symbols[left - 1], symbols[left])
            merges[left] = self._merge_of(
                symbols[left], symbols.take(left + 2, mode="clip")
            )
            is_active[left + 1] = False
            symbols = symbols[is_active]
            positions = positions[is_active]
            merges = merges[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_from_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word using a heap. Consumed symbols are set to -1."""
        symbols = [*word.tolist(), -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def find_merge(left: int) -> list[tuple[int, int, int]]:
            pair = symbols[left] << 32 | symbols[next_pos[left]] if left >= 0 else -1
            merge = (
                int(self.merges[self.pairs.get_loc(pair)])
                if pair in self.pairs
                else None
            )
            return [] if merge is None else [(merge >> 32, left, merge & LOW_32_MASK)]

        heap = sorted(merge for left in range(len(word)) for merge in find_merge(left))
        while heap:
            _, left, merged_id = candidate = heapq.heappop(heap)
            if find_merge(left) == [candidate]:
                right = next_pos[left]
                symbols[left], symbols[right] = merged_id, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for merge in find_merge(prev_pos[left]) + find_merge(left):
                    heapq.heappush(heap, merge)
        return symbols[:-1]


def _validate_model(
    sp: SentencePieceProcessor, vocab: dict[str, int], is_byte: np.ndarray
) -> None:
    probe = " Ａ é  \t"
    preserves_input = sp.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    splits_on_spaces = not any(" " in piece.lstrip(" ") for piece in vocab)
    has_merge_ranks = all(sp.get_score(i).is_integer() for i in vocab.values())
    has_full_coverage = is_byte.sum() == 256 and vocab.keys() >= set("".join(vocab))
    if not (
        preserves_input and splits_on_spaces and has_merge_ranks and has_full_coverage
    ):
        raise ValueError(
            "only BPE models with byte fallback and no normalisation are supported"
        )


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split before every run of spaces.

    No piece spans these boundaries.
    """
    prefixed = [
        " " + text.replace(SPACE_MARK, " ") if text else ""
        for text in texts.to_pylist()
    ]
    data, text_offsets = ragged.from_binary(pa.array(prefixed, pa.string()))
    is_space = np.append(data == SPACE, True)
    is_word_start = is_space & np.diff(is_space, prepend=False)
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return ragged.to_binary(data, word_starts), np.searchsorted(
        word_starts, text_offsets
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full ``text``, appending EOS by default.

    Null text is treated as empty and produces no pieces. Rows are encoded independently from
    ``text`` alone, so duplicates get the same ids. Pairs of equal rank are merged left to right.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    encode_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.encode(texts, add_end),
        "array<int>",
    )
    return docs.withColumn("ids", encode_udf("text"))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null or empty lists decode to an empty string.

    Control ids are skipped, and invalid UTF-8 bytes decode to U+FFFD. An out-of-vocabulary id
    raises an error because it indicates that the wrong model is being used.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_chunked_udf(
        df.sparkSession, lambda ids: model_bc.value.decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf("ids"))
