"""Encode text to token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

import json
from array import array
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparestock.llm import ragged

# A Latin-letter word and any trailing punctuation, which cacheable tokenizers encode separately.
PUNCTUATION = "!#$%&*,.:;?"
PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{PUNCTUATION}]*$"
WORDS_PER_CALL = 200
MAX_CACHED_WORDS = 600_000


class TextEncoder:
    """Encodes texts as token ids packed into little-endian uint32 values.

    The tokenizer definition is stored on the instance, so executors do not need the file. A BPE
    tokenizer that has an end-of-word suffix, ignores case and drops whitespace encodes words
    independently of context, so its ids are cached per word. Other tokenizers receive full texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._word_end = json.loads(self._definition)["model"].get("end_of_word_suffix")
        self._tokenizer = None

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = {}
        self._by_word = self._word_end and self._whole("Éa,\n\tB. ") == self._whole(
            "éa , b ."
        )
        if self._by_word:
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._ends_word = np.array(
                [token.endswith(self._word_end) for token in tokens]
            )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text without truncation or added special tokens. Null text yields no ids."""
        if self._tokenizer is None:
            self._load()
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        return ragged.concat_binary(ids, word_lists.offsets.to_numpy())

    def _whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()

    def _of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words, splitting punctuation off plain words so stems share a cache entry."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        words = pc.if_else(is_plain, pc.ascii_lower(words), words)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, PUNCTUATION), words)
        data, offsets = ragged.from_binary(words)
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += pc.binary_length(stems).to_numpy()
        parts = (
            ragged.to_binary(data, part_offsets).view(pa.string()).dictionary_encode()
        )

        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered = {}
        cache = self._remembered
        distinct_parts = parts.dictionary.to_numpy(zero_copy_only=False)
        self._learn([part for part in distinct_parts if part not in cache])
        ids = pa.array([cache[part] for part in distinct_parts], pa.binary()).take(
            parts.indices
        )
        return ragged.concat_binary(ids, np.arange(len(offsets)) * 2)

    def _learn(self, words: list[str]) -> None:
        """Encode and cache each word using the cheapest method that gives exact results.

        Lowercase ASCII words go directly to the tokenizer's model. Other Latin stems are encoded
        in batches and split at end-of-word tokens. Everything else is encoded individually.
        """
        tokenize = self._tokenizer.model.tokenize
        stems = []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                ids = array("I", [token.id for token in tokenize(word)])
                self._remembered[word] = ids.tobytes()
            elif word.isalpha() and max(word) <= "ÿ":
                stems.append(word)
            else:
                self._remembered[word] = self._whole(word)
        for batch in batched(stems, WORDS_PER_CALL):
            ids = np.frombuffer(self._whole(" ".join(batch)), "<u4")
            offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            encoded_stems = ragged.to_binary(ids, offsets).to_pylist()
            self._remembered.update(zip(batch, encoded_stems, strict=True))
