"""Published tokenizers, loaded from a file and sent to the tasks that encode."""

import hashlib
import json
import os
import string
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyhouse.llm.arrays import from_string_array, to_list_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task forgets the pieces that it has encoded once they take this much memory.
MAX_REMEMBERED_BYTES = 32 * 2**20

# Latin or Cyrillic letters after at most one space, which the byte-level pre-tokenizer leaves whole.
PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"


class Tokenizer(Protocol):
    """Encodes whole texts: no begin, end or other added tokens, no truncation and no padding.

    The string of a special token inside a text is treated as the tokenizer's library does by default.
    ``version`` is a digest of everything that decides the ids: the file and the library's release.
    """

    vocabulary_size: int
    version: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each of these non-null texts."""


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` .json or a ``sentencepiece`` .model file; by default one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    content = file.read_bytes()
    if file.suffix == ".model":
        return SentencePieceTokenizer(content)
    return (
        ByteLevelTokenizer(content)
        if ByteLevelTokenizer.suits(json.loads(content))
        else JsonTokenizer(content)
    )


class SentencePieceTokenizer:
    """A tokenizer of the ``sentencepiece`` library."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self._model.vocab_size()
        self.version = _compute_digest(
            f"sentencepiece {sentencepiece.__version__}", content
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._model.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.uint32())
        )


class JsonTokenizer:
    """A tokenizer of the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.vocabulary_size = max(self._model.get_vocab().values()) + 1
        self.version = _compute_digest(f"tokenizers {tokenizers.__version__}", content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._model.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


class ByteLevelTokenizer(JsonTokenizer):
    """Gives the same ids several times faster, by letting the library encode each distinct word only once.

    The byte-level pre-tokenizer never joins a visible character to white space after it, nor a letter
    to punctuation after it. A text cut at such places therefore has the ids of its pieces in turn.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        # The vocabulary spells a visible byte as itself, and the others as the characters from 256 on.
        alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
        invisible = [byte for byte in range(256) if chr(byte) not in alphabet]
        self._spelling = {byte: 256 + number for number, byte in enumerate(invisible)}

        self._cuts_between = np.zeros((256, 256), bool)
        self._cuts_between[ord("!") : ord("~") + 1, list(b" \n")] = True
        self._cuts_between[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in self._model.get_added_tokens_decoder().values():
            for pair in pairwise(token.content.encode()):
                self._cuts_between[pair] = False
        self._forget()

    @staticmethod
    def suits(definition: dict) -> bool:
        """Whether a tokenizer is plain byte-level BPE, whose tokens spell out exactly the bytes of the text."""
        splitter = definition["pre_tokenizer"] or {}
        model = definition["model"]
        added = definition["added_tokens"]
        return (
            definition["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and all(
                byte in model["vocab"]
                for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
            and all(token["content"].isascii() for token in added)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        bounds, content = from_string_array(texts)
        before = content[:-1].astype(np.uint16)
        # All that begins with the byte C3 is an accented letter, but for the signs of multiplication and division.
        accents = np.flatnonzero(content[:-2] == 0xC3) + 1
        before[accents[~np.isin(content[accents], [0x97, 0xB7])]] = ord("a")
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[1:-1] = self._cuts_between.take(before << 8 | content[1:])
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)], ids.values
        )

    def _forget(self) -> None:
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of distinct pieces, of which only those not met before are encoded."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        # Hashing the few pieces asked for, and probing with the many known, stays within the CPU's cache.
        asked_as = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        places = np.full(len(pieces), -1)
        places[asked_as[asked_as >= 0]] = np.flatnonzero(asked_as >= 0)
        new = np.flatnonzero(places < 0)
        is_plain = pc.match_substring_regex(
            pieces.take(new), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for some, encode in [
            (new[is_plain], self._encode_plain_words),
            (new[~is_plain], super().encode),
        ]:
            places[some] = len(self._known_pieces) + np.arange(len(some))
            self._known_pieces = pa.concat_arrays(
                [self._known_pieces, pieces.take(some)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encode(pieces.take(some))]
            )
        return self._known_ids.take(places)

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Hand words that need no pre-tokenizer straight to the library's BPE model."""
        joined = ",".join(words.to_numpy(zero_copy_only=False))
        spelled = (
            joined.encode()
            .decode("latin-1")
            .translate(self._spelling)
            .split(",")[: len(words)]
        )
        merge = self._model.model.tokenize
        return pa.array(
            [[token.id for token in merge(word)] for word in spelled],
            pa.list_(pa.uint32()),
        )


def _compute_digest(library: str, content: bytes) -> str:
    return hashlib.sha256(f"{library}\n".encode() + content).hexdigest()
