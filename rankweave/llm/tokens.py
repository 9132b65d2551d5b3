"""Token ids of words and whole texts under the vocabulary files of public tokenizers.

Running text repeats its words, so each process keeps the ids of the words that it has seen,
up to ``CACHE_WORDS``; only new words go through the tokenizer.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankweave.llm.words import coded

CACHE_WORDS = 250_000
SLICE_BYTES = 4 << 20

# How byte-level BPE splits text before it merges bytes, as published with the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Special tokens by name, as published with the vocabulary; rank files leave them out.
SPECIALS = {"<|endoftext|>": 50256}

# Texts in which a cut before every single blank and around every line end could part a run of
# white space that the pattern above keeps whole. They are encoded without cuts.
_UNEVEN = (r"[\x00\x09\x0B-\x0D\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
           r"|  | \n|\n |\n\n\n|^[ \n]|[ \n]\z")


class Vocabulary:
    """A vocabulary file: ``.tiktoken`` ranks, a ``tokenizers`` ``.json`` or a SentencePiece ``.model``."""

    def __init__(self, path: str):
        self.cache: dict[str, bytes] = {}
        self.byte_ids = np.zeros(0, np.int64)  # ids that stand for one byte of an unknown character
        if path.endswith(".tiktoken"):
            import tiktoken

            with open(path, "rb") as file:
                ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
            encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIALS)
            self.encode = encoding.encode_ordinary
            self.encode_specials = functools.partial(encoding.encode, allowed_special="all")
        elif path.endswith(".json"):
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            ordinary, tokenizer = Tokenizer.from_file(path), Tokenizer.from_file(path)
            ordinary.encode_special_tokens = True  # as ordinary text
            self.encode = lambda text: ordinary.encode(text, add_special_tokens=False).ids
            self.encode_specials = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        else:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.byte_ids = np.array([i for i in range(model.get_piece_size()) if model.is_byte(i)])
            self.encode = self.encode_specials = model.encode

    def ids(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of the given strings, each encoded on its own."""
        found = []
        for word in distinct:
            got = self.cache.get(word)
            if got is None:
                got = array("I", self.encode(word)).tobytes()
                if len(self.cache) < CACHE_WORDS:
                    self.cache[word] = got
            found.append(got)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<u4"), np.concatenate([[0], np.cumsum(sizes)])

    def texts(self, texts: pa.Array, specials: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of whole texts under a byte-level BPE vocabulary.

        The ids equal those of encoding each text in one piece. With ``specials`` the names of
        special tokens get the ids of those tokens; otherwise they are text like any other.
        """
        uneven, whole_text = pc.match_substring_regex(texts, _UNEVEN), self.encode
        if specials:
            whole_text = self.encode_specials
            for name in SPECIALS:
                uneven = pc.or_(uneven, pc.match_substring(texts, name))
        # \0 marks pieces that no blank precedes.
        marked = pc.replace_substring(pc.if_else(uneven, "", texts), "\n", " \0\n \0")
        lists = pc.split_pattern(pc.binary_join_element_wise("\0", marked, ""), " ")
        codes, distinct = coded(lists.flatten())
        ids, starts = self.ids([piece[1:] if piece[:1] == "\0" else " " + piece for piece in distinct])
        piece_ends = np.concatenate([[0], np.cumsum(np.diff(starts)[codes])])
        offsets = piece_ends[lists.offsets.to_numpy()]
        out = gather(ids, starts, codes)
        whole = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if len(whole):
            parts = np.split(out, offsets[1:-1])
            for i in whole:
                parts[i] = np.array(whole_text(texts[int(i)].as_py()), "<u4")
            out = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return out, offsets


def gather(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenates ``values[starts[c]:starts[c + 1]]`` over ``codes``."""
    sizes = np.diff(starts)[codes]
    ends = np.cumsum(sizes)
    shift = np.repeat(starts[codes] - (ends - sizes), sizes)
    return values[shift + np.arange(len(shift))]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each process."""
    return Vocabulary(path)
