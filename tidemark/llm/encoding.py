"""Token ids of whole texts under a byte-level BPE vocabulary of the tokenizers library.

Splitting text into pieces costs the library several times what merging them does. A text whose
words are parted by single spaces or line feeds can be cut at those places without changing its
ids, so each distinct word of a batch is encoded once and its ids are gathered for every
occurrence. Other texts are cut by the vocabulary's own pattern first. Texts that contain a token
added to the vocabulary, such as an end mark, are left to the library. Ids equal those of encoding
each text as a whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split pattern of byte-level BPE vocabularies of this kind.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANK = r"[\s\v\p{Z}\x{85}\x{1c}-\x{1f}]"

END_ID = 2
BATCH_BYTES = 4 << 20


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes Arrow text columns; remembers the ids of up to ``remembered`` words."""

    def __init__(self, vocabulary: str, remembered: int = 500_000):
        from tokenizers import Tokenizer, normalizers

        self._whole = Tokenizer.from_file(vocabulary)
        added = [regex.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()]
        self._added = "|".join(added) or None
        self._merge = self._whole.model
        self._merge._resize_cache(0)  # words are remembered here instead
        self._visible = normalizers.ByteLevel().normalize_str
        self._find = regex.compile(PIECES).findall
        self._remembered = remembered
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order, as unsigned 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):
            limit = (sizes[begin - 1] if begin else 0) + BATCH_BYTES
            end = max(begin + 1, int(np.searchsorted(sizes, limit, "right")))
            yield from self._batch(texts[begin:end])
            begin = end

    def _batch(self, texts: pa.Array) -> list[np.ndarray]:
        if self._added and pc.any(marked := pc.match_substring_regex(texts, self._added)).as_py():
            rest = iter(self._unmarked(texts.filter(pc.invert(marked))))
            return [self._by_library(text.as_py()) if is_marked else next(rest)
                    for text, is_marked in zip(texts, marked.to_pylist())]
        return self._unmarked(texts)

    def _by_library(self, text: str) -> np.ndarray:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)

    def _unmarked(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of texts without added tokens."""
        odd = pc.match_substring_regex(texts, f"^{_BLANK}|{_BLANK}{_BLANK}").to_numpy(zero_copy_only=False)
        plain = iter(self._spaced(texts.filter(pa.array(~odd))))
        return [self._pieces(texts[i].as_py()) if is_odd else next(plain) for i, is_odd in enumerate(odd)]

    def _pieces(self, text: str) -> np.ndarray:
        pieces = self._find(text)
        self._learn(set(pieces))
        return np.frombuffer(b"".join(map(self._ids.__getitem__, pieces)), np.uint32)

    def _spaced(self, texts: pa.Array) -> list[np.ndarray]:
        # A line feed before each text keeps its first word from gaining a space; its id is cut below.
        feed, nothing = pa.scalar("\n", texts.type), pa.scalar("", texts.type)
        joined = pc.binary_join_element_wise(feed, pc.replace_substring(texts, "\n", " \n"), nothing)
        words = pc.split_pattern(joined, " ")
        coded = words.flatten().dictionary_encode()
        distinct = [w if w[:1] == "\n" else " " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        self._learn(distinct)
        found = list(map(self._ids.__getitem__, distinct))
        ids = np.frombuffer(b"".join(found), np.uint32)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = np.cumsum(size) - size
        which = coded.indices.to_numpy()
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        size, at = size[which], at[which]
        size[offsets[:-1]] -= 1
        at[offsets[:-1]] += 1
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = ids[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[offsets]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def _learn(self, words) -> None:
        known = self._ids
        if len(known) > self._remembered:
            known.clear()
        new = [w for w in words if w not in known]
        cut = {w: self._find(w) for w in new if not w[1:].isalpha() or w[0] != " "}
        fresh = {p for found in cut.values() for p in found if p not in known}
        fresh.update(w for w in new if w not in cut)
        merge = self._merge.tokenize
        for piece, shown in zip(fresh, self._shown(list(fresh))):
            known[piece] = array("I", [token.id for token in merge(shown)]).tobytes()
        for word, found in cut.items():
            if len(found) != 1:
                known[word] = b"".join([known[p] for p in found])

    def _shown(self, pieces: list[str]) -> list[str]:
        """Pieces in the vocabulary's alphabet, which has a visible character for each byte."""
        shown = self._visible("\0".join(pieces)).split(self._visible("\0"))
        return shown if len(shown) == len(pieces) else [self._visible(p) for p in pieces]
