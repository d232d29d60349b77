"""Score text quality by how much better a dictionary of good text compresses it than one of bad text.

Quality shows in a text's form more than in its vocabulary, so texts are reduced to their shape:
letters become ``a`` or ``A``, digits ``0``, and all else stays. Two zstandard dictionaries are
built from the shapes of labelled texts, one for either label. Each text's whole shape is
compressed with both, in short records, so that a long text cannot serve as its own dictionary. The difference of the two sizes, over their sum, is calibrated into
the chance of the good label: the labelled texts that built no dictionary are ranked by the
difference, cut into bins, and the bins' shares of good texts are made to rise with it.

Null and empty texts have no difference and get the calibrated score of 0 for it. Without texts
of both labels every score is 0.5. Rows with the same text get the same score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import labelled_sample

SAMPLE_PER_CLASS = 800
DICTIONARY_BYTES = 128 << 10
SAMPLE_TEXT_BYTES = 64 << 10
RECORD_BYTES = 256
PIECE_BYTES = 64
LEVEL = 12


_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
               for b in range(256))


def shape(text: bytes) -> bytes:
    """The text with letters and digits made alike; bytes of non-ASCII characters count as letters."""
    return text.translate(_SHAPE)


def _excerpt(text: bytes, size: int) -> bytes:
    """At most ``size`` bytes of the text, in pieces spread evenly from its beginning to its end."""
    if len(text) <= size:
        return text
    pieces = max(size // PIECE_BYTES, 2)
    length = size // pieces
    return b"".join(text[at: at + length] for at in ((len(text) - length) * i // (pieces - 1) for i in range(pieces)))


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Excerpts of all texts, in equal shares."""
    share = size // max(len(texts), 1) - 1
    return b"\n".join(_excerpt(t, share) for t in texts)


class CompressionScore:
    def __init__(self, good: bytes, bad: bytes, edges: np.ndarray, chances: np.ndarray):
        self.good, self.bad, self.edges, self.chances = good, bad, edges, chances

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) of each text; 0 for an empty one."""
        sizes = []
        for content in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)
            # A frame's eight bytes of header say nothing about the text.
            sizes.append(np.array([sum(len(packer.compress(t[i: i + RECORD_BYTES])) - 8
                                       for i in range(0, len(t), RECORD_BYTES)) for t in texts], float))
        return (sizes[0] - sizes[1]) / np.maximum(sizes[0] + sizes[1], 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return np.interp(self.differences(texts), self.edges, self.chances)


def calibrate(difference: np.ndarray, label: np.ndarray, bins: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Rising points (difference, chance of label 1), by pooling neighbouring bins that fall."""
    order = np.argsort(difference, kind="stable")
    pools = [[d.mean(), y.sum() + 0.5, len(y) + 1] for d, y in
             zip(np.array_split(difference[order], bins), np.array_split(label[order], bins)) if len(y)]
    merged: list[list[float]] = []
    for pool in pools:
        merged.append(pool)
        while len(merged) > 1 and merged[-2][1] / merged[-2][2] >= merged[-1][1] / merged[-1][2]:
            (a, good_a, n_a), (b, good_b, n_b) = merged[-2:]
            merged[-2:] = [[(a * n_a + b * n_b) / (n_a + n_b), good_a + good_b, n_a + n_b]]
    return np.array([m[0] for m in merged]), np.array([m[1] / m[2] for m in merged])


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionScore:
    """Fit on at most ``per_class`` texts of either label, each of at most 64 KiB.

    Every other text of a class goes into its dictionary, and the rest calibrate the score.
    """
    sample = labelled_sample(documents, labels, "quality", per_class) \
        .where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES))
    rows = sample.select("doc_id", "text", "label").toPandas().sort_values("doc_id")
    texts = {y: [shape(t.encode()) for t in rows.text[rows.label == y]] for y in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return CompressionScore(b"", b"", np.zeros(1), np.full(1, 0.5))
    model = CompressionScore(build_dictionary(texts[1][::2]), build_dictionary(texts[0][::2]), np.zeros(1), np.ones(1))
    rest = texts[0][1::2] + texts[1][1::2]
    label = np.repeat([0, 1], [len(texts[0][1::2]), len(texts[1][1::2])])
    model.edges, model.chances = calibrate(model.differences(rest), label)
    return model


def score(documents: DataFrame, model: CompressionScore, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: the chance, from 0 to 1, that a text is of good quality."""

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores([shape(t or b"") for t in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)]),
                           pa.float64())

    return documents.withColumn(into, rate(F.col(text)))
