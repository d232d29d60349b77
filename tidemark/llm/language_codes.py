"""Language identification with error-correcting output codes.

Each language has a binary codeword. For every bit, a naive Bayes classifier over hashed
three-byte sequences tells the languages that have the bit from those that lack it. The bits'
signed margins are decoded with a logistic loss: the codeword with the smallest loss names the
language, so a few wrong bits are corrected. A small gap to the runner-up marks the text as
ambiguous.

Counts for fitting cover every labelled text. They are summed inside the tasks first, so one
row for each task, language and slice of the hash space is all that Spark shuffles.

Texts that are null or have no letter get ``und`` with score 0. Without any labelled text every
prediction is ``und``. Rows with the same text get the same prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scan import Chunk, chunks

HASH_BITS = 15
SLICES = 32
NO_LANGUAGE = "und"
RESULT = "lang_pred string, score double, ambiguous boolean"

# Bytes that are no letters count as one space; ASCII capitals as small letters.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


def grams(chunk: Chunk) -> np.ndarray:
    """For each byte, a hash of the last three; 0 at a text's beginning and within long gaps."""
    code = _FOLD[chunk.data].astype(np.uint32)
    found = np.zeros(len(code), np.uint32)
    joined = code[2:] | code[1:-1] << 8 | code[:-2] << 16
    found[2:] = joined * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)
    found[2:][joined & 0xFFFF == 0x2020] = 0
    starts = chunk.bounds[:-1]
    for begin in (starts, starts + 1):
        found[begin[begin < len(found)]] = 0
    return found


def gram_counts(texts: DataFrame, text: str, lang: str) -> dict[str, np.ndarray]:
    """How often each hash occurs in all texts of each language; null languages teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1)
            for name in pc.unique(names).to_pylist():
                into = total.setdefault(name, np.zeros(1 << HASH_BITS, np.int64))
                for chunk in chunks(batch.column(0).filter(pc.equal(names, name))):
                    into += np.bincount(grams(chunk), minlength=1 << HASH_BITS)
        for name, counts in total.items():
            yield _rows([name] * SLICES, range(SLICES), counts.reshape(SLICES, -1))

    def add(part: pa.Table) -> pa.Table:
        counts = part["counts"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        return pa.Table.from_batches([_rows(part["lang"][:1], part["slice"][:1], counts.sum(0)[None])])

    kept = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL")
    schema = "lang string, slice int, counts array<bigint>"
    sums = kept.mapInArrow(count, schema).groupBy("lang", "slice").applyInArrow(add, schema)
    found: dict[str, np.ndarray] = {}
    for name, part, counts in sums.toPandas().sort_values("slice").itertuples(index=False):
        found[name] = np.concatenate([found.get(name, np.zeros(0)), np.asarray(counts, float)])
    return dict(sorted(found.items()))


def _rows(names, slices, counts) -> pa.RecordBatch:
    names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else pa.array(names, pa.string())
    slices = slices.combine_chunks() if isinstance(slices, pa.ChunkedArray) else pa.array(slices, pa.int32())
    return pa.RecordBatch.from_arrays([names, slices, pa.array(list(counts), pa.list_(pa.int64()))],
                                      ["lang", "slice", "counts"])


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language: every possible split of few languages, else seeded ones."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits[None] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng, length = np.random.default_rng(seed), 15 + 4 * int(np.ceil(np.log2(languages)))
    # Of many random codes, the one whose closest two codewords are farthest apart.
    codes = [np.where(rng.permuted(np.tile(np.arange(languages) % 2, (length, 1)), axis=1).T, 1.0, -1.0)
             for _ in range(200)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * length * np.eye(languages)))


class LanguageCodes:
    """Bit classifiers fitted from gram counts, and the decoder."""

    def __init__(self, counts: dict[str, np.ndarray], ambiguous_below: float = 0.2, evidence: float = 60.0):
        self.languages = list(counts)
        self.codes = codewords(len(self.languages))
        self.ambiguous_below, self.evidence = ambiguous_below, evidence
        share = np.array([(c + 0.5) / (c + 0.5).sum() for c in counts.values()])
        bits = [np.log(share[bit > 0].mean(0) / share[bit < 0].mean(0)) for bit in self.codes.T]
        self.weights = np.array(bits, np.float32).reshape(len(bits), 1 << HASH_BITS)
        self.weights[:, 0] = 0

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: index of the language, its share of the evidence, and the lead over the next."""
        margins = [self._margins(chunk) for chunk in chunks(texts)]
        margins = np.concatenate(margins) if margins else np.zeros((0, len(self.weights)))
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(2)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        chance /= chance.sum(1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0)
        return loss.argmin(1), chance.max(1), lead

    def _margins(self, chunk: Chunk) -> np.ndarray:
        """Mean log-odds of each bit, times the number of grams up to ``evidence``."""
        found = grams(chunk)
        n = chunk.sums(found > 0)
        sums = np.stack([chunk.sums(w[found]) for w in self.weights], 1) if len(self.weights) else \
            np.zeros((len(chunk), 0))
        return sums * (np.minimum(n, self.evidence) / np.maximum(n, 1))[:, None]


def fit(texts: DataFrame, text: str = "text", lang: str = "lang") -> LanguageCodes:
    return LanguageCodes(gram_counts(texts, text, lang))


def identify(documents: DataFrame, model: LanguageCodes, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``into``: lang_pred, score from 0 to 1, and whether the text is ambiguous."""

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            if model.languages:
                which, score, lead = model.decode(texts)
                names = pa.array(model.languages, pa.string()).take(pa.array(which))
            else:
                letters, names = pc.and_(letters, False), pa.nulls(len(texts), pa.string())
                score = lead = np.zeros(len(texts))
            yield pa.StructArray.from_arrays(
                [pc.if_else(letters, names, NO_LANGUAGE), pc.if_else(letters, pa.array(score, pa.float64()), 0.0),
                 pc.or_(pc.invert(letters), pa.array(lead < model.ambiguous_below))],
                ["lang_pred", "score", "ambiguous"])

    return documents.withColumn(into, predict(F.col(text)))
