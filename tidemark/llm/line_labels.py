"""Keep documents by the share of words in lines that a conditional random field labels as content.

Plain counts come first: too few words, or too many words in repeated five-word windows, reject
a text outright. The rest is judged line by line. Each line has a few measured features; a
two-label linear chain, decoded with the Viterbi algorithm, marks it as content or boilerplate.
A text is kept if at least ``CONTENT_SHARE`` of its words are in content lines.

Null and empty texts have no words, so they fail the counts. Lines without a word are left out
of the chain. Without labelled texts the chain cannot be fitted, and the counts alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import labelled_sample
from tidemark.llm.scan import LINE_BYTES, WORD_BYTES, Chunk, between, byte_table, chunks, mix, repeated

CONTENT_SHARE = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_PER_CLASS = 300
WINDOW = 5

SYMBOLS = byte_table(b"[#*$%&|<>]")
_UPPER = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = byte_table(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))) | _UPPER
_DIGIT = byte_table(b"0123456789")
_SHOUT = byte_table(b"!?")
FEATURES = ("constant", "symbols", "capitals", "digits", "exclamations", "repeats", "short", "long_words",
            "ends_sentence")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, content_share double, kept boolean"


class Lines:
    """The words and lines of a chunk of texts, with the counts and features drawn from them."""

    def __init__(self, chunk: Chunk):
        self.chunk = chunk
        self.words = chunk.word_starts()
        self.word_hash = chunk.hashes(self.words, WORD_BYTES)
        self.word_text, self.first_word = chunk.owner(self.words)
        starts = chunk.line_starts()
        words_before = np.searchsorted(self.words, np.append(starts, len(chunk.data)))
        filled = np.diff(words_before) > 0
        self.line_hash = chunk.hashes(starts, LINE_BYTES)[filled]
        self.starts = starts[filled]
        self.line_text, self.first_line = chunk.owner(self.starts)
        self.first_of_line = words_before[:-1][filled]

    def counts(self) -> np.ndarray:
        """One row of COUNTS for each text."""
        chunk, n = self.chunk, len(self.chunk)
        data = chunk.data
        chars = chunk.sums((data & 0xC0) != 0x80) - chunk.sums((data == 32) | (data - 9 < 5))
        _, later = repeated(mix(self.line_hash ^ mix(self.line_text.astype(np.uint64))))
        return np.stack([np.diff(self.first_word), chars, chunk.sums(SYMBOLS[data]),
                         np.bincount(self.line_text[later], minlength=n), self._repeated_words()], 1)

    def _repeated_words(self) -> np.ndarray:
        """Words covered by a window of five words that occurs twice or more in its text."""
        n = len(self.words) - WINDOW + 1
        if n < 1:
            return np.zeros(len(self.chunk), np.int64)
        key = self.word_text[:n].astype(np.uint64)
        for k in range(WINDOW):
            key = mix(key ^ self.word_hash[k: n + k])
        whole = np.flatnonzero(self.word_text[:n] == self.word_text[WINDOW - 1:])
        member, _ = repeated(key[whole])
        cover = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(cover, whole[member], 1)
        np.subtract.at(cover, whole[member] + WINDOW, 1)
        return between(np.cumsum(cover[:-1]) > 0, self.first_word)

    def features(self) -> np.ndarray:
        """One row of FEATURES, each from 0 to 1, for each line with a word."""
        data, at = self.chunk.data, np.append(self.starts, len(self.chunk.data))
        # Lines without words lie between the kept ones and hold blanks only, which count nowhere.
        count = lambda table: between(table[data], at)
        n_words = np.diff(np.append(self.first_of_line, len(self.words)))
        again = np.zeros(len(self.words), bool)
        again[1:] = self.word_hash[1:] == self.word_hash[:-1]
        letters = np.maximum(count(_LETTER), 1)
        ink = np.maximum(between(data > 32, at), 1)
        ends = np.maximum.reduceat(np.where(data > 32, np.arange(len(data)), -1), self.starts) if len(at) > 1 else []
        repeats = between(again, np.append(self.first_of_line, len(self.words)))
        return np.stack([
            np.ones(len(n_words)), np.minimum(4 * count(SYMBOLS) / ink, 1), count(_UPPER) / letters,
            count(_DIGIT) / ink, np.minimum(4 * count(_SHOUT) / ink, 1), repeats / n_words, n_words < 5,
            np.minimum(ink / n_words / 20, 1), np.isin(data[np.asarray(ends, np.int64)], list(b".!?:;\""))], 1)


class LineChain:
    """A two-label linear-chain conditional random field over line features."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, int]], steps: int = 100, longest: int = 32) -> LineChain:
        """Maximise the labels' likelihood; longer texts are cut into runs of ``longest`` lines."""
        runs = [(x[i: i + longest], y) for x, y in texts for i in range(0, len(x), longest)]
        width = max(len(x) for x, _ in runs)
        x = np.zeros((len(runs), width, len(FEATURES)))
        inside = np.zeros((len(runs), width))
        for i, (rows, _) in enumerate(runs):
            x[i, : len(rows)], inside[i, : len(rows)] = rows, 1
        label = np.array([y for _, y in runs])
        truth = np.eye(2)[label][:, None] * inside[..., None]
        pairs = inside[:, 1:].sum(1)
        true_moves = np.array([[pairs[label == 0].sum(), 0], [0, pairs[label == 1].sum()]])
        params = np.zeros((2, len(FEATURES) + 2))
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            model = cls(params[:, :-2].T, params[:, -2:])
            chance, moved = model._expect(x @ model.weights, inside)
            slope = np.concatenate([np.einsum("nlk,nlf->kf", truth - chance, x), true_moves - moved], 1)
            slope = slope / inside.sum() - 1e-4 * params
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            params += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(params[:, :-2].T, params[:, -2:])

    def _expect(self, score: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each line, and expected label changes, by forward-backward sums."""
        n, width, _ = score.shape
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, width):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, 1) + score[:, t]
            ahead[:, t] = np.where(inside[:, t, None] > 0, step, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            step = np.logaddexp.reduce(self.moves + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(inside[:, t + 1, None] > 0, step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        chance = np.exp(ahead + back - total[:, None, None]) * inside[..., None]
        joint = ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None] - total[:, None, None, None]
        return chance, (np.exp(np.minimum(joint, 0)) * inside[:, 1:, None, None]).sum((0, 1))

    def content(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Viterbi labels of all lines; ``first`` has each text's first line, and the end.

        Step t advances every text that has a line t, longest texts first.
        """
        score = features @ self.weights
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = first[:-1][order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        came = np.zeros((len(score), 2), np.int8)
        best = score[starts[: alive[0]]] if len(alive) else score[:0]
        for t, n in enumerate(alive[1:], 1):
            ways = best[:n, :, None] + self.moves
            came[starts[:n] + t] = ways.argmax(1)
            best[:n] = ways.max(1) + score[starts[:n] + t]
        label = np.zeros(len(score), np.int8)
        now = best.argmax(1).astype(np.int8)
        for t in range(len(alive) - 1, -1, -1):
            at = starts[: alive[t]] + t
            # A text joins at its last line with its best final label; others follow their trace.
            label[at] = now[: alive[t]]
            now[: alive[t]] = came[at, now[: alive[t]]]
        return label.astype(bool)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LineChain | None:
    """Fit the chain on at most ``per_class`` documents of either quality; their lines share the label."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch.column(0)):
                lines = Lines(chunk)
                rows = np.split(lines.features().astype(np.float32).ravel(), lines.first_line[1:-1] * len(FEATURES))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32())),
                                                  batch.column(1)[done: done + len(chunk)]], ["lines", "label"])
                done += len(chunk)

    sample = labelled_sample(documents, labels, "quality", per_class).select("text", "label")
    found = sample.mapInArrow(measure, "lines array<float>, label int").toPandas()
    texts = [(np.reshape(x, (-1, len(FEATURES))), int(y)) for x, y in zip(found.lines, found.label) if len(x)]
    return LineChain.fit(texts) if len({y for _, y in texts}) == 2 else None


def judge(documents: DataFrame, chain: LineChain | None, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column ``into`` with the counts, ``base_failed``, ``content_share`` and ``kept``."""

    @F.arrow_udf(RESULT)
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_judge_chunk(Lines(chunk), chain) for chunk in chunks(texts)]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 8
            types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [*COUNTS, "base_failed", "content_share", "kept"])

    return documents.withColumn(into, check(F.col(text)))


def _judge_chunk(lines: Lines, chain: LineChain | None) -> list[np.ndarray]:
    counts = lines.counts()
    n_words, repeat_words = counts[:, 0], counts[:, 4]
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * n_words)
    share = np.ones(len(counts))
    if chain is not None:
        content = chain.content(lines.features(), lines.first_line)
        in_line = np.diff(np.append(lines.first_of_line, len(lines.words)))
        share = between(in_line * content, lines.first_line) / np.maximum(n_words, 1)
    return [*counts.T, failed, share, ~failed & (share >= CONTENT_SHARE)]
