"""Byte-pair round trips, runs of repeated words and vector codes, against plain versions."""

import numpy as np
import pytest
import tiktoken

from tidemark.llm import byte_pairs, periodic_runs, vector_codes
from tidemark.llm.encoding import PIECES, vocabulary_path

RANKS = "byte_bpe_multi_50k.tiktoken"
# Made-up texts: empty and blank ones, odd spaces, split characters, long repeats.
TEXTS = [None, "", " ", "\n\n", "it's 42, fine", "a b\x1c c  d", "日本語のテキスト 𝒳𝒴 👩‍👩‍👧", "éclair naïve",
         "<|endoftext|>", "aaaaaaaaaaa" * 30, "-" * 1000, "ab " * 9000, "\x00\x01 \x7f", "x" * 3 + " " * 50 + "y"]


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(vocabulary_path(RANKS))


def test_ids_equal_those_of_the_rank_library(pairs):
    ranks = byte_pairs.read_ranks(vocabulary_path(RANKS))
    library = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(1)
    made = ["".join(rng.choice(list(letters), 60)) for letters in ("ab", "a-= ", "étés ", "lo\n ", "日本 ", "01.") for _ in range(300)]
    for text in [t for t in TEXTS if t is not None] + made:
        ids = np.frombuffer(pairs.ids(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert b"".join(pairs.tokens(pairs.ids(text))) == text.encode()


def test_columns_round_trip_with_offsets(spark, texts, pairs):
    path = vocabulary_path(RANKS)
    coded = texts(list(enumerate(TEXTS))).select("doc_id", "text", byte_pairs.encode("text", path).alias("ids"))
    rows = coded.select("*", byte_pairs.decode("ids", path).cast("string").alias("back"),
                        byte_pairs.offsets("ids", path).alias("at")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row.text or ""
        assert row.back == text and len(row.at) == len(row.ids) // 4
        for (start, end), token in zip(row.at, pairs.tokens(row.ids)):
            assert token in text[start:end].encode()  # a token may be a part of one character
        assert not row.at or (row.at[0].start, row.at[-1].end) == (0, len(text))
    split = [r for r in rows if r.text and "𝒳" in r.text][0]
    assert any(a == b for a, b in zip(split.at, split.at[1:]))


def plain_runs(words):
    """Every run, found by trying each period at each place."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                runs.append((start, length, period))
            start = max(end, start) + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(2)
    found = 0
    for n in range(400):
        letters = int(rng.integers(1, 5))
        words = rng.integers(0, letters, int(rng.integers(0, 90)))
        for _ in range(int(rng.integers(0, 3))):
            turn = rng.integers(0, letters, int(rng.integers(1, 45)))
            words = np.concatenate([words, np.resize(turn, int(len(turn) * rng.uniform(2.5, 5)))])
        want = plain_runs(words.tolist())
        assert periodic_runs.find_runs(words) == want
        found += len(want)
    assert found > 300
    # Every gram of 16 words occurs twice in a period that has 43 of them.
    period = [0] * 20 + [1] + [0] * 21 + [1]
    assert periodic_runs.find_runs(np.array(period * 4)) == plain_runs(period * 4)


def test_runs_of_a_column(texts):
    period = " ".join(f"w{i}" for i in range(9))
    made = [None, "", " \t\n", "no run", f"start {' '.join([period] * 4)} end", "a\u00a0b " * 30, "z\n" * 23, "z\n" * 24,
            " ".join(["x"] * 30 + ["y"] * 30), "word " * 60_000, "A b " * 12]
    rows = texts([*enumerate(made), (4, made[4])]) \
        .select("doc_id", periodic_runs.periodic_runs("text").alias("found")).collect()
    assert len(rows) == 12
    got = {r.doc_id: ([tuple(run) for run in r.found.runs], r.found.collapsed) for r in rows}
    assert [got[i] for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], "no run")]
    assert got[4] == ([(1, 36, 9)], f"start {period} end")
    assert got[5] == ([(0, 30, 1)], "a\u00a0b") and got[6][0] == [] and got[7] == ([(0, 24, 1)], "z")
    assert got[8] == ([(0, 30, 1), (30, 30, 1)], "x y") and got[9] == ([(0, 60_000, 1)], "word")
    assert got[10] == ([(0, 24, 2)], "A b")


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks from comparing every part with every entry in Python integers."""
    levels = [[int(np.floor(float(x) * 4096)) for x in v] for v in vectors]
    width = len(levels[0]) // parts
    part = [[v[p * width:(p + 1) * width] for v in levels] for p in range(parts)]
    books = [[list(row) for row in part[p][:entries]] for p in range(parts)]

    def near(row, book):
        return min((sum((a - b) ** 2 for a, b in zip(row, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            chosen = [near(row, books[p])[1] for row in part[p]]
            for e in set(chosen):
                mine = [row for row, c in zip(part[p], chosen) if c == e]
                books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [[near(part[p][i], books[p]) for p in range(parts)] for i in range(len(levels))]
    return [bytes(e for _, e in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("n, spread", [(300, 1.0), (300, 3e4), (5, 1.0), (60, 0.001)])
def test_vector_codes_equal_full_comparison(spark, n, spread):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 8)) * spread).astype(np.float32)
    vectors[n // 2:] = vectors[rng.integers(0, n // 2, n - n // 2)] + np.float32(spread) * rng.integers(0, 2, (n - n // 2, 1))
    odd = [None, [], [1.0] * 7, [None] + [0.0] * 7, [float("nan")] + [0.0] * 7, [float("-inf")] + [0.0] * 7]
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)] + [(1000 + i, v, "c") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(3)
    found, books = vector_codes.compress(table, parts=4, entries=16, rounds=6)
    codes, errors, want = plain_codes(vectors, 4, 16, 6)
    got = {r.row.vec_id: (bytes(r.code), r.error, r.row.code) for r in found.collect()}
    assert got == {i: (codes[i], errors[i], "c") for i in range(n)} and books.tolist() == want


def test_vector_codes_without_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found, books = vector_codes.compress(none)
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, embedding array<float>"))
