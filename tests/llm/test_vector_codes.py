"""Vector compression against a plain search over all entries, with odd vectors and keys."""

import numpy as np
import pytest

from medweave.llm import vector_codes

VECTORS = "vec_id long, embedding array<double>, code string, row int"


def plain(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((parts[:, None] - book[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


@pytest.mark.parametrize("spread, width", [(4, 3), (300, 16), (1 << 27, 16), (0, 2)])
def test_search_equals_trying_all_entries(spread, width):
    rng = np.random.default_rng(spread)
    parts, book = (rng.integers(-spread, spread + 1, (n, width)) for n in (5000, 200))
    for found, wanted in zip(vector_codes.nearest_entries(parts, book), plain(parts, book)):
        assert (found == wanted).all()


def test_codes_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(0, 0.1, (600, 10)), np.tile(rng.normal(0, 0.1, 10), (400, 1))])
    rows = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], VECTORS).repartition(5)
    books = vector_codes.fit_codebooks(rows)
    scaled = np.pad(np.floor(vectors * 1024).astype(int), ((0, 0), (0, 2)))
    parts = [scaled[:, at : at + 3] for at in range(0, 12, 3)]
    wanted = [part[:256].copy() for part in parts]
    for _ in range(4):
        for part, book in zip(parts, wanted):
            nearest = plain(part, book)[0]
            for entry in set(nearest.tolist()):
                book[entry] = part[nearest == entry].sum(0) // (nearest == entry).sum()
    assert (books.entries == np.stack(wanted)).all()
    coded = vector_codes.with_codes(rows, books)
    assert coded.columns == ["vec_id", "embedding", "row", "code", "error"]
    codes = np.stack([plain(*both)[0] for both in zip(parts, wanted)], axis=1)
    errors = sum(plain(*both)[1] for both in zip(parts, wanted))
    assert {(r["vec_id"], bytes(r["code"]), r["error"]) for r in coded.collect()} == {
        (i, bytes(code.tolist()), int(error)) for i, (code, error) in enumerate(zip(codes, errors))}


def test_unusable_vectors_are_left_out(spark):
    good = [0.5] * 8
    rows = [(1, good), (1, good), (2, None), (3, [0.5, None] * 4), (4, [float("nan")] * 8), (5, [float("inf")] * 8),
            (6, [0.5] * 4), (7, [1e300] * 8), (None, good), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded = vector_codes.with_codes(table, vector_codes.fit_codebooks(table)).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in coded) == [(0, 0), (1, 0), (1, 0), (7, 0)]
    for nothing in (table.limit(0), table.where("vec_id = 2"), table.where("vec_id = 8")):
        books = vector_codes.fit_codebooks(nothing)
        assert vector_codes.with_codes(nothing, books).count() == nothing.where("size(embedding) = 0").count()
