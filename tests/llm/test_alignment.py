"""Token alignment against comparing all ends, and against the vocabularies' own libraries."""

import json
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from medweave.llm import alignment

# Made-up texts: control characters, special tokens, a piece's own space mark, and bytes beyond the vocabulary.
TEXTS = ["The committee met on Tuesday.", "", None, "a", "  two  spaces \n\n", "<|endoftext|> <s> <0x0A>", "a▁b", "zero\0byte",
         "Überraschung 😀 漢字 ²", "x" * 3000, "näive text", "The committee met on Tuesday.", " ", "ab " * 2000,
         "one  two \n three\u00a0four\x1c five\x85 six 's don't   ", " leading", "trailing ", "a \t b"]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def aligner(folder):
    files = [open(os.path.join(folder, name), "rb") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    contents = [file.read() for file in files]
    for file in files:
        file.close()
    return alignment.Aligner(*contents)


def ends(tokens: list[bytes]) -> list[int]:
    return [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]


def test_tokens_equal_those_of_the_vocabulary_file(folder, aligner):
    usual = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    usual.encode_special_tokens = True
    for text in filter(None, TEXTS):
        ids = usual.encode(f" {text}", add_special_tokens=False).ids
        assert aligner.vocabularies[0].encode(text).tolist() == ids
        assert b"".join(aligner.vocabularies[0].bytes_of[i] for i in ids) == f" {text}".encode()


def test_groups_cover_the_same_bytes_and_links_end_together(aligner):
    for text, (n_a, n_b, groups, links) in zip(TEXTS, map(aligner.align, TEXTS)):
        if not n_a:
            assert (n_b, groups, len(links)) == (0, "", 0) and (not text or "▁" in text)
            continue
        a, b = (v.encode(text).tolist() for v in aligner.vocabularies)
        sides = [[list(map(int, side.split(","))) for side in group.split("|")] for group in groups.split(";")]
        assert [i for side, _ in sides for i in side] == a and [i for _, side in sides for i in side] == b
        tokens = [[v.bytes_of[i] for i in ids] for v, ids in zip(aligner.vocabularies, (a, b))]
        both = set(ends(tokens[0])) & set(ends(tokens[1])) if len(text) < 200 else None
        assert both is None or len(sides) == len(both)
        for left, right in sides:
            assert b"".join(aligner.vocabularies[0].bytes_of[i] for i in left) == b"".join(aligner.vocabularies[1].bytes_of[i] for i in right)
        assert [divmod(int(link), alignment.LINK_BASE) for link in links] == [(left[-1], right[-1]) for left, right in sides]


def test_counts_cover_the_corpus(spark, folder):
    rows = [(i, text, "own") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string").repartition(4)
    aligned = alignment.with_alignment(docs, folder).select("doc_id", "row", "alignment.links").cache()
    links = {row["doc_id"]: row["links"] for row in aligned.collect()}
    counts = Counter(link for own in links.values() for link in own)
    best = {}
    for link, n in counts.items():
        best[link % alignment.LINK_BASE] = max(n, best.get(link % alignment.LINK_BASE, 0))
    got = alignment.with_link_counts(aligned, "doc_id")
    assert got.columns == ["doc_id", "row", "n_best", "count_sum"]
    assert {tuple(row) for row in got.collect()} == {
        (i, "own", sum(counts[link] == best[link % alignment.LINK_BASE] for link in own), sum(counts[link] for link in own))
        for i, own in links.items()}
    nothing = alignment.with_alignment(docs.limit(0), folder).select("doc_id", "alignment.links")
    assert alignment.with_link_counts(nothing, "doc_id").count() == 0


def test_byte_alphabet_is_the_one_of_the_file(folder):
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as file:
        vocab = json.load(file)["model"]["vocab"]
    single = {token for token in vocab if len(token) == 1}
    assert set(alignment.byte_alphabet()) == single and sorted(alignment.byte_alphabet().values()) == list(range(256))
