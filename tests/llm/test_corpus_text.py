"""Text helpers of the corpus operators against plain definitions and exact round trips."""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from medweave.llm import byte_bpe, contamination, lines, main_text, quality, simhash, substrings

PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "the", "ing", "1", "23", "'s", "!!", "　", "\x85", "\x1c", "😀", "漢字", "²", "<|endoftext|>", "\xa0"]
ODD = ["", " ", "\n\n", "a" * 5000, "ab " * 3000, "!" * 3000 + "é" * 3000]


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(n)] + ODD


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_encoding_equals_the_usual_merge_and_decodes_to_the_text(ranks):
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    usual = tiktoken.Encoding("t", pat_str=quality.BYTE_LEVEL_PATTERN, mergeable_ranks=table, special_tokens={})
    bpe, texts = byte_bpe.ByteBpe(ranks), made_up_texts(800)
    for text, ids in zip(texts, bpe.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == usual.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_repeated_words_equals_counting_windows():
    rng = random.Random(2)
    for size in (3, 40, 9000):
        words = [str(rng.randrange(size)).encode() for _ in range(rng.randint(0, 12000) if size > 99 else 60)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                inside.update(range(i, i + 5))
        assert quality.repeated_words(words) == len(inside)


def test_majority_bits_and_line_hashes_equal_bit_by_bit_counts():
    hashes = [xxhash.xxh64_intdigest(str(i), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert simhash.majority_bits(hashes) % (1 << 64) == expected
    assert simhash.majority_bits([]) == 0
    alone = lines.least_hashes([b"one line of text here"])
    together = lines.least_hashes([b"x" * 700, b"one line of text here", b"another"])
    assert (together[1] == alone[0]).all()


def test_repeated_windows_equal_a_search_for_earlier_ones():
    rng = random.Random(3)
    block = "".join(rng.choices("abcd ", k=400))
    texts = [block, "zz" + block[50:350] + "q" + block[100:260], "ab" * 300, block[:180] + "!" + block[180:]]
    raw = [t.encode() for t in texts]
    seen, expected = set(), set()
    for doc, text in enumerate(raw):
        for at in range(len(text) - 99):
            window = text[at : at + 100]
            expected |= {(doc, at)} if window in seen else set()
            seen.add(window)
    rows = []
    for doc, text in enumerate(raw):
        for anchor, _, start, width, before in zip(*(part.tolist() for part in substrings.segments(text))):
            rows.append({"present": True, "id": doc, "key": 0, "start": start, "width": width, "before": before,
                         "anchor": anchor, "bytes": text[start : start + width + 99]})
    found = substrings.repeated_windows(substrings.pd.DataFrame(rows))
    assert {(r.id, r.start + i) for r in found.itertuples() for i in range(r.width)} == expected


def test_passages_map_back_to_the_original_text():
    passage = " ".join(f"w{i}" for i in range(20))
    text = f"Before, the start. {passage.upper().replace(' ', ', ')}! After"
    found = contamination.scan_texts([text, "", "w1 w2"], [contamination.Scanner([(7, passage), (8, "short one"), (9, "")])])
    span = found["spans"][0][0]
    assert re.findall(r"\w+", text[span["start"] : span["end"]].lower()) == passage.split()
    assert found["n_hit"].tolist() == [20, 0, 0] and found["item_ids"][0] == [7]


def test_main_text_leaves_page_furniture_out():
    # A made-up page with furniture, missing end tags and comments.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-menu"><nav><a href=1>Home</a></nav>
    <div class="cookie notice">We use cookies</div><article><h1>Title &amp; more</h1><p><b>First  text of the story<br>goes on
    <p>Second part of it, long enough to count</article><section id="comments"><p>Nice post, thanks</p></section>
    <footer>&copy; site</footer><script>if(a<b){"</p>"}</script></body></html>"""
    assert main_text.extract_main_text(page) == (
        "Title & more\nFirst text of the story goes on\nSecond part of it, long enough to count"
    )
    assert main_text.extract_main_text("") == "" and main_text.extract_main_text("plain  text") == "plain text"
    assert main_text.extract_main_text("<div>" * 3000 + "deep") == "deep"


def test_edit_distances_equal_the_full_table():
    def distance(a: str, b: str) -> int:
        above = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
            above = row
        return above[-1]

    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choices("abcé", k=rng.randint(0, 14))) for _ in range(2))
        assert [lines.within_edits(a, b, most) for most in range(15)] == [distance(a, b) <= most for most in range(15)]


ARTICLE = "<h1>Harbour</h1>" + "".join(f"<p>Ship number {i} left the harbour early in the morning, with grain for the north.</p>" for i in range(5))
ARTICLE_TEXT = "Harbour\n" + "\n".join(f"Ship number {i} left the harbour early in the morning, with grain for the north." for i in range(5))
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(40)) + "</ul>"


@pytest.mark.parametrize("page", [
    f"<body><div class='content has-sidebar'>{ARTICLE}</div><div class='sidebar'>Weather today</div></body>",
    f"<body><div class='layout-sidebar'>{ARTICLE}<div class='sidebar'>Weather today</div></div></body>",
    f"<body><form action='/'><nav>{MENU}</nav><div>{ARTICLE}</div><div class='comments'>Nice ships!</div></form></body>",
    f"<body><article>{ARTICLE}{MENU}</article></body>",
])
def test_main_text_is_chosen_by_density_and_not_by_names(page):
    assert main_text.extract_main_text(page) == ARTICLE_TEXT


def test_edits_of_many_pairs_equal_those_of_single_pairs():
    rng, pairs = random.Random(4), []
    for _ in range(600):
        letters = rng.choice(["ab ", "abcdefghij ", "aé😀 x"])
        a = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 300)))
        b = "".join(c if rng.random() > 0.2 else rng.choice([c + rng.choice(letters), "", rng.choice(letters)]) for c in a)
        pairs.append((a, b))
    alone = [lines.within_edits(a, b, int(round(max(len(a), len(b)) * 0.2, 6))) for a, b in pairs]
    assert lines.are_similar(*map(list, zip(*pairs))).tolist() == alone
    assert 0 < sum(alone) < len(alone)
