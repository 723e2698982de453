"""Corpus operators on small made-up tables: nulls, empty and repeated rows, ties, and clashing columns."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from medweave.llm import chat, components, contamination, files, lines, personal_data, quality, secret_scan, simhash, substrings

DOCS = "doc_id long, text string, quality string"
PROSE = ("The committee met on Tuesday to discuss the new library and its opening hours, and most members agreed that "
         "longer evenings would help students who work during the day.")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows; the repeated row and the two texts under id 4 are deliberate.
    return spark.createDataFrame([
        (1, f"{PROSE}\nA second line that only this text holds, about gardens.", "a"),
        (2, f"{PROSE}\nAnother line about ships and harbours in the north.", None),
        (3, None, "x"), (None, "", "x"), (4, "short", "x"), (4, PROSE.replace("Tuesday", "Thursday"), "x"),
        (5, "12 34\n\n", None), (5, "12 34\n\n", None),
    ], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(2, 41)} | {(i, 100) for i in range(101, 130)}
    assert components.connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_repeated_lines_keep_their_first_occurrence(docs):
    left = {(r["doc_id"], r["n_lines"]): (r["text"], r["n_removed"]) for r in lines.without_repeated_lines(docs).collect()}
    assert left[(1, 2)] == (f"{PROSE}\nA second line that only this text holds, about gardens.", 0)
    assert left[(2, 2)] == ("Another line about ships and harbours in the north.", 1)
    assert left[(3, 0)] == (None, 0) and left[(None, 1)] == ("", 0) and left[(5, 3)] == ("12 34\n\n", 0)
    assert lines.without_repeated_lines(docs).columns == ["doc_id", "text", "quality", "n_lines", "n_removed"]


def test_nearly_equal_lines_are_one_group(spark):
    long = " ".join(f"{word} and so on" for word in PROSE.split()) * 3
    rows = spark.createDataFrame([(1, long), (2, long.replace("Tuesday", "Tuesdax")), (3, long[::-1])], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in lines.without_repeated_lines(rows).collect()} == {1: 0, 2: 1, 3: 0}


def test_ordinary_lines_with_a_changed_word_are_found(spark):
    other = PROSE.replace("Tuesday", "Wednesday")
    short = "Please send all letters to the office in the old town hall."
    rows = spark.createDataFrame([(1, f"{PROSE}\n{short}"), (2, f"{other}\n{short.replace('letters', 'parcels')}"), (3, PROSE[::-1])],
                                 "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in lines.without_repeated_lines(rows).collect()} == {1: 0, 2: 2, 3: 0}


def test_lines_with_other_numbers_are_compared(spark):
    # Made-up table rows and code lines.
    texts = ["Revenue 2019: 1,204,331", "Revenue 7", "x = 1", "x = 250000", "REVENUE  2019: 1,204,331", "Revenue 2019: 1,204,331."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in lines.without_repeated_lines(rows).collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_repeated_substrings_go_from_later_texts(docs):
    found = {(r["doc_id"], len(r["bytes"])): r for r in substrings.without_repeated_substrings(docs).collect()}
    second = found[(2, len(PROSE) + 52)]
    assert bytes(second["kept"]) == b"nother line about ships and harbours in the north."
    assert [tuple(s) for s in second["removed"]] == [(0, len(PROSE) + 2)]
    assert bytes(found[(3, 0)]["kept"]) == b"" and substrings.without_repeated_substrings(docs.limit(0)).count() == 0


def test_near_duplicates_share_the_smallest_id(spark):
    rows = spark.createDataFrame([(9, PROSE), (3, PROSE.upper()), (5, "something else entirely"), (None, None), (8, " ")],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in simhash.with_duplicate_groups(rows).collect()}
    assert found == {9: 3, 3: 3, 5: 5, None: 8, 8: 8}


def test_quality_keeps_prose_and_rejects_junk(spark, docs):
    judged = quality.with_quality(docs.union(spark.createDataFrame([(6, "spam " * 50, "x")], DOCS)), os.environ["TOKENIZER_DIR"])
    assert {r[0] for r in judged.where("quality.kept").select("doc_id").collect()} == {1, 2, 4}


def test_personal_data_spans_count_code_points(spark):
    # Invented contact details in documentation ranges.
    rows = spark.createDataFrame([
        (1, "😀 mail a.b@example.com_c@example.org, call +1 (555) 010-0199"), (2, "card 4111 1111 1111 1111, ip 192.0.2.300 192.0.2.7"),
        (3, None), (4, "1 " * 30000 + "a" * 50000)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s)[:3] for s in r["personal"]] for r in personal_data.with_personal_data(rows).collect()}
    assert found == {1: [("email", 7, 22), ("email", 22, 36), ("phone", 43, 60)],
                     2: [("ip", 41, 50), ("card", 5, 24)], 3: [], 4: []}
    assert personal_data.with_personal_data(rows.limit(0)).count() == 0


def test_widely_copied_secrets_count_as_examples(spark):
    # Invented credentials.
    rows = [(i, f"o{i}", 'api_key = "example-key-123"') for i in range(4)] + [(9, "me", "password: hunter2hunter2"), (10, None, None)]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "repo long, owner string, text string"), "repo", "owner").collect()
    live = {r["repo"]: [(s["kind"], s["live"], s["owners"]) for s in r["secrets"]] for r in found}
    assert live == {**{i: [("assign", False, 4)] for i in range(4)}, 9: [("assign", True, 1)], 10: []}


def test_chats_read_back_exactly(spark):
    # Invented turns; some look like the format's own markers.
    turns = [(1, 0, "user", "a<|end|>\n"), (1, 1, "user", None), (1, 2, "assistant", "<\\|next|> b<"), (1, 2, "assistant", "|turn|>"), (2, None, None, "x")]
    chats = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = {r[0]: ([tuple(t) for t in r[1]], r[2], r[3]) for r in chats.select(
        "conv_id", chat.read_back(F.col("formatted")), chat.learned_text(F.col("segments")), "formatted").collect()}
    assert back[1][0] == [("user", "a<|end|>\n"), ("user", ""), ("assistant", "<\\|next|> b<"), ("assistant", "|turn|>")]
    assert back[1][1] == "<\\|next|> b<|turn|>" and back[1][2].count(chat.TURN) == 2
    assert back[2][:2] == ([("", "x")], "")


def test_contamination_without_a_benchmark(spark, docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.with_contamination(docs, empty).where("contamination.n_hit > 0").count() == 0


def test_repeated_lines_with_any_column_names_and_without_rows(spark):
    rows = spark.createDataFrame([(1, PROSE, 5, 6, 7), (2, f"new\n{PROSE}", 5, 6, 7), (2, f"new\n{PROSE}", 5, 6, 7)],
                                 "doc_id long, text string, flags int, _left int, lines int")
    found = lines.without_repeated_lines(rows)
    assert sorted(map(tuple, found.collect())) == [(1, PROSE, 5, 6, 7, 1, 0)] + 2 * [(2, "new", 5, 6, 7, 2, 1)]
    assert lines.without_repeated_lines(rows.limit(0)).collect() == []


def test_repeated_lines_equal_a_search_over_all_pairs(spark):
    # Made-up sentences, of which every third gets one word replaced.
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("tra", "mo", "ke", "shi") for b in ("lin", "do", "var") for c in ("e", "ter", "s", "ing", "al")]
    texts = []
    for i in range(150):
        line = [rng.choice(words) for _ in range(rng.randrange(15, 40))]
        if i % 3 == 2:
            line = rng.choice(texts[:i]).split()
            line[rng.randrange(len(line))] = rng.choice(words)
        texts.append(" ".join(line))
    group = list(range(len(texts)))
    for j, b in enumerate(texts):
        for i, a in enumerate(texts[:j]):
            if lines.within_edits(a, b, max(len(a), len(b)) // 5):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("n_removed = 1").collect()} == {i for i, g in enumerate(group) if i != g}


def test_all_lines_with_a_common_passage_are_compared(spark, monkeypatch):
    # Made-up lines: one long passage, then words of their own, which some take from an earlier line in part.
    monkeypatch.setattr(lines, "TOGETHER", 50)  # so that keys are compared in several parts
    rng = random.Random(35)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(4, 10))) for _ in range(900)]
    passage, own = [rng.choice(words) for _ in range(22)], []
    for i in range(120):
        own.append([rng.choice(words) for _ in range(22)])
        if i % 4 == 3:
            own[-1][:12] = rng.choice(own[:-1])[:12]
    texts = [" ".join(passage + rest) for rest in own]
    coded = [text.encode() for text in texts]
    least, leader = lines.least_hashes(coded), list(range(len(texts)))
    for j, b in enumerate(texts):
        for i, a in enumerate(texts[:j]):
            same, marks = least[i] == least[j], (least[i] ^ least[j]) % (1 << lines.MARK) == 0
            found = (same & np.roll(same, -1)).any() and marks.sum() >= lines.AGREEING
            if found and lines.within_edits(a, b, int(round(max(len(a), len(b)) * 0.2, 6))):
                old, new = sorted((leader[i], leader[j]), reverse=True)
                leader = [new if x == old else x for x in leader]
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("n_removed = 0").collect()} == set(leader)
    assert 1 < len(set(leader)) < len(texts)


def test_similar_lines_have_neighbouring_length_classes():
    for n in range(5, 3000, 7):
        long, short = lines.length_classes([b"x" * n, b"x" * (n - round(n * (1 - lines.SIMILARITY) - 0.5))])
        assert (long - short) % lines.CLASSES in (0, 1)


def test_saved_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        found = blocks.getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    table = files.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < deadline:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == 7
