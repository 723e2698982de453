"""Align the tokens of two vocabularies over the same text.

Both token lists are cut at the byte offsets where a token of each ends. These
offsets come from intersecting the ends of both lists; between two of them
lies a group of tokens that cover the same bytes. The last tokens of a group
end together and are linked. How often two ids are linked in the whole corpus
tells which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from medweave.llm.files import broadcast_file
from medweave.llm.quality import BYTE_LEVEL_PATTERN

#: Texts whose results leave Python together.
TEXTS_AT_ONCE = 256
#: A link is one number: the first vocabulary's id times this, plus the second's id.
LINK_BASE = 1 << 31

ALIGNMENT = T.StructType([
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("groups", T.StringType()),
    T.StructField("links", T.ArrayType(T.LongType())),
])


def byte_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte.

    Printable bytes of Latin-1 stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokens:
    """Tokens of a byte-level vocabulary; texts begin with an added space."""

    def __init__(self, vocabulary: bytes):
        import tiktoken

        content = json.loads(vocabulary)
        special = {token["id"] for token in content["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("aligned", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known = {i: token for token, i in ranks.items()}
        self.bytes_of = [known.get(i, b"") for i in range(max(known) + 1)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text; their bytes always give it back."""
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """Tokens of a vocabulary of pieces with byte fallback, which adds the space by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = [self._bytes(i) for i in range(self.pieces.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text, or none if their bytes don't give it back."""
        ids = self.pieces.encode(text)
        right = b"".join([self.bytes_of[i] for i in ids]) == f" {text}".encode()
        return np.array(ids if right else [], np.int64)


class Aligner:
    def __init__(self, vocabulary: bytes, model: bytes):
        self.vocabularies = ByteLevelTokens(vocabulary), PieceTokens(model)
        self.lengths = [np.array(list(map(len, v.bytes_of))) for v in self.vocabularies]
        # Every id with what can follow it in the text form of the groups.
        self.marked = [str(i) + mark for mark in ",|;" for i in range(max(map(len, self.lengths)))]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """The number of tokens of each vocabulary, their groups as text, and the links."""
        lists = [vocabulary.encode(text) for vocabulary in self.vocabularies] if text else [()]
        if not all(map(len, lists)):
            return 0, 0, "", np.zeros(0, np.int64)
        after = [dict(zip(np.cumsum(size[ids]).tolist(), count(1))) for size, ids in zip(self.lengths, lists)]
        common = sorted(after[0].keys() & after[1].keys())
        cuts = [np.fromiter(map(own.__getitem__, common), np.int64, len(common)) for own in after]
        a, b = lists
        links = a[cuts[0] - 1] * LINK_BASE + b[cuts[1] - 1]
        return len(a), len(b), self.written(lists, cuts), links

    def written(self, lists: list[np.ndarray], cuts: list[np.ndarray]) -> str:
        """The slices of both lists between their cuts, side by side."""
        sizes = [np.diff(own, prepend=0) for own in cuts]
        ids = np.empty(sum(map(len, lists)), np.int64)
        ids[np.arange(len(lists[0])) + np.repeat(cuts[1] - sizes[1], sizes[0])] = lists[0]
        ids[np.arange(len(lists[1])) + np.repeat(cuts[0], sizes[1])] = lists[1]
        n = len(self.marked) // 3
        ids[cuts[0] + cuts[1] - sizes[1] - 1] += n
        ids[cuts[0] + cuts[1] - 1] += 2 * n
        return "".join(map(self.marked.__getitem__, ids.tolist()))[:-1]


def with_alignment(docs: DataFrame, tokenizer_dir: str, text: str = "text") -> DataFrame:
    """Put a struct column ``alignment`` of both vocabularies' tokens in the place of every whole text.

    Its fields are n_a and n_b (tokens), groups ("a1,a2|b1;a3|b2,b3", the ids
    that cover the same bytes) and links (pairs of ids that end together,
    each as one number). Texts have a space before them. Texts that are null
    or empty, or that a vocabulary can't give back byte by byte, have no
    tokens. Strings of special tokens are ordinary text. An existing
    ``alignment`` column is replaced.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_file(spark, f"{tokenizer_dir}/byte_bpe_50k.json")
    model = broadcast_file(spark, f"{tokenizer_dir}/piece_bpe_32k.model")
    rest = docs.select(F.struct(*(c for c in docs.columns if c not in ("alignment", text))).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rest.schema["row"], T.StructField("alignment", ALIGNMENT)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary.value, model.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                few = batch[start : start + TEXTS_AT_ONCE]
                columns = zip(*map(aligner.align, few.column(1).to_pylist()))
                types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
                aligned = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ALIGNMENT.names)
                yield pa.RecordBatch.from_arrays([few.column(0), aligned], ["row", "alignment"])

    return rest.mapInArrow(align, schema).select("row.*", "alignment")


def link_counts(aligned: DataFrame, links: str = "links") -> DataFrame:
    """(link, count, best): how often the corpus holds each link, and whether no other id is linked to its second id more often.

    Linked tokens end together, so one is a suffix of the other. A token has
    no more suffixes than bytes, so the two vocabularies, not the corpus,
    bound this table: it has fewer rows than their tokens have bytes.
    """
    counts = aligned.select(F.explode(links).alias("link")).groupBy("link").count()
    most = F.max("count").over(Window.partitionBy(F.col("link") % LINK_BASE))
    return counts.withColumn("best", F.col("count") == most)


def with_link_counts(aligned: DataFrame, key: str, links: str = "links") -> DataFrame:
    """Put two sums in the place of the links: n_best and count_sum.

    n_best counts the links that are the best for their second id, and
    count_sum adds up how often the corpus holds each link. ``aligned`` is
    read more than once, so it should be a stored table with a different
    ``key`` in every row. Existing columns of the two names are replaced.
    """
    each = aligned.select(F.col(key).alias("_key"), F.explode(links).alias("link"))
    counted = each.join(F.broadcast(link_counts(aligned, links)), "link")
    sums = counted.groupBy("_key").agg(F.sum(F.col("best").cast("long")).alias("_best"), F.sum("count").alias("_sum"))
    rest = [c for c in aligned.columns if c not in (links, "n_best", "count_sum")]
    joined = aligned.select(F.struct(*rest).alias("row"), F.col(key).alias("_key")).join(sums, "_key", "left")
    return joined.select("row.*", F.coalesce("_best", F.lit(0)).alias("n_best"), F.coalesce("_sum", F.lit(0)).alias("count_sum"))
