"""Ready-made corpus jobs of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.llm import alignment, byte_bpe, chat, contamination, language, main_text, quality, secret_scan, simhash, substrings, vector_codes
from medweave.llm import lines as repeated_lines
from medweave.llm import personal_data as personal_data_spans
from medweave.llm.files import broadcast_file, saved
from medweave.llm.spans import count_kind, digest_form
from medweave.session import ship_package

TOKENIZER_DIR = "TOKENIZER_DIR"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizers() -> str:
    return os.environ[TOKENIZER_DIR]


def _hex(value) -> F.Column:
    return F.sha2(value, 256)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = quality.with_quality(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizers())
    return docs.select("doc_id", "quality.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = broadcast_file(spark, f"{_tokenizers()}/byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        _hex("ids").alias("ids_sha256"),
        _hex(byte_bpe.decode(F.col("ids"), ranks)).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.with_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of which items."""
    docs = contamination.with_contamination(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    found = F.col("contamination")
    ids = F.array_sort(F.transform(found.item_ids, lambda i: i.cast("string")))
    return docs.select(
        "doc_id",
        found.n_words.alias("n_words"),
        found.n_hit.alias("n_hit"),
        F.size(found.item_ids).cast("long").alias("n_items"),
        _hex(F.array_join(ids, ",")).alias("items_sha256"),
        found.contaminated.alias("contaminated"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, counted and as character offsets."""
    docs = personal_data_spans.with_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    strict = F.filter("personal", lambda s: s.strict)
    return docs.select(
        "doc_id",
        *(count_kind(strict, kind).alias(f"n_{kind}") for kind in personal_data_spans.STRICT),
        _hex(digest_form(strict)).alias("base_sha256"),
        digest_form(F.col("personal")).alias("spans"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, and how many of them look live or copied."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", F.col("doc_id").alias("repository"))
    docs = secret_scan.with_secrets(docs, "repository", "source")
    strict = F.filter("secrets", lambda s: s.strict)
    return docs.select(
        "doc_id",
        *(count_kind(strict, kind).alias(f"n_{kind}") for kind in secret_scan.STRICT),
        _hex(digest_form(strict)).alias("base_sha256"),
        digest_form(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s.live)).cast("long").alias("n_example"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted string and its loss mask."""
    chats = chat.format_conversations(conversations)
    chats = chats.select("conv_id", "formatted", chat.learned_text(F.col("segments")).alias("learned"))
    turns = chats.withColumn("turns", chat.read_back(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _hex(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        _hex(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return repeated_lines.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a digest of the rest."""
    docs = substrings.without_repeated_substrings(_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return docs.select(
        "doc_id",
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _hex("kept").alias("kept_sha256"),
    )


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this makes, alone and over its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.fit_codebooks(vectors)
    coded = saved(vector_codes.with_codes(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus."""
    docs = alignment.with_alignment(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizers())
    found = F.col("alignment")
    n_links = F.size(found.links).cast("long")
    digests = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        found.n_a.alias("n_a"),
        found.n_b.alias("n_b"),
        n_links.alias("n_groups"),
        n_links.alias("n_links"),
        F.when(found.groups == "", "").otherwise(_hex(found.groups)).alias("groups_sha256"),
        found.links.alias("links"),
    )
    counted = alignment.with_link_counts(saved(digests, "token-links"), "row")
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A quarter of them, chosen by id, is never learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language.train(docs.where(quarter != 2))
    held_out = F.coalesce(quarter == 2, F.lit(False)).alias("held_out")
    found = language.with_language(docs.select("doc_id", "text", held_out), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.trusted")
