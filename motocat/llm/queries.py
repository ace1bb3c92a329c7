"""The operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motocat.llm import chat, mixing, pieces, quality, secrets, sharding, simhash, substrings, topk, url_filter, vector_codes, word_bpe
from motocat.session import work_dir
from motocat.sources.tables import table_path

TOP = 5
QUERY_EVERY = 50
SHARDS = 16
SHINGLE_WORDS, MAX_BITS = 4, 4
TEMPERATURE = 0.5
PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def piece_model() -> bytes:
    """The tokenizer's model file, from the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def _steps(per_unit: int) -> Column:
    """Every component of an embedding as the number of whole steps below it."""
    return F.transform("embedding", lambda x: F.floor(per_unit * x.cast("double")))


FINITE = ("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) "
          "and abs(x) < double('infinity'))")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The most similar embeddings of every 50th one, by inner product of 1/256 steps."""
    vectors = _read(spark, root, "embeddings").where(FINITE).select("vec_id", _steps(256).alias("vector"))
    return topk.search(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), TOP)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the URL rules allow or block, and by which rule."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    pages = _read(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and whether it is worth training on."""
    counted = _read(spark, root, "documents").select("doc_id", quality.text_counts("text").alias("counts"))
    model = quality.learn(counted)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judged(counted, model).select(
        "doc_id", *[F.col("counts")[c].alias(c) for c in shown], "base_failed", "kept", "quality")


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and its place there, for shards of near-equal bytes."""
    docs = _read(spark, root, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_read(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return substrings.without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of credentials in every document."""
    found = secrets.find_secrets(_read(spark, root, "documents").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(base_spans, s -> s.kind = {kind}))").cast("long").alias(f"n_{name}")
              for kind, name in enumerate(secrets.BASE)]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest what was read."""
    chats = chat.format_chats(turns).withColumn("turns", chat.read_turns(F.col("formatted")))
    chats = chats.withColumn("learned", chat.learned_text(F.col("segments")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in random order."""
    docs = _read(spark, root, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs, TEMPERATURE))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and digests of its tokens and of the text they decode to."""
    read_back = pieces.encode_and_decode(F.col("text"), piece_model())
    return _read(spark, root, "documents").select("doc_id", read_back.alias("t")).select("doc_id", "t.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """The same for the vocabulary that drops white space."""
    definition = word_bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    read_back = word_bpe.encode_and_decode(F.col("text"), definition)
    return _read(spark, root, "documents").select("doc_id", read_back.alias("t")).select("doc_id", "t.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for every embedding, and how much it loses, also by label."""
    vectors = _read(spark, root, "embeddings").where(FINITE).select("vec_id", "label", _steps(1024).alias("vector"))
    coded, books = vector_codes.compress(vectors)
    work_dir(spark)  # names the checkpoint folder
    coded = coded.select("vec_id", "label", "code", "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
