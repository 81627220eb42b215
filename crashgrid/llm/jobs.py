"""The corpus operators over whole tables, each ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.byte_bpe import decode_ids, encode_texts
from crashgrid.llm.decontaminate import find_leaks
from crashgrid.llm.jaccard import similar_documents
from crashgrid.llm.languages import detect_languages, fit_languages
from crashgrid.llm.licences import known_licences, scan_licences
from crashgrid.llm.manifest import build_manifest, fold, leaf_digest, siblings
from crashgrid.llm.negatives import mine_negatives
from crashgrid.llm.quality import judge_quality
from crashgrid.llm.sharding import assign_shards
from crashgrid.llm.simhash import near_duplicates
from crashgrid.llm.token_counts import add_token_counts, rank_scores
from crashgrid.llm.vocabulary import RANK_FILE, read_ranks, tokenizer_file

SHARDS = 24


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 8.  ``grown_shard`` is null, as with
    equal row counts every place depends on the number of shards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(rows, SHARDS, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "placed.shard", "placed.slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = rank_scores(read_ranks(tokenizer_file(RANK_FILE)))
    counted = add_token_counts(table(spark, source_dir, "documents"), scores, carry=["doc_id"])
    return counted.select("doc_id", "tokens.n_words", "tokens.n_tokens")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    ranks = read_ranks(tokenizer_file(RANK_FILE))
    encoded = encode_texts(table(spark, source_dir, "documents"), ranks, carry=["doc_id"]).select("doc_id", "encoded.ids")
    decoded = decode_ids(encoded, ranks)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded.bytes", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    judged = judge_quality(table(spark, source_dir, "documents"), carry=["doc_id"])
    return judged.select("doc_id", "quality.*")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    found = near_duplicates(table(spark, source_dir, "documents"), shingle=3, radius=2, carry=["doc_id"])
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash.bits")), 16, "0").alias("fingerprint"),
                        F.col("simhash.group").alias("component_id"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    found = scan_licences(table(spark, source_dir, "documents"), known_licences(spark), carry=["doc_id"])
    return found.select("doc_id", F.col("licences.whole").alias("licence"), "licences.notices")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items."""
    found = find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), carry=["doc_id"])
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document, learned from two thirds of the labelled ones.

    Documents whose id has a CRC-32 that leaves 1 when divided by 3 are held out.
    """
    docs = table(spark, source_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    found = detect_languages(docs, fit_languages(docs.where("not held_out")), carry=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", F.col("language.main").alias("lang_pred"), F.col("language.share").alias("score"),
                        "language.languages", "language.shares")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle tree over all documents, one subtree per language, and a trial of its proofs.

    Where the CRC-32 of a document's id is divisible by 7, one character is added
    to its recorded length, and its proof must no longer lead to the root.
    """
    docs = table(spark, source_dir, "documents")
    leaf = lambda n_chars: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                       F.when(altered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("altered_leaf"))
    path = F.col("manifest.path")
    proven = build_manifest(rows, "doc_id", "lang", "leaf").select(
        "doc_id", "leaf", "manifest.subroot", "manifest.root", F.sha2(siblings(path), 256).alias("proof_sha256"),
        fold(F.coalesce("altered_leaf", "leaf"), path).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct four-word shingles of every document, and the smallest id of those it reaches over links of 85 % similarity."""
    found = similar_documents(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.col("jaccard.size").alias("n_shingles"), F.col("jaccard.group").alias("component_id"))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every 50th vector and its five nearest of the same label, the three best of other labels at 50 to 95 % of that score.

    The label of every seventh vector counts as the next one.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return mine_negatives(vectors, anchors=F.col("vec_id") % 50 == 0).select(
        *(F.col(a).alias(b) for a, b in (("anchor", "anchor_id"), ("positive", "positive_id"))), "rank",
        F.col("negative").alias("negative_id"), "positive_score", "negative_score")
