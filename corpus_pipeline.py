"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``.  ``docs`` has the columns
of the ``documents`` table, and so has the result of every stage but the last.
``run`` writes what each stage returns to the shared folder and reads it for the
next one, so a lost executor never costs more than one stage.  What a stage has
shuffled is deleted before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.byte_bpe import encode_texts
from crashgrid.llm.decontaminate import find_leaks
from crashgrid.llm.languages import detect_languages, fit_languages
from crashgrid.llm.quality import judge_quality
from crashgrid.llm.rows import column, fresh_name, store as materialize
from crashgrid.llm.simhash import first_of_each_group
from crashgrid.llm.vocabulary import RANK_FILE, read_ranks, tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or lie outside their language's perplexity band."""
    name = fresh_name(docs, "quality")
    return judge_quality(docs, name=name).where(column(name).kept).select(*map(column, docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike all languages of the table, mixed or not.

    If no document has a language, there is nothing to compare with, and all with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    name = fresh_name(docs, "language")
    found = detect_languages(docs, model, name=name)
    return found.where(column(name).known).select(*map(column, docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles link at two bits or fewer."""
    return first_of_each_group(docs, shingle=3, radius=2)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts and drop documents that mostly consist of them."""
    name = fresh_name(docs, "leaks")
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name=name).where(column(name).kept)
    cleaned = column(name).cleaned
    changed = {"text": F.coalesce(cleaned, "text"), "n_chars": F.coalesce(F.char_length(cleaned).cast("long"), "n_chars")}
    return found.select(*(changed[c].alias(c) if c in changed else column(c) for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: ``doc_id``, ``lang``, ``source``, ``n_tokens`` and the packed ``ids``."""
    encoded = encode_texts(docs, read_ranks(tokenizer_file(RANK_FILE)), carry=["doc_id", "lang", "source"])
    ids = encoded["encoded.ids"]
    return encoded.select("doc_id", "lang", "source", F.floor(F.octet_length(ids) / 4).cast("long").alias("n_tokens"), ids.alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", known_language),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
