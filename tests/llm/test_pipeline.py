"""Pipeline stages keep what is clean, and all operators take odd tables.  The documents are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashgrid.llm import jobs
from crashgrid.llm.licences import known_licences, scan_licences
from crashgrid.llm.quality import judge_quality
from crashgrid.llm.sharding import assign_shards
from crashgrid.llm.simhash import near_duplicates
from crashgrid.llm.url_lists import match_lists
from tests.llm.test_corpus_operators import ODD_TEXTS, make_texts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean prose, a copy, a leaked passage, and odd rows; column names clash with those of results."""
    path = tmp_path_factory.mktemp("corpus")
    prose = [t for t in make_texts(150, 11, 500) if len(t.split()) > 100]
    passage = "passage " + " ".join(f"item{i}" for i in range(15))
    texts = [*prose, prose[0], prose[1] + " " + passage + " end", *ODD_TEXTS]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    extra = {c: F.lit("own") for c in ("quality", "language", "simhash", "leaks", "encoded", "tokens", "licences", "bits", "group", "component",
                                       "of_lang", "low", "from", "count", "input 0", "size")}
    spark.createDataFrame(rows, COLUMNS).withColumns(extra).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), len(prose), passage


def test_stages(spark, folder):
    path, n, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path)
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.materialize(after)
    rows = {r.doc_id: r for r in docs.collect()}
    clean = set(range(n)) & set(rows)
    assert len(clean) >= 0.97 * n
    assert n not in rows and (0 in rows)
    assert n + 1 not in rows or not set(passage.split()) & set(rows[n + 1].text.split())
    assert all(r.n_chars == len(r.text) and r.size == "own" for r in rows.values())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, path).count() == len(rows)


def test_language_stage_keeps_unlabelled_and_mixed_documents(spark):
    letters = {"aa": "abcd", "bb": "efgh", "cc": "ijkl"}
    text = {lang: " ".join(a + b + c + d for a in own for b in own for c in own for d in own) for lang, own in letters.items()}
    rows = [*((i, text[lang], lang, None, 0) for i, lang in enumerate(letters)), (3, " ".join(text.values()), None, None, 0),
            (4, "12 34 !!", "aa", None, 0), (5, "ωψχφ υτσρ " * 50, None, None, 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    left = lambda found: sorted(r.doc_id for r in corpus_pipeline.known_language(spark, found, "").collect())
    assert left(docs) == [0, 1, 2, 3]
    assert left(docs.withColumn("lang", F.lit(None).cast("string"))) == [0, 1, 2, 3, 5]


JOBS = [jobs.document_shards, jobs.document_token_counts, jobs.document_tokens, jobs.document_quality, jobs.document_near_duplicates,
        jobs.document_licences, jobs.benchmark_leaks, jobs.document_languages]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_return_every_document_of_odd_and_empty_tables(spark, folder, job, tmp_path):
    path, _, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert job(spark, path).count() == docs.count()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{path}/benchmark.parquet").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_stages_take_empty_tables_and_null_columns(spark, folder):
    path, _, _ = folder
    nulls = spark.createDataFrame([(None,) * 5, (None,) * 5, (1, None, None, None, None)], COLUMNS)
    for docs in (nulls, nulls.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, path).count() <= docs.count(), name


def test_results_stand_beside_columns_of_the_same_names(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").withColumns(
        {c: F.lit("own") for c in ("of_bits", "of_digest", "licence", "to", "first", "start", "of_part", "hits", "asked_host", "place", "tie", "part")})
    changes = spark.createDataFrame([], "list string, entry string, changed_at timestamp, listed boolean")
    made = [near_duplicates(docs, name="new"), judge_quality(docs, name="new"), scan_licences(docs, known_licences(spark), name="new"),
            assign_shards(docs, 3, ["doc_id"], name="new"), match_lists(docs, changes, "text", "source", name="new")]
    for found in made:
        assert found.columns == [*docs.columns, "new"]
        assert found.where("licence = 'own' and `group` = 'own' and start = 'own'").count() == docs.count()


def test_what_a_stage_shuffled_is_deleted_after_it(spark, folder, monkeypatch):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    shuffled = lambda: {f for f in env.blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("dealt anew", lambda spark, docs, path: docs.repartition(3))])
    before = shuffled()
    stored = corpus_pipeline.run(spark, folder[0])
    assert shuffled() <= before
    assert stored.count() > 0
