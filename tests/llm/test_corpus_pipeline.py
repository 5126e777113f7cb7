"""The corpus pipeline on small tables made up for these tests, and every text job on odd tables."""

import numpy as np
import pytest

import corpus_pipeline
from shopfloor.llm import html_text, queries
from shopfloor.operators.lineage import as_table
from shopfloor.sources.tables import read_table

WORDS = "the of and river stone green light moves under old bridge near quiet harbour".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, url string, row string, copies int"
LABELS = "doc_id long, quality int, toxic int"


def stored(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_hand_on_what_they_keep(spark, scratch_dir):
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(WORDS, 60)) for _ in range(60)]
    near = texts[0].replace(texts[0].split()[-1], "harbours")
    texts += [texts[0], texts[0].upper(), near, None, "", "zq%% xj&& " * 40, "word " * 9000]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "web", None, "x", 3) for i, t in enumerate(texts)]
    rows += [rows[3], (None,) * 7]
    folder = stored(spark, scratch_dir, rows, [(i, 1, 0) for i in range(60)])
    docs = read_table(spark, folder, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = as_table(stage(spark, docs, folder))
        assert docs.columns == read_table(spark, folder, "documents").columns
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    good, distinct, different, _ = map(set, kept)
    assert set(range(60)) <= good and 65 not in good
    assert not {60, 61} & distinct and set(range(60)) <= distinct and kept[1].count(3) == 1
    assert different <= distinct
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(kept[-1])


def test_an_empty_table_passes_through(spark, scratch_dir):
    assert corpus_pipeline.run(spark, stored(spark, scratch_dir, [], [])).count() == 0


@pytest.mark.parametrize("job", [
    queries.exact_copies, queries.document_shards, queries.source_mix, queries.near_copies,
    queries.document_scores,
])
def test_odd_documents_give_one_row_each(spark, odd, job):
    assert job(spark, odd).count() == read_table(spark, odd, "documents").count()


def test_odd_tables_run_whole(spark, odd):
    assert queries.page_texts(spark, odd).count() == read_table(spark, odd, "pages").count()
    assert queries.packed_sequences(spark, odd).count() >= read_table(spark, odd, "documents").count()
    assert queries.nearest_embeddings(spark, odd).where("vec_id = query_id").count() == 0
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_pages_without_html_have_no_text(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "", "y")],
                                  "page_id long, url string, html string, text string")
    assert [(r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()] == [("", 0)] * 2
    assert html_text.extract_pages(pages.limit(0)).count() == 0
