from random import Random

import pytest

from corpus_pipeline import STAGES, run
from hearthledger.sources.scratch import stage
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# A synthetic benchmark question.
QUESTION = "ka lo mi ne su ta ri vo pa do kalo mine suta rivo pado"


def write_corpus(spark, corpus_dir, texts, labels):
    docs_df = table(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or 0)
            for doc_id, text in texts
        ],
        DOCUMENT_SCHEMA,
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "score", "row", "text_key", "leader", "spans"
        ),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(
            spark, [(0, QUESTION)] * bool(texts), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the input documents, followed by the output of each pipeline stage."""
    rng = Random(1)
    clean = [(doc_id, generate_text(rng, 150)) for doc_id in range(100)]
    # Deliberately corrupted prose.
    low_quality = [
        (doc_id, generate_text(rng, 150).replace(" ", " ## "))
        for doc_id in range(100, 140)
    ]
    long_text = generate_text(rng, 30_000)
    passage = generate_text(rng, 90)
    duplicates = [
        (200, long_text),
        (201, long_text),
        (202, f"{long_text} ka"),
        clean[7],
    ]
    overlapping = [
        (300, f"{generate_text(rng, 300)}ta {passage}"),
        (301, f"{generate_text(rng, 300)}lo {passage}"),
    ]
    edge_cases = [
        (400, f"{generate_text(rng, 200)} {QUESTION}"),
        (500, None),
        (501, ""),
        (None, generate_text(rng, 150)),
    ]
    labels = [
        *((doc_id, 1) for doc_id in [*range(80), 500]),
        *((doc_id, 0) for doc_id in range(100, 130)),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean + low_quality + duplicates + overlapping + edge_cases,
        labels,
    )

    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, transform in STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_dropped_doc_ids(stage_outputs, stage_index):
    return {row.doc_id for row in stage_outputs[stage_index - 1] if row.text} - {
        row.doc_id for row in stage_outputs[stage_index]
    }


def test_drops_low_quality_documents(after):
    assert get_dropped_doc_ids(after, 1) == set(range(100, 140))


def test_deduplicates_documents(after):
    assert get_dropped_doc_ids(after, 2) == {201, 202} and len(
        {row.doc_id for row in after[2]}
    ) == len(after[2])


def test_removes_shared_passages(after):
    input_by_id = {row.doc_id: row for row in after[2]}
    changed = [row for row in after[3] if row.text != input_by_id[row.doc_id].text]
    assert not get_dropped_doc_ids(after, 3) and {row.doc_id for row in changed} == {
        300,
        301,
    }
    assert all(
        len(row.text.split()) == 300 and row.n_chars == len(row.text) for row in changed
    )


def test_drops_contaminated_documents(after):
    assert get_dropped_doc_ids(after, 4) == {400}


def test_tokenizes_remaining_documents(after, library_tokenizer):
    assert len(after[5]) == len(after[4])
    for row in after[5]:
        assert row.token_ids == library_tokenizer.encode(row.text or "").ids
        assert (
            row.lossless
            and row.n_tokens == len(row.token_ids)
            and row.score == "own score"
        )


def test_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
