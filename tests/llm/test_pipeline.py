import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinreach.llm.frames import stored
from kinreach.llm.queries import tokenizer_path
from tests.llm.corpora import apply_random_edits, prose, with_extra_columns
from tests.support import assert_same_rows, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(1, 30)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


CLEAN_DOCS = [
    make_document(1, prose(11, 200)),
    make_document(2, prose(12, 30_000)),
    make_document(None, prose(13, 5), None, None),
]
NO_LANGUAGE_DOCS = [
    make_document(3, None),
    make_document(4, ""),
    make_document(5, "1 2 3"),
    make_document(6, "漢字 の 文章", None),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    make_document(7, prose(11, 200)),
    make_document(8, apply_random_edits(prose(11, 200), 0, 2)),
]
CONTAMINATED_DOCS = [make_document(9, f"{prose(14, 100)} {QUESTION}")]
# The password is a dummy test value.
LEAKING, REDACTED = (
    [make_document(10, f"{prose(15, 80)} password={value}")]
    for value in ("8c1f5e07ab39d264", "[SECRET]")
)
ALL_DOCS = CLEAN_DOCS + LEAKING + CONTAMINATED_DOCS + DUPLICATE_DOCS + NO_LANGUAGE_DOCS


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    make_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_target_rows_and_preserves_schema(spark, corpus_dir):
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, ALL_DOCS),
        "score",
        "component_id",
        "contaminated",
        "n_secrets",
        "length",
    )
    input_dtypes = docs.dtypes
    expected_by_stage = [
        CLEAN_DOCS + LEAKING + CONTAMINATED_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS + LEAKING + CONTAMINATED_DOCS,
        CLEAN_DOCS + LEAKING,
        CLEAN_DOCS + REDACTED,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        assert_same_rows(
            docs, [row + ("mine",) * (len(input_dtypes) - len(row)) for row in expected]
        )

    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        (row[0], np.array(tokenizer.encode(row[1]).ids + [0], "<u4"))
        for row in expected_by_stage[-1]
    ]
    expected_pieces = [
        (doc_id, start, zlib.crc32(ids[start : start + 2048]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert_same_rows(packed_df.select("doc_id", "start", "ids_crc32"), expected_pieces)


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert packed_df.columns[:7] == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
