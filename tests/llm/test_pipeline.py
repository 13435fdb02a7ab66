import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    edited,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_records
from trainfeed.llm.queries import SCHEMAS, table
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders

# Synthetic data: clean text, spam, an exact duplicate, a near-duplicate, a repeated passage and a
# leaked benchmark item.
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 60 + doc_id % 90, line_words=doc_id % 50 + 30)
    for doc_id in range(100, 190)
}
SPAM_DOCS = {doc_id: "SPAM!! " * doc_id for doc_id in range(200, 230)}
PASSAGE = generate_text("passage", 70)
ITEM = generate_text("item", 30)
INJECTED_DOCS = {
    300: CLEAN_DOCS[150],
    301: edited(CLEAN_DOCS[170], 10),
    302: f"{generate_text(302, 40)} {PASSAGE}",
    303: f"{generate_text(303, 40)} {PASSAGE} {generate_text(-303, 40)}",
    304: f"{generate_text(304, 80)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *CLEAN_DOCS.items(),
        *SPAM_DOCS.items(),
        *INJECTED_DOCS.items(),
        *EDGE_CASE_ROWS,
    ]
    tables = {
        "documents": [(doc_id, text, None, None, None) for doc_id, text in rows],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOCS), None)
            for doc_id in [*CLEAN_DOCS, *SPAM_DOCS]
        ],
        "benchmark": [(1, ITEM)],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table_rows in tables.items():
        create_local_dataframe(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_stages_filter_as_expected_individually_and_end_to_end(spark, folder):
    docs, stage_outputs = table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = folders.checkpoint_table(
            stage(spark, add_conflicting_columns(docs), folder), name
        )
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        stage_outputs.append({row["doc_id"]: row for row in collect_records(docs)})
    remaining_injected_ids = [
        sorted(output.keys() & {*SPAM_DOCS, *INJECTED_DOCS}) for output in stage_outputs
    ]
    assert remaining_injected_ids == [
        [300, 301, 302, 303, 304],
        [302, 303, 304],
        [302, 303, 304],
        [302, 303],
    ]
    final_docs = stage_outputs[-1]
    assert all(
        final_docs[doc_id]["text"] == text for doc_id, text in CLEAN_DOCS.items()
    )
    assert (
        PASSAGE in final_docs[302]["text"]
        and PASSAGE[200:300] not in final_docs[303]["text"]
    )
    assert final_docs[303]["n_chars"] == len(final_docs[303]["text"])

    existing_dirs = folders.list_dir(spark, folders.shared_root(spark))
    chunks = collect_records(corpus_pipeline.run(spark, folder))
    assert sort_rows({chunk["doc_id"] for chunk in chunks}) == sort_rows(final_docs)
    new_dirs = set(folders.list_dir(spark, folders.shared_root(spark))) - set(
        existing_dirs
    )
    assert [name.split("-")[0] for name in new_dirs] == ["packing"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert (
        stage(
            spark, create_local_dataframe(spark, [], SCHEMAS["documents"]), folder
        ).collect()
        == []
    )
