from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from outskirts.llm.tables import SCHEMAS
from outskirts.plans.scratch import materialize, scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.support import (
    create_arrow_table,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)

CONFLICTING_COLUMNS = [
    "lang_pred",
    "score",
    "kept",
    "n_words",
    "fingerprint",
    "row",
    "spans",
    "sanitized_text",
    "length",
    "_salt",
]


def write(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_its_target_data(spark, tmp_path):
    clean = [
        *((n, generate_text(n, 150)) for n in range(60)),
        (60, generate_text(60, 30_000)),
        (None, generate_text(61, 150)),
    ]
    # The email address is synthetic.
    pii_row = (70, generate_text(70, 150) + " write to ann@example.com now")
    no_language = [(80, None), (81, ""), (82, "12 34 " * 60)]
    low_quality = [
        (90, generate_text(90, 20)),
        (91, "tari mone " * 80),
        *((n, generate_text(n, 150).replace(" ", "### ")) for n in (92, 93)),
    ]
    duplicates = [
        clean[0],
        (100, clean[1][1]),
        (101, clean[60][1] + " tari"),
        (None, clean[2][1]),
    ]

    def to_table_rows(rows):
        return [
            (
                i,
                text,
                "xx" if i != 5 else None,
                None,
                text and len(text) or None,
                *CONFLICTING_COLUMNS,
            )
            for i, text in rows
        ]

    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    docs = create_dataframe(
        spark,
        to_table_rows([*clean, pii_row, *duplicates, *low_quality, *no_language]),
        schema,
    )
    folder = write(
        tmp_path,
        labels=[*((n, 1, 0) for n in range(0, 61, 2)), (92, 0, None), (93, None, 0)],
    )
    sanitized = [*clean, (70, pii_row[1].replace("ann@example.com", "[EMAIL]"))]
    expected_by_stage = [
        [*clean, pii_row, *duplicates, *low_quality],
        [*clean, pii_row, *duplicates],
        [*clean, pii_row],
        sanitized,
    ]

    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert collect_sorted_rows(docs) == sort_rows(to_table_rows(expected))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    pieces = [piece[:4] for row in sanitized for piece in expected_pieces(*row, 2048)]
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length"
    ) == sort_rows(pieces)


def test_handles_fully_filtered_and_empty_input(spark, tmp_path):
    folder = write(
        tmp_path,
        documents=[(None, text, None, None, None) for text in EDGE_CASE_TEXTS],
        labels=[],
    )
    assert (
        corpus_pipeline.run(spark, folder, output=str(tmp_path / "stages")).collect()
        == []
    )
    assert {path.name for path in (tmp_path / "stages").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
    assert corpus_pipeline.run(spark, write(tmp_path, documents=[])).collect() == []


def test_deletes_intermediate_table_after_next_stage_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs, folder):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abcd"]
    )
    folder = write(tmp_path, documents=[(1, "text", None, None, None)])
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id") == [(1,)]
    assert exists_by_stage[-1] == [True, False, False, True]


def test_pipeline_filters_stored_documents_and_leaves_only_result_on_disk(
    spark, tables
):
    with scratch_scope(spark) as scratch_dirs:
        packed = corpus_pipeline.run(spark, tables)
        assert len(scratch_dirs) == 1
        assert count_gapless_sequences(packed, 2048) > 0
        retained_ids = {doc_id for (doc_id,) in collect_sorted_rows(packed, "doc_id")}

    texts = dict(read_stored_rows(tables, "documents", "doc_id", "text"))
    labels = dict(read_stored_rows(tables, "labels", "doc_id", "quality"))
    high_quality_texts = {
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(split_words(texts[doc_id])) >= 50
    }
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
    assert all(labels.get(doc_id) != 0 for doc_id in retained_ids)
    assert len(
        high_quality_texts & {texts[doc_id] for doc_id in retained_ids}
    ) >= 0.9 * len(high_quality_texts)
