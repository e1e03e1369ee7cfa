"""The ready-made text jobs: names and types of their columns, and odd tables."""

from __future__ import annotations

import pytest

from fixcast.llm import queries

COLUMNS = {
    "line_dedup": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "simhash_near_dedup": "doc_id bigint, fingerprint string, component_id bigint",
    "exact_top_k": "query_id bigint, rank int, vec_id bigint, score bigint",
    "document_fingerprints": "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    "web_archives": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    "html_extraction": "page_id bigint, url string, text string, n_chars bigint",
    "source_mixing": "doc_id bigint, source string, lang string, topic string, tokens bigint, probability double, kept boolean",
    "toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "best_fit_packing": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    "url_filter": "page_id bigint, host string, path string, rule string, template string, verdict string",
}
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# made up for the test: nulls, empty texts and repeated rows
ODD = {
    "documents": [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (3, "one two three", None, "a", 13), (4, " \n ", "en", None, 3)],
    "labels": [(1, None, None), (3, 1, 0)],
    "pages": [(1, None, None), (2, "", ""), (2, "", ""), (3, "http://a.com/x", "<p>text</p>")],
    "embeddings": [(0, None, None), (100, [1.0, 0.5], 1), (101, [1.0, None], 1), (102, [0.5, 0.5], None)],
}


@pytest.fixture(scope="module", params=["odd rows", "empty tables"])
def folder(spark, tmp_path_factory, request):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, schema in TABLES.items():
        spark.createDataFrame(ODD[name] if request.param == "odd rows" else [], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_stay_the_same_on_odd_and_empty_tables(spark, folder, name):
    found = getattr(queries, name)(spark, folder)
    assert ", ".join(map(" ".join, found.dtypes)) == COLUMNS[name]
    rows = found.collect()
    if spark.read.parquet(f"{folder}/documents.parquet").isEmpty():
        assert rows == []
    elif name != "exact_top_k":  # one result for every row, also if it repeats another
        table = "pages" if found.columns[0] == "page_id" else "documents"
        assert sorted(r[0] for r in rows) == sorted(r[0] for r in ODD[table])
