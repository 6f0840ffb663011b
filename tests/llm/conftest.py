"""Data directory fixtures for the corpus tests."""

import pyarrow as pa
import pytest

from tests.llm.samples import make_edge_case_corpus, write_table

_ID, _TEXT = pa.int64(), pa.string()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    corpus = make_edge_case_corpus()
    tokenized_docs = [
        text.split() for _, text in corpus if text and 60 < len(text.split()) < 350
    ]
    benchmark_items = [
        ", ".join(words[5 : 5 + size])
        for words, size in zip(tokenized_docs, (1, 3, 12, 13, 14, 40))
    ]
    benchmark_items += [
        benchmark_items[-1],
        None,
        "",
        "?!",
        "ONE",
        "nul byte",
        "again " * 20,
    ]
    write_table(data_dir, "documents", corpus, doc_id=_ID, text=_TEXT)
    write_table(
        data_dir,
        "benchmark",
        list(enumerate(benchmark_items, 4)),
        item_id=_ID,
        text=_TEXT,
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("blank")
    write_table(data_dir, "documents", [], doc_id=_ID, text=_TEXT, n_chars=_ID)
    write_table(data_dir, "benchmark", [], item_id=_ID, text=_TEXT)
    write_table(data_dir, "labels", [], doc_id=_ID, toxic=pa.int32())
    write_table(data_dir, "pages", [], page_id=_ID, url=_TEXT)
    write_table(
        data_dir, "conversations", [], conv_id=_ID, turn=_ID, role=_TEXT, text=_TEXT
    )
    return str(data_dir)
