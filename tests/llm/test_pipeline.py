"""Test the corpus pipeline and CLI. All documents, including the email address in one, are synthetic."""

import gzip

import pytest

import corpus_pipeline
from boursekit.llm import __main__ as command_line
from boursekit.llm.stages import keep_known_languages
from boursekit.llm.warc import read_records
from boursekit.llm.warc_normaliser import read_index
from boursekit.session import materialize
from tests.comparison import rows_of
from tests.llm.corpus import make_df, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose(99, 25)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    make_df(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows(spark, corpus_dir):
    texts = {
        1: prose(1, 200),
        2: prose(1, 200),
        3: prose(1, 199),
        4: f"{prose(4, 90)} {PASSAGE}",
        5: None,
        6: "1 2 3",
    }
    texts |= {
        7: f"{prose(7, 90)} kim [at] example [dot] org",
        8: prose(8, 30_000),
        None: prose(9, 50),
    }
    rows = [
        (doc_id, text, "xx", None, text and len(text)) for doc_id, text in texts.items()
    ]
    rows += [
        rows[0],
        (10, "Совсем другой язык", None, "web", 18),
        (11, prose(11, 40), None, "web", None),
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 7, 8, 11, None],
        [1, 4, 7, 8, 11, None],
        [1, 7, 8, 11, None],
        [1, 7, 8, 11, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        assert rows_of(result_df, "doc_id", "row", "overlap") == [
            (doc_id, "other", "other") for doc_id in expected_ids
        ]
        docs_df = result_df

    masked_text = f"{prose(7, 90)} [EMAIL]"
    actual = rows_of(
        docs_df.filter("doc_id IN (1, 7, 11)"), "doc_id", "text", "n_chars"
    )
    assert actual == [
        (1, texts[1], len(texts[1])),
        (7, masked_text, len(masked_text)),
        (11, prose(11, 40), None),
    ]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    token_counts = {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    assert token_counts.keys() == set(expected_ids_by_stage[-1]) and sum(
        token_counts.values()
    ) == sum(chunk.length for chunk in chunks)


def test_empty_corpus_produces_no_sequences(spark, corpus_dir):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


def test_language_filter_drops_only_texts_without_letters_from_unlabelled_corpus(spark):
    docs_df = make_df(
        spark,
        [(1, "words", None, None, None), (2, "?", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert rows_of(keep_known_languages(spark, docs_df, ""), "doc_id") == [(1,)]


def test_cli_writes_query_result(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    make_df(spark, [(1, PASSAGE, None, None, None)], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    command_line.main(
        ["benchmark_overlap", "--data", corpus_dir, "--output", f"{corpus_dir}/result"]
    )
    assert rows_of(spark.read.parquet(f"{corpus_dir}/result"), "doc_id", "n_hit") == [
        (1, 25)
    ]


def test_cli_reads_archives_and_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "crawl.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n" * 2)
    )
    (input_dir / "ids.bin").write_bytes(bytes([5, 6, 9, 7, 9]))

    def run_cli(*args):
        command_line.main([*map(str, args), "--output", str(tmp_path / args[0])])
        return spark.read.parquet(str(tmp_path / args[0]))

    report_df = run_cli(
        "normalised_archives", "--files", input_dir, "--folder", tmp_path / "indexed"
    )
    assert rows_of(report_df, "n_records", "problem") == [(2, None)]
    assert (
        rows_of(read_records(read_index(spark, str(tmp_path / "indexed"))), "payload")
        == [(b"hi",)] * 2
    )
    counts_df = run_cli(
        "token_counts", "--files", input_dir / "*.bin", "--end-id", 9, "--dtype", "u1"
    )
    assert rows_of(counts_df, "start", "n_tokens") == [(0, 2), (3, 1)]
