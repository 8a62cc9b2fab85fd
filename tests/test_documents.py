"""Publishing documents as named files: exact bytes, all-or-nothing versions."""

import os

import pytest

from callscore.sources.documents import (
    NamedFilesWriter,
    WrittenFiles,
    current_documents_dir,
    write_documents,
)

DOC_SCHEMA = "doc_path string, text string"

# Invented documents for the test: separators, folders, suffixes and odd texts.
DOCS = [
    ("transcripts/transcript_NO_1.txt", "Første linje.\nAndre linje."),
    ("transcripts\\transcript_NO_2.txt", "\ufeffstarter med BOM\r\nog CRLF\r\n"),
    ("archive/old/transcript_NO_3 (1).txt", "   "),
    ("transcript_NO_4.txt", ""),
    ("transcripts/_hidden.txt", "navn med understrek"),
]


def _files(folder):
    out = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), "rb") as f:
            out[name] = f.read()
    return out


def test_files_hold_text_exactly(spark, tmp_path):
    docs = spark.createDataFrame(DOCS, DOC_SCHEMA)
    folder, rows = write_documents(spark, docs, str(tmp_path / "out"))
    files = _files(folder)
    want = {p.replace("\\", "/").rsplit("/", 1)[-1]: t.encode("utf-8") for p, t in DOCS}
    assert files == want
    got = {r.doc_path: (r.name, r.bytes) for r in rows.collect()}
    assert got == {p: (p.replace("\\", "/").rsplit("/", 1)[-1], len(t.encode("utf-8"))) for p, t in DOCS}


def test_repeated_base_name_publishes_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    first, _ = write_documents(spark, spark.createDataFrame(DOCS[:2], DOC_SCHEMA), out)
    clash = DOCS + [("archive/transcript_NO_1.txt", "another text")]
    with pytest.raises(ValueError, match="same file"):
        write_documents(spark, spark.createDataFrame(clash, DOC_SCHEMA), out)
    assert current_documents_dir(spark, out) == first
    assert sorted(os.listdir(first)) == ["transcript_NO_1.txt", "transcript_NO_2.txt"]


def test_path_without_file_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no file name"):
        write_documents(spark, spark.createDataFrame([("transcripts/", "x")], DOC_SCHEMA), str(tmp_path / "out"))


def test_commit_rejects_missing_files():
    writer = NamedFilesWriter({"path": "/unused", "expected_files": "3", "expected_bytes": "10"})
    writer.commit([WrittenFiles(2, 6), WrittenFiles(1, 4)])
    with pytest.raises(RuntimeError):
        writer.commit([WrittenFiles(2, 6)])
    with pytest.raises(RuntimeError):
        writer.commit([WrittenFiles(2, 6), WrittenFiles(1, 5)])


def test_read_back_published_files(spark, tmp_path):
    from callscore.sources.documents import read_document_files

    folder, _ = write_documents(spark, spark.createDataFrame(DOCS, DOC_SCHEMA), str(tmp_path / "out"))
    raw = {r.doc_path: (r.text, r.n_bytes) for r in read_document_files(spark, folder, unify_newlines=False).collect()}
    # Spark's file scan skips empty files and names starting with '_'.
    want = {
        p.replace("\\", "/").rsplit("/", 1)[-1]: (t, len(t.encode("utf-8")))
        for p, t in DOCS
        if t and not p.replace("\\", "/").rsplit("/", 1)[-1].startswith("_")
    }
    assert raw == want
    unified = {r.doc_path: r.text for r in read_document_files(spark, folder, pattern="transcript_NO_2*").collect()}
    assert unified == {"transcript_NO_2.txt": "\ufeffstarter med BOM\nog CRLF\n"}
