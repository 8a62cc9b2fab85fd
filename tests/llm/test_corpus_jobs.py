"""The corpus jobs over a small folder of tables, against plain versions and the tokenizer libraries.

All texts, labels and addresses are made up here.
"""

import base64
import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import pytest

from callscore.llm import (
    archives,
    byte_pairs,
    chunked_bytes,
    contamination,
    language_model,
    near_duplicates,
    quality,
    surrogates,
    token_counts,
    toxicity,
    url_rules,
)

SPACE = r"[^\x20\x09-\x0D]+"


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{k}" for k in range(300)], k=size))


TEXTS = {k: prose(k, 50) for k in range(1, 80)} | {
    100: None, 101: "", 102: " \t\n", 103: prose(1, 50), 104: prose(2, 50).upper(), 105: "Héllo 中文 <|endoftext|> it's 🙂", 106: "x" * 3000,
    107: prose(3, 6000), 108: "buy\nbuy\nnow # $", 109: "Mr John Smith, john@corp.test, GB29 NWBK 6016 1331 9268 19", 110: "почта@домен.рф и Привет",
}
PAYLOADS = {1: "<p>a</p>", 2: None, 3: "", 4: "<p>a</p>", 5: "é" * 5000}
URLS = {1: "http://www.example.com/en/x", 2: None, 3: "https://shop.example.com/en/?q", 4: "http://a.net/fr/", 5: "nothing"}


def digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def held_out(doc: int, parts: int) -> bool:
    return zlib.crc32(str(doc).encode()) % parts == 0


@pytest.fixture(scope="module")
def folder(spark):
    place = tempfile.mkdtemp(prefix="callscore-tables-")

    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{place}/{name}.parquet")

    write("documents", [(k, text, "x") for k, text in TEXTS.items()], "doc_id long, text string, source string")
    write("labels", [(k, k % 2, int(k % 9 == 0)) for k in range(1, 80)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    write("benchmark", [("b2", prose(5, 50)), ("b10", " ".join(prose(5, 50).split()[:20])), ("b3", None)], "item_id string, text string")
    write("pages", [(k, URLS[k], PAYLOADS[k]) for k in URLS], "page_id long, url string, html string")
    return place


def test_near_duplicates(spark, folder):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, folder).collect()}
    first = {103: 1, 104: 2}
    for key, text in TEXTS.items():
        words = re.findall(SPACE, (text or "").lower())
        size = len({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))}) if words else 0
        assert (found[key].n_shingles, found[key].component_id, found[key].kept) == (size, first.get(key, key), key not in first)


def test_benchmark_contamination(spark, folder):
    found = {r.doc_id: r for r in contamination.benchmark_contamination(spark, folder).collect()}
    assert set(found) == set(TEXTS)
    names = hashlib.sha256(b"b10,b2").hexdigest()
    assert tuple(found[5])[:6] == (5, 50, 50, 2, names, True)
    assert tuple(found[100])[:6] == (100, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False)
    assert {key for key, r in found.items() if r.contaminated} == {5}


def test_document_likelihood(spark, folder):
    tokens = {k: [*re.findall(SPACE, (text or "").lower()), None] for k, text in TEXTS.items()}
    counts = Counter(word for k, own in tokens.items() if not held_out(k, 10) for word in own)
    total = sum(counts.values())
    for r in language_model.document_likelihood(spark, folder).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id, 10), len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_document_tokens(spark, folder):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=token_counts.model_content())
    for r in token_counts.document_tokens(spark, folder).collect():
        text = TEXTS[r.doc_id] or ""
        size = len(library.encode(text))
        assert tuple(r) == (r.doc_id, len(text.encode()), size, size > 4096)


def test_document_toxicity_never_reads_held_out_labels(spark, folder):
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert set(found) == set(TEXTS)
    assert all(r.held_out == held_out(k, 5) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for k, r in found.items())
    other = tempfile.mkdtemp(prefix="callscore-tables-")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    labels = [(k, int(k % 9 == 0) if not held_out(k, 5) else 1) for k in range(1, 80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{other}/labels.parquet")
    again = {r.doc_id: r.score for r in toxicity.document_toxicity(spark, other).collect()}
    assert again == pytest.approx({k: r.score for k, r in found.items()})


def test_document_quality(spark, folder):
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    assert tuple(found[108])[:8] == (108, 5, 11, 2, 1, 0, True, False)
    assert set(found) == set(TEXTS) and not any(r.kept and r.base_failed for r in found.values())


def test_token_digests(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in byte_pairs.token_digests(spark, folder).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), digest(ids), hashlib.sha256(text.encode()).hexdigest())


def test_byte_digests_decode_to_the_text(spark, folder):
    for r in chunked_bytes.byte_digests(spark, folder).collect():
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_page_verdicts(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.page_verdicts(spark, folder).collect()}
    assert found == {
        1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("", "", None, "allow"),
        3: ("shop.example.com", "/en/", "example.com/en/", "block"), 4: ("a.net", "/fr/", "net/fr/", "block"), 5: ("", "", None, "allow")}


def test_archived_pages(spark, folder):
    found = {r.page_id: tuple(r)[1:] for r in archives.archived_pages(spark, folder).collect()}
    for page, html in PAYLOADS.items():
        payload, first = (html or "").encode(), {3: 2, 4: 1}.get(page)
        name = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page] == (len(payload), name, "response" if first is None else "revisit", first)


def test_documents_with_surrogates(spark, folder):
    found = {r.doc_id: r.text for r in surrogates.documents_with_surrogates(spark, folder).collect()}
    assert {k for k in TEXTS if found[k] != TEXTS[k]} == {109, 110}
    account = re.search(r"[A-Z]{2}\d\d( [A-Z0-9]{4}){4} \d\d$", found[109])[0]
    moved = account.replace(" ", "")[4:] + account[:4]
    assert account.startswith("GB") and int("".join(str(int(sign, 36)) for sign in moved)) % 97 == 1
    assert re.match(r"[а-я]{5}@example\.\w+ и Привет$", found[110]) and "почта" not in found[110]
