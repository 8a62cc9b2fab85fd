"""Corpus operators against brute-force versions, round trips and known cases, on small rows made up here."""

import base64
import hashlib
import math
import os
import random
import re
import tempfile
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callscore.llm import (
    archives,
    byte_pairs,
    contamination,
    language_model,
    near_duplicates,
    quality,
    surrogates,
    token_counts,
    toxicity,
    url_rules,
)
from callscore.llm.components import connected_components

SPACE = r"[^\x20\x09-\x0D]+"
VOCABULARY = [f"w{k}" for k in range(400)]


def prose(seed: int, size: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=size)


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    """Made-up documents: copies, near copies, short, empty, null and long ones."""
    out = {k: " ".join(prose(k, 60)) for k in range(10, 40)}
    out |= {50: out[10], 51: out[10].upper(), 52: out[11] + " more", 53: " ".join(out[12].split()[:40] + prose(99, 20))}
    out |= {60: None, 61: "", 62: " \n\t", 63: "one", 64: "ONE", 65: "one two", 66: " ".join(prose(7, 30_000)), 67: "é " * 30}
    # A family of near copies larger than a small bucket, each with changes of its own.
    for k in range(100, 180):
        words = prose(1, 80)
        for at in random.Random(k).sample(range(80), k % 4):
            words[at] = f"x{k}"
        out[k] = " ".join(words)
    return out


def frame(spark, texts, **columns):
    rows = [(key, text, *columns.values()) for key, text in texts.items()]
    kinds = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def shingles(text: str | None, size: int) -> set:
    words = re.findall(SPACE, (text or "").lower())
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size):
    sets, root = {k: shingles(t, size) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and root[a] != root[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
    return {k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_near_duplicates_match_all_pairs(spark, texts):
    docs = frame(spark, texts, kept="x", n_shingles="y")
    found = near_duplicates.link_documents(docs, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(texts, 4)


def test_near_duplicates_of_rows_without_or_with_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words here now ok"), (2, "a b c d e f"), (None, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.link_documents(docs).collect())
    assert found == {(1, 1, True): 3, (2, 1, False): 1, (None, None, True): 1, (3, 3, True): 1}
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in left) == {1: 1, None: 1, 3: 1}
    assert near_duplicates.link_documents(docs.limit(0)).count() == 0


def test_columns_may_have_any_name(spark, texts):
    """Names that the operators use inside, made up as columns of the documents."""
    clash = dict.fromkeys(["counts", "ratio", "failed", "verdict", "shape_buckets", "kept_id", "kept", "row", "document", "place", "component_id"], "x")
    docs = frame(spark, texts, **clash)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    for left in (quality.drop_low_quality(docs, labels), near_duplicates.drop_near_duplicates(docs)):
        assert set(left.columns) == set(docs.columns)
        assert {row.counts for row in left.collect()} == {"x"}


def test_bayesian_bounds_keep_pairs_at_the_threshold():
    for n, needed in near_duplicates.least_matches(80):
        missed = sum(math.comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(needed))
        assert missed < 1e-5


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 31)} | {k: 100 for k in range(101, 140)} | {200: 199}


@pytest.mark.parametrize("part", [1 << 20, 300])
def test_passages_match_search_by_words(spark, texts, part, monkeypatch):
    monkeypatch.setattr(contamination, "PART_BYTES", part)
    items = {1: " ".join(prose(10, 30)), 2: "One, two!", 3: None, 4: "...", 5: " ".join(prose(11, 14)), 10: " ".join(prose(7, 500)[100:130])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = dict(texts) | {900: "ONE two one TWO-one", 901: "intro " + " ".join(prose(11, 14)) + " end " * 300}
    found = {r.doc_id: r for r in contamination.find_passages(frame(spark, docs), benchmark).collect()}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for key, text in docs.items():
        words, hit, names = re.findall(pattern, (text or "").lower()), set(), set()
        for name, item in items.items():
            own = re.findall(pattern, (item or "").lower())
            for k in range(max(1, len(own) - 12) if own else 0):
                window = own[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(name))
        r = found[key]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
        assert {k for s in r.spans for k in range(s["first"], s["last"] + 1)} == hit
    kept = {r.doc_id for r in contamination.drop_contaminated(frame(spark, docs, n_hit="x"), benchmark).collect()}
    assert kept == {k for k, r in found.items() if not (r.n_hit and 20 * r.n_hit >= r.n_words)}


def test_surrogates_keep_identity_and_format(spark):
    # Invented people, numbers and secrets.
    rows = {
        1: "Mrs. Anna Smith, Mr Smith: anna@corp.test, +1 (743) 555-3824, 4785 3805 9239 1139, no card 4785380592391138",
        2: "ANNA@corp.test or +17435553824; 4785380592391139; 8.9.10.11, version 1.2.3.4.5; password=b7db7aa4a5fc",
        3: None, 4: "", 5: "Nothing private at 12:30 on 2024-01-02.", 6: "г-н Иванов", 7: "ssn 123-45-6789",
    }
    docs = frame(spark, rows, kind="x", value="y")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    again = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert out == again and all((r.kind, r.value) == ("x", "y") for r in out.values())
    assert [out[k].text for k in (3, 4, 5)] == [None, "", rows[5]]
    for part in ("Anna", "Smith", "anna@", "555-3824", "9239 1139"):
        assert part not in out[1].text
    name = re.match(r"Mrs\. \w+ (\w+), Mr (\w+): (\S+@\S+), (\+1 \(\d{3}\) \d{3}-\d{4}), (\d{4} \d{4} \d{4} \d{4}), no card 4785380592391138$", out[1].text)
    assert name and name[1] == name[2]
    assert name[3] in out[2].text and re.sub(r"\D", "", name[4]) in out[2].text and name[5].replace(" ", "") in out[2].text
    assert "1.2.3.4.5" in out[2].text and "8.9.10.11" not in out[2].text and "b7db7aa4a5fc" not in out[2].text
    assert re.fullmatch(r"г-н [А-Я][а-я]+", out[6].text) and out[6].text != rows[6]
    assert re.fullmatch(r"ssn \d{3}-\d{2}-\d{4}", out[7].text) and out[7].text != rows[7]


def test_cards_beside_other_numbers_get_their_surrogate(spark):
    # All numbers are made up for this test; the cards only pass the checksum.
    card, spaced, amex = "4785380592391139", "4785 3805 9239 1139", "3782 822463 10005"
    texts = [
        f"{card}", f"{card} 12/26", f"{card} 123", f"2 {card}", f"12 26 {card} 123 7", f"{spaced} 12/26", f"{spaced} 123",
        f"7 {spaced}", f"no-{card}-1", f"{card} {card}", f"{spaced} {spaced} 99", f"{card} 192.168.10.7", f"{card} 123-45-6789",
        f"{spaced} 555-123-4567", f"+47 1234 5678 {spaced}", f"+1 555 123 4567 {spaced} 12/26", f"{amex} 1226",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17", "9" * 20_000, "7 " * 20_000,
    ]
    found = surrogates.replace_personal_data(frame(spark, dict(enumerate(texts))), "key").collect()
    out = [r.text for r in sorted(found, key=lambda r: r.doc_id)]
    new = out[0]
    grouped = " ".join(new[k:k + 4] for k in range(0, 16, 4))
    assert new != card and len(new) == 16
    assert out[1:11] == [f"{new} 12/26", f"{new} 123", f"2 {new}", f"12 26 {new} 123 7", f"{grouped} 12/26", f"{grouped} 123",
                         f"7 {grouped}", f"no-{new}-1", f"{new} {new}", f"{grouped} {grouped} 99"]
    for at, private in ((11, "192.168.10.7"), (12, "123-45-6789"), (13, "555-123-4567"), (14, "1234 5678"), (15, "555 123 4567")):
        assert (new in out[at] or grouped in out[at]) and private not in out[at]
    assert amex not in out[16] and out[16].endswith(" 1226")
    assert out[17:] == texts[17:]


def test_secrets_are_replaced_whole(spark):
    # Invented passwords and tokens.
    texts = {
        "password=pa$$word1 next": "pa word1", "token=eyJhbGci.eyJzdWIi.c2ln": "eyJhbGci eyJzdWIi c2ln", "password=hunter!secret, next": "hunter secret",
        'pwd: "open the gate" next': "open the gate", "{'token': 'ab\\'cdefg', 'n': 1}": "ab cdefg", 'secret = "never.closed next': "never closed",
        "password: p@ssw0rd.x": "ssw0rd", "password=hunter!secret": "hunter secret", "password=----1-": "1",
    }
    found = surrogates.replace_personal_data(frame(spark, dict(enumerate([*texts, "password: ****** next", 'token: "" next']))), "key").collect()
    out = [r.text for r in sorted(found, key=lambda r: r.doc_id)]
    for (text, parts), new in zip(texts.items(), out):
        assert not set(parts.split()) & set(re.findall(r"\w+", new)), new
        assert text.endswith(" next") == new.endswith(" next")
    assert out[2] == out[7] + ", next" and out[4].endswith("', 'n': 1}")
    assert out[-2:] == ["password: ****** next", 'token: "" next']


def test_every_mention_of_a_name_gets_the_same_surrogate(spark):
    # Invented people.
    texts = {
        1: "Mr John Smith called. Smith said that John's smith, SMITH & Smithson, paid. Write to smith@corp.test, Smith!",
        2: "Dr Anna Smith and Mrs Anna Smith's car: Anna", 3: "Smith and John are not addressed here: 12:30",
        4: "Доктор Иванов, г-н Иванов. Иванов", 5: "Mr Andrea Rossi, Mrs Andrea Weber, Dr Andrea Jones",
    }
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame(spark, texts), "key").collect()}
    one = re.fullmatch(r"Mr (\w+) (\w+) called. (\w+) said that (\w+)'s smith, (\w+) & Smithson, paid. Write to \S+@\S+, (\w+)!", out[1])
    assert one and one[1] == one[4] != "John" and one[2] == one[3] == one[6] != "Smith" and one[5] == one[2].upper()
    two = re.fullmatch(r"Dr (\w+) (\w+) and Mrs (\w+) (\w+)'s car: (\w+)", out[2])
    assert two and two[1] == two[3] == two[5] != "Anna" and two[2] == two[4] == one[2]
    assert out[3] == texts[3]
    assert "Иванов" not in out[4] and len(set(re.findall(r"[А-Я]\w+", out[4]))) == 2
    assert len(set(re.findall(r"(?:Mr|Mrs|Dr) (\w+)", out[5]))) == 1


def test_surrogates_stay_distinct_when_draws_collide(spark):
    values = spark.createDataFrame([("email", f"{a}{b}@x.test") for a in "abcdefgh" for b in "abcdefgh"], "kind string, value string")
    found = surrogates.assign_surrogates(values, "key").collect()
    assert len(found) == len({r.surrogate for r in found}) == 64
    assert not {r.surrogate for r in found} & {r.value for r in found}


def test_language_model_matches_counts(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(language_model, "BUCKET_ENTRIES", 1000)
    docs = frame(spark, texts, score="x").withColumn("training", F.col("doc_id") % 3 != 0)
    tokens = {k: re.findall(SPACE, (t or "").lower()) + ["</s>"] for k, t in texts.items()}
    words, pairs = Counter(), Counter()
    for k, own in tokens.items():
        if k % 3:
            words.update(own)
            pairs.update(zip(["<s>", *own], own))
    total, prior = sum(words.values()), language_model.PRIOR
    for r in language_model.score_texts(docs).collect():
        own, base, score = tokens[r.doc_id], 0.0, 0.0
        for last, word in zip(["<s>", *own], own):
            free = (words[word] + 0.1) / (total + 0.1 * (len(words) + 1))
            left = words["</s>"] if last == "<s>" else words[last]
            base += math.log10(free)
            score += math.log10((pairs[last, word] + prior * free) / (left + prior))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_language_model_takes_little_memory_per_chunk():
    texts = [" ".join(f"w{(i * 7919 + k * k) % 100_003}" for k in range(500)) for i in range(2400)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts, "training": [True] * len(texts)})
    assert 7 << 20 < batch.column("text").nbytes < language_model.CHUNK_BYTES
    tracemalloc.start()
    (chunk,) = language_model._chunks(iter([batch]))
    hashing = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    asked = list(language_model._ask(1)(iter([chunk])))
    counting = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(asked) == 1 and max(hashing, counting) < 10 * language_model.CHUNK_BYTES


def odd_texts(seed: int) -> list[str]:
    pick = random.Random(seed)
    signs = "ab cdeéth\n-_=!🙂中文 \t  '19"
    return ["", "<|endoftext|>", "a<|endoftext|> b", "<s> </s>", "a" * 900, " " * 40 + "x", "I'll don't", *(
        "".join(pick.choices(signs, k=pick.randint(1, 60))) for _ in range(300))]


def test_byte_pairs_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = dict(enumerate(odd_texts(3))) | {1000: None}
    source = byte_pairs.tokenizer_source()
    for r in byte_pairs.decode_ids(byte_pairs.encode_texts(frame(spark, rows, ids="x"), source), source).collect():
        want = library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.text) == (want, library.decode(want, skip_special_tokens=False))


def test_token_counts_equal_the_library_at_every_prefix(spark):
    from sentencepiece import SentencePieceProcessor

    model = token_counts.model_content()
    library = SentencePieceProcessor(model_proto=model)
    rows = dict(enumerate(odd_texts(4))) | {1000: None}
    tables = token_counts.prefix_tables(frame(spark, rows, counts="x"), model)
    for r in tables.withColumn("cut", token_counts.longest_within(F.col("counts"), 9)).collect():
        text = rows[r.doc_id] or ""
        want = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
        assert r.counts == want and r.n_bytes == len(text.encode())
        assert r.cut == max(k for k, count in enumerate(want) if count <= 9)


def test_toxicity_finds_held_out_documents_and_spans(spark):
    pick, insults = random.Random(5), ["blorg", "snarf", "grunk"]  # invented insults
    rows, toxic = {}, {}
    for k in range(600):
        words = prose(1000 + k, 40)
        toxic[k] = k % 4 == 0
        if toxic[k]:
            for at in pick.sample(range(40), 4):
                words[at] = pick.choice(insults)
        rows[k] = "é " + " ".join(words[:20]) + "\n" + " ".join(words[20:])
    model = toxicity.train_toxicity([rows[k] for k in range(400)], [toxic[k] for k in range(400)])
    scored = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, rows | {900: None, 901: ""}, score="x"), model).collect()}
    wrong = sum((scored[k].score >= 0.5) != toxic[k] for k in range(400, 600))
    assert wrong <= 2 and scored[900].score == scored[901].score < 0.5
    assert {rows[400][s.start:s.end] for s in scored[400].spans} <= set(insults) and scored[400].spans


def test_toxicity_learns_from_long_texts_and_marks_nothing_without_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(toxicity, "SAMPLE_CHARACTERS", 1000)
    # "blorg" is an invented insult.
    rows = {k: " ".join("blorg" if k % 3 == 0 and at % 9 == 0 else word for at, word in enumerate(prose(k, 900))) for k in range(120)}
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int")
    texts, toxic = toxicity._sample(docs, labels)
    assert len(texts) == 90 and {len(text) for text in texts} == {1000}
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(texts, toxic)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored)
    for texts, toxic in (([], []), ([rows[1], ""], [False, False])):
        blank = toxicity.score_toxicity(docs, toxicity.train_toxicity(texts, toxic)).collect()
        assert all(r.score < 0.5 and not r.spans for r in blank)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_toxicity([], [])).count() == 0


def test_forward_backward_equals_all_taggings():
    score, transitions = np.array([0.3, -1.0, 2.0, 0.1]), np.array([[0.2, -0.5], [-0.3, 0.8]])
    marginal, _ = toxicity._forward_backward(score, transitions, toxicity._steps(np.zeros(4, int)))
    weight = {}
    for code in range(16):
        tags = [code >> k & 1 for k in range(4)]
        weight[code] = math.exp(sum(s * t for s, t in zip(score, tags)) + sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
    want = [sum(w for code, w in weight.items() if code >> k & 1) / sum(weight.values()) for k in range(4)]
    assert marginal == pytest.approx(want)


def test_quality_counts_and_verdicts(spark, texts):
    rows = dict(texts) | {200: "a b c d e f g a b c d e f g\nx\nx\n\nx #<", 201: "% $ # " * 50, 202: "##$%% " + " ".join(f"v{k}%%%" for k in range(80))}
    docs = frame(spark, rows, counts_="x", words="y")
    labels = spark.createDataFrame([(k, 1) for k in range(10, 40)] + [(None, 1), (11, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for key, text in rows.items():
        words = re.findall(SPACE, text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {at for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for at in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(found[key].counts) == want
        assert found[key].verdict.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert found[20].verdict.kept and not found[202].verdict.kept and not found[60].verdict.kept
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.verdict.kept}


def test_quality_splits_each_text_once_for_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(quality, "bucket_ratios", lambda docs, labels: [0.0, 1.0])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    plan = quality.judge_quality(frame(spark, {1: "Some words, and more."}, shapes="x"), labels)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(lower(") == 1 and plan.count(r"(?:a[ \n])++") == 1


def test_quality_rejects_junk_in_plain_words(spark):
    # Made-up prose, and made-up spam with the same punctuation.
    def sentences(seed: int, words: str) -> str:
        draw = random.Random(seed)
        at = [draw.randrange(12) for _ in range(12)]
        return " ".join(f"{' '.join(words.split()[k:k + 5]).capitalize()}." for k in at)

    prose_words = "the old ferry left its quiet harbour at dawn while two gulls followed over grey water"
    spam_words = "buy cheap pills online now win free casino bonus today click here best price loans fast"
    texts = {k: sentences(k, prose_words) for k in range(60)} | {k: sentences(k, spam_words) for k in range(100, 130)}
    labels = spark.createDataFrame([(k, 1) for k in range(30)], "doc_id long, quality int")
    found = {r.doc_id: r.verdict for r in quality.judge_quality(frame(spark, texts), labels).collect()}
    assert all(found[k].ratio >= quality.LEAST_RATIO for k in texts)
    assert {k for k in texts if found[k].word_ratio >= quality.LEAST_WORD_RATIO} == set(range(60))
    assert not any(found[k].kept for k in range(100, 130))


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/", "allow"),
        "http://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"), "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"), "a.com/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, url_rules.PAGE_RULES).collect()}
    assert [found[k] for k in range(len(urls))] == list(urls.values())


def test_the_longest_rule_wins_in_tries_of_any_size(spark, monkeypatch):
    pick, names, places = random.Random(2), ["a", "b", "com", "ab.com"], ["", "/", "/a", "/a/", "/ab", "/a/b"]
    rules = [("block", "com/abcd"), ("allow", "a.com/ab")] + [
        (pick.choice(["allow", "block"]), ".".join(pick.choices(names, k=pick.randint(1, 3))) + pick.choice(places)) for _ in range(40)]
    urls = ["http://a.com/abcd"] + ["http://" + ".".join(pick.choices(names, k=pick.randint(1, 4))) + pick.choice(places) for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def best(url: str) -> tuple[str | None, str | None]:
        host, slash, path = url.removeprefix("http://").partition("/")
        fits = [(len(rule), len(rule.partition("/")[0]), -at) for at, (_, rule) in enumerate(rules)
                if f".{host}".endswith("." + rule.partition("/")[0]) and (slash + path).startswith("".join(rule.partition("/")[1:]))]
        return rules[-max(fits)[2]] if fits else (None, None)

    want = {page: best(url) for page, url in enumerate(urls)}
    for size in (1000, 7, 1):
        monkeypatch.setattr(url_rules, "PART_RULES", size)
        found = url_rules.judge_urls(pages, rules, None).collect()
        assert {r.page_id: (r.verdict, r.rule) for r in found} == want
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_archives_round_trip(spark):
    rows = [(k, f"http://a.test/{k} é\r\n", f"<p>{k % 7}</p>" * 50) for k in range(5, 60)] + [(1, None, None), (2, "u", ""), (None, "u", "<p>3</p>" * 50), (3, "", "ü" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha", F.lit("x"))
    files = archives.write_archives(pages, tempfile.mkdtemp(prefix="callscore-warc-"))
    found = {r.page_id: r for r in archives.read_archives(files).collect()}
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    for page, _, html in rows:
        payload, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        start = first[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if start == page else ("revisit", start))
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload
    assert archives.read_archives(archives.write_archives(pages.limit(0), tempfile.mkdtemp(prefix="callscore-warc-"))).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
