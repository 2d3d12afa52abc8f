"""Text operators against brute force, the tokenizers library and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gazette.llm import bpe, common, decontamination, fingerprints, frequency, grammar, language_model, near_duplicates, pretokens, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def made_up_texts() -> list[str | None]:
    """Copies, edited copies, a shared passage, and odd values, with a fixed seed."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(70), [text(n) for n in (3, 5, 40, 90, 400)]
    out: list[str | None] = [None, None, "", "", "   \n", "one", "One two", "a" * 5000, "ab" * 300, *base, *base]
    for original in base[2:]:
        for changes in (1, 2, 4, 8, 20):
            words = original.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = word()
            out.append(" ".join(words))
    return out + [f"{text(20)} {passage} {text(20)}" for _ in range(12)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i * 3, t, None if i % 5 == 0 else "en", "s", 0.5) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def result(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    out = Tokenizer.from_str(bpe.tokenizer_text())
    out.no_truncation()
    out.no_padding()
    return out


def test_bpe_equals_the_tokenizers_library(library):
    draw = random.Random(1)
    pieces = ["a", "the", "ing", "'s", "'S", "é", "É", "İ", "ΑΣ", "日", "\x1c", "\x85", " ", "\n", "<|endoftext|>", "1", "½", "!!", "́", "🙂", "\x00"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(draw.choices("etaoinshr", k=draw.randint(1, 60))) for _ in range(3000)] + ["a" * n for n in range(70)]
    mine = bpe.load(bpe.tokenizer_text()).encode_texts(texts)
    for text, (n, ids, decoded), theirs in zip(texts, mine, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids == " ".join(map(str, theirs.ids)) and n == len(theirs.ids), text
        assert decoded == library.decode(theirs.ids, skip_special_tokens=False), text


def test_encoded_documents_decode(docs, rows, library):
    encoded = bpe.encode_documents(docs, bpe.tokenizer_text())
    decoded = result(bpe.decode_documents(encoded, bpe.tokenizer_text()))
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[doc_id][0] == library.decode(ids, skip_special_tokens=False)


def test_grammar_files_hold_all_ids_in_order(spark, docs, rows, library, scratch):
    grammar.write_grammars(docs, f"{scratch}/ids", bpe.tokenizer_text())
    got, start = result(grammar.read_positions(spark, f"{scratch}/ids")), 0
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_encoded_once(library, monkeypatch):
    draw = random.Random(4)
    pieces = ["The", "the", "ing", "'S", "don't", "é", "É", "İ", "ΑΣ", "日", "\x1c", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "7", "!!", "́", "🙂"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(3000)]
    encoder = grammar._Encoder(bpe.tokenizer_text())
    for mine, theirs in zip(encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert mine.tolist() == theirs.ids
    asked = []
    monkeypatch.setattr(encoder, "_encode_words", lambda words: asked.extend(words) or dict.fromkeys(words, b""))
    encoder.encode(["Gazette gazette, (GAZETTE) gazette!"])
    assert asked.count("gazette") == 1 and not any("gazette" in w.lower() for w in asked if w != "gazette")


def test_pieces_of_plain_texts_are_shared_words(library):
    encoder = grammar._Encoder(bpe.tokenizer_text())
    found, ends = pretokens.pieces(["Gazette (gazette)", "", "GAZETTE,gazette 42"], encoder._pattern, encoder._split)
    assert found.to_pylist() == ["gazette", "(", "gazette", ")", "gazette", ",", "gazette", "4", "2"] and ends.tolist() == [4, 4, 9]
    draw = random.Random(6)
    plain = ["The", "ing", "H", "=", "'S", "'", "'re", "é", "É", "«", "!", "<|", "ENDOFTEXT", "|>", "7", "\x00", "\x85", "\u3000", " ", "\n"]
    for more in ([], ["İ"], ["\u0331", "\u0338", "’", "ΑΣ", "日"]):
        texts = ["".join(draw.choices(plain + more, k=draw.randint(0, 12))) for _ in range(3000)]
        for text, mine, theirs in zip(texts, encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
            assert mine.tolist() == theirs.ids, text


def test_grammar_gives_single_documents():
    draw = np.random.default_rng(2)
    ids = [draw.integers(0, 6, n) for n in (1, 500, 1, 9000, 40, 0, 7)]
    shard = grammar.Shard(grammar.pack(np.arange(7), np.array([len(i) for i in ids]), np.concatenate(ids), 6))
    assert all((shard.document(i) == ids[i]).all() for i in range(7))


@pytest.mark.parametrize("spread", [repeats.SPREAD, 2])
def test_repeats_equal_brute_force(docs, rows, spread):
    bodies = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(b[i : i + 200] for b in bodies.values() for i in range(len(b) - 199))
    got = result(repeats.kept_digests(docs, spread))
    for doc_id, body in bodies.items():
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 199):
            if count[body[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert got[doc_id] == (len(body), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_stretches_do_not_depend_on_other_texts():
    bodies = [(t or "").encode() for t in made_up_texts()] + [b"x" * 199, b"x" * 200, b"xy" * 40_000]
    sizes = np.array([len(b) for b in bodies])
    anchor, first, last, whole = repeats.stretches(b"".join(bodies), sizes)
    at = 0
    for body, begin in zip(bodies, np.cumsum(sizes) - sizes, strict=True):
        alone = repeats.stretches(body, np.array([len(body)]))
        here = slice(at, at + len(alone[0]))
        at = here.stop
        assert [x.tolist() for x in alone] == [anchor[here].tolist(), (first[here] - begin).tolist(), (last[here] - begin).tolist(), whole[here].tolist()]
        assert int((alone[2] - alone[1] + 1).sum()) == max(0, len(body) - 199)  # every window is in one stretch
    assert at == len(anchor)


def test_copies_of_a_stretch_are_compared_once(spark):
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    unit = letters(700)
    texts = [unit * 30, *[letters(90) + unit[i : i + 330] + letters(90) for i in range(0, 300, 60)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").repartition(2)
    common.prepare(spark)
    tables = frequency.CountTables(rows, lambda: repeats._keys, {0: frequency.EXACT, 1: frequency.MARKED}, least=2)
    bodies = [bytes(r.body) for r in repeats._sift(rows, tables, repeats.SPREAD).where("body IS NOT NULL AND NOT sought").collect()]
    assert bodies and len(bodies) == len(set(bodies))


def test_cut_texts_stay_valid(docs):
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_suffix_array_equals_sorting():
    draw = np.random.default_rng(0)
    for trial in range(60):
        data = np.tile(draw.integers(97, 97 + trial % 3 + 1, draw.integers(1, 300)).astype(np.uint8), trial % 4 + 1)
        body = data.tobytes()
        order, words = repeats.suffix_order(data)
        assert order.tolist() == sorted(range(len(body)), key=lambda i: body[i:])
        same = repeats.same_as_before(order, words)
        for i in range(1, len(body)):
            a, b = body[order[i] :][:200], body[order[i - 1] :][:200]
            assert same[i] == (len(a) == 200 and a == b)


def shingles(text: str | None) -> frozenset:
    words = WORDS.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    assert result(near_duplicates.near_duplicates(docs)) == {i: (len(sets[i]), component[i]) for i in sets}


def test_fingerprints_of_edited_texts(docs, rows):
    got = result(fingerprints.compare_neighbours(docs))
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        keep = len(text) - len(text) // 4
        edited = text[:keep] + following[: len(text) // 4]
        assert got[doc_id][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[doc_id][4] <= 1 and (text != edited or got[doc_id][4] == 1)


def test_edited_passages_are_found():
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdefgh ", k=draw.randint(40, 300))) for _ in range(20)]
    index = decontamination.PassageIndex(list(range(20)), passages)
    noise = lambda: "".join(draw.choices("abcdefgh ", k=500))
    for number, passage in enumerate(passages):
        edited = list(passage)
        for _ in range(len(passage) // 10):
            edited[draw.randrange(len(edited))] = draw.choice("abcdefgh")
        hits = index.find([noise(), noise() + "".join(edited) + noise(), ""])
        assert [(h[0], h[1]) for h in hits] == [(1, number)]


def test_passages_without_their_first_or_last_bytes_stay_in_their_text():
    draw = random.Random(4)
    passage, other = ("".join(draw.choices("abcdefgh ", k=n)) for n in (100, 300))
    index = decontamination.PassageIndex([7, 8], [passage, other])
    for cut in range(1, 9):
        hits = index.find(["clean text", passage[cut:], "clean text", passage[:-cut], "clean text"])
        assert hits.tolist() == [[1, 7, 0, 100 - cut, cut], [3, 7, 0, 100 - cut, cut]]


def test_short_passages_are_found_word_for_word():
    passages = ["Who won in 1954? ", "one two", "\u8c01\u8d62\u4e86", "?!", "", "caf\u00e9"]
    index = decontamination.PassageIndex(list(range(6)), passages)
    texts = ["who won in 1954?", "Ask: WHO won\nin 1954? One two", "none two, one twos, caf\u00e9s?!", "\u95ee\u8c01\u8d62\u4e86\u5417", "", "a caf\u00e9"]
    assert sorted(index.find(texts).tolist()) == [[0, 0, 0, 16, 0], [1, 0, 5, 21, 0], [1, 1, 22, 29, 0], [3, 2, 3, 12, 0], [5, 5, 2, 7, 0]]


def test_language_model_counts(docs, rows):
    held_out = F.col("doc_id") % 4 == 1
    got = result(language_model.score_documents(docs, held_out))
    tokens = {i: [*WORDS.findall((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for doc_id, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        out, n, known, seen, base_score, score = got[doc_id]
        assert (out, n, known, seen) == (doc_id % 4 == 1, len(words), sum(counts[w] > 0 for w in words), total)
        assert base_score == pytest.approx(base) and score < 0


def test_quality_on_held_out_documents(spark, sf01):
    scored = quality.quality_scores(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    right, n = scored.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert right >= 0.93 * n


def test_empty_tables(spark, empty, docs):
    text = bpe.tokenizer_text()
    assert bpe.token_digests(empty, text).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.kept_digests(empty).count() == 0
    assert fingerprints.compare_neighbours(empty).count() == 0
    assert language_model.score_documents(empty, F.lit(False)).count() == 0
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(docs, no_labels) is None
    assert quality.score_documents(docs, None).where("score = 0.5").count() == docs.count()
    assert decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_texts_without_ids_are_fingerprinted_and_written(spark, library, scratch):
    docs = spark.createDataFrame([(None, "some words"), (None, "some words"), (None, None), (7, "more words")], "doc_id long, text string")
    alone = [r for r in fingerprints.compare_neighbours(docs).collect() if r.doc_id is None]
    assert sorted(r.n_chars for r in alone) == [0, 10, 10]
    assert {r.edited_sha256 for r in alone if r.n_chars} == {hashlib.sha256(b"some wor").hexdigest()}
    grammar.write_grammars(docs, f"{scratch}/ids", bpe.tokenizer_text())
    placed = sorted(grammar.read_positions(spark, f"{scratch}/ids").collect(), key=lambda r: (r.start, r.n_tokens))
    sizes = [len(library.encode(t, add_special_tokens=False).ids) + 1 for t in ("some words", "some words", "", "more words")]
    assert [r.doc_id for r in placed] == [None, None, None, 7]
    assert placed[-1].start == sum(sizes[:3]) and sorted(r.n_tokens for r in placed) == sorted(sizes)


def test_texts_that_share_a_long_stretch_share_a_kept_hash():
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice(list("abcdé "), n))
    for _ in range(50):
        shared = letters(fingerprints.GRAM + fingerprints.WINDOW - 1)
        one, two = (fingerprints.fingerprint(letters(rng.integers(0, 900)) + shared + letters(rng.integers(0, 900))) for _ in range(2))
        assert len(np.intersect1d(one["hash"], two["hash"]))
