"""Operators on document texts, against brute force on rows made up for the tests."""

import random
import re
import time

import numpy as np
import pytest

from moodweave.llm import languages
from moodweave.llm.decontamination import contamination
from moodweave.llm.pseudonyms import Pseudonymiser, check_digit, pseudonymise
from moodweave.llm.similar_texts import Threshold, drop_similar, linked_within, similar_texts
from moodweave.llm.token_counts import PieceCounter, symbols, token_counts
from moodweave.llm.toxicity import toxicity, with_labels

DOCS = "doc_id long, text string"
CALM = ["the green house by the river", "rain fell over the quiet valley", "we read the paper at noon", "a small boat left the harbour"]


def groups_by_brute_force(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        n = min(width, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \n", "one", "one", "ONE", "one two"]
    for size in (6, 12, 14, 30, 80):
        base = [f"w{rng.randrange(1000)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"x{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    crowd = [f"c{i}" for i in range(60)]  # more near copies than a short list holds
    texts += [" ".join([*crowd[:-1], f"end{i}"]) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: r.component_id for r in similar_texts(docs, width, percent).collect()}
    assert [found[i] for i in range(len(texts))] == groups_by_brute_force(texts, width, percent)


def test_a_crowd_of_different_texts_is_compared_quickly():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 48, 440, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 1 << 48, 60, dtype=np.uint64)])) for _ in range(2_000)]
    sets += [s[:-3] for s in sets[:20]]
    began = time.process_time()
    links = linked_within(list(range(len(sets))), sets, Threshold(90))
    assert time.process_time() - began < 8
    assert sorted(tuple(sorted(link)) for link in links) == [(i, 2_000 + i) for i in range(20)]


def test_drop_similar_keeps_one_row_of_a_group_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " more", "b"), (None, text, "c"), (3, None, "d"), (4, "", "e"), (5, "other words", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _mark string")
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert drop_similar(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate((3, 10, 14, 25))] + [(9, None), (10, "..."), (11, "Äpfel")]
    texts = [None, "", "ÄPFEL Äpfel!"] + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(60)]
    texts += ["so " + items[3][1].upper().replace(" ", ", ") + " end", items[2][1][: len(items[2][1]) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: r.c for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string"), output="c").collect()}

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    for k, t in enumerate(texts):
        doc, hit, inside = split(t), set(), set()
        for item, text in items:
            w = split(text)
            n = min(10, len(w))
            for i in range(len(w) - n + 1) if w else ():
                for j in range(len(doc) - n + 1):
                    if doc[j:j + n] == w[i:i + n]:
                        hit.update(range(j, j + n))
                        inside.add(str(item))
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(doc), len(hit), sorted(inside))
    assert found[len(texts) - 2].longest.length == 25


def test_no_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], DOCS)
    found = contamination(docs, spark.createDataFrame([], "item_id long, text string")).first().contamination
    assert (found.n_words, found.n_hit, found["items"], found.longest) == (2, 0, [], None)


def test_piece_counts_equal_greedy_longest_match(spark):
    rng = random.Random(1)
    pieces = [(bytes([c]), last) for c in b"abcd" for last in (False, True)]
    pieces += [(bytes(rng.choices(b"abcd", k=rng.randrange(2, 6))), rng.random() < 0.5) for _ in range(40)]
    counter, known = PieceCounter(pieces), {symbols(*p) for p in pieces}
    for _ in range(2000):
        word = symbols(bytes(rng.choices(b"abcd", k=rng.randrange(1, 15))), True)
        at = n = 0
        while at < len(word):
            at = max(end for end in range(at + 1, len(word) + 1) if word[at:end] in known)
            n += 1
        assert counter.count(bytes(s % 256 for s in word)) == n
    assert counter.count(b"axb") == 1
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x, x")], DOCS)
    assert [r.n_tokens for r in token_counts(docs, pieces).orderBy("doc_id").collect()] == [0, 0, 3]


def test_pseudonyms_keep_form_link_equal_values_and_can_be_undone(spark):
    # Made-up values; the card number only passes the check digit.
    card = "453201511283036" + check_digit("453201511283036")
    text = (f"mail a.b7@mail.example.com card {card}, ip 10.20.30.40 on 2020-02-29 or 31.12.1999, "
            "call +1 (555) 010-9999 password=abc123def456")
    p = Pseudonymiser(b"key")
    new, n = p.replace(text)
    assert n == 7 and p.replace(new, back=True)[0] == text
    assert not any(v in new for v in ("a.b7@", card, "10.20.30.40", "2020-02-29", "010-9999", "abc123def456"))
    digits = re.search(r"card (\d+)", new)[1]
    assert check_digit(digits[:-1]) == digits[-1]
    odd = "1234567890123456 999.1.1.1 2021-02-29 3.5 12"  # none is valid
    docs = spark.createDataFrame([(1, text), (2, card), (3, None), (4, ""), (5, odd)], DOCS)
    found = {r.doc_id: r.text for r in pseudonymise(docs, b"key").collect()}
    assert found == {1: new, 2: digits, 3: None, 4: "", 5: odd}


@pytest.mark.parametrize("value", [
    "jörg.k@mail.example.com", "hunter2-Long!x", "+44 20 7946 0958", "+4915112345678", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000",
    "2001:db8:85a3::8A2e:370:7334", "1/5/1990", "31/1/1990", "5/31/1990", "9.11.2001"])
def test_pseudonyms_of_further_forms(value):
    # Made-up values in documentation ranges.
    text = f"password: \"{value}\" end" if "!" in value else f"see {value}, end"
    p = Pseudonymiser(b"key")
    new, n = p.replace(text)
    assert n == 1 and value not in new and p.replace(new, back=True) == (text, 1)
    shape = str.maketrans("0123456789", "0" * 10)
    assert len(new) == len(text) and [c for c in new.translate(shape) if not c.isalpha()] == [c for c in text.translate(shape) if not c.isalpha()]


def test_pseudonyms_leave_other_numbers_and_long_runs_alone():
    p = Pseudonymiser(b"key")
    for text in ("at 12:30:45 in std::vector a::b", "١٢/٠٣/٢٠٢٠", "13/13/1990 3.5.12", "GB00 WEST 1234 5698 7654 32", "a1" * 500_000, " " * 1_000_000,
                 "1" * 1_000_000, "a." * 500_000, "1:" * 500_000, "a@" * 300_000):
        assert p.replace(text) == (text, 0)


def test_toxicity_finds_unseen_forms_of_a_toxic_stem(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = " ".join(rng.choices(CALM, k=4)).split()
        if toxic:  # an invented insult with changing ends
            words.insert(rng.randrange(len(words)), "zorgl" + "".join(rng.choices("aeioubdk", k=3)))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs += [(1000, None), (1001, ""), (1002, "zorglxyz")]
    table, known = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity(table, known, "doc_id % 3 <> 1").collect()}
    held_out = [i for i in range(600) if i % 3 == 1]
    assert sum((found[i] >= 0.7) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert found[1000] == found[1001] < 0.1 < found[1002]


def test_labels_reach_their_own_documents(spark):
    ids = [None, -(2**63), -33, -32, -1, *range(70), 2**40 + 31, 2**63 - 1]
    labels = {i: i % 2 for i in ids if i is not None and i % 3}
    docs = spark.createDataFrame([(i, "") for i in ids + [5, 5]], DOCS)
    known = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    found = [(r.doc_id, r.toxic) for r in with_labels(docs, known).collect()]
    assert sorted(found, key=repr) == sorted(((i, labels.get(i)) for i in ids + [5, 5]), key=repr)
    assert with_labels(docs, known.limit(0)).where("toxic is null").count() == len(ids) + 2


def test_toxicity_learns_from_every_labelled_document(spark):
    ids = [r.id for r in spark.range(7000).selectExpr("id", "xxhash64(id) as h").orderBy("h").collect()]
    docs, labels = [(9000, "a flimbrook by the river"), (9001, "the paper by the river")], []
    for k, i in enumerate(ids):
        word = "flimbrook" if k >= 6960 else "zorgl"  # two invented insults, one of them rare
        docs.append((i, f"{CALM[k % 4]} {word}" if k % 8 else CALM[k // 8 % 4]))
        labels.append((i, int(k % 8 > 0)))
    table, known = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity(table, known).where("doc_id >= 9000").collect()}
    assert found[9001] < 0.3 < 0.7 < found[9000]


def test_language_mixtures(spark):
    german = ["der fluss und das haus", "wir lesen die zeitung nicht", "ein kleines schiff verlässt den hafen"]
    rows = [(i, " ".join(random.Random(i).choices(CALM if i % 2 else german, k=5)), "en" if i % 2 else "de") for i in range(200)]
    model = languages.learn(spark.createDataFrame(rows, DOCS + ", lang string"))
    tests = [(1, "the boat on the river"), (2, "das schiff und der hafen"), (3, None), (4, "12 - 3"), (5, " ".join(CALM + german))]
    found = {r.doc_id: r.languages for r in languages.identify(spark.createDataFrame(tests, DOCS), model).collect()}
    assert [found[i].lang for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert set(found[5].mixture) == {"de", "en"}

