"""Whitening, token files and spelling variants, against brute force on rows made up for the tests."""

import io
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodweave.llm.queries import tokenizer_path
from moodweave.llm.spelling import near_words, spelling_variants, words_in
from moodweave.llm.token_files import TokenFile, read_token_files, write_token_files
from moodweave.llm.whitening import covariance, fit_whitening, leading_eigenvectors, moments
from moodweave.session import scratch_path


@pytest.mark.parametrize("values", [
    [5, 3, 1, 0.5], [2, 2, 2, 1, 1, 1e-9], [1] * 6, [1, 0, 0], [0, 0], [7], [3, 3 - 1e-13, 3 - 2e-13, 1],
    [1e300, 1e299, 1], [1e-300, 1e-301], list(range(60, 0, -1))])
def test_eigenvectors_of_clustered_and_extreme_matrices(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    for matrix in ((turn * values) @ turn.T, np.diag(values)):
        matrix = (matrix + matrix.T) / 2
        for count in {1, len(values)}:
            found, vectors = leading_eigenvectors(matrix, count)
            scale = max(values.max(), np.finfo(float).tiny)
            assert np.abs(found - values[:count]).max() <= 1e-13 * scale
            assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13
            assert np.abs((matrix / scale) @ vectors - vectors * (found / scale)).max() < 1e-12


@pytest.mark.parametrize("kind", ["double", "long"])
def test_whitened_vectors_have_the_identity_as_covariance(spark, kind):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 7)) * 50 + 1e9
    data = np.c_[np.floor(data), np.full(300, 4.0)]  # five directions, the noise of rounding, and a constant
    rows = [(i, [kind == "long" and int(x) or x for x in v], "x") for i, v in enumerate(data.tolist())]
    rows += [rows[0], (900, None, "x"), (901, [], "x"), (902, [None] + rows[0][1][1:], "x"), (903, rows[0][1][:3], "x")]
    if kind == "double":
        rows += [(904, [float("nan")] * 8, "x"), (905, [float("inf")] * 8, None)]
    vectors = spark.createDataFrame(rows, f"vec_id long, v array<{kind}>, white string")
    model = fit_whitening(vectors, "v", 8)
    assert model.moments.n == 301
    if kind == "long":
        assert model.moments.sums == [sum(r[1][j] for r in [*rows[:300], rows[0]]) for j in range(8)]
    found = model.apply(vectors, "v", "white")
    assert found.columns == ["vec_id", "v", "white"]
    assert {r.vec_id for r in found.where("white is null").collect()} == {r[0] for r in rows if r[0] >= 900}
    exact = np.linalg.eigvalsh(np.cov(np.r_[data, data[:1]].T, bias=True))[::-1]
    assert len(model.variances) == 7 and np.allclose(model.variances, exact[:7], rtol=1e-4)
    assert np.abs(covariance(found, "white", moments(found, "white")) - np.eye(7)).max() < 1e-4
    assert model.explained.sum() == pytest.approx(1)


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert fit_whitening(spark.createDataFrame([], schema)) is None
    assert fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = fit_whitening(same)
    assert len(model.variances) == 0
    assert [r.w for r in model.apply(same, "embedding", "w").collect()] == [[], []]


def test_token_files_round_trip(spark):
    # Made-up texts, with white space and letters in very long rows.
    texts = {5: "a <|endoftext|> b", 1: None, -7: "", 3: "Grüße, 世界! ퟿", 8: " " * 1_000_000 + "x", 9: "ab" * 300_000, 2: "word " * 3000}
    docs = spark.createDataFrame([*((i, t, 1) for i, t in texts.items()), (5, "again", 2), (5, "again", 2)], "doc_id long, text string, ids int")
    path = scratch_path(spark, "files")
    write_token_files(docs.repartition(3), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [-7, 1, 2, 3, 5, 5, 5, 8, 9]
    at, repeated = 0, []
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
        if r.doc_id == 5:
            repeated.append(tokenizer.decode(ids[:-1], skip_special_tokens=False))
        else:
            assert ids == [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
    assert sorted(repeated) == sorted([texts[5], "again", "again"])
    some = read_token_files(spark, path, wanted=[3, 8, 77]).collect()
    assert sorted((r.doc_id, r.start) for r in some) == [(r.doc_id, r.start) for r in rows if r.doc_id in (3, 8)]


def test_token_file_reads_only_the_frames_asked_for(spark):
    docs = spark.createDataFrame([(f"d{i}", f"text {i} " * 50) for i in range(200)], "doc_id string, text string").coalesce(1)
    path = scratch_path(spark, "files")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    part = min(f for f in os.listdir(path) if f.startswith("part-"))
    with open(os.path.join(path, part), "rb") as f:
        data = bytearray(f.read())
    file = TokenFile(io.BytesIO(data))
    place = file.table["place"][7].as_py()
    data[place + file.table["length"][7].as_py() - 1] ^= 1  # damages one checksum on purpose
    file = TokenFile(io.BytesIO(data))
    assert len(file.ids(6)) == file.table["n_tokens"][6].as_py()
    with pytest.raises(Exception, match="checksum"):
        file.ids(7)
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(io.BytesIO(data[:-1]))


def test_token_files_of_no_documents(spark):
    path = scratch_path(spark, "files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, path).collect() == []


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 7))) for _ in range(250)} | {"a" * k for k in range(3, 14)}
    counts = {w: int(rng.paretovariate(0.5)) % 3000 for w in words}
    used = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9)], "word string, n int")
    used = used.selectExpr("word", "explode(sequence(0, n)) AS i").where("i > 0")
    found = {r.word: r for r in spelling_variants(used, least_letters=4, least_count=2, least_ratio=3).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert found.keys() == known.keys()
    forms = {}
    for w, n in known.items():
        near = sorted((-known[x], x) for x in known if one_letter_apart(w, x))
        forms[w] = near[0][1] if near and -near[0][0] >= 3 * n else None
        r = found[w]
        assert (r.n, r.n_near, r.form, r.form_n) == (n, len(near), forms[w], known.get(forms[w]))
    for w in known:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root
    assert any(f and forms[f] for f in forms.values())


def test_words_are_runs_of_latin_letters(spark):
    texts = ["ÀB-cd7É x", None, "", "12", "Ab" * 100_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = words_in(docs).collect()
    assert Counter(r.word for r in rows if r.doc_id == 0) == Counter(["Àb", "cd", "É", "x"])
    assert [len(r.word) for r in rows if r.doc_id > 0] == [200_000]
    assert spelling_variants(words_in(docs.limit(0))).collect() == []


def test_signatures_of_words_are_not_broadcast(spark, tmp_path, capsys):
    spark.createDataFrame([("morning", 50), ("mornin", 5), ("evening", 40)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r.word, r.near) for r in near.collect()} == {("morning", "mornin"), ("mornin", "morning")}
