"""Chats, pages, embeddings and packing, against brute force on rows made up for the tests."""

import json
import random

import numpy as np
import pytest

from moodweave.llm import main_text
from moodweave.llm.chat import chat_digests, format_chats, read_back
from moodweave.llm.packing import GRAIN, pack, windows_of
from moodweave.llm.similar_vectors import similar_vectors


def test_chats_read_back_with_control_strings(spark):
    # Made-up turns; some imitate the template's own marks.
    turns = [(1, 2, "assistant", "b <|im_end|>\n<\\|x"), (1, 1, "user", "a<"), (1, 3, "assistant", None), (1, 4, None, "c"),
             (2, 1, "a\nb<|im_sep|>", ""), (None, 1, "assistant", "<|im_start|>")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_texts) for r in read_back(chats).collect()}
    assert found == {
        1: ([("user", "a<"), ("assistant", "b <|im_end|>\n<\\|x"), ("assistant", ""), ("", "c")], ["b <|im_end|>\n<\\|x", ""]),
        2: ([("a\nb<|im_sep|>", "")], []), None: ([("assistant", "<|im_start|>")], ["<|im_start|>"])}
    assert chats.where("conv_id = 1").first().formatted.count("<|im_start|>") == 3
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_main_text_of_marked_and_unmarked_pages(spark):
    def page(i, tag):
        name = tag.split()[0]
        return (f"<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><nav><ul><li><a href=/>Home {i}</a></li></ul></nav>"
                f"<{tag}><h1>Head &amp; {i}</h1><p><b>One\n two<br>three<p>{'long text ' * 20}</p></{name}>"
                f"<div class='comments'><p>Nice {i}</p></div><footer>&copy; {i}</footer></body></html>")

    rows = [(i, page(i, "article")) for i in range(40)] + [(100, page(100, "div id=content")), (101, None), (102, ""), (103, "<p")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.main_text(pages, main_text.learn(pages)).collect()}
    for i in (0, 1, 100):
        assert found[i] == f"Head & {i}\nOne two three\n" + ("long text " * 20).strip()
    assert found[101] == found[102] == ""


def test_silent_elements_hide_their_own_text_only():
    def texts(head):
        page = main_text.Page(f"<body><header>Top {head}</header>{head}<article><p>Body<svg><path/></svg> text</p></article><p>End</p></body>")
        return list(page.texts.values())

    for head in ("<svg width='1'/>", "<button>hidden", "<select><option>hidden", "<iframe src=x>", "<svg><title/><text>hidden</text></svg>",
                 "<noscript><div>hidden</div></noscript>", "<button><p>hidden</button>", "<script>'<p>hidden'</script>"):
        assert texts(head) == ["Top", "Body text", "End"], head
    for tag in ("script", "style", "title", "textarea"):
        assert texts(f"<{tag}>") == ["Top"], tag


@pytest.mark.parametrize(("source", "texts"), [
    ('<p title="5" tall">First<p a=\'x>y\'>Second</p>', ["First", "Second"]), ('<p class="a>One</p><p>Two', ["One", "Two"]), ("<p>One<p>Two<a x", ["One", "Two"]),
    ("<p>One <!-- <p>Two", ["One"]), ("<p>1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]), ("<p>One" + "<a x" * 250_000, ["One"]), ("<p>One" + "<a x=\"" * 100_001, ["One"]),
    ("<p>One" + " " * 1_000_000 + "two", ["One two"]), ("<p>" + "a" * 1_000_000, ["a" * 1_000_000])])
def test_malformed_and_very_long_markup(source, texts):
    assert list(main_text.Page(source).texts.values()) == texts


def test_vectors_of_extreme_length_link(spark):
    rows = [(i, [scale, scale * 1.1], 1) for i, scale in enumerate((1e-200, 1.0, 1e200, 1e-308))] + [(9, [-1e200, 1e200], 1)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 9: (0, 9)}


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base + rng.normal(scale=s, size=base.shape) for s in (0, 0.1, 0.25, 0.3)] + [base[:5] * 2, base[:5]])
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] + [1.0] * 15, 1)]
    found = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    norm = np.linalg.norm(vectors, axis=1)
    label = np.arange(len(vectors)) % 3
    linked = (vectors @ vectors.T / np.outer(norm, norm) >= 0.93) & (label[:, None] == label)
    root = np.arange(len(vectors))
    for _ in root:
        root = np.array([root[row].min() for row in linked])
    assert [found[i].component_id for i in range(len(vectors))] == root.tolist()
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)


def test_windows_hold_all_parts_with_little_room_left():
    rng = random.Random(0)
    rests = [rng.randrange(1, 2048) for _ in range(500)]
    sizes = np.array([x for r in rests for x in (r - r % GRAIN, r % GRAIN) if x])
    filled = np.bincount(windows_of(sizes, 2048), weights=sizes)
    assert filled.sum() == sizes.sum() and filled.max() <= 2048
    assert len(filled) * 2048 < 1.02 * sizes.sum()


def test_pack_places_pieces_without_gaps(spark):
    lengths = [2048, 2048, 1, 1, 5, 700, 2047, 1300] * 20
    pieces = spark.createDataFrame([(i, n, -1) for i, n in enumerate(lengths)], "piece long, length long, offset long")
    found = pack(pieces).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(found["piece"]) == list(range(len(lengths)))
    for _, part in found.groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum().tolist()[:-1]] and part["length"].sum() <= 2048
    assert pack(pieces.limit(0)).count() == 0


def test_byte_tokenizer_equals_the_library():
    import os

    import pytest
    from tokenizers import Tokenizer

    from moodweave.llm.packing import ByteTokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        file = f.read()
    ours, theirs = ByteTokenizer(file), Tokenizer.from_str(file)
    special = json.loads(file)["added_tokens"][0]["content"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x3000), 10, 32, 39])) for _ in range(rng.randrange(20)))
        assert ours(text).tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert ours(f"a{special}b").tolist() == theirs.encode(f"a{special}b", add_special_tokens=False).ids
