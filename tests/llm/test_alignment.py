"""Token alignment against whole-text calls of both tokenizers and a plain walk over common ends."""

import os
from collections import Counter

import pytest

import made_up
from vitrine.llm import alignment

TEXTS = [
    None, "", " ", "  two  spaces   and more ", "\n line\n\n breaks \t tab", "▁ marks", "a▁b", "<s> <|endoftext|> </s>", "漢字 🙂 é́ ß",
    "nul \0 inside", "x" * 3_000, "word " * 2_000, "don't stop", "　 wide", "1234 5.67", "<0x41> byte names", "tail\n", "same text", "same text",
]


def plain(text, a, b, a_text, b_text):
    """[(A ids, B ids)] cut where both sides end; nothing if a side does not give the text back."""
    if not text:
        return []
    whole = (" " + text).encode()
    sides = []
    for ids, text_of in ((a.encode(" " + text, add_special_tokens=False).ids, a_text), (b.encode(text), b_text)):
        tokens = [text_of(i) for i in ids]
        if b"".join(tokens) != whole:
            return []
        end, ends = 0, []
        for i, token in zip(ids, tokens):
            end += len(token)
            ends.append((end, i))
        sides.append(ends)
    common = {e for e, _ in sides[0]} & {e for e, _ in sides[1]}
    out = [([], []) for _ in common]
    for side, tokens in enumerate(sides):
        group = 0
        for end, i in tokens:
            out[group][side].append(i)
            group += end in common
    return out


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_groups_and_link_counts_equal_whole_text_calls(spark, files, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    characters = bytes_of_characters()
    a_text = lambda i: bytes(characters[c] for c in a.id_to_token(i))
    b_text = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    texts = TEXTS + [t for _, t, *_ in made_up.documents(plain=10, copies=2, edits=3)]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "an id again")]
    want_groups = [plain(t, a, b, a_text, b_text) for _, t in rows]
    count = Counter((x[-1], y[-1]) for groups in want_groups for x, y in groups)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    want = []
    for (k, _), groups in zip(rows, want_groups):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((k, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                     sum(count[i] == highest[i[1]] for i in links), sum(count[i] for i in links), text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as block", "2 as place").repartition(3)
    found = [tuple(r) for r in alignment.aligned(docs, *files).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def bytes_of_characters():
    """Byte of each character that byte-level vocabularies write: printable Latin-1 stands for itself."""
    same = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
    return {chr(c): c for c in same} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in same)}


def test_no_documents(spark, files):
    assert alignment.aligned(spark.createDataFrame([], made_up.SCHEMA), *files).count() == 0
