"""Token alignment against a plain walk over the tokens of both libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from matchfold.llm import alignment, bpe

SCHEMA = "doc_id long, text string, n long, digest string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    words = "the quick  brown fox\njumps over it's 12,345 日本語 naïve <s> </s> <|endoftext|> ▁   ​ \t 😀 x\x00y".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "  a", "▁", "a▁b", "\x00", *texts, *texts[:20], *[texts[0]] * 30, "long text " * 20_000]


def plain_measures(texts: list[str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {v: k for k, v in zip(range(256), bpe_characters())}
    groups, links = [], []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        b = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            a = b = []
        groups.append([])
        links.append([])
        left, right, at_a, at_b = [], [], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if at_a <= at_b:
                token, data = a.pop()
                left.append(token)
                at_a += len(data)
            else:
                token, data = b.pop()
                right.append(token)
                at_b += len(data)
            if at_a == at_b:
                groups[-1].append((left, right))
                links[-1].append((left[-1], right[-1]))
                left, right = [], []
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    out = {}
    for i, (own, pairs) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        out[i] = (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs),
            sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        )
    return out


def bpe_characters() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in the JSON file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def test_measures_equal_a_plain_walk(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_json_ranks(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        pieces = model.read()
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = alignment.alignment_measures(docs, ranks, pieces).collect()
    want = plain_measures(texts)
    assert len(rows) == len(texts) and sum(w[0] > 0 for w in want.values()) > 50
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want
    assert alignment.alignment_measures(spark.createDataFrame([], SCHEMA), ranks, pieces).count() == 0
