"""Token alignment against a plain loop over whole texts; odd texts are made up for the test."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from citypulse.llm import token_alignment


class Whole:
    """The byte-level tokenizer as another library reads it."""

    def __init__(self, path, tokens):
        self.model, self.tokens = Tokenizer.from_file(path), tokens
        self.model.encode_special_tokens = True

    def encode(self, texts):
        return [self.model.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return Whole(a.name, token_alignment.ByteTokenizer(a.read()).tokens), token_alignment.PieceTokenizer(b.read())


def ends(tokenizer, text):
    """(id, first byte, end) of each token of a whole text, or None if their bytes differ from it."""
    ids, at, out = tokenizer.encode([" " + text])[0], 0, []
    if b"".join(tokenizer.tokens[k] for k in ids) != (" " + text).encode():
        return None
    for k in ids:
        out.append((k, at, at := at + len(tokenizer.tokens[k])))
    return out


def brute(texts, a, b):
    found, holders = [], Counter()
    for text in texts:
        left, right = (ends(a, text), ends(b, text)) if text else (None, None)
        if left is None or right is None:
            found.append(None)
            continue
        links, j = [], 0
        for x, start, end in left:
            while right[j][2] <= start:
                j += 1
            k = j
            while k < len(right) and right[k][1] < end:
                links.append((x, right[k][0]))
                k += 1
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups, first = [], 0
        i = j = 0
        for cut in cuts:
            own = [[], []]
            while i < len(left) and left[i][2] <= cut:
                own[0].append(str(left[i][0]))
                i += 1
            while j < len(right) and right[j][2] <= cut:
                own[1].append(str(right[j][0]))
                j += 1
            groups.append("|".join(map(",".join, own)))
        found.append((len(left), len(right), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        holders.update(set(links))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    return [(*f[:3], len(f[3]), sum(holders[p] == best[p[0]] for p in f[3]), sum(holders[p] for p in f[3]), f[4]) if f else (0,) * 6 + ("",)
            for f in found]


ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  ", "\n", "a \n b", "tab\tand  two   spaces", "a　 b   c", "x  y", "café au lait",
    "<|endoftext|> </s> <s> [INST]", "under▁score ▁", "你好 世界", "\U0001f600 \U0001f600\U0001f600 ok", "it's we'll  'd", "a\x00b \x00", "\x1c x\x1c y",
    "é ﬁ ½", "﻿mark", "123 456,789", "\x7f \x7f", "a\r\n b  c\x85 d", "word " * 3000, "x" * 5000,
]


def test_odd_texts(spark, monkeypatch, tokenizers):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100)  # so that counts come from many blocks
    texts = [*ODD, *ODD[5:12]]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, pairs int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(df).collect()}
    for i, want in enumerate(brute(texts, *tokenizers)):
        assert found[i] == want, (i, texts[i][:20] if texts[i] else texts[i])
    assert token_alignment.align_tokens(df.limit(0)).count() == 0


def test_whole_corpus(spark, small_dir, tokenizers):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert found == dict(zip([r.doc_id for r in rows], brute([r.text for r in rows], *tokenizers), strict=True))
