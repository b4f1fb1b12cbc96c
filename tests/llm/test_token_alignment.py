"""Token alignment against a plain two-pointer merge with whole-text encoding."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from immolens.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
#: Texts made up for the test: odd spacing, bytes without a token, special tokens as plain text, a character that one tokenizer changes.
TEXTS = ["Hello world, hello  there ", "a", "a  b\n c\t é \n", "<|endoftext|> and <s> </s>", "x▁y z", None, "", " ", "  　 k  ",
         "中文 文本 \U0001f600 ok", "the cat. the cat. the cat.", "Hello world, hello  there ", "tab\t end.\r\n  \n", "a\x00b c", "word " * 500]


def _plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    spell_a = token_alignment.byte_level_tokenizer(open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8").read()).spell
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [spell_a(np.array([k])).tobytes() for k in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()
                   for k in b for p in [second.id_to_piece(k)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a = b = bytes_a = bytes_b = []
        spans = []
        for ids, parts in ((a, bytes_a), (b, bytes_b)):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends)))
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), links, groups))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             ";".join(groups)) for n_a, n_b, links, groups in found]


def test_alignment_equals_a_plain_merge(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, stretch int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    expected = _plain(TEXTS)
    assert got == dict(enumerate(expected))
    assert expected[4] == expected[5] == expected[6] == (0, 0, 0, 0, 0, 0, "") != expected[0]
    digests = {r.doc_id: r.groups for r in token_alignment.align_tokens(docs, digest=True).collect()}
    assert digests == {i: hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "" for i, e in enumerate(expected)}


def test_corpus_texts_equal_whole_text_encoding(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").limit(60).collect()
    rows = [(i, (r.text or "")[:3000]) for i, r in enumerate(rows)]
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(_plain([t for _, t in rows])))


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "one two"), (None, "one two")]])
def test_odd_tables(spark, rows):
    got = token_alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all((r.n_links, r.count_sum) == ((2, 4) if len(rows) == 2 else (0, 0)) for r in got)


def test_merge_pieces_fit_together():
    draw = np.random.default_rng(1)
    a, b = (np.append(np.unique(draw.integers(1, 400, 90)), 400) for _ in range(2))
    whole = token_alignment.overlaps(a, b, piece=1000)
    for piece in (1, 2, 7, 64):
        assert all(np.array_equal(x, y) for x, y in zip(whole, token_alignment.overlaps(a, b, piece)))
