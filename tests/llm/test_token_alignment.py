"""Token alignment against one computed byte by byte for whole texts."""

import hashlib
import os
from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from quarry.llm.token_alignment import align_tokens, byte_alphabet

TEXTS = [None, "", " ", "plain words, plain words", "a  b\n\n c \t d\r\n", "naïve café 北京 😀①   x　 y", "if (x) {\r\n\treturn;\r\n}  ",
         "a ▁ mark", "<|endoftext|> </s> <0x0A>", "===== ------- ....", "\n starts low", "nul\x00byte\x1c x", "plain words", "1234567 12 ①②③④", "x" * 5000, "the end " * 3000]


def plain_groups(text, a, b, alphabet):
    if not text:
        return []
    whole = f" {text}".encode()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    a_bytes = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_ids = b.encode(text)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return []
    ends = []
    for tokens in (a_bytes, b_bytes):
        own, at = [], 0
        for t in tokens:
            at += len(t)
            own.append(at)
        ends.append(own)
    groups = []
    for cut in sorted(set(ends[0]) & set(ends[1])):
        start = groups[-1][0] if groups else 0
        groups.append((cut, *[[i for i, e in zip(ids, own, strict=True) if start < e <= cut] for ids, own in zip((a_ids, b_ids), ends, strict=True)]))
    return [g[1:] for g in groups]


def test_equals_whole_texts_aligned_byte_by_byte(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(str(Path(folder, "byte_bpe_50k.json")))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=str(Path(folder, "piece_bpe_32k.model")))
    groups = [plain_groups(t, a, b, byte_alphabet()) for t in TEXTS]
    assert isinstance(a.decoder, decoders.ByteLevel) and not groups[7] and groups[8]
    links = [Counter((x, y) for p, q in g for x in p for y in q) for g in groups]
    count = Counter(pair for own in links for pair in own)
    highest = {}
    for (x, _), n in count.items():
        highest[x] = max(highest.get(x, 0), n)
    expected = []
    for i, (g, own) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in g)
        expected.append((i, sum(len(p) for p, _ in g), sum(len(q) for _, q in g), len(g), own.total(),
                         sum(n for pair, n in own.items() if count[pair] == highest[pair[0]]), sum(n * count[pair] for pair, n in own.items()),
                         hashlib.sha256(written.encode()).hexdigest() if g else ""))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int").repartition(3)
    assert sorted(map(tuple, align_tokens(docs).collect())) == expected


def test_no_documents_and_no_words(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row, = align_tokens(spark.createDataFrame([("a", None)], "doc_id string, text string")).collect()
    assert tuple(row) == ("a", 0, 0, 0, 0, 0, 0, "")
