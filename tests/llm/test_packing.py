"""Packing and token shards against the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack_documents, packing_plan
from quarry.llm.token_shards import training_slots, write_token_shards
from quarry.llm.tokens import WordEncoder, tokenizer_json

TEXTS = ["", None, "Two words.", "Two words.", "It's 3.5, a..b ,x. É. İstanbul, Σας. ΟΔΟΣ a\x1cb", "long text, " * 900, "é" * 3000]


def direct_ids(text):
    model = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    return [*model.encode(text or "", add_special_tokens=False).ids, 0]


def test_every_piece_has_its_ids_and_its_place(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "x")], "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, capacity=128, keep_ids=True).collect()
    texts, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        ids = np.frombuffer(r.ids, "<u4")
        assert r.length == len(ids) <= 128 and r.ids_crc32 == zlib.crc32(r.ids) and r.start == len(texts[r.doc_id])
        texts[r.doc_id] += ids.tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert texts == {**{i: direct_ids(t) for i, t in enumerate(TEXTS)}, None: direct_ids("x")}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 128


def test_a_word_is_encoded_once_however_it_is_written():
    texts = ["Word word&&& WORD.\nword", "word!?", "It's _word_ a.b, <|endoftext|> \"Word\". e\u0301. 3.5% x_! ..."]
    encoder = WordEncoder(tokenizer_json(), "<u4")
    found = encoder.encode(texts[:2])
    assert set(encoder.known) - {""} == {"word", "&&&", ".", "!?"}
    model = Tokenizer.from_str(tokenizer_json())
    model.encode_special_tokens = True
    for text, ids in zip(texts, found + encoder.encode(texts[2:]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def best_fit_sequences(counts, capacity):
    """Sequences that best fit needs when it places one item at a time, longest first."""
    gaps = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            tightest = min((g for g in gaps if g >= length), default=None)
            if tightest is not None:
                gaps.remove(tightest)
            gaps.append((capacity if tightest is None else tightest) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_each_item_once_without_waste(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 100): draw.randint(1, 40) for _ in range(30)}
    used, numbers = defaultdict(list), defaultdict(list)
    for length, first, items, per, sequence, offset in packing_plan(counts, 100).tolist():
        for i in range(items):
            used[sequence + i // per].append((offset + i % per * length, length))
            numbers[length].append(first + i)
    assert {n: sorted(x) for n, x in numbers.items()} == {n: list(range(c)) for n, c in counts.items()}
    for own in used.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 100
    assert len(used) <= best_fit_sequences(counts, 100)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(total):
    slots = training_slots(np.arange(total), total, 5)
    assert sorted(slots) == list(range(total))
    assert total < 100 or (slots != training_slots(np.arange(total), total, 6)).mean() > 0.9


def test_shards_hold_every_token_once(spark, scratch_dir):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(2)
    rows = write_token_shards(docs, f"file:{scratch_dir}/shards", tokens=64, shard_sequences=10).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    found = []
    for r in rows:
        data = Path(scratch_dir, "shards", f"shard-{r.shard:08d}.bin").read_bytes()[r.byte_offset:r.byte_offset + 128]
        assert r.shard == r.slot // 10 and zlib.crc32(data) == r.ids_crc32
        found += np.frombuffer(data, "<u2").tolist()
    assert sorted(x for x in found if x) == sorted(x for t in TEXTS for x in direct_ids(t) if x)
