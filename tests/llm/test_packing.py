import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from clickscore.llm.packing import OPEN_SEQUENCES, BestFit, WordEncoder, pack_documents, packed_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check(pieces, texts, capacity):
    tokenizer = Tokenizer.from_file(PATH)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    own, sequences = {}, {}
    for p in pieces:
        own.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
    assert own.keys() == ids.keys()
    for doc, parts in own.items():
        parts.sort(key=lambda p: p.piece)
        assert [p.start for p in parts] == list(range(0, len(ids[doc]), capacity))
        assert sum(p.length for p in parts) == len(ids[doc])
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
    return len(sequences), -(-sum(map(len, ids.values())) // capacity)


def test_sample_is_packed_tightly(spark, sf001, small_documents):
    made, least = check(packed_documents(spark, sf001).collect(), dict(zip(small_documents.doc_id, small_documents.text)), 2048)
    assert made <= 1.05 * least + 8


def test_odd_texts(docs_of):
    texts = dict(enumerate([None, "", "Á b c d", "it's <|endoftext|> x", "ab " * 50, "\t\n", "İstanbul ΣΑΣ", "a,b.c!? 12", "x\x1cy\x85z"]))
    check(pack_documents(docs_of([(i, t, "s") for i, t in texts.items()]), PATH, capacity=16).collect(), texts, 16)
    assert pack_documents(docs_of([]), PATH).count() == 0


def test_letters_that_come_apart_keep_their_ids():
    """Words learnt together have the ids of the whole text, also when lower case or normalising parts a mark from its letter."""
    words = ["İstanbul", "été,", "e\u0301te\u0301", "\u0958लम", "ΣΑΣ!", "plain", "Größe", "ñ", "don't", "naïve.", "東京", "ŉ", "İ!"]
    texts = [" ".join(words[i:] + words[:i]) for i in range(len(words))] + ["Étude İ", "été étude!"]
    whole = Tokenizer.from_file(PATH)
    ids = [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(PATH).encode(texts)]
    assert ids == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_are_encoded_together():
    encoder = WordEncoder(PATH)
    alone = []
    encoder._learn = alone.extend
    encoder._learn_letters(["été", "größe"], encoder.tokenizer)
    assert not alone and set(encoder.known) == {"été", "größe"}


def test_best_fit_keeps_to_its_bins():
    rng, packer, filled = random.Random(3), BestFit(100, 4), {}
    for _ in range(2000):
        n = rng.randint(1, 100)
        number, offset = packer.place(n)
        assert offset == filled.get(number, 0) and offset + n <= 100
        filled[number] = offset + n
        assert packer.open <= 4
    best = BestFit(10, 4)
    assert [best.place(n) for n in (5, 7, 3, 5, 10)] == [(0, 0), (1, 0), (1, 7), (0, 5), (2, 0)]


def test_packing_stays_tight_in_large_tasks():
    """Mostly short pieces and some full ones, many more than there are open sequences."""
    rng = random.Random(2)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1.3)) + 1) for _ in range(400_000)]
    packer = BestFit(2048, OPEN_SEQUENCES)
    for n in lengths:
        packer.place(n)
    assert packer.made <= 1.02 * sum(lengths) / 2048


def test_best_fit_is_chosen_and_the_fullest_closes():
    """Against a plain search through all open bins."""
    rng, packer, free = random.Random(3), BestFit(50, 6), {}
    for _ in range(3000):
        n = rng.randint(1, 50)
        fitting = [b for b in free if free[b] >= n]
        number, offset = packer.place(n)
        if fitting:
            assert free[number] == min(free[b] for b in fitting) and offset == 50 - free[number]
        else:
            assert number not in free and offset == 0
            if len(free) == 6:
                least = min(free.values())
                closed = [b for b in free if free[b] == least]
                del free[next(b for b in closed if b not in packer.bins.get(least, []))]
            free[number] = 50
        free[number] -= n
        if not free[number]:
            del free[number]
