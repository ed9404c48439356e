import hashlib
import math
import os
from collections import Counter
from itertools import product

import numpy as np
import pytest

from clickscore.llm.lattice import PieceLattice
from clickscore.llm.likelihood import score_documents
from clickscore.llm.piece_sampling import decode, decoded_texts, document_pieces, encode, ranked_lattice, sampled_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def plain_segmentations(word, pieces):
    for cuts in product([0, 1], repeat=len(word) - 1):
        parts, start = [], 0
        for i, cut in enumerate([*cuts, 1], 1):
            if cut:
                parts.append(word[start:i])
                start = i
        if all(p in pieces for p in parts):
            yield [pieces[p][0] for p in parts], math.exp(sum(pieces[p][1] for p in parts))


def test_lattice_against_all_segmentations():
    pieces = {p: (i, math.log((i + 1) / 60)) for i, p in enumerate(["a", "b", "ab", "ba", "aba", "bb", "abab"])}
    lattice = PieceLattice(pieces, 100, -9.0)
    words = ["a", "abab", "abbaba", "bbbb"]
    cuts = lattice.of(words)
    for number, word in enumerate(words):
        options = list(plain_segmentations(word, pieces))
        total = sum(p for _, p in options)
        assert cuts.log_marginals[number] == pytest.approx(math.log(total))
        entry, symbol = cuts.sample(np.full(40_000, number), np.arange(40_000, dtype=np.uint64))
        drawn = Counter(tuple(s) for s in map(np.ndarray.tolist, np.split(symbol, entry.searchsorted(np.arange(1, 40_000)))))
        assert set(drawn) <= {tuple(ids) for ids, _ in options}
        for ids, p in options:
            assert drawn[tuple(ids)] / 40_000 == pytest.approx(p / total, abs=0.01)
    odd = lattice.of(["é", "aé"])
    assert odd.log_marginals[0] == -18.0
    entry, ids = lattice.spelled(*odd.sample(np.array([1, 0]), np.array([3, 4], np.uint64)))
    assert entry.tolist() == [0, 0, 0, 1, 1] and ids.tolist() == [0, 100 + 0xC3, 100 + 0xA9, 100 + 0xC3, 100 + 0xA9]


def test_decoding_is_lossless(small_documents, docs_of):
    texts = ["", " ", "  a  b\n\n c ", "▁x ▁", "\t\r\x00\u2028", "日本語😀 é e\u0301", "<s> </s> <0x41>", "x" * 500, *small_documents.text[:60]]
    lattice = ranked_lattice(PATH)
    together = encode(texts, ["7"] * len(texts), lattice)
    for text, ids in zip(texts, together):
        assert decode(ids.tolist(), PATH) == text
        assert encode([text], ["7"], lattice)[0].tolist() == ids.tolist()  # whatever it is encoded with
    docs = docs_of([(i, t.replace("\x00", ""), "s") for i, t in enumerate(texts)] + [(None, None, None)])
    first, again = (sorted(map(tuple, sampled_pieces(docs, PATH).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == len(texts) + 1
    drawn = encode(["internationalization of words"] * 100, [str(k) for k in range(100)], lattice)
    assert len({tuple(ids.tolist()) for ids in drawn}) > 5


def test_tables_of_ids_are_decoded(spark, sf001, small_documents, docs_of):
    texts = {1: "  a  b\n\n c ", 2: "日本語😀 é", 3: "", 4: "▁x <s>"}
    encoded = sampled_pieces(docs_of([(i, t, "s") for i, t in texts.items()]), PATH)
    assert {r.doc_id: r.text for r in decoded_texts(encoded, PATH).collect()} == texts
    assert decoded_texts(encoded.selectExpr("doc_id", "CAST(NULL AS array<int>) AS piece_ids"), PATH).where("text IS NULL").count() == 4
    found = {r.doc_id: r.text_sha256 for r in document_pieces(spark, sf001).collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in zip(small_documents.doc_id, small_documents.text)}


def test_scores(docs_of):
    import zlib

    rows = [(i, f"Alpha beta {'gamma' if i % 3 else 'delta'} word{i}", "s") for i in range(40)]
    rows += [(41, None, "s"), (42, "\n", "s"), (1, rows[1][1], "s"), (None, "beta", "s")]
    held = lambda i: zlib.crc32(str(i).encode() if i is not None else b"") % 10 == 0
    counts, ends = {}, 0
    for i, text, _ in rows:
        if not held(i):
            ends += 1
            for w in (text or "").lower().split():
                counts[w] = counts.get(w, 0) + 1
    size, distinct = sum(counts.values()) + ends, len(counts) + 1
    share = lambda c: math.log10((c + 0.1) / (size + 0.1 * (distinct + 1)))
    for frequent in (3, 1000):
        out = score_documents(docs_of(rows), PATH, frequent=frequent).collect()
        assert sorted(str(r.doc_id) for r in out) == sorted(str(i) for i, _, _ in rows)
        for r in out:
            words = next(t for i, t, _ in rows if i == r.doc_id) or ""
            own = [counts.get(w, 0) for w in words.lower().split()]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own) + 1, sum(c > 0 for c in own) + 1, size)
            assert r.base_score == pytest.approx(share(ends) + sum(map(share, own)))
            assert -400 < r.score < 0
    assert score_documents(docs_of([]), PATH).count() == 0
