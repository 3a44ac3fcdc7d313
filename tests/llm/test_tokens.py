"""Aligned and packed tokens against brute force, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import alignment, encodings, packing

SIGNS = "aZ09 \t\n\r\x0b\x1c 　é日本👍🏽'sＬ½́▁٣"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    r = random.Random(4)
    words = ["the", "singing", "of", "alignment", "Straße", "12,345", "ﬁne"]
    odd = [None, "", "x", " ", "a ▁b", "a<|endoftext|> b", "ab" * 3000, " " * 30_000]
    return odd + ["".join(r.choices(SIGNS, k=50)) for _ in range(40)] + [" ".join(r.choices(words, k=k)) for k in (5, 900, 3000)] * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Every text under its place as id, one row twice, and columns named like results."""
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id int, text string, block string, length int")


def test_alignment_equals_brute_force(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    visible = {c for c in range(256) if chr(c).isprintable() and not chr(c).isspace()}
    hidden = {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in visible)}

    def bytes_of(piece: str) -> bytes:
        return bytes.fromhex(piece[3:5]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    rows, linked = {}, {}
    for i, t in enumerate(texts):
        ours = [(k, bytes(hidden.get(c, ord(c)) for c in a.id_to_token(k))) for k in (a.encode(" " + t).ids if t else [])]
        theirs = [(k, bytes_of(b.id_to_piece(k))) for k in (b.encode(t) if t else [])]
        if not t or b"".join(x for _, x in theirs) != (" " + t).encode():
            rows[i], linked[i] = (0, 0, 0, 0, ""), []
            continue
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (ours, theirs)]
        groups, links, k, m, k0, m0 = [], [], 0, 0, 0, 0
        while k < len(ours):
            links.append((ours[k][0], theirs[m][0]))
            x, y = ends[0][k], ends[1][m]
            k, m = k + (x <= y), m + (y <= x)
            if x == y:
                groups.append("|".join(",".join(str(q) for q, _ in side) for side in (ours[k0:k], theirs[m0:m])))
                k0, m0 = k, m
        rows[i], linked[i] = (len(ours), len(theirs), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest()), links
    counts = Counter(x for i in [*linked, len(texts) - 1] for x in linked[i])
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    got = alignment.align_tokens(docs.repartition(3), byte_file, piece_file).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == rows[r.doc_id], texts[r.doc_id]
        assert r.count_sum == sum(counts[x] for x in linked[r.doc_id])
        assert r.n_best == sum(counts[x] == best[x[1]] for x in linked[r.doc_id])
    assert alignment.align_tokens(docs.limit(0), byte_file, piece_file).count() == 0


def test_memory_of_alignment_does_not_grow_with_the_block():
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = encodings.byte_encoding(encodings.read_file(a), special=False), encodings.piece_encoding(encodings.read_file(b))
    names = alignment.Names(len(a.texts), "|"), alignment.Names(len(b.texts), ";")
    text = "12,345 words of singing aligned " * 64
    block = [text] * (alignment.BLOCK_BYTES // len(text))
    tracemalloc.start()
    try:
        rows, _, uses, place = alignment.align(block, a, b, *names)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rows) == len(block) and uses.sum() == len(place) == sum(r[3] for r in rows)
    assert peak < 20 * alignment.BLOCK_BYTES


def test_packed_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = packing.pack_documents(docs.repartition(2), path).collect()
    pieces, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        steps[r.step].add((r.sequence_id, r.sequence_length))
    for i, t in enumerate(texts):
        ids, copies = [*library.encode(t or "", add_special_tokens=False).ids, 1], 1 + (i == len(texts) - 1)
        assert sum(r.length for r in pieces[i]) == len(ids) * copies
        for r in pieces[i]:
            assert r.doc_tokens == len(ids) and r.ids_crc32 == crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        covered = Counter(k for r in pieces[i] for k in range(r.start, r.start + r.length))
        assert set(covered.values()) == {copies}
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        length = sum(r.length for r in parts)
        assert length <= 2048 and length & (length - 1) == 0 and {r.sequence_length for r in parts} == {length}
    assert all(len({n for _, n in s}) == 1 and sum(n for _, n in s) <= 1 << 15 for s in steps.values())
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_long_gaps_are_filled_from_shorter_documents():
    lengths = [1500, 548, 700, 324, 200, 56]
    assert sorted(sorted(n for _, _, n in s) for s in packing.pack(lengths, 2048)) == [[56, 200], [324, 700], [548, 1500]]
