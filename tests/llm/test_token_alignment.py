"""Alignment equals a plain walk over both token sequences and all their pairs."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from sightline.llm.token_alignment import BYTE_VOCABULARY, COUNTED, PIECE_MODEL, aligned_documents, aligned_tokens, read_tokenizers


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
    a.encode_special_tokens = True
    return a, ByteLevel(), SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))


def piece_bytes(piece):
    return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()


def groups_of(text, libraries):
    """The groups of a text as pairs of id lists; none where the sides differ."""
    a, _, b = libraries
    encoded = a.encode(" " + text, add_special_tokens=False)
    ids_b = b.encode(text)
    ends, at = [], 0
    plain = (" " + text).encode()
    # sizes of byte-level tokens: every character stands for a byte
    for token in encoded.tokens:
        at += len(token)
        ends.append(at)
    ends_b, spelled = [], b""
    for i in ids_b:
        spelled += piece_bytes(b.id_to_piece(i))
        ends_b.append(len(spelled))
    if not text or spelled != plain or at != len(plain):
        return []
    groups, start_a, start_b = [], 0, 0
    for end in sorted({*ends} & {*ends_b}):
        stop_a, stop_b = ends.index(end) + 1, ends_b.index(end) + 1
        groups.append((encoded.ids[start_a:stop_a], ids_b[start_b:stop_b]))
        start_a, start_b = stop_a, stop_b
    return groups


def expected(texts, libraries):
    grouped = [groups_of(text or "", libraries) for text in texts]
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in grouped]
    held = Counter(pair for one in links for pair in set(one))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    rows = []
    for groups, mine in zip(grouped, links, strict=True):
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        counts = [sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(mine)]
        rows.append((*counts, sum(held[p] == most[p[0]] for p in mine), sum(held[p] for p in mine), sha256(spelled.encode()).hexdigest() if spelled else ""))
    return rows


def test_odd_and_random_texts(spark, libraries, monkeypatch):
    rng = random.Random(3)
    signs = ["a", "the", "er", " ", "  ", "\n", "\t", "'s", "!", "==", "0", "23", "é", "😀", "한국", "▁", "<|endoftext|>", "<s>", "<0x41>", "\x00", "ing", "при", "ﬁ", "Straße"]
    texts = [None, "", " ", "word", "word", "a" * 700, "-" * 901, " " * 300 + "x", "tail \n", "<|endoftext|>"]
    texts += ["".join(rng.choices(signs if n % 2 else signs[:8], k=rng.randrange(40))) for n in range(600)]
    docs = spark.createDataFrame([(k if k % 9 else None, k, t, "x") for k, t in enumerate(texts)], "doc_id long, place long, text string, chunk string").repartition(3)
    rows = sorted(aligned_tokens(docs, *read_tokenizers()).collect(), key=lambda r: r.document.place)
    assert [(*[r[c] for c in COUNTED], r.groups_sha256) for r in rows] == expected(texts, libraries)
    assert aligned_tokens(docs.limit(0), *read_tokenizers()).collect() == []


def test_whole_corpus(spark, data_dir, libraries):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    rows = sorted(aligned_documents(spark, folder).collect())
    assert rows == [(d.doc_id, *e) for d, e in zip(docs, expected([d.text for d in docs], libraries), strict=True)]
