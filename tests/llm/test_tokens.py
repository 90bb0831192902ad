"""Token counts, encoding and decoding against the tokenizers library. Texts are made up."""

from __future__ import annotations

import gc
import hashlib
import random

from tokenizers import Tokenizer

from counterflow.llm.bpe import PrefixEncoder, encode_texts, encoding_digests
from counterflow.llm.pieces import Memo, read_definition
from counterflow.llm.token_counts import token_counts

PARTS = [" ", "  ", "\n", " \n ", "\t", "\x1c", "\x85", "a", "b", "the", "'s", "'ll", "'", "1", "²", "é", "中", "😀", "\u0558",
         "\U0001f9ff", "<|endoftext|>", "!", "..", "Ⅷ", "\u1c89", "\xa0", "\x00", "supercalifragilistic"]
SCHEMA = "doc_id long, text string, id long, n_tokens string"


def rows():
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 15))) for _ in range(400)]
    texts += [None, "", "word " * 30_000, "x" * 20_000, "same", "same"]
    return [(i, text, 7, "clash") for i, text in enumerate(texts)] + [(None, "no id", 7, None), (5, texts[5], 7, "clash")]


def test_counts_ids_and_decoded_texts(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    documents = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    expected = sorted((str(i), len((t or "").encode()), library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows())
    counts = sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents, tokenizer_path).collect())
    assert counts == sorted((i, n, len(ids), len(ids) > 1024) for i, n, ids in expected)
    encoded = encode_texts(documents, tokenizer_path).collect()
    assert sorted((str(r.doc_id), list(r.ids)) for r in encoded) == sorted((i, ids) for i, _, ids in expected)
    assert sorted(r.decoded for r in encoded) == sorted(t or "" for _, t, *_ in rows())
    digests = {r.doc_id: r for r in encoding_digests(documents, tokenizer_path).collect()}
    ids = library.encode("same", add_special_tokens=False).ids
    assert digests[404].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert digests[400].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark, tokenizer_path):
    documents = spark.createDataFrame([], SCHEMA)
    assert token_counts(documents, tokenizer_path).count() == encode_texts(documents, tokenizer_path).count() == 0


def test_decoding_any_ids(tokenizer_path):
    library, own = Tokenizer.from_file(tokenizer_path), PrefixEncoder(read_definition(tokenizer_path))
    pick = random.Random(2)
    for _ in range(200):
        ids = [pick.randrange(50_257) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tokens_side_by_side(tokenizer_path):
    """Undoing merges tells the same as merging the characters anew."""
    own = PrefixEncoder(read_definition(tokenizer_path))
    pick, short = random.Random(3), [i for i, token in own.tokens.items() if len(token) <= 3]
    pairs = [tuple(pick.choices(short, k=2)) for _ in range(3_000)] + [(i, i) for i in short[:1_000]]
    anew = [own.merged(list(own.tokens[a] + own.tokens[b])) == [own.tokens[a], own.tokens[b]] for a, b in pairs]
    assert own.halves and [own.fits[pair] for pair in pairs] == anew and 0 < sum(anew) < len(anew)


def test_token_made_by_two_merges():
    """Made-up merges: "abc" comes from two pairs, so no single tree tells how it was made."""
    vocab = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    merges = [("a", "b"), ("b", "c"), ("ab", "c"), ("a", "bc")]
    assert PrefixEncoder._merge_tree(merges, vocab) == ({}, {})
    assert PrefixEncoder._merge_tree(merges[:3], vocab) == ({(0, 1): 0, (1, 2): 1, (3, 2): 2}, {3: (0, 0, 1), 4: (1, 1, 2), 5: (2, 3, 2)})


def test_remembered_pieces_are_left_alone_by_the_collector(tokenizer_path):
    own = PrefixEncoder(read_definition(tokenizer_path))
    own.encode("some made-up words, remembered")
    for _ in range(2):  # inner tuples are let go first, then those that hold them
        gc.collect()
    assert own.of_piece and not any(map(gc.is_tracked, own.of_piece.values()))


def test_memo_stays_bounded():
    memo = Memo(len, limit=10)
    assert [memo["x" * (i % 35)] for i in range(200)] == [i % 35 for i in range(200)]
    assert len(memo) <= 10 and len(memo.older) <= 10
