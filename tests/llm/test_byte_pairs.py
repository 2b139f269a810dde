"""The token automaton against merging by priority, and its codec against the tokenizer
library on odd texts that the tests make up."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from reelhouse.llm import byte_pairs

PIECES = ["a", "aa", "e", " ", "  ", "   ", "\n", "\n ", "the", "'s", "12", "...", "é", "日本", "😀", "ing", "<|endoftext|>", "\t", "\r\n", " "]


def merged(word, merges):
    """Tokens by merging the earliest pair of the list, leftmost first, until none is left."""
    word, order = list(word), {pair: place for place, pair in enumerate(merges)}
    while pairs := [(order[p], at) for at, p in enumerate(zip(word, word[1:])) if p in order]:
        _, at = min(pairs)
        word[at:at + 2] = [word[at] + word[at + 1]]
    return word


def test_automaton_equals_merging_by_priority():
    rng = random.Random(5)
    for _ in range(60):
        pieces, merges = list("abc"), []
        while len(merges) < 12:
            pair = rng.choice(pieces), rng.choice(pieces)
            # A list that training would give: the two parts stand side by side in some text.
            if "".join(pair) not in pieces and merged("".join(pair), merges) == list(pair):
                merges.append(pair)
                pieces.append("".join(pair))
        number = {piece: place for place, piece in enumerate(pieces)}
        automaton = byte_pairs.Automaton([p.encode() for p in pieces], [(number[a], number[b], number[a + b]) for a, b in merges])
        for _ in range(100):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))
            assert [pieces[t] for t in automaton.encode(word.encode())] == merged(word, merges), (merges, word)


def test_a_token_made_twice_is_refused():
    with pytest.raises(ValueError, match="two merges"):
        byte_pairs.Automaton([b"a", b"aa"], [(0, 0, 1), (0, 0, 1)])


def test_codec_equals_the_library(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    texts += [None, "", "", "x" * 30_000, "word " * 20_000, " a", "a ", "  a", "a \n", "\n  a"]
    tokenizer = Tokenizer.from_file(byte_pairs.byte_bpe())
    df = spark.createDataFrame([(i, t, "i") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, ids STRING")
    got = {r["doc_id"]: tuple(r)[1:] for r in byte_pairs.digest_tokens(df, byte_pairs.byte_bpe()).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        told = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), told))), text
    assert byte_pairs.digest_tokens(df.limit(0), byte_pairs.byte_bpe()).count() == 0
    encode, decode, _ = byte_pairs.byte_pair_codec(spark, byte_pairs.byte_bpe())
    parts = df.select("text", encode("text").alias("tokens")).select("text", "tokens", decode("tokens").alias("again")).collect()
    assert all(r["again"] == (r["text"] or "") for r in parts)
