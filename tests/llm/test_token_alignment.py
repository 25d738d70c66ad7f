import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from delaylens.llm import token_alignment as ta

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Made up for the test: scripts, marks and spaces that the tokenizers treat differently.
TEXTS = ["", None, " ", "a", "the delayed flight, the delayed flight", "  two  spaces \n\n x ", "<|endoftext|> <s> ▁ x",
         "日本語 テスト 🎉🎉", "no break ﬁ é é", "x" * 400, "1234 5678  9 it's we'll", "the the the delayed", "\x00 a",
         "Unaufhörlich verspätete Flüge", "the delayed flight, the delayed flight", "word " * 20_000]


def plain_alignment(text):
    """Tokens' numbers, groups and linked pairs of occurrences, found token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(os.path.join(folder, ta.BYTE_BPE_FILE))
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_BPE_FILE))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    a = byte_bpe.encode(" " + text, add_special_tokens=False)
    bytes_a = [bytes(byte_of[c] for c in t) for t in a.tokens]
    b = pieces.encode(text)
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, [], []
    ends = [list(accumulate(map(len, x))) for x in (bytes_a, bytes_b)]
    groups, pairs = [], []
    for end in sorted(set(ends[0]) & set(ends[1])):
        start = groups[-1][0] if groups else 0
        side = [[i for i, e in zip(ids, at) if start < e <= end] for ids, at in ((a.ids, ends[0]), (b, ends[1]))]
        groups.append((end, *side))
        pairs += [(x, y) for x in side[0] for y in side[1]]
    return len(a.ids), len(b), [(g, h) for _, g, h in groups], pairs


def test_alignment_and_counts_match_a_plain_search(spark):
    short = [t for t in TEXTS if len(t or "") < 1000]
    docs = spark.createDataFrame(list(enumerate(short)), "doc_id long, text string").withColumn("row", F.lit("kept"))
    aligned = ta.with_alignment(docs, ta.read_tokenizers()).select("doc_id", "row", "alignment.*")
    groups = {r["doc_id"]: r["groups"] for r in aligned.collect()}
    expected = [plain_alignment(t) if t else (0, 0, [], []) for t in short]
    holding = Counter(p for e in expected for p in set(e[3]))
    most = defaultdict(int)
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    # A small limit sends most pairs through the join.
    for limit in (ta.FREQUENT_PAIRS, 3):
        for r in ta.with_link_counts(spark, aligned, limit).collect():
            n_a, n_b, plain_groups, pairs = expected[r["doc_id"]]
            assert (r["n_a"], r["n_b"], r["n_groups"], r["row"]) == (n_a, n_b, len(plain_groups), "kept")
            assert groups[r["doc_id"]] == ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in plain_groups)
            assert r["links"].asDict() == {"n": len(pairs), "best": sum(holding[p] == most[p[0]] for p in pairs),
                                           "count_sum": sum(holding[p] for p in pairs)}


def test_long_texts_repeated_rows_and_empty_tables(spark, no_docs):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string")
    rows = ta.with_alignment(docs, ta.read_tokenizers()).select("doc_id", "alignment.*").collect()
    assert len(rows) == 2 * len(TEXTS)
    digests = defaultdict(set)
    for r in rows:
        digests[TEXTS[r["doc_id"]]].add(hashlib.sha256(r["groups"].encode()).hexdigest())
    assert all(len(d) == 1 for d in digests.values())
    assert next(r for r in rows if r["doc_id"] == len(TEXTS) - 1)["n_groups"] >= 20_000
    nothing = ta.with_alignment(no_docs, ta.read_tokenizers()).select("doc_id", "alignment.*")
    assert ta.with_link_counts(spark, nothing).count() == 0
