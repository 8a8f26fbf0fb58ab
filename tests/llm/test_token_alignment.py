"""Token alignment against a plain version that uses the tokenizers one text at a time."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docframe.llm import jobs, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog. " * 30), (2, None), (3, ""), (4, " "), (5, "a"), (6, "naïve façade — 東京 🙂🙂 ▁ x"),
    (7, "  two  blanks\n\n\tand tabs \r\n"), (8, "<|endoftext|> <s> </s> <unk> <0x41>"), (9, "x" * 5000), (10, "The quick brown fox"),
    (None, "no id"), (1, "The quick brown fox"), (11, "Donaudampfschifffahrt übermäßig 12345 3.14159 $$$"), (12, "la " * 3000), (13, " " * 3000 + "!"),
]


def plain(texts):
    """Ids cut into groups wherever both sides end at the same byte."""
    a_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    out = []
    for text in texts:
        groups = []
        if text:
            a, b = a_model.encode(" " + text, add_special_tokens=False), b_model.encode(text)
            spelt = (" " + text).encode()
            b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in zip(b, map(b_model.id_to_piece, b))]
            if b"".join(b_bytes) == spelt:
                table = token_alignment.byte_level(open(f"{FOLDER}/byte_bpe_50k.json", "rb").read()).tokens
                ends = [list(accumulate(map(len, x))) for x in ([table[i] for i in a.ids], b_bytes)]
                i = j = 0
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    k, l = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
                    groups.append((a.ids[i:k], b[j:l]))
                    i, j = k, l
        out.append(groups)
    return out


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_common_ends():
    rng = random.Random(1)
    for _ in range(300):
        last = rng.randint(1, 60)
        a, b = ([*sorted(rng.sample(range(1, last), rng.randint(0, last - 1))), last] for _ in "ab")
        runs = token_alignment.common_ends(np.array(a), np.array(b))
        assert [a[i + n] for i, _, length in runs for n in range(length)] == sorted(set(a) & set(b))
        assert all(a[i + n] == b[j + n] for i, j, length in runs for n in range(length))


def test_every_column_of_the_job(spark, tmp_path):
    rows = [(i, t, 7, "x") for i, t in TEXTS]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    groups = plain([t for _, t in TEXTS])
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    want = []
    for (doc_id, _), g in zip(TEXTS, groups):
        links = [(a[-1], b[-1]) for a, b in g]
        want.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                     sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(written(g).encode()).hexdigest() if g else ""))
    got = jobs.token_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert sum(not w[3] for w in want) < 6


def test_rare_pairs_are_counted_like_frequent_ones(spark):
    files = [open(f"{FOLDER}/{name}", "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    aligned = token_alignment.align(docs, *files)
    assert {r["groups"] for r in aligned.collect()} == set(map(written, plain([t for _, t in TEXTS])))
    by_bound = [sorted(map(str, token_alignment.with_link_counts(aligned, bound).collect())) for bound in (1_000_000, 20)]
    assert by_bound[0] == by_bound[1]
    assert token_alignment.with_link_counts(token_alignment.align(docs.where(F.lit(False)), *files)).count() == 0
