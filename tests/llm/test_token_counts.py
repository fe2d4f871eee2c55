"""Token counts against the tokenizer itself."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ringlake.llm.token_counts import PieceCounter, token_count


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_tokenizers(model):
    rng = random.Random(4)
    texts = ["", " ", "a  b", "<s> and </s> <unk> <0x41>", "\n\n x\t", "▁▁ a▁b", "漢字🙂\0x", "é" * 500, " " * 999, "ﬁ ½ x　y", "ab" * 9000,
             "many words " * 30_000]
    texts += ["".join(rng.choice("ab <>s/_▁é漢\n\t.0x41🙂") for _ in range(rng.randint(0, 300))) for _ in range(1500)]
    wanted = list(map(len, sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)))
    counter = PieceCounter(model)
    assert counter.count(texts) == wanted
    assert counter.count(texts[::-1]) == wanted[::-1]  # with counts of parts that are known by now


def test_odd_documents_are_counted(docs, no_docs, clashing, model):
    known = sentencepiece.SentencePieceProcessor(model_file=model)
    count = token_count(model)
    found = clashing.select("text", count("text").alias("n")).collect()
    assert len(found) == docs.count()
    assert all(r["n"] == len(known.encode(r["text"] or "")) for r in found)
    assert no_docs.select(count(F.col("text"))).count() == 0
