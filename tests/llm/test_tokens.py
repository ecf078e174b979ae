"""Huffman codes and token files: exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm import tokens
from reviewlens.llm.huffman import STRIDE, Codebook, code_lengths


@pytest.mark.parametrize("n", [0, 1, 2, STRIDE - 1, STRIDE, STRIDE + 1, 5000])
def test_codes_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 3000).astype(np.uint16)
    book = Codebook.of(code_lengths(np.bincount(ids, minlength=2), 13))
    data, checkpoints = book.encode(ids)
    assert (book.decode(data, checkpoints, n) == ids).all()


def test_lengths_are_best_and_limited():
    fibonacci = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    assert code_lengths(fibonacci).tolist() == [0, 8, 8, 7, 6, 5, 4, 3, 2, 1]
    limited = code_lengths(fibonacci, 4)
    assert limited.max() == 4 and sum(2.0 ** -limited[limited > 0].astype(float)) == 1.0


def test_words_learned_together_keep_their_ids(monkeypatch):
    """Words of all kinds, cut apart by offsets, also when the words held are forgotten now and then."""
    from pathlib import Path

    monkeypatch.setattr(tokens, "CACHED_BYTES", 3000)
    known = tokens._Ids(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(), "<u4")
    words = ["the", "cat's", "12,5", "\U0001f600\U0001f601", "e\u0301", "é", "a\nb", "x\t\t", "日本語", "\x00", "<|endoftext|>", "...", "\xa0", "end\n"]
    for shift in range(len(words)):
        order = words[shift:] + words[:shift] + [f"w{shift}"] * 2
        assert known.of(order) == b"".join(known.encode(" " + w) for w in order)


def test_each_different_word_of_many_texts_is_looked_up_once():
    """Texts that share their words cost one look-up of each word, and keep their ids."""
    from pathlib import Path

    class Counted(tokens._Ids):
        asked = 0

        def each(self, words):
            self.asked += len(words)
            return super().each(words)

    known = Counted(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(), "<u2")
    texts = ["the cat sat", "cat the cat", "", " the", "a  b", "sat\u2003 cat", "end \u2003x", "é cat's sat\n"] * 50
    got = list(tokens._encode_texts(known, pa.array(texts), True, b"\x02\x00"))
    assert got == [known.encode(t) + b"\x02\x00" for t in texts]
    assert known.asked <= 10


def test_files_give_back_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["It's  two spaces", "a \n b\n c", "end ", " start", None, "", "é😀 x  y", "the cat the cat's 12,5", "x" * 5000,
             "tab\t tab", "the cat the cat's 12,5", "a<|endoftext|> b <|endoftext|>c", " ", "\n\n the"] * 3
    rows = [(1000 - i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    folder = tokens.new_folder(spark)
    tokens.write(spark.createDataFrame(rows, "doc_id long, text string, part string"), folder, path, 2)
    got = tokens.read(spark, folder).toPandas().sort_values("start")
    expected = sorted(((-1 if d is None else d, t or "") for d, t, _ in rows), key=lambda r: (r[0], r[1].encode()))
    at = 0
    for (doc_id, text), row in zip(expected, got.itertuples(), strict=True):
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids) == (at, len(ids), ids.tobytes())
        assert doc_id == (-1 if row.doc_id != row.doc_id else row.doc_id)
        at += len(ids)
    sums = tokens.checksums(tokens.read(spark, folder)).toPandas()
    assert sorted(sums.ids_crc32) == sorted(zlib.crc32(x) for x in got.ids)
    empty = tokens.new_folder(spark)
    tokens.write(spark.createDataFrame([], "doc_id long, text string"), empty, path, 2)
    assert tokens.read(spark, empty).count() == 0
