import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landwise.llm import token_files
from landwise.session import shared_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    dice = random.Random(9)
    atoms = ["the", "The", " ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\u0085", ".", ",", "...", "'s", "'", "it's",
             "é", "à", "日本", "😀", "123", "4.5", "(a)", "<|endoftext|>", "<|endof", "text|>", "\x00", "\x1c", "_", "word", "É", "-", "́", "!?", "ß."]
    return [None, "", " ", "word", *("".join(dice.choices(atoms, k=dice.choice([2, 5, 40]))) for _ in range(3000))]


@pytest.mark.parametrize("special_tokens", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, special_tokens):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read(), special_tokens)
    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    whole.encode_special_tokens = not special_tokens
    for _ in range(2):
        ids, at = encoder.encode(pa.array(texts()))
        for t, a, b in zip(texts(), at[:-1], at[1:], strict=True):
            assert ids[a:b].tolist() == whole.encode(t or "", add_special_tokens=False).ids, repr(t)


@pytest.mark.parametrize("top", [2, 300, 70_000, 1 << 32])
def test_packing_round_trip(top):
    for n in (0, 1, 3, 4, 1001):
        values = np.random.default_rng(n).integers(0, top, n, dtype=np.uint32)
        control, data = token_files.pack(values)
        assert unpacked(control, data, n) == values.tolist() and len(control) == -(-n // 4)


def unpacked(control, data, n):
    return token_files.unpack(control, data, n).tolist()


def test_dataset_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = [(7 * i % 3203, t, i) for i, t in enumerate(texts())] + [(5000, "a long text. " * 50_000, 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(5)
    out = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(docs, out, path, end_id=2)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, out).collect()}
    whole, start = Tokenizer.from_file(path), 0
    assert len(got) == len(rows)
    for i, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (got[i].start, got[i].n_tokens, zlib.crc32(got[i].tokens)) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_empty_table(spark):
    out = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), out,
                             os.path.join(FOLDER, "byte_bpe_50k.json"), end_id=2)
    assert token_files.read_tokens(spark, out).collect() == []
