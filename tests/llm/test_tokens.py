"""Encodings and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from martsmith.llm import bpe, token_files
from tests.llm.texts import rows, table

ODD = ["<|endoftext|>x <|startoftext|> y", "aaaa aaaaaaa'll I'm ÀÉ Σας İ a b   12345 !!??", "tail  \n", "\u0000 漢字 🎉🎉", "a<|endoftext|"]


def _texts() -> dict[int, str | None]:
    return {i: t for i, t, _ in rows()} | {1000 + k: t for k, t in enumerate(ODD)}


def test_ids_and_decoded_texts_equal_the_library(spark):
    docs = table(spark, [(i, t, None) for i, t in _texts().items()])
    library = Tokenizer.from_file(bpe.word_tokenizer())
    encoded = bpe.encode_texts(docs, bpe.word_tokenizer())
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode_ids(encoded, bpe.word_tokenizer()).collect()}
    digests = {r["doc_id"]: r for r in bpe.encoding_digests(docs, bpe.word_tokenizer()).collect()}
    for i, text in _texts().items():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want
        assert decoded[i] == library.decode(want, skip_special_tokens=False)
        assert digests[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded[i].encode()).hexdigest()


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    docs = table(spark, [(i, t, None) for i, t in _texts().items()])
    files = token_files.write_tokens(docs, token_files.byte_tokenizer(), str(tmp_path / "out"))
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_summary(files).collect()}
    library, at = Tokenizer.from_file(token_files.byte_tokenizer()), 0
    for i, text in sorted(_texts().items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_new_words_reach_the_library_many_at_once():
    with open(token_files.byte_tokenizer(), encoding="utf-8") as f:
        encoder = token_files.LibraryEncoder(f.read())
    library, sizes = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"w{k}'s\n" * (k % 3) + f"é{k}" for k in range(3000)) + " <|endoftext|> \n"
    (_, ids, _), = encoder(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(sizes) < 100


def test_damaged_frames_are_noticed_and_others_stay_readable(tmp_path):
    path = str(tmp_path / "a.tokens.zst")
    writer = token_files.TokenFileWriter(path)
    for k in range(3):
        writer.add(k if k else None, np.arange(1000) * (k + 1))
    writer.close()
    raw = bytearray((tmp_path / "a.tokens.zst").read_bytes())
    raw[int(token_files.TokenFile(path).at[1]) + 40] ^= 1  # deliberately damaged for the test
    (tmp_path / "a.tokens.zst").write_bytes(raw)
    file = token_files.TokenFile(path)
    assert file[2].tolist() == (np.arange(1000) * 3).tolist()
    with pytest.raises(zstandard.ZstdError):
        file[1]
