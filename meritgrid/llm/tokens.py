"""Encoding and decoding of whole texts with a public BPE vocabulary.

``Codec`` gives the ids that the tokenizers library gives for the whole text,
much faster: a text is cut where the vocabulary's split pattern always cuts
(at a single blank between two words), each distinct piece is encoded once by
the library, and its ids are kept.

Long texts are encoded by tree concatenation: both halves by themselves, in
parallel tasks, then growing windows around the join until the window's tokens
agree with the halves on both sides.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct pieces whose ids a worker keeps, by default; beyond that it starts anew.
KEEP_PIECES = 600_000
#: Tokens on which a window and a half must agree at each side of a join.
AGREE = 4
#: How byte-level vocabularies split a text unless their file states a pattern.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BETWEEN_WORDS = regex.compile(r"(?<=\S)(?= \S)")
#: Byte-level vocabularies write visible bytes as themselves and the others, in order, from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BLANK = chr(_BYTE_CHARS[0x20])


class Codec(dict):
    """One vocabulary file. As a dict, the ids of each piece seen so far, as it reads after a blank."""

    def __init__(self, path: str, keep: int = KEEP_PIECES):
        super().__init__()
        self._keep = keep
        self._bare: dict[str, bytes] = {}
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.tokens = np.array([self.library.id_to_token(i) or "" for i in range(size)], object)
        self._special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self._mark = os.path.commonprefix(self._special)  # a text without it holds none of them
        self._model, self._normalizer = self.library.model, self.library.normalizer
        steps = json.loads(self.library.to_str())["pre_tokenizer"].get("pretokenizers", [{}])
        split = steps[0].get("pattern", {}).get("Regex", BYTE_LEVEL_SPLIT)
        self._split = regex.compile(split)
        # Then letters stay together, and a mark after them stands alone.
        self._letters_whole = split == BYTE_LEVEL_SPLIT and self._normalizer is None and bool(self._mark) and not self._mark[0].isalpha()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise KeyError(piece)  # what stands next to white space depends on what follows
        if self._letters_whole and piece[-1] in ".,:;!?" and piece[:-1].isalpha():
            return self[piece[:-1]] + self._word(piece[-1])  # not kept: the word alone serves all marks
        if len(self) > self._keep:
            self.clear()
        ids = self[piece] = self._word(" " + piece) if self._letters_whole and piece.isalpha() else self._ids(" " + piece)
        return ids

    def _ids(self, text: str) -> bytes:
        if self._mark in text and any(t in text for t in self._special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        words = self._split.findall(text)
        if len(words) != 1:
            return b"".join([self[w[1:]] if w[0] == " " != w and not (w[1].isspace() or w[-1].isspace()) else self._word(w) for w in words])
        return self._word(words[0])

    def _word(self, word: str) -> bytes:
        """The ids of what the split pattern leaves whole."""
        ids = self._bare.get(word)
        if ids is None:
            if word.isascii() and word[1:].isalnum():
                written = word.replace(" ", _BLANK)
            else:
                written = word.encode().decode("latin-1").translate(_BYTE_CHARS)
            found = [t.id for t in self._model.tokenize(written)]
            ids = struct.pack(f"<{len(found)}I", *found)
            if word[0] != " ":
                if len(self._bare) > self._keep // 4:
                    self._bare.clear()
                self._bare[word] = ids
        return ids

    def encode_bytes(self, text: str) -> bytes:
        """The ids of one text, as the library gives them for the whole text, as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace() or not first:
                raise KeyError(first)
            return b"".join([self._ids(first), *map(self.__getitem__, rest)])
        except KeyError:
            return b"".join(map(self._ids, _BETWEEN_WORDS.split(text)))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included."""
        if self.library.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.library.decode(ids.tolist(), skip_special_tokens=False)

    def join(self, left: str, a: np.ndarray, right: str, b: np.ndarray, window: int = 64) -> np.ndarray:
        """The ids of ``left + right``, from the ids ``a`` and ``b`` of the two halves."""
        while window < max(len(left), len(right)):
            before, after = left[-window:], right[:window]
            both, x, y = self.encode(before + after), self.encode(before), self.encode(after)
            head, kept_a = _common(both, x), _common(x[::-1], a[::-1])
            tail, kept_b = _common(both[::-1], y[::-1]), _common(y, b)
            # The window's own first tokens may be cut; where it has fallen in step with the half, the half's tokens hold.
            if head + kept_a >= len(x) + AGREE and tail + kept_b >= len(y) + AGREE and head + tail <= len(both):
                return np.concatenate([a[: len(a) - (len(x) - head)], both[head : len(both) - tail], b[len(y) - tail :]])
            window *= 2
        return self.encode(left + right)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common beginning."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


@lru_cache(maxsize=4)
def codec(path: str, keep: int = KEEP_PIECES) -> Codec:
    """The vocabulary of a file, loaded once per process."""
    return Codec(path, keep)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str, decode: bool = False, piece_chars: int = 1 << 15) -> DataFrame:
    """Encode the whole ``text`` of every document: doc_id, ids (little-endian unsigned 32-bit integers).

    With ``decode``, a third column ``decoded`` holds the text that the ids give.
    A text longer than ``piece_chars`` is cut into pieces that separate tasks
    encode and that are joined pairwise, level by level. A null text counts as
    empty. The result has one row per input row; rows that repeat a doc_id are
    encoded each by itself.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, ids binary" + ", decoded string" * decode

    def short(batches):
        own = codec(path)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                ids = [own.encode(t.as_py() or "") for t in part.column(1)]
                columns = {"doc_id": part.column(0), "ids": pa.array([i.tobytes() for i in ids], pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(own.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    def pieces(batches):
        own = codec(path)
        for batch in batches:
            ids = [own.encode(t.as_py()).tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        own, rows = codec(path), rows.sort_values("piece")
        level = [(t, np.frombuffer(i, "<u4")) for t, i in zip(rows["text"], rows["ids"])]
        while len(level) > 1:
            pairs = [(a[0] + b[0], own.join(*a, *b)) for a, b in zip(level[::2], level[1::2])]
            level = pairs + level[len(level) - len(level) % 2 :]
        ids = level[0][1]
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1], "ids": [ids.tobytes()]} | ({"decoded": [own.decode(ids)]} if decode else {}))

    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    whole = docs.where(~is_long).select("doc_id", "text").mapInArrow(short, result)
    starts = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(piece_chars)))
    cut = docs.where(is_long).select("doc_id", "text", F.monotonically_increasing_id().alias("row")).select("doc_id", "row", starts.alias("piece"), "text")
    cut = cut.select("doc_id", "row", "piece", F.substring("text", F.col("piece"), F.lit(piece_chars)).alias("text"))
    spread = cut.repartition("row", "piece").mapInArrow(pieces, f"doc_id {kind}, row long, piece int, text string, ids binary")
    return whole.unionByName(spread.groupBy("row").applyInPandas(joined, result))
