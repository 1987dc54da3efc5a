"""Byte-pair encoding of whole texts, equal to encoding each text in one piece."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Encoder:
    """Encodes texts with a tokenizer definition of the ``tokenizers`` library whose model is BPE.

    The pre-tokenizer never joins what ASCII white space separates, so the
    tokens of a text are those of its pieces between white space, and a piece
    seen before costs one look-up.  A long piece without white space is cut
    into a tree of halves: the leaves are encoded together, and at each join a
    growing window around the cut is encoded anew until its outer tokens are
    those that both sides already have.  Every pair of neighbours is then as
    the model would merge it, which makes the whole sequence the model's own.
    """

    def __init__(self, definition: str, leaf: int = 2048, window: int = 8, remembered: int = 400_000):
        """``leaf``: characters encoded at once; ``window``: tokens re-encoded on each side at first."""
        from tokenizers import Tokenizer, models

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already use its cores
        said = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain_decoder = said.get("decoder") is None
        self.special = re.compile("(" + "|".join(re.escape(x["content"]) for x in said["added_tokens"]) + ")" if said["added_tokens"] else "(?!)()")
        # An added token that is found as it is written can stand between pieces that are encoded in one call.
        plain = (x for x in said["added_tokens"] if x["special"] and not any(x[c] for c in ("normalized", "single_word", "lstrip", "rstrip")))
        self.mark, self.mark_id = next(((x["content"].encode(), x["id"]) for x in plain), (None, None))
        model = said["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)  # for pieces that don't end their word
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary = pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())], pa.string())
        self.leaf, self.window, self.remembered = leaf, window, remembered
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pieces = text.split()  # of bytes: at ASCII white space only
        if len(self.known) > self.remembered:
            self.known = {}
        self.learn(set(pieces).difference(self.known))
        return b"".join(map(self.known.__getitem__, pieces))

    def learn(self, pieces: set[bytes]) -> None:
        short = [p for p in pieces if len(p) <= self.leaf]
        for i in range(0, len(short), 4096):
            self.learn_short(short[i : i + 4096])
        for p in pieces:
            if len(p) > self.leaf:
                self.known[p] = np.array(self.long(p.decode()), "<u4").tobytes()

    def learn_short(self, pieces: list[bytes]) -> None:
        if self.mark:
            ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(pieces).decode()], add_special_tokens=False)[0].ids, "<u4")
            ends = [*(np.flatnonzero(ids == self.mark_id) * 4).tolist(), len(ids) * 4]
            if len(ends) == len(pieces):  # else a piece spells out the mark
                packed = ids.tobytes()
                self.known.update(zip(pieces, (packed[a:b] for a, b in zip([0, *(e + 4 for e in ends[:-1])], ends, strict=True)), strict=True))
                return
        done = self.tokenizer.encode_batch([p.decode() for p in pieces], add_special_tokens=False)
        self.known.update(zip(pieces, (np.array(e.ids, "<u4").tobytes() for e in done), strict=True))

    def long(self, piece: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(self.special.split(piece)):
            if i % 2:
                ids.append(self.tokenizer.token_to_id(part))
                continue
            text = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
                ids += self.tree(word, True)
        return ids

    def tree(self, word: str, last: bool) -> list[int]:
        """Ids of one pre-tokenised word, or of a part of it; ``last``: the part ends the word."""
        if len(word) <= self.leaf:
            return [t.id for t in (self.tokenizer.model if last else self.inner).tokenize(word)]
        half = len(word) // 2
        return self.join(self.tree(word[:half], False), self.tree(word[half:], last), last)

    def join(self, left: list[int], right: list[int], last: bool) -> list[int]:
        n = self.window
        while True:
            a, b = left[-n:], right[:n]
            ends = last and len(b) == len(right)
            word = "".join(map(self.tokenizer.id_to_token, a + b))
            if ends and self.suffix:
                word = word.removesuffix(self.suffix)
            new = [t.id for t in (self.tokenizer.model if ends else self.inner).tokenize(word)]
            if (len(a) == len(left) or new[0] == a[0]) and (len(b) == len(right) or new[-1] == b[-1]):
                return left[: len(left) - len(a)] + new + right[len(b) :]
            n *= 2

    def decode(self, ids: list[bytes]) -> pa.Array:
        """The text of each id sequence, special tokens included."""
        if not self.plain_decoder:
            return pa.array([self.tokenizer.decode(np.frombuffer(x, "<u4").tolist(), skip_special_tokens=False) for x in ids], pa.string())
        flat = pa.array(np.frombuffer(b"".join(ids), "<u4"))
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.vocabulary.take(flat)), " ")


_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", most_bytes: int = 4 << 20) -> DataFrame:
    """(id, n_tokens, ids, decoded) of every row: packed token ids, and the text they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers, without special tokens
    added; ``decoded`` includes those that the text itself spells out.  A null or
    empty text has no tokens and decodes to an empty text.  Rows with a null or
    repeated id are encoded like any other; further columns are not read.
    ``tokenizer_file`` is read by the session's driver and sent to the tasks, a
    file of a few MB; texts are handled in runs of ``most_bytes``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        if text not in _encoders:
            _encoders.clear()
            _encoders[text] = Encoder(text)
        encoder = _encoders[text]
        for batch in batches:
            column, row = batch.column(1).fill_null("").cast(pa.binary()), 0
            sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
            while row < len(column):
                stop = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + most_bytes, "right")))
                ids = [encoder.encode(x) for x in column.slice(row, stop - row).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), encoder.decode(ids)],
                    [id_col, "n_tokens", "ids", "decoded"],
                )
                row = stop

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"`{id_col}` {kind}, n_tokens bigint, ids binary, decoded string")


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): what to compare between two encodings of one corpus."""
    return encoded.select(id_col, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
