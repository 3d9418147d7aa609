"""Byte-pair encoding of whole texts with bounded memory, and decoding back.

The encoder is a streaming transducer. How far ahead of a token a merge can still
change it is a property of the merge list alone, and is computed once
(:func:`sufficient_lookahead`). A run of letters is merged inside a buffer, and
every token that ends further than the lookahead from the end of the buffer is
stable and leaves it, so that even a run of millions of letters takes constant
memory. Results equal those of merging the whole run at once.

Tokenizer files are JSON definitions of a BPE model with word ends
(``end_of_word_suffix``), a split pattern, Unicode composition (NFC) and lower case.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.storage import read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 1 << 18
CACHED_CHARS = 64
ID_BITS = 20
#: Control characters at which Python splits a text, although Unicode does not count them as white space.
NOT_SPACES = re.compile("[\x1c-\x1f]")
SLICE_CHARS = 1 << 16
BATCH_TOKENS = 1 << 19

# Ranges of bytes that a byte-level vocabulary writes as the character of the same number.
PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    own = {b for r in PRINTABLE_BYTES for b in r}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """Symbols after a token that can decide whether it stays as it is.

    A token ``v`` disappears when a rule ``(v, x)`` of high rank applies on its right.
    Whether ``x`` is there depends on what follows it, but only through rules of still
    higher rank. So the reach of each rule follows from the reach of earlier rules, and
    one pass over the list gives the longest reach of all.
    """
    rank = {a + b: r for r, (a, b) in reversed(list(enumerate(merges)))}
    ranks: dict[str, list[int]] = {}
    reach: dict[str, list[int]] = {}

    def before(token: str, r: int) -> int:
        """Reach of the rules with ``token`` on the left that come before rule ``r``."""
        i = bisect_left(ranks.get(token, ()), r)
        return reach[token][i - 1] if i else 0

    def settled(token: str, r: int) -> int:
        """Symbols after ``token`` that decide whether it forms and lasts until rule ``r``."""
        far = before(token, r)
        while token in rank and rank[token] < r:
            r = rank[token]
            token = merges[r][1]
            far = max(far, before(token, r))
        return far

    for r, (a, b) in enumerate(merges):
        length = len(b.removesuffix(suffix)) if suffix else len(b)
        far = length + (0 if suffix and b.endswith(suffix) else settled(b, r))
        known = reach.setdefault(a, [])
        known.append(max(far, known[-1] if known else 0))
        ranks.setdefault(a, []).append(r)
    return max((settled(a + b, len(merges)) for a, b in merges), default=0) + max(
        (x[-1] for x in reach.values()), default=0
    )


class Tokenizer:
    """Encoder and decoder of one tokenizer definition."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.vocabulary: dict[str, int] = model["vocab"]
        ids = self.vocabulary
        #: What two neighbours become: the rank of their merge above ``ID_BITS`` bits, the new token's id in them.
        self.merges = {ids[a] << ID_BITS | ids[b]: r << ID_BITS | ids[a + b] for r, (a, b) in enumerate(merges)}
        suffix = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(merges, suffix)
        characters = byte_characters()
        self.byte_ids = [ids[c] for c in characters]
        #: The same bytes at the end of a word.
        self.end_ids = [ids[c + suffix] for c in characters]
        added = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        steps = definition["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.token_text = {i: t.encode() for t, i in (self.vocabulary | added).items()}
        #: How many bytes each token covers.
        self.width = {i: len(t.removesuffix(suffix) if suffix else t) for t, i in ids.items()}
        self.width |= dict.fromkeys(self.end_ids, 1)
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the best-ranked merge, leftmost first, until none applies."""
        merge, none = self.merges.get, len(self.merges) << ID_BITS
        found = [merge(a << ID_BITS | b, none) for a, b in pairwise(ids)]
        found.append(none)
        while (best := min(found)) != none:
            i = found.index(best)
            joined = ids[i] = best & (1 << ID_BITS) - 1
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = merge(ids[i - 1] << ID_BITS | joined, none)
            if i + 1 < len(ids):
                found[i] = merge(joined << ID_BITS | ids[i + 1], none)
        return ids

    def transduce(self, symbols: Iterable[int], room: int = 256) -> Iterator[int]:
        """Token ids of one run of single-byte tokens, each given out as soon as it is stable."""
        source = iter(symbols)
        limit = self.lookahead + room
        pending = list(islice(source, limit))
        while len(pending) == limit:
            used = 0
            for token in self._merge(pending[:]):
                if used + self.width[token] > limit - self.lookahead:
                    break
                yield token
                used += self.width[token]
            del pending[:used]
            pending.extend(islice(source, limit - len(pending)))
        yield from self._merge(pending)

    def _keep(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(self.cache) >= CACHED_WORDS:
            # What is used again moves from the older half back to the newer one.
            self.older = self.cache.copy()
            self.cache.clear()
        self.cache[text] = ids
        return ids

    def forget_words(self) -> None:
        """Free the memory of words encoded so far."""
        self.cache.clear()
        self.older.clear()

    def _word(self, word: str) -> Iterable[int]:
        data = word.encode()
        if len(word) > CACHED_CHARS:
            return self.transduce(chain(map(self.byte_ids.__getitem__, data[:-1]), [self.end_ids[data[-1]]]))
        if ids := self.older.get(word):
            return self._keep(word, ids)
        # A short word fits the buffer whole, and is stable when it is merged.
        symbols = [self.byte_ids[byte] for byte in data]
        symbols[-1] = self.end_ids[data[-1]]
        return self._keep(word, tuple(self._merge(symbols)))

    def _words(self, text: str) -> Iterable[int]:
        """Token ids of a text without spaces, which may hold several words and marks."""
        if ids := self.older.get(text):
            return self._keep(text, ids)
        known, words = self.cache.get, self.pattern.findall(text)
        ids = chain.from_iterable([known(word) or self._word(word) for word in words])
        return self._keep(text, tuple(ids)) if len(text) <= CACHED_CHARS else ids

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a text, in order.

        Characters newer than the Unicode version that a tokenizer was made with may be
        split otherwise than it did.
        """
        return chain.from_iterable(self._pieces(text))

    def _pieces(self, text: str) -> Iterator[Iterable[int]]:
        known, new = self.cache.get, self._words
        for k, part in enumerate(self.added_pattern.split(text) if self.added_pattern else [text]):
            if k % 2:
                yield (self.added[part],)
                continue
            for piece in _slices(part):
                # Sigma is lowered letter by letter, without the special form at word ends.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                parts = [piece] if NOT_SPACES.search(piece) else piece.split()
                yield chain.from_iterable([known(part) or new(part) for part in parts])

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of the tokens, a space between two, in pieces of bounded size.

        Bytes go through an incremental UTF-8 decoder, whose state is what it has read
        of an unfinished character.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        source, gap = iter(ids), b""
        text = self.token_text.__getitem__
        while True:
            part = list(map(text, islice(source, SLICE_CHARS)))
            if not part:
                break
            yield state.decode(gap + b" ".join(part))
            gap = b" "
        yield state.decode(b"", final=True)


def _slices(text: str) -> Iterator[str]:
    """Cut a long text at spaces, so that normalising and splitting it takes little memory."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = text.find(" ", start + SLICE_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


_loaded: dict[str, Tokenizer] = {}


def _tokenizer(name: str) -> Tokenizer:
    """The tokenizer of this Python worker, loaded once from the file sent to its executor."""
    if name not in _loaded:
        _loaded[name] = Tokenizer.from_file(SparkFiles.get(name))
    return _loaded[name]


def _send(spark: SparkSession, path: str) -> str:
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _with_column(batch: pa.RecordBatch, column: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def encode(docs: DataFrame, path: str, text: str = "text", to: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of column ``text`` in a new column ``to`` (array of int).

    ``decoded`` names a further column for the text that the ids stand for, as ``decode``
    gives it, made in the same pass. Null and empty texts have no tokens. Columns already
    called so are replaced.
    """
    name = _send(docs.sparkSession, path)
    docs = docs.drop(to, *([decoded] if decoded else []))
    schema = docs.withColumn(to, F.lit(None).cast("array<int>")).schema
    if decoded:
        schema = schema.add(decoded, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            texts = batch.column(text)
            flat, steps, first, back = array("i"), array("i", [0]), 0, []
            for row in range(len(texts)):
                ids = array("i", tokenizer.encode(texts[row].as_py() or ""))
                flat.extend(ids)
                steps.append(len(flat))
                if decoded:
                    back.append("".join(tokenizer.decode(ids)))
                if len(flat) >= BATCH_TOKENS or row == len(texts) - 1:
                    column = pa.ListArray.from_arrays(pa.array(steps, pa.int32()), pa.array(flat, pa.int32()))
                    out = _with_column(batch.slice(first, row + 1 - first), column, to)
                    yield _with_column(out, pa.array(back, pa.string()), decoded) if decoded else out
                    flat, steps, first, back = array("i"), array("i", [0]), row + 1, []
        # Spark uses the same Python workers for later work, which needs the memory.
        tokenizer.forget_words()

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in column ``ids`` in a new column ``to``.

    Tokens are written as the vocabulary has them, word-end marks included, with a space
    between two. A null or empty list gives an empty text.
    """
    name = _send(docs.sparkSession, path)
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _tokenizer(name).decode
        for batch in batches:
            column, first, done, size = batch.column(ids), 0, [], 0
            for row in range(len(column)):
                done.append("".join(decoder(column[row].values.to_pylist() if column[row].is_valid else ())))
                size += len(done[-1])
                if size >= 4 * BATCH_TOKENS or row == len(column) - 1:
                    yield _with_column(batch.slice(first, row + 1 - first), pa.array(done, pa.string()), to)
                    first, done, size = row + 1, [], 0

    return docs.mapInArrow(run, docs.withColumn(to, F.lit(None).cast("string")).schema)


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    path = tokenizer_path()
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return encode(docs, path, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
