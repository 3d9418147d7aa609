"""Token counts of the parts of a text, from one encoding of the whole.

Encoding each part on its own gives other tokens at its edges, and counts that do not add
up. Here the whole document is encoded once, the byte span of every token is matched with
the spans of the sections, and a token that reaches over an edge counts for the section that
holds most of its bytes (the earlier one, if equal).
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.storage import read_documents

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The pattern overflows its stack on about a million white-space characters in a row.
LONG_SPACE = 100_000
# White space as the pattern knows it, which leaves out the separators 0x1C to 0x1F.
_LONG_SPACE = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_SPACE},}}")

_COUNTS = "doc_id long, field string, section int, n_bytes long, n_tokens long"
_loaded: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder of a rank file, and the number of bytes of each token."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    length = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        length[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), length


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of ``text``, however long its runs of white space are.

    The pattern makes one piece of such a run, but for its last character if a word follows.
    Long runs are cut out by the same rule and encoded as the piece that they are.
    """
    tokens, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += encoding.encode_ordinary(text[at : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def tokens_per_section(length: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Tokens that count for each section. ``length`` has the bytes of each token, ``edges`` the end of each section."""
    end = np.cumsum(length)
    start = end - length
    first, last = np.searchsorted(edges, start, side="right"), np.searchsorted(edges, end - 1, side="right")
    for i in np.flatnonzero(first != last):
        inside = np.concatenate(([start[i]], edges[first[i] : last[i]], [end[i]]))
        first[i] += int(np.argmax(np.diff(inside)))
    return np.bincount(first, minlength=len(edges))


def section_tokens(docs: DataFrame, path: str, fields: tuple[str, ...] = ("text",)) -> DataFrame:
    """``doc_id, field, section, n_bytes, n_tokens`` for each line of the given text columns.

    The fields of a document are joined by line breaks and encoded together. A section is a
    line with the line break that ends it; sections are numbered from 0 in each field. The
    counts of a document add up to its number of tokens. A null field has no section, an
    empty one has one without tokens.
    """
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            _loaded[name] = load_encoding(SparkFiles.get(name))
        encoding, sizes = _loaded[name]
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            columns = [batch.column(f) for f in fields]
            ids = batch.column("doc_id").to_numpy()
            for row in range(batch.num_rows):
                own = [(k, c[row].as_py()) for k, c in enumerate(columns) if c[row].is_valid]
                if not own:
                    continue
                text = "\n".join(t for _, t in own)
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                edges = np.append(np.flatnonzero(data == 10) + 1, len(data))
                lines = [t.count("\n") + 1 for _, t in own]
                tokens = np.asarray(encode_text(encoding, text), dtype=np.int64)
                parts.append(
                    (
                        np.full(len(edges), ids[row]),
                        np.repeat([k for k, _ in own], lines),
                        np.concatenate([np.arange(n) for n in lines]),
                        np.diff(edges, prepend=0),
                        tokens_per_section(sizes[tokens], edges)[: len(edges)],
                    )
                )
            if parts:
                doc, field, section, size, count = (np.concatenate(p) for p in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(fields).take(pa.array(field)), pa.array(section.astype(np.int32)), pa.array(size), pa.array(count)],
                    names=["doc_id", "field", "section", "n_bytes", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *fields).mapInArrow(run, _COUNTS)


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each line of every document."""
    return section_tokens(read_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
