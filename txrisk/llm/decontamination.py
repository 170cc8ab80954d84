"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-gram hashes are broadcast, so the corpus is scanned without a shuffle.
Each hash match is verified against the actual words to rule out collisions.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from txrisk.llm.expressions import bind_once, array_sum
from txrisk.llm.tasks import sanitize_text, text_udf, to_utf8_bytes
from txrisk.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, hash_ngrams
from txrisk.storage.scratch import materialize

NGRAM_SIZE = 10

# Measured in bytes of benchmark text. The resulting index is about ten times larger.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20

_FILTER_CELLS_PER_NGRAM = 8
_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, stop_word: bigint, start: bigint, stop: bigint>>>"
)


class NgramIndex:
    """Index of benchmark word n-grams, sorted by hash, with a prefilter that rejects most non-matching hashes."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], ngram_size: int):
        self.item_ids = item_ids
        self.words = TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC)
        self.item_widths = np.minimum(self.words.counts(), ngram_size)
        self.widths = sorted(set(self.item_widths.tolist()) - {0})
        word_hashes = self.words.hashes()
        items = self.words.text_numbers(np.arange(len(word_hashes)))
        starts = np.flatnonzero(
            np.arange(len(items)) + self.item_widths[items]
            <= self.words.bounds[items + 1]
        )
        hashes = np.empty(len(starts), np.uint64)
        for size in self.widths:
            size_mask = self.item_widths[items[starts]] == size
            hashes[size_mask] = hash_ngrams(word_hashes, size)[starts[size_mask]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.firsts = starts[order]
        self.filter = np.zeros(
            1 << (_FILTER_CELLS_PER_NGRAM * len(hashes)).bit_length(), bool
        )
        self.filter[self._cells(hashes)] = True

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` that match a benchmark n-gram hash."""
        candidates = np.flatnonzero(self.filter[self._cells(hashes)])
        index_positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        return candidates[self.hashes[index_positions] == hashes[candidates]]

    def items_with(self, ngram: list[bytes], ngram_hash: np.uint64) -> set[str | None]:
        """Return the IDs of items with an indexed n-gram that matches ``ngram`` word for word."""
        starts = self.firsts[
            self.hashes.searchsorted(ngram_hash) : self.hashes.searchsorted(
                ngram_hash, "right"
            )
        ]
        return {
            self.item_ids[item_idx]
            for start, item_idx in zip(
                starts.tolist(), self.words.text_numbers(starts).tolist(), strict=True
            )
            if self.words.between(start, start + self.item_widths[item_idx]) == ngram
        }

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.filter) - 1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Annotate documents with the n-gram overlap between their ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is ``ngram_size``
    consecutive words of an item, or the whole item if it is shorter. Adds or overwrites ``n_words``, ``item_ids``
    (sorted string IDs of the matched items), ``spans`` (matched ranges as half-open word and UTF-8 byte offsets),
    ``n_hit`` (the number of words in those spans) and ``contaminated``.

    Null text in either table has no words, and an empty benchmark matches nothing. Items with a null ID still match
    but are not listed, and duplicate IDs are listed once. Duplicate documents get identical results. A benchmark with
    more than ``broadcast_bytes`` of text is split into chunks of about that size, with one document scan per chunk.
    """
    scanned_df, findings = _scan_documents(
        documents, benchmark, ngram_size, broadcast_bytes
    )
    spans = findings["spans"]
    n_matched_words = array_sum(
        transform(spans, lambda span: span["stop_word"] - span["first_word"])
    )
    finding_columns = {
        name: findings[name] for name in ("n_words", "item_ids", "spans")
    }
    return _unpack_documents(
        scanned_df,
        **finding_columns,
        n_hit=n_matched_words,
        contaminated=F.size(spans) > 0,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    scanned_df, findings = _scan_documents(
        documents, benchmark, ngram_size, BROADCAST_THRESHOLD_BYTES
    )
    return scanned_df.where(F.size(findings["spans"]) == 0).select("document.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove the spans flagged by :func:`find_contamination` from ``text``, preserving all rows and other columns."""
    scanned_df, findings = _scan_documents(
        documents, benchmark, ngram_size, BROADCAST_THRESHOLD_BYTES
    )

    def remove_spans(data: Column) -> Column:
        starts = concat(array(lit(0)), findings["spans"]["stop"])
        stops = concat(findings["spans"]["start"], array(length(data)))
        clean_segments = zip_with(
            starts,
            stops,
            lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
        )
        return array_join(clean_segments, "")

    text = col("document.text")
    clean_text = when(
        F.size(findings["spans"]) > 0,
        bind_once(sanitize_text(text).cast("binary"), remove_spans),
    ).otherwise(text)
    return _unpack_documents(scanned_df, text=clean_text)


def _unpack_documents(scanned_df: DataFrame, **fields: Column) -> DataFrame:
    """Flatten the ``document`` struct into top-level columns, adding or overwriting ``fields``."""
    document = reduce(
        lambda acc, name: acc.withField(name, fields[name]), fields, col("document")
    )
    return scanned_df.select(document.alias("document")).select("document.*")


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the scanned DataFrame, with each input row nested in a ``document`` struct, and its findings column."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_chunks = max(
        ceil(
            (items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0)
            / broadcast_bytes
        ),
        1,
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))
    df = documents.select(struct("*").alias("document"))
    for chunk in range(n_chunks):
        chunk_items = items_df.where(
            pmod(xxhash64("item_id", "text"), n_chunks) == chunk
        ).collect()
        index = NgramIndex(
            [item.item_id for item in chunk_items],
            [item.text.encode() for item in chunk_items],
            ngram_size,
        )
        scan_udf = text_udf(
            partial(
                _scan, documents.sparkSession.sparkContext.broadcast(index), arrow_type
            ),
            _FINDINGS_SCHEMA,
        )
        prior_findings = ["findings"] if chunk else []
        df = (materialize(df) if chunk else df).withColumn(
            "findings", scan_udf(sanitize_text("document.text"), *prior_findings)
        )
    return df, col("findings")


def _scan(
    index: Broadcast,
    layout: pa.DataType,
    texts: pa.Array,
    earlier: pa.Array | None = None,
) -> pa.Array:
    words = TokenizedTexts(to_utf8_bytes(texts), ASCII_NON_ALPHANUMERIC)
    item_ids = [set() for _ in range(len(texts))]
    spans = [[] for _ in range(len(texts))]
    for text_idx, prior_findings in enumerate(
        [] if earlier is None else earlier.to_pylist()
    ):
        item_ids[text_idx].update(prior_findings["item_ids"])
        spans[text_idx] += [
            (span["first_word"], span["stop_word"]) for span in prior_findings["spans"]
        ]
    for text_idx, matched_span, matched_ids in _find_ngram_matches(index.value, words):
        item_ids[text_idx] |= matched_ids
        spans[text_idx].append(matched_span)
    findings = [
        {
            "n_words": count,
            "item_ids": sorted(item_ids[text_idx] - {None}),
            "spans": _merge_spans(words, text_idx, spans[text_idx]),
        }
        for text_idx, count in enumerate(words.counts().tolist())
    ]
    return pa.array(findings, layout)


def _find_ngram_matches(
    index: NgramIndex, words: TokenizedTexts
) -> Iterator[tuple[int, tuple[int, int], set]]:
    """Yield the text index, word span within that text and item IDs for each benchmark n-gram in ``words``."""
    word_hashes = words.hashes()
    bounds = words.bounds.tolist()
    match_cache = {}
    for ngram_size in index.widths:
        hashes = hash_ngrams(word_hashes, ngram_size)
        candidates = index.suspects(hashes)
        for start, text_idx in zip(
            candidates.tolist(), words.text_numbers(candidates).tolist(), strict=True
        ):
            if start + ngram_size > bounds[text_idx + 1]:
                continue
            ngram = words.between(start, start + ngram_size)
            if (key := b" ".join(ngram)) not in match_cache:
                match_cache[key] = index.items_with(ngram, hashes[start])
            if match_cache[key]:
                yield text_idx, (
                    start - bounds[text_idx],
                    start - bounds[text_idx] + ngram_size,
                ), match_cache[key]


def _merge_spans(
    words: TokenizedTexts, text_idx: int, spans: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge a text's overlapping or adjacent word ``spans`` and add their byte offsets."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    word_offset = words.bounds[text_idx]
    byte_offset = words.text_starts[text_idx]
    return [
        (
            a,
            b,
            words.starts[word_offset + a] - byte_offset,
            words.ends[word_offset + b - 1] - byte_offset,
        )
        for a, b in merged
    ]
