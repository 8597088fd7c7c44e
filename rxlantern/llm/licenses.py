"""Fuzzy detection of short license notices in text, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any occurrence contains at least
one exact seed. One Aho-Corasick pass finds all seeds, and fuzzy matching runs only around the hits.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
    transform,
)

from rxlantern.llm.documents import doc_id
from rxlantern.llm.shingles import iter_text_chunks
from rxlantern.llm.workers import as_bytes, map_texts

# Words are runs of ASCII alphanumerics and non-ASCII characters. Only A-Z are case-folded.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_WORD = re.compile("[^ ]+")


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Names used to cite three common licenses.
LICENSE_NAMES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)

# Default notices: the names above, other license names, and the openings of standard notices.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class Match(NamedTuple):
    """A notice match starting at word index ``word`` and spanning characters ``[start, end)``."""

    word: int
    start: int
    end: int
    label: str
    phrase: str
    edits: int


_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each row for license notices.

    Returns ``doc_id``, ``n_words``, ``matches`` (in text order), ``labels`` and ``score``. Phrases
    are matched against whole words joined by single spaces, so case, punctuation and line breaks do
    not count as edits. The score is the highest ``1 - edits / phrase length``, or 0 with no match.

    The full text of every row is scanned, including duplicate rows and rows with a null id. Null
    text is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    scan = map_texts(NoticeScanner(notices).scan_all, _SCAN_RESULT_TYPE, "text")
    similarities = transform(
        "matches", lambda match: 1 - match.edits / F.length(match.phrase)
    )
    return (
        docs.select(doc_id(), scan.alias("scan"))
        .select("doc_id", "scan.*")
        .withColumn("labels", sort_array(array_distinct("matches.label")))
        .withColumn("score", coalesce(array_max(similarities), lit(0.0)))
    )


class NoticeScanner:
    """Finds all exact matches, and fuzzy ones that overlap no better match of the same notice."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("There are no notices to look for")
        self._verifiers = [_Verifier(notice) for notice in dict.fromkeys(notices)]
        self._seeds = ahocorasick.Automaton()
        for verifier in self._verifiers:
            for seed, end in verifier.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (verifier, end)]
                )
        self._seeds.make_automaton()

    def scan_all(self, texts: pa.StringArray) -> list[tuple[int, list[Match]]]:
        return list(map(self.scan, as_bytes(texts)))

    def scan(self, text: bytes) -> tuple[int, list[Match]]:
        """Return the word count and notice matches for a UTF-8 text."""
        normalized = _normalize_text(text)
        candidates: dict[_Verifier, set[int]] = {}
        for end_index, seed_entries in self._seeds.iter(normalized):
            for verifier, seed_end in seed_entries:
                candidates.setdefault(verifier, set()).add(end_index + 1 - seed_end)
        hits = [
            (verifier.notice, span)
            for verifier, starts in candidates.items()
            for span in verifier.spans(normalized, starts)
        ]
        n_words = normalized.count(" ") + bool(normalized)
        return n_words, sorted(_resolve_matches(text, hits)) if hits else []


class _Span(NamedTuple):
    edits: int
    start: int
    end: int


class _Verifier:
    def __init__(self, notice: Notice):
        self.notice = notice
        self._phrase = _normalize_text(notice.phrase.encode())
        if not 0 <= notice.max_edits < len(self._phrase):
            raise ValueError(
                f"{notice.phrase!r} is too short for {notice.max_edits} edits"
            )
        self._within = [
            regex.compile(f"(?:{regex.escape(self._phrase)}){{e<={edits}}}")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with its end offset in the phrase."""
        n_seeds = self.notice.max_edits + 1
        for start, end in pairwise(
            len(self._phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield self._phrase[start:end], end

    def spans(self, text: str, starts: set[int]) -> Iterator[_Span]:
        """Yield matches in normalized text near the candidate start offsets from seed hits."""
        covered: set[int] = set()
        for span in sorted(
            {span for start in starts for span in self._near(text, start)}
        ):
            if not span.edits or covered.isdisjoint(range(span.start, span.end)):
                covered.update(range(span.start, span.end))
                yield span

    def _near(self, text: str, expected_start: int) -> Iterator[_Span]:
        max_edits = self.notice.max_edits
        length = len(self._phrase)

        def offsets_near(offset: int) -> range:
            return range(
                max(offset - max_edits, 0), min(offset + max_edits, len(text)) + 1
            )

        starts = [
            i for i in offsets_near(expected_start) if i == 0 or text[i - 1] == " "
        ]
        ends = [
            i
            for i in offsets_near(expected_start + length)
            if i == len(text) or text[i] == " "
        ]
        for start, end in product(starts, ends):
            if self._within[-1].fullmatch(words := text[start:end]):
                edits = next(
                    n
                    for n, pattern in enumerate(self._within)
                    if pattern.fullmatch(words)
                )
                yield _Span(edits, start, end)


def _normalize_text(text: bytes) -> str:
    """Return the case-folded words of a text, joined by single spaces."""
    chunks = (
        b" ".join(chunk.split())
        for chunk in iter_text_chunks(text.translate(_CASE_FOLD_TABLE))
    )
    return b" ".join(filter(None, chunks)).decode()


def _resolve_matches(text: bytes, hits: list[tuple[Notice, _Span]]) -> Iterator[Match]:
    """Map spans in the normalized text to word indices and offsets in the original text."""
    words = _WORD.finditer(text.translate(_CASE_FOLD_TABLE).decode())
    starts, ends = np.fromiter(map(re.Match.span, words), (np.int64, 2)).T
    normalized_ends = np.cumsum(ends - starts + 1) - 1
    for notice, span in hits:
        first_word, last_word = normalized_ends.searchsorted(
            [span.start, span.end]
        ).tolist()
        location = first_word, int(starts[first_word]), int(ends[last_word])
        yield Match(*location, notice.label, notice.phrase, span.edits)
