"""Licence scanning with a positional index of rare words.

Template words are weighted by their inverse document frequency (IDF) across the templates. Each template is
indexed by its anchor, the rarest word in its key phrases, so only the text around anchor words is examined and
no match can be missed. At each anchor, the template's other postings are intersected with the text's words
by relative position. A candidate matches if the matched words cover enough of the template's weight and every
key phrase appears verbatim.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from wayside.llm.corpus import make_text_udf
from wayside.llm.kernels.words import ALPHANUMERIC, split_words
from wayside.llm.license_templates import TEMPLATES, LicenseTemplate

SCAN_RESULT_SCHEMA = "n_words bigint, matches array<struct<label:string,is_base:boolean,start:bigint,coverage:double>>"
POSITIONS_PER_BATCH = 20_000


class Postings(NamedTuple):
    """An indexed template: the word hash and weight at each position, key phrase ranges and the anchor position."""

    words: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    anchor: int


class LicenseIndex:
    """A positional index of licence templates, small enough (a few kilobytes) to serialise with each task.

    A word matches if it occurs within `slack` positions of its position in the template, which tolerates a few
    insertions or deletions. `min_coverage` is the fraction of a template's weight that must match.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = 0.5,
        slack: int = 2,
    ):
        self.min_coverage = min_coverage
        self.slack = slack
        self.labels = pa.array([template.label for template in templates])
        self.is_base = pa.array([template.is_base for template in templates])
        tokenized = [
            _tokenize(pa.array(re.split(r"[\[\]]", template.wording)))
            for template in templates
        ]
        doc_frequency = Counter(
            word for words, _ in tokenized for word in set(words.tolist())
        )
        self.postings = []
        for template, (words, offsets) in zip(templates, tokenized):
            idf = np.array(
                [
                    math.log(1 + len(templates) / doc_frequency[word])
                    for word in words.tolist()
                ]
            )
            phrases = [
                range(start, stop)
                for start, stop in zip(offsets[1::2], offsets[2::2])
                if stop > start
            ]
            if not phrases:
                raise ValueError(f"The template of {template.label} has no key phrase.")
            anchor = max(
                (pos for phrase in phrases for pos in phrase), key=idf.__getitem__
            )
            self.postings.append(Postings(words, idf / idf.sum(), phrases, anchor))
        self.rare_words = pa.array(
            np.unique([postings.words[postings.anchor] for postings in self.postings])
        )

    def scan(self, text: Column | str) -> Column:
        """Return a struct of `n_words` and `matches` (`label`, `is_base`, `start` word, `coverage`) in text order."""
        return make_text_udf(self.scan_texts, SCAN_RESULT_SCHEMA)(text)

    def scan_texts(self, texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize(texts)
        candidates = np.flatnonzero(pc.is_in(pa.array(words), self.rare_words))
        match_batches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for template_id, postings in enumerate(self.postings):
            positions = candidates[words[candidates] == postings.words[postings.anchor]]
            for batch_start in range(0, len(positions), POSITIONS_PER_BATCH):
                starts, coverage = self._match(
                    postings,
                    positions[batch_start : batch_start + POSITIONS_PER_BATCH],
                    words,
                    offsets,
                )
                match_batches.append(
                    (starts, np.full(len(starts), template_id), coverage)
                )
        columns = [np.concatenate(column) for column in zip(*match_batches)]
        order = columns[0].argsort(kind="stable")
        starts, template_ids, coverage = (column[order] for column in columns)
        relative_starts = starts - offsets[offsets.searchsorted(starts, "right") - 1]
        matches = pa.StructArray.from_arrays(
            [
                self.labels.take(template_ids),
                self.is_base.take(template_ids),
                relative_starts,
                coverage,
            ],
            ["label", "is_base", "start", "coverage"],
        )
        matches_by_text = pa.ListArray.from_arrays(
            starts.searchsorted(offsets), matches
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), matches_by_text], ["n_words", "matches"]
        )

    def _match(
        self,
        postings: Postings,
        anchor_positions: np.ndarray,
        words: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Check the template at each anchor position and return the start and coverage of each match."""
        text_idx = offsets.searchsorted(anchor_positions, "right") - 1
        length = len(postings.words)
        starts = anchor_positions - postings.anchor
        window = starts[:, None] + np.arange(-self.slack, length + self.slack)
        in_bounds = (window >= offsets[text_idx, None]) & (
            window < offsets[text_idx + 1, None]
        )
        context = np.where(in_bounds, words.take(window, mode="clip"), 0)
        word_matches = np.stack(
            [
                context[:, shift : shift + length] == postings.words
                for shift in range(2 * self.slack + 1)
            ]
        )
        coverage = np.round(word_matches.any(axis=0) @ postings.weights, 9)
        is_match = coverage >= self.min_coverage
        for phrase in postings.phrases:
            phrase_matches = word_matches[:, :, phrase].all(axis=2)
            is_match &= (
                phrase_matches[self.slack]
                if postings.anchor in phrase
                else phrase_matches.any(axis=0)
            )
        return np.maximum(starts, offsets[text_idx])[is_match], coverage[is_match]


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Detect licence names and notices in each document's full text, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case, and positions
    are zero-based. Returns one row per input row: `doc_id`, `n_words`, `n_base` (the number of base template
    matches), `first_word` and `last_word` (the start positions of the first and last base match, or null),
    `base_labels` and `labels` (distinct, sorted and comma-separated), `score` (the highest coverage, or 0) and
    all `matches`.

    Null text is treated as empty and has no matches. Other columns are ignored.
    """
    scanned = docs.select(
        "doc_id", (index or LicenseIndex()).scan("text").alias("scan")
    ).select("doc_id", "scan.*")
    base_matches = F.filter("matches", lambda match: match["is_base"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _join_labels(base_matches).alias("base_labels"),
        _join_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
        "matches",
    )


def _join_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    return words.hashes(), words.bounds
