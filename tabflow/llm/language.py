"""Language spans of mixed text: script ranges, word scores, and Viterbi with a switching penalty.

Each language learns how often it uses each letter trigram and each script.  A word's script leaves
only the languages that write in it; the word's trigrams score those.  The best path through all
words, at a fixed cost for each change of language (Viterbi 1967), labels spans instead of single
words.  The model has one row of hashed trigram counts per language, whatever the corpus size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import pick

#: First code points of the ranges in which a script changes, and the script from there on.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"),
    (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
    (0xFE70, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0x10000, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
#: Hashed trigrams per language.
BINS = 1 << 16
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Cost of a change of language, in natural log units.
SWITCH = 12.0
#: Word scores held at a time (words times languages).
SCORES = 1 << 24
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point, the number of its script if it is a letter, else -1."""
    starts = np.array([start for start, _ in SCRIPTS])
    script = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.int8)
    table = script[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
    return np.where(np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000), table, -1).astype(np.int8)


def letter_trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter: its word (a run of letters), script and hashed trigram with its neighbours."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    script = _letters()[points]
    inside = np.r_[False, script >= 0, False]
    points = np.r_[np.uint32(0), points, np.uint32(0)] * inside
    at = np.flatnonzero(inside)
    mixed = (points[at - 1] * np.uint32(0x9E3779B1) ^ points[at] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) ^ points[at + 1] * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    word = np.cumsum(~inside[at - 1]) - 1
    return word, script[at - 1], (mixed >> np.uint32(16)).astype(np.int64)


def _parts(texts: Iterator[str | None], size: int = 1 << 20) -> Iterator[tuple[int, str]]:
    """Each text in lower case with its number, long ones in parts that end at white space if there is any."""
    for i, text in enumerate(texts):
        text = (text or "").lower()
        at = 0
        while at < len(text):
            end = at + size
            while end < len(text) and end < at + 2 * size and not text[end].isspace():
                end += 1
            yield i, text[at:end]
            at = end


class Model:
    """Trigram log probabilities (``bins`` x languages) and which languages write in which script."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        grams = np.array([counts[lang][0] for lang in self.languages], float).T
        scripts = np.array([counts[lang][1] for lang in self.languages], float).T
        self.scores = np.ascontiguousarray(np.log((grams + 0.1) / (grams.sum(axis=0) + 0.1 * len(grams)))).astype(np.float32)
        self.writes = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word for each language, and the letters of each word."""
        word, script, gram = letter_trigrams(text)
        if not len(word):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        scores = np.add.reduceat(self.scores[gram], first, axis=0)
        writes = self.writes[script[first]]
        scores[~writes & writes.any(axis=1)[:, None]] = -1e6
        return scores, np.diff(np.r_[first, len(word)])


def best_paths(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Best language of every word, for many texts at once.

    ``scores`` holds the words of all texts one after another and ``lengths`` the words of each.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    still = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")  # texts with a word at each step
    own = np.arange(scores.shape[1], dtype=np.int32)
    back = np.empty(scores.shape, np.int32 if len(own) > 127 else np.int8)
    best = np.zeros((len(lengths), len(own)), np.float64)
    for step, n in enumerate(still):
        now, at = best[:n], starts[:n] + step
        change = now.max(axis=1, keepdims=True) - switch
        stays = now >= change
        back[at] = np.where(stays, own, now.argmax(axis=1)[:, None])
        best[:n] = np.where(stays, now, change) + scores[at]
    label = np.zeros(len(scores), np.int32)
    state = best.argmax(axis=1)
    for step in range(len(still) - 1, -1, -1):
        at = starts[:still[step]] + step
        label[at] = state[:still[step]]
        state[:still[step]] = back[at, label[at]]
    return label


def train(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from all labelled texts; the driver receives the finished counts only."""
    rows = pick(documents, text=text_col, lang=lang_col).where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for i, text in _parts(t.as_py() for t in batch.column("text")):
                _, script, gram = letter_trigrams(text)
                held = seen.setdefault(langs[i], np.zeros(BINS + len(SCRIPT_NAMES), np.int64))
                if len(gram) > BINS // 8:
                    held[:BINS] += np.bincount(gram, minlength=BINS)
                else:
                    np.add.at(held, gram, 1)
                held[BINS:] += np.bincount(script, minlength=len(SCRIPT_NAMES))
        for lang, held in seen.items():
            used = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(held[used])], ["lang", "bin", "n"])

    counts: dict[str, np.ndarray] = {}
    summed = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    for r in summed.toLocalIterator():
        counts.setdefault(r["lang"], np.zeros(BINS + len(SCRIPT_NAMES), np.int64))[r["bin"]] = r["n"]
    return Model({lang: (held[:BINS], held[BINS:]) for lang, held in counts.items()})


def label_spans(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                switch: float = SWITCH) -> DataFrame:
    """Language spans of every text, and the language that has most of its letters.

    Returns ``id``, ``lang``, ``score`` (that language's share of the letters) and ``spans``, a list
    of ``lang`` and ``words`` (runs of letters) in the order of the text.  Texts without a letter,
    null ones included, are ``und`` with score 0 and no spans, as is every text if the model knows no
    language.
    """
    rows = pick(documents, id=id_col, text=text_col)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for whole in batches:
            first, held, parts = 0, 0, []
            texts = whole.column("text")
            for i in range(whole.num_rows):
                found = [known.word_scores(t) for _, t in _parts([texts[i].as_py()])] if known.languages else []
                parts.append(found)
                held += sum(s.size for s, _ in found)
                if held >= SCORES or i == whole.num_rows - 1:
                    yield labelled(whole.column("id").slice(first, len(parts)), parts, known)
                    first, held, parts = i + 1, 0, []

    def labelled(ids: pa.Array, parts: list, known: Model) -> pa.RecordBatch:
        words = np.array([sum(len(n) for _, n in p) for p in parts], np.int64)
        langs, shares, spans = [UNKNOWN] * len(parts), [0.0] * len(parts), [[] for _ in parts]
        if words.any():
            letters = np.concatenate([n for p in parts for _, n in p])
            path = best_paths(np.concatenate([s for p in parts for s, _ in p]), words, switch)
            ends = np.cumsum(words)
            for i in np.flatnonzero(words):
                own = path[ends[i] - words[i]:ends[i]]
                held = np.bincount(own, letters[ends[i] - words[i]:ends[i]], len(known.languages))
                langs[i], shares[i] = known.languages[held.argmax()], float(held.max() / held.sum())
                cuts = np.r_[0, np.flatnonzero(own[1:] != own[:-1]) + 1, len(own)]
                spans[i] = [{"lang": known.languages[own[a]], "words": int(b - a)} for a, b in zip(cuts, cuts[1:])]
        kind = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
        return pa.RecordBatch.from_arrays([ids, pa.array(langs), pa.array(shares), pa.array(spans, kind)], ["id", "lang", "score", "spans"])

    return rows.mapInArrow(label, f"id {dict(rows.dtypes)['id']}, lang string, score double, spans array<struct<lang: string, words: long>>")
