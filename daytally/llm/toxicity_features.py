"""Dense features of abusive writing: lexicon densities, address, shouting and disguised words."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.texts import TextBuffer, build_byte_table, runs, segment_sums

# Common English insults. They start with some evidence, which the labels can add to or overrule.
SEED_INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "fuck",
    "fucking",
    "halfwit",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "lowlife",
    "moron",
    "morons",
    "nitwit",
    "scumbag",
    "shithead",
    "stupid",
)
# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "tu",
    "toi",
    "ton",
    "tes",
    "vous",
    "votre",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
)
# Digits and signs that are written for letters, and those letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")

STRENGTH_THRESHOLDS = (0.2, 0.45, 0.7)

# Weak terms enter only as densities: any clean text collects a few of them if it is long enough.
FEATURES = (
    *("weak_density", "medium_density", "strong_density", "weighted_density"),
    *("strong_hits", "strongest_word"),
    *(
        "second_person_rate",
        "second_person_proximity",
        "capitals_rate",
        "shouted_word_rate",
    ),
    *(
        "punctuation_rate",
        "exclamation_rate",
        "obfuscation_rate",
        "obfuscated_hit_density",
    ),
)

_STEM_LENGTHS = (4, 5, 7)
_WILSON_Z = 2.0
_SMALL, _CAPITAL, _STAND_IN, _MARK = 1, 2, 4, 8
_CHAR_CLASS_TABLE = build_byte_table(
    [
        (string.punctuation.encode(), _MARK),
        (string.ascii_lowercase.encode(), _SMALL),
        (range(128, 256), _SMALL),
        (string.ascii_uppercase.encode(), _CAPITAL),
        (f"{string.digits}@$*".encode(), _STAND_IN),
    ]
)


def toxicity_strength(toxic, clean, prior: float):
    """How surely a term marks toxic documents, up to 1, from the documents that hold it.

    This is the Wilson lower bound on their toxic share, measured from the share among all
    documents. It takes arrays and columns alike.
    """
    spread = (
        _WILSON_Z * (toxic * clean / (toxic + clean + 1e-9) + _WILSON_Z**2 / 4) ** 0.5
    )
    share = (toxic + _WILSON_Z**2 / 2 - spread) / (toxic + clean + _WILSON_Z**2)
    return (share - prior) / (1 - prior)


class Lexicon(NamedTuple):
    """Words and stems (which end in a dash), with the toxic and clean documents that held them."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    prior: float


class TokenizedTexts:
    """The words of some texts, as indices into their forms in lower case and without disguise."""

    def __init__(self, texts: TextBuffer) -> None:
        self.classes = texts.classes(_CHAR_CLASS_TABLE)
        in_word = self.classes & (_SMALL | _CAPITAL | _STAND_IN) != 0
        starts, ends = runs(in_word)
        self.sizes = ends - starts
        self.bounds = texts.bounds(starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.kinds = np.bitwise_or.reduceat(self.classes, starts) & _MARK - 1

        offsets = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int32)
        letters = texts.classes(_LEETSPEAK_TABLE)[in_word]
        spelled = pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, letters))
        )
        encoded = spelled.dictionary_encode()
        self.indices = encoded.indices.to_numpy()
        self.forms = pc.utf8_lower(encoded.dictionary)

    def terms(self) -> pa.Array:
        """All forms, and then their stems of each length. A word that is too short has none."""
        lengths = pc.utf8_length(self.forms)
        stems = [
            pc.if_else(
                pc.greater(lengths, letters),
                pc.utf8_replace_slice(self.forms, letters, 1 << 30, "-"),
                None,
            )
            for letters in _STEM_LENGTHS
        ]
        return pa.concat_arrays([self.forms, *stems])


def document_frequencies(texts: TextBuffer, labels: np.ndarray) -> pa.RecordBatch:
    """Each term of some texts, with the number of toxic and of clean texts that hold it."""
    words = TokenizedTexts(texts)
    terms = words.terms().dictionary_encode()
    by_form = terms.indices.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    pairs = by_form[:, words.indices].astype(np.int64) * len(texts) + words.owners
    pairs = np.sort(pairs[pairs >= 0])
    term, owner = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))
    toxic, clean = (
        np.bincount(term[labels[owner] == label], minlength=len(terms.dictionary))
        for label in (1, 0)
    )
    return pa.record_batch({"term": terms.dictionary, "toxic": toxic, "clean": clean})


def dense_features(
    texts: TextBuffer, lexicon: Lexicon, labels: np.ndarray | None = None
) -> np.ndarray:
    """One row of ``FEATURES`` per text.

    Texts that the lexicon was counted on come with their ``labels``. Each is then measured without
    its own part in the counts, so that it looks to the trees like a text that they have not seen.
    """
    words = TokenizedTexts(texts)
    hits, strengths = _lexicon_hits(words, lexicon, labels)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    sizes = np.maximum(texts.sizes, 1)

    def over_hits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[hits], weights, len(texts))

    def word_rate(chosen: np.ndarray) -> np.ndarray:
        return segment_sums(chosen, words.bounds) / word_counts

    def byte_rate(chosen: np.ndarray) -> np.ndarray:
        return np.diff(texts.bounds(np.flatnonzero(chosen))) / sizes

    def greatest(values: np.ndarray) -> np.ndarray:
        found = np.zeros(len(texts))
        np.maximum.at(found, words.owners[hits], values)
        return found

    tiers = [over_hits(strengths >= tier) for tier in STRENGTH_THRESHOLDS]
    addresses = pc.is_in(words.forms, pa.array(SECOND_PERSON)).to_numpy(
        zero_copy_only=False
    )
    addresses = addresses[words.indices]
    disguised = words.kinds > _STAND_IN
    return np.column_stack(
        [
            *(count / word_counts for count in tiers),
            over_hits(strengths**2) / word_counts,
            tiers[-1],
            greatest(strengths),
            word_rate(addresses),
            greatest(
                strengths
                / _nearest_target_distances(
                    hits, np.flatnonzero(addresses), words.owners
                )
            ),
            byte_rate(words.classes == _CAPITAL),
            word_rate((words.kinds == _CAPITAL) & (words.sizes > 2)),
            byte_rate(words.classes == _MARK),
            byte_rate(texts.data == ord("!")),
            word_rate(disguised),
            over_hits(strengths * disguised[hits]) / word_counts,
        ]
    )


def _lexicon_hits(
    words: TokenizedTexts, lexicon: Lexicon, labels: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """The words that the lexicon knows, each with the strength of its strongest term."""
    entries = pc.index_in(words.terms(), lexicon.terms).fill_null(-1).to_numpy()
    entries = entries.reshape(1 + len(_STEM_LENGTHS), -1)
    hits = np.flatnonzero((entries >= 0).any(axis=0)[words.indices])
    kind, hit = np.nonzero(entries[:, words.indices[hits]] >= 0)
    entry = entries[kind, words.indices[hits[hit]]]
    toxic = lexicon.toxic[entry]
    clean = lexicon.clean[entry]
    if labels is not None:
        own = labels[words.owners[hits[hit]]]
        toxic, clean = toxic - own, clean - (1 - own)
    strengths = np.zeros(len(hits))
    np.maximum.at(strengths, hit, toxicity_strength(toxic, clean, lexicon.prior))
    strong = strengths >= STRENGTH_THRESHOLDS[0]
    return hits[strong], strengths[strong]


def _nearest_target_distances(
    places: np.ndarray, targets: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Words from each place to the nearest target in the same text: at least 1, or infinite."""
    nearest = np.full(len(places), np.inf)
    if len(targets):
        following = np.searchsorted(targets, places)
        for side in (following - 1, following):
            target = targets.take(side, mode="clip")
            apart = np.where(
                owners[target] == owners[places], np.abs(target - places), np.inf
            )
            nearest = np.minimum(nearest, apart)
    return np.maximum(nearest, 1)
