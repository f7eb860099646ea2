"""Language identification in two steps: first the family, then the language within it.

Every step is decided by linear support vector machines on hashed n-grams of a text's UTF-8 bytes.
Each family has one machine against all others. Each two languages of a family have a machine of
their own, which spends all its weights on what tells those close relatives apart, and the language
that wins most duels is chosen. The machines are independent, so each is trained by its own task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.llm.arrays import (
    count_items_by_row,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from loopwise.llm.documents import sample_training_documents
from loopwise.llm.texts import concat_texts, iter_batch_slices, make_text_udf
from loopwise.plans.workspace import scratch, create_local_df

UNDETERMINED = "und"
MIN_SCORE = 0.5
# ISO 639-1 codes of languages that are easily mistaken for each other. Any other code is a family by itself.
FAMILIES: Mapping[str, Sequence[str]] = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("hi", "mr", "ne", "sa"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 16
# N-grams that run past the end of a text go to this extra feature, whose weight stays 0.
_NO_NGRAM = 2**_FEATURE_BITS
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_EXCERPT_CHARS = (20, 50, 150)
_PASSES = 6
# Turns a margin of 1, the edge of a machine's safe zone, into a confidence of 0.98.
_SIGMOID_SCALE = 4.0


class LanguageFamily(NamedTuple):
    """Related languages, with the weights of a machine for each of their `combinations` of two."""

    languages: Sequence[str]
    duels: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The families, and a row of `family_weights` for each if there are several. A machine takes 256 kB."""

    families: Sequence[LanguageFamily]
    family_weights: np.ndarray

    def guess(self, text: Column | str = "text") -> Column:
        """A struct of the likeliest language of a whole text, `lang_pred`, and a confidence from 0 to 1, `score`.

        It is "und" with score 0 if the text is null or has no letter, or if the model knows no language.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.families:
            return unknown
        guessed = make_text_udf(
            self._guesses, "struct<lang_pred: string, score: double>"
        )(F.make_valid_utf8(text))
        return F.when(_has_letter(text), guessed).otherwise(unknown)

    def _guesses(self, texts: pa.Array) -> pa.Array:
        chosen = np.zeros(len(texts), int)
        scores = np.ones(len(texts))
        if len(self.families) > 1:
            margins = _compute_margins(texts, self.family_weights)
            runner_up, best = np.sort(margins, axis=0)[-2:]
            chosen = margins.argmax(axis=0)
            scores = _margins_to_confidence((best - runner_up) / 2)
        names = np.empty(len(texts), object)
        for number in np.unique(chosen):
            rows = np.flatnonzero(chosen == number)
            names[rows], certainty = _predict_within_family(
                texts.take(rows), self.families[number]
            )
            scores[rows] *= certainty
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    sample_size: int = 4_000,
    max_languages: int = 200,
    cost: float = 0.2,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Learn from the `text` and `lang` of at most `sample_size` documents, divided equally among the languages.

    Rows without an id, a language or a letter are ignored, and repeated rows count once. `cost` is
    the price of an example inside a machine's margin. More than `max_languages` values of `lang`
    raise a ValueError, which keeps the model small enough to send to every executor.
    """
    labels = docs.select(
        "doc_id", F.col("lang").alias("label"), F.col("lang").alias("stratum")
    )
    family_of = {code: name for name, codes in families.items() for code in codes}
    with scratch(docs.sparkSession) as keep:
        examples = keep(
            sample_training_documents(docs, labels, sample_size, max_languages).filter(
                _has_letter("text")
            )
        )
        related: dict[str, list[str]] = {}
        for (language,) in sorted(examples.select("label").distinct().collect()):
            related.setdefault(family_of.get(language, language), []).append(language)
        groups = [tuple(group) for group in related.values()]
        everyone = [language for group in groups for language in group]
        contests = [
            (group, tuple(other for other in everyone if other not in group))
            for group in groups
        ]
        contests = contests if len(groups) > 1 else []
        duels = [
            [((first,), (second,)) for first, second in combinations(group, 2)]
            for group in groups
        ]
        weights = _train_svms(
            examples, [*contests, *(duel for family in duels for duel in family)], cost
        )
    across, *within, _ = np.split(weights, np.cumsum([len(contests), *map(len, duels)]))
    return LanguageModel(
        [LanguageFamily(*family) for family in zip(groups, within, strict=True)], across
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Give every row the `lang_pred` and `score` of `LanguageModel.guess`. Columns so named are replaced."""
    guess = model.guess()
    return docs.withColumns({"lang_pred": guess["lang_pred"], "score": guess["score"]})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The rows that are in a known language, or a `wanted` one, with a confidence of at least `min_score`.

    Texts without a letter always go. A model that knows no language has no grounds to reject any other.
    """
    if not model.families:
        return docs.filter(_has_letter("text"))
    guess = model.guess()
    known = [language for family in model.families for language in family.languages]
    is_wanted = guess["lang_pred"].isin(known if wanted is None else list(wanted))
    return docs.filter(is_wanted & (guess["score"] >= min_score))


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram size the feature that starts at each byte, and the number of bytes of each text."""
    data, offsets = concat_texts(pc.utf8_lower(texts))
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    wanted = letters != ord(" ")
    wanted[1:] |= wanted[:-1]
    wanted[offsets[:-1]] = True
    kept = np.flatnonzero(wanted)
    offsets = np.searchsorted(kept, offsets)
    windows = np.ndarray(
        len(kept), "<u4", letters[kept].tobytes() + bytes(4), strides=(1,)
    ).copy()
    features = np.empty((len(_NGRAM_SIZES), len(kept)), np.intp)
    for row, size in zip(features, _NGRAM_SIZES, strict=True):
        row[:] = (windows & (256**size - 1)) * np.uint32(0x9E3779B1) >> (
            32 - _FEATURE_BITS
        )
        row[np.maximum(offsets[1:, None] - np.arange(1, size), 0)] = _NO_NGRAM
    return features, np.diff(offsets)


def _compute_margins(texts: pa.Array, machines: np.ndarray) -> np.ndarray:
    """One row per machine. Counts are divided by the root of the length, so more text is more evidence."""
    features, lengths = _hash_ngrams(texts)
    starts = lengths_to_offsets(lengths)[:-1]
    totals = [
        np.add.reduceat(weights.take(features).sum(axis=0), starts, dtype=float)
        for weights in machines
    ]
    return totals / np.sqrt(lengths)


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(_SIGMOID_SCALE * margins / 2)


def _predict_within_family(
    texts: pa.Array, family: LanguageFamily
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language within a family, and the confidence of its closest duel, which also breaks ties."""
    size = len(family.languages)
    leads = np.full((size, size, len(texts)), np.inf)
    if size > 1:
        first, second = np.triu_indices(size, 1)
        leads[first, second] = _compute_margins(texts, family.duels)
        leads[second, first] = -leads[first, second]
    closest = _margins_to_confidence(leads.min(axis=1))
    winner = ((leads > 0).sum(axis=1) + closest / 2).argmax(axis=0)
    return (
        np.array(family.languages, object)[winner],
        closest[winner, np.arange(len(texts))],
    )


def _train_svms(
    examples: DataFrame, sides: Sequence[tuple[Sequence[str], ...]], cost: float
) -> np.ndarray:
    """A row of weights for each pair of `sides`: positive for the first side's languages, negative for the other's."""
    if not sides:
        return np.empty((0, _NO_NGRAM + 1), np.float32)
    roles = [
        (machine, language, sign)
        for machine, pair in enumerate(sides)
        for side, sign in zip(pair, (1.0, -1.0), strict=True)
        for language in side
    ]
    roles = create_local_df(
        examples.sparkSession,
        roles,
        {"machine": "int", "label": "string", "sign": "double"},
    )

    def fit(problem: pa.Table) -> pa.Table:
        problem = problem.sort_by([("text", "ascending"), ("sign", "ascending")])
        weights = _fit_svm(
            problem["text"].combine_chunks(), problem["sign"].to_numpy(), cost
        )
        return pa.table(
            {
                "machine": problem["machine"][:1],
                "weights": [weights.astype(np.float32).tobytes()],
            }
        )

    # Whole documents are told apart too easily to teach anything about short texts, so excerpts join them.
    text = F.make_valid_utf8("text")
    ends = {
        chars: F.abs(F.xxhash64("doc_id", F.lit(chars)) % F.length(text))
        for chars in _EXCERPT_CHARS
    }
    excerpts = [
        F.substring(text, F.greatest(end - chars, F.lit(1)), chars)
        for chars, end in ends.items()
    ]
    fitted = (
        examples.select("label", F.explode(F.array(text, *excerpts)).alias("text"))
        .filter(_has_letter("text"))
        .join(F.broadcast(roles), "label")
        .repartitionById(len(sides), "machine")
        .groupBy("machine")
        .applyInArrow(fit, "machine int, weights binary")
        .collect()
    )
    return np.array([np.frombuffer(row.weights, np.float32) for row in sorted(fitted)])


def _fit_svm(texts: pa.Array, signs: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    vectors = []
    for piece in iter_batch_slices(texts):
        features, lengths = _hash_ngrams(texts[piece])
        bags = count_items_by_row(
            np.tile(lengths_to_row_indices(lengths), len(features)), features.ravel()
        )
        values = (
            (bags.items != _NO_NGRAM)
            * bags.counts
            * (signs[piece] / np.sqrt(lengths))[bags.rows]
        )
        cuts = np.flatnonzero(np.diff(bags.rows)) + 1
        # In 16 bits `_NO_GRAM` wraps around to feature 0. Its value is 0, and `np.add.at` allows for the repeat.
        touched = bags.items.astype(np.uint16)
        values = values.astype(np.float16)
        vectors += zip(np.split(touched, cuts), np.split(values, cuts), strict=True)

    weights = np.zeros(_NO_NGRAM + 1)
    multipliers = np.zeros(len(vectors))
    shuffler = np.random.default_rng(0)
    for _ in range(_PASSES):
        for example in shuffler.permutation(len(vectors)):
            touched = vectors[example][0]
            values = vectors[example][1].astype(float)
            shortfall = 1 - weights.take(touched) @ values
            multiplier = multipliers[example]
            if shortfall > 0 or multiplier > 0:
                multipliers[example] = min(
                    max(multiplier + shortfall / (values @ values), 0), cost
                )
                np.add.at(
                    weights, touched, (multipliers[example] - multiplier) * values
                )
    return weights
