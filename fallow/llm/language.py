"""Language identification with unigram models that marginalise over all segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities, trained by expectation
maximisation (Kudo, ACL 2018). The likelihood of a text is the sum over all its segmentations, computed with the
forward algorithm. It factorises at byte boundaries that no piece can span, so texts are split there and each
distinct fragment in a batch is scored once. A uniform background model is scored alongside the languages, so that
gibberish and unseen scripts get a low score instead of a confident match to the closest language.

Training runs as Spark jobs and collects only one count per piece and language to the driver. Prediction is a
row-wise map with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallow.llm.arrays import (
    Fragments,
    split_at_boundaries,
    map_texts,
    iter_slices,
    sanitize_text,
)
from fallow.llm.frames import store
from fallow.llm.lattice import NO_PIECE, Lattice, PieceTrie
from fallow.llm.vocabulary import load_sentencepiece_model, piece_ranks

UNDETERMINED = "und"

# The piece-by-language probability matrix is sent to every task, so the number of languages is capped.
MAX_LANGUAGES = 500
# Longer fragments are not words and are excluded from training. They are still scored during prediction.
MAX_LEARNED_FRAGMENT_BYTES = 256

# Minimum fraction of a language's probability mass spread uniformly over all pieces, seen or unseen.
_MIN_SMOOTHING = 0.01
# The background mass is spread uniformly. A language outscores it if it covers about a quarter of a text's pieces.
_BACKGROUND_MASS, _BACKGROUND_PRIOR = 0.1, 0.001
# Size budget for one lattice: fragment bytes times the number of languages.
_LATTICE_CELLS = 1 << 20
_SAMPLE_BUCKETS = 1 << 40


def has_letter(text: Column | str) -> Column:
    """Return whether a text contains a letter in any script, or false if it is null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def _split_into_fragments(trie: PieceTrie, texts: pa.Array) -> Fragments:
    """Lowercase texts, give the first word a leading space like all others, and split where no piece can span."""
    return split_at_boundaries(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "), trie.seams
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted ``languages``, ``priors`` and ``probabilities[piece, model]``.

    The model axis has one entry per language, followed by the background model.
    """

    trie: PieceTrie
    languages: tuple[str, ...]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most probable language ``lang_pred`` and its posterior probability ``score``."""
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = map_texts(
            self._predict_languages, text, "lang_pred string, score double"
        )
        return F.when(has_letter(text), prediction).otherwise(undetermined)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a ``[text, model]`` array of log-likelihoods, marginalised over all segmentations."""
        fragments = _split_into_fragments(self.trie, texts)
        chunks = iter_slices(
            fragments.distinct, _LATTICE_CELLS // max(len(self.priors), 4)
        )
        scores = np.concatenate(
            [
                Lattice(self.trie, chunk).log_likelihoods(self.probabilities)
                for chunk in chunks
            ]
        )
        return np.column_stack(
            [
                fragments.add_up(np.ascontiguousarray(model_scores))
                for model_scores in scores.T
            ]
        )

    def _predict_languages(self, texts: pa.Array) -> pa.Array:
        log_joint = self.log_likelihoods(texts) + np.log(self.priors)
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        predictions = pa.array(self.languages).take(log_joint[:, :-1].argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(posterior)], ["lang_pred", "score"]
        )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _fragment_counts(sample: DataFrame, trie: PieceTrie) -> DataFrame:
    """Return ``language, fragment, weight``: the frequency of each fragment in the ``text`` of each ``language``."""

    def count_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for texts in iter_slices(batch["text"]):
                distinct, codes, _ = _split_into_fragments(trie, texts)
                columns = [
                    np.full(len(distinct), language),
                    distinct,
                    np.bincount(codes),
                ]
                yield pa.record_batch(columns, ["language", "fragment", "weight"])

    counts = sample.mapInArrow(
        count_fragments, "language long, fragment binary, weight long"
    )
    words = counts.filter(F.octet_length("fragment") <= MAX_LEARNED_FRAGMENT_BYTES)
    return store(
        words.groupBy("language", "fragment").agg(F.sum("weight").alias("weight"))
    )


def _expected_counts(
    fragments: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return a ``[piece, language]`` array of expected counts under the current probabilities (the E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(probabilities.shape)
        for language, batch in _split_by_language(batches):
            lattice = Lattice(trie, batch["fragment"])
            totals[:, language] += lattice.expected_counts(
                probabilities[:, language], batch["weight"].to_numpy()
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch([cells, totals.ravel()[cells]], ["cell", "uses"])

    partial_counts = fragments.mapInArrow(count_pieces, "cell long, uses double")
    aggregated = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(probabilities.shape)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["uses"].to_numpy()
    return counts


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Normalise and smooth counts. Languages with less data per observed piece reserve more mass for unseen ones."""
    totals = counts.sum(axis=0)
    n_seen_pieces = np.minimum(counts, 1).sum(axis=0) + 1
    unseen_mass = np.maximum(n_seen_pieces / (totals + n_seen_pieces), _MIN_SMOOTHING)
    smoothed = (1 - unseen_mass) * counts / np.maximum(totals, 1) + unseen_mass / (
        len(counts) - 1
    )
    smoothed[NO_PIECE] = 0
    return smoothed


def _add_background_model(
    trie: PieceTrie, probabilities: np.ndarray, language_priors: np.ndarray
) -> np.ndarray:
    """Append the background model, and make ASCII digits, punctuation and whitespace equally likely in all models."""
    is_neutral = np.array(
        [
            piece.isascii() and not any(map(str.isalpha, piece.decode()))
            for piece in trie.pieces
        ]
    )
    pooled = probabilities[is_neutral] @ language_priors
    rescaled = (
        probabilities * (1 - pooled.sum()) / probabilities[~is_neutral].sum(axis=0)
    )
    models = np.column_stack(
        [rescaled, np.full(len(is_neutral), _BACKGROUND_MASS / len(is_neutral))]
    )
    models[is_neutral] = pooled[:, None]
    return models


def train_language_model(
    labelled: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = 2_000,
    iterations: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a unigram model for each labelled language over a fixed SentencePiece vocabulary.

    A language with more than ``docs_per_language`` rows is downsampled to about that many by a hash of id and text.
    Priors are computed before sampling. Rows with a null label or text are ignored, and duplicate rows count once
    per occurrence. If there are no labelled rows, the model has no languages.
    """
    trie = PieceTrie(
        [
            piece.encode()
            for piece in piece_ranks(load_sentencepiece_model(vocabulary_path))
        ]
    )
    df = labelled.filter(F.isnotnull(label) & F.isnotnull(text)).select(
        F.col(label).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
        (
            F.pmod(F.xxhash64(doc_id, text), F.lit(_SAMPLE_BUCKETS)) / _SAMPLE_BUCKETS
        ).alias("draw"),
    )
    label_counts = dict(
        df.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has over {MAX_LANGUAGES} values, too many to be languages"
        )
    probabilities = _smoothed_probabilities(
        np.zeros((len(trie.pieces), len(label_counts)))
    )
    if label_counts:
        language = F.array_position(F.lit(list(label_counts)), F.col("label")) - 1
        is_sampled = (
            F.col("draw")
            * F.get(F.lit(list(label_counts.values())), language.cast("int"))
            < docs_per_language
        )
        fragments = _fragment_counts(
            df.filter(is_sampled).select(language.alias("language"), "text"), trie
        )
        for _ in range(iterations):
            probabilities = _smoothed_probabilities(
                _expected_counts(fragments, trie, probabilities)
            )
    language_priors = np.array(list(label_counts.values())) / max(
        sum(label_counts.values()), 1
    )
    priors = np.append(language_priors, _BACKGROUND_PRIOR)
    return LanguageModel(
        trie,
        tuple(label_counts),
        priors,
        _add_background_model(trie, probabilities, language_priors),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to every row, replacing columns with those names.

    Prediction uses only the text, which is never truncated. The result is ``und`` with score 0 if the text is null or
    has no letters, or if the model has no languages. Ties go to the language that sorts first. Duplicate rows are
    kept, other columns pass through unchanged (including nulls), and empty input produces empty output.
    """
    scored = docs.drop("lang_pred", "score").select(
        F.struct("*").alias("row"), model.predict(text).alias("guess")
    )
    return scored.select("row.*", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and whose top language scores at least ``min_score``.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    with_letters = docs.filter(has_letter(text))
    return (
        with_letters.filter(model.predict(text)["score"] >= min_score)
        if model.languages
        else with_letters
    )
