"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases that occur in a language's reference text.
The reference's suffix automaton finds these in one transition per byte. The phrase count times the encoding
cost per phrase estimates the cross entropy, and the language with the lowest estimate is predicted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import sample_by_label
from tillroll.llm.text_batches import (
    concat_text_bytes,
    map_text_batches,
    lengths_to_offsets,
    to_struct_array,
)

UNDETERMINED = "und"

# Chunk size per lane for vectorised parsing. Each lane starts a new phrase, which affects all languages equally.
LANE_BYTES = 256

# Size limit for the broadcast automata. They use about 300 bytes per reference byte, more for a large alphabet.
MAX_AUTOMATA_BYTES = 512 * 1024 * 1024

# Per-phrase encoding cost in addition to its offset in the reference: its length, or a byte not in the reference.
_EXTRA_BITS = 8

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_UNSEEN, _PADDING = 0, 1
_RESULT_TYPE = "struct<lang_pred: string, score: double, mean_phrase: double>"

# A byte-to-column lookup, and a transition table mapping (state, column) to the flat offset of the next state's row.
Automaton = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """UTF-8 reference text for each language, normalised to lowercase letters and single spaces."""

    references: dict[str, bytes]


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    sample_size: int = 512,
    reference_bytes: int = 32 * 1024,
    max_languages: int = 200,
) -> LanguageModel:
    """Build a reference of up to ``reference_bytes`` per language, drawn evenly from ``sample_size`` documents.

    Rows with no label, no id or no letters are ignored. Raises an error if there are more than ``max_languages``
    labels. Using a model whose automata exceed 512 MiB also raises, so reduce ``reference_bytes`` when fitting
    a large number of languages.
    """
    labelled = docs.select("doc_id", "text", F.col(label).cast("string").alias("label"))
    references = {}
    for language, sample in sample_by_label(
        labelled, sample_size, reference_bytes // 16, max_languages
    ).items():
        excerpts = [
            excerpt
            for excerpt in _normalise_texts(pa.array(sample.excerpts, pa.string()))
            if excerpt
        ]
        if excerpts:
            bytes_per_excerpt = max(reference_bytes // len(excerpts) - 1, 1)
            references[language] = b" ".join(
                _middle_slice(excerpt, bytes_per_excerpt) for excerpt in excerpts
            )[:reference_bytes]
    return LanguageModel(references)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``mean_phrase`` columns, based only on the text.

    ``mean_phrase`` is the mean phrase length in bytes for the predicted language. ``score``, from 0 to 1, is that
    language's softmax probability, where each additional phrase makes a language about e times less likely. It is
    scaled down to 0 as the mean phrase length falls from two bytes to one, as happens with an unknown script.

    Ties are broken by language name. Null texts, texts with no letters and all texts under an empty model get
    ``und`` with score 0. Rows are processed independently, so duplicates and null ids are preserved.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "mean_phrase")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    prediction = _prediction_column(docs, model)
    allowed_languages = list(model.references) if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def compile_automaton(reference: bytes) -> Automaton:
    """Compile the suffix automaton into a dense transition table, where a mismatched byte starts a new phrase.

    The first rows, one per column, are the states reached when that column's byte starts a phrase.
    """
    byte_to_column = np.full(256, _UNSEEN, np.uint8)
    alphabet = sorted(set(reference))
    byte_to_column[0], byte_to_column[alphabet] = _PADDING, np.arange(
        2, len(alphabet) + 2
    )
    width = len(alphabet) + 2
    transitions = _build_suffix_automaton(reference.translate(byte_to_column.tobytes()))

    table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
    source, column, target = np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ]
    ).T
    table[width + source, column] = width + target
    table[:, _PADDING] = width
    table[2:width] = table[table[width, 2:]]
    return byte_to_column, table * width


def count_phrases(texts: list[bytes], automata: list[Automaton]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton."""
    n_lanes = [-(-len(text) // LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * LANE_BYTES, b"\0") for text, n in zip(texts, n_lanes)
    )
    interleaved = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.tobytes()
    counts = []
    for byte_to_column, table in automata:
        width, flat_table = table.shape[1], table.ravel()
        state = np.zeros(sum(n_lanes), np.int32)
        lane_phrase_counts = np.zeros(sum(n_lanes), np.int16)
        for symbols in np.frombuffer(
            interleaved.translate(byte_to_column.tobytes()), np.uint8
        ).reshape(LANE_BYTES, -1):
            state = flat_table.take(state + symbols)
            lane_phrase_counts += state < width * width
        counts.append(
            np.diff(lengths_to_offsets(lane_phrase_counts)[lengths_to_offsets(n_lanes)])
        )
    return np.transpose(counts)


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    languages = sorted(model.references)
    if not languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(_RESULT_TYPE)
    references = [model.references[language] for language in languages]
    automata = []
    for reference in references:
        automata.append(compile_automaton(reference))
        if sum(table.nbytes for _, table in automata) > MAX_AUTOMATA_BYTES:
            raise ValueError(
                f"{len(languages)} automata are too large to broadcast; fit with fewer reference_bytes"
            )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)
    phrase_bits = np.log2(list(map(len, references))) + _EXTRA_BITS
    return map_text_batches(
        lambda: partial(
            _predict_language_batch,
            languages,
            broadcast_automata.value,
            phrase_bits / phrase_bits.max(),
        ),
        _RESULT_TYPE,
    )


def _predict_language_batch(
    languages: list[str],
    automata: list[Automaton],
    phrase_costs: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    normalised = _normalise_texts(texts)
    phrase_counts = count_phrases(normalised, automata)
    costs = phrase_counts * phrase_costs
    best_indices = costs.argmin(axis=1)
    probability = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
    mean_phrase_length = (
        has_letter
        * list(map(len, normalised))
        / np.maximum(phrase_counts[np.arange(len(best_indices)), best_indices], 1)
    )
    predictions = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, best_indices, len(languages))
    )
    return to_struct_array(
        lang_pred=predictions,
        score=probability * np.clip(mean_phrase_length - 1, 0, 1),
        mean_phrase=mean_phrase_length,
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    data, offsets = data.translate(_LETTER_TRANSLATION_TABLE), offsets.tolist()
    return [
        b" ".join(data[start:stop].split()) for start, stop in zip(offsets, offsets[1:])
    ]


def _middle_slice(text: bytes, length: int) -> bytes:
    return text[max(len(text) - length, 0) // 2 :][:length]


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions (Blumer et al., 1985). Paths from state 0 are the substrings of ``text``."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions
