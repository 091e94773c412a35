"""Batch inference with a user-supplied model.

A model is passed as a zero-argument loader that returns a *predictor*: a function that takes a list of texts and
returns one result per text. Each task loads the model once. For example::

    def load_model():
        classifier = pipeline("sentiment-analysis", model=MODEL_PATH)
        return lambda texts: [prediction["label"] for prediction in classifier(texts)]
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Predictor = Callable[[list[str]], Sequence]
TextModel = Callable[[], Predictor]

TEXTS_PER_CALL = 64

log = logging.getLogger(__name__)


def predict(
    text: Column, model: TextModel, result_type: pa.DataType = pa.string()
) -> Column:
    """Return the model's prediction for each text, or null if the text is null or the model fails on it.

    A model that cannot be loaded fails the job. Texts are deduplicated within each batch before inference.
    """

    @F.arrow_udf(from_arrow_type(result_type))
    def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = model()
        for texts in batches:
            encoded = texts.dictionary_encode()
            distinct = encoded.dictionary.to_pylist()
            results = [pa.array([], result_type)]
            for start in range(0, len(distinct), TEXTS_PER_CALL):
                results += _predict_isolating_failures(
                    predictor, distinct[start : start + TEXTS_PER_CALL], result_type
                )
            yield pa.concat_arrays(results).take(encoded.indices)

    return run_model(text)


def _predict_isolating_failures(
    predictor: Predictor, texts: list[str], result_type: pa.DataType
) -> Iterator[pa.Array]:
    """Run inference on ``texts``, recursively bisecting a failed batch to isolate the failing inputs."""
    try:
        results = pa.array(list(predictor(texts)), result_type)
        if len(results) != len(texts):
            raise ValueError(
                f"The model gave {len(results)} results for {len(texts)} texts."
            )
    except Exception as error:
        if len(texts) > 1:
            yield from _predict_isolating_failures(
                predictor, texts[: len(texts) // 2], result_type
            )
            yield from _predict_isolating_failures(
                predictor, texts[len(texts) // 2 :], result_type
            )
            return
        log.warning(
            "The model failed on a text of %d characters: %r", len(texts[0]), error
        )
        results = pa.nulls(1, result_type)
    yield results
