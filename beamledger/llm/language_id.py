"""Language identification using a byte-level convolutional network trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from beamledger.llm.batches import limit_arrow_batches, utf8_bytes
from beamledger.llm.byte_network import ByteNetwork, NetworkSettings
from beamledger.llm.frames import let, is_sample_candidate, stage_dataframe
from beamledger.operators.joins import lookup_join
from beamledger.operators.ranking import top_k

UNDETERMINED = "und"

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, in code-point order, and their classifier (``None`` if there are no languages)."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.network and has_letters.any():
            probabilities = self.network.classify_texts(
                utf8_bytes(texts.filter(has_letters))
            )
            labels[has_letters] = probabilities.argmax(axis=1)
            scores[has_letters] = probabilities.max(axis=1).round(5).clip(0, 1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1_000,
    max_texts: int = 20_000,
    windows_per_text: int = 16,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns; ``doc_id`` is only used for sampling.

    The network is fitted on a bounded sample: at most ``texts_per_language`` rows per language and
    ``max_texts`` in total. The executors split each full text into ``windows_per_text`` equal segments and sample
    one training window from each. The sample, and therefore the model, is independent of row order and
    partitioning. Rows with a null language or a text without letters are ignored; if no rows remain, the model has
    no languages.
    """
    sample_hash = xxhash64("doc_id", "text", lit(settings.seed))
    window_bytes = settings.window + max(settings.widths)

    def sample_windows(data: Column) -> Column:
        n_positions = greatest(length(data).cast("long") - window_bytes + 1, lit(1))
        starts = transform(
            sequence(lit(0), lit(windows_per_text - 1)),
            lambda segment: (
                segment * n_positions + pmod(xxhash64("lot", segment), n_positions)
            )
            / windows_per_text,
        )
        return transform(
            starts, lambda start: substring(data, start.cast("int") + 1, window_bytes)
        )

    valid_rows = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    rows = valid_rows.select("lang", "text", sample_hash.alias("lot"))
    with_counts = lookup_join(
        rows, stage_dataframe(rows.groupBy("lang").count()), "lang", spread_by=["lot"]
    )
    candidates = with_counts.where(
        is_sample_candidate(col("lot"), texts_per_language, col("count"))
    ).select(
        "lang", "lot", let(col("text").cast("binary"), sample_windows).alias("windows")
    )
    ranked = top_k(candidates, ["lang"], ["lot"], texts_per_language)
    sample = (
        ranked.orderBy("rank", "lang")
        .limit(max_texts)
        .select("lang", "windows")
        .collect()
    )
    if not sample:
        return LanguageModel((), None)
    language_ids = {
        language: index
        for index, language in enumerate(sorted({row.lang for row in sample}))
    }
    texts = utf8_bytes(
        pa.array([window for row in sample for window in row.windows], pa.binary())
    )
    labels = np.repeat([language_ids[row.lang] for row in sample], windows_per_text)
    return LanguageModel(
        tuple(language_ids), ByteNetwork(len(language_ids), settings).fit(texts, labels)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted solely from the full ``text``.

    Requires no shuffle and preserves all rows, including duplicates; existing columns with these names are replaced.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties resolve to the first language in code-point order. Texts of any length are processed in batches of windows.
    """
    limit_arrow_batches(documents.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    # Wrap the UDF in a generator so that inference runs once, even if the caller later filters on the prediction.
    prediction = inline(array(predict(col("text").cast("string"))))
    return documents.drop("lang_pred", "score").select("*", prediction)
