"""Score texts by how well a context-mixing compressor trained on a corpus predicts them.

Training scans the corpus once and aggregates it into distinct byte windows with counts. Later steps
use only that aggregate: the counters are summed, and the mixer is trained online in parallel streams.
Scoring needs no shuffle, since the model's size is fixed by its `ModelShape`. See `mixer` for model details.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import from_bytes, to_bytes
from cardmart.llm.frames import column, columns_except, unique_column_name
from cardmart.llm.mixer import (
    MAX_ORDER,
    Mixer,
    ModelShape,
    code_lengths,
    count_bits,
    learn_online,
    mixer_stats_size,
    build_mixer,
    splitmix64,
)
from cardmart.llm.texts import map_texts, text_slices
from cardmart.storage.scratch import materialize_with_metrics

LEARNING_RATE = 0.002
STREAM_WINDOWS = 250_000
_SLICE_BYTES = 5 << 19
_PAGE_SIZE = 1 << 15


class MixingModel(NamedTuple):
    shape: ModelShape
    counters: np.ndarray
    mixer: Mixer


def train(
    documents_df: DataFrame,
    text_column: str = "text",
    shape: ModelShape = ModelShape(),
    stream_windows: int = STREAM_WINDOWS,
) -> MixingModel:
    """Train a model on every byte of every text. The result is independent of the input partitioning.

    Null text is treated as empty, and duplicate rows count once per occurrence. With empty input, the model
    predicts every bit with probability 0.5. The counters take `8 << shape.table_bits` bytes.
    """
    if (
        list(shape.orders) != sorted(set(shape.orders))
        or not 0 <= shape.orders[0] <= shape.orders[-1] <= MAX_ORDER
    ):
        raise ValueError(f"orders must ascend from 0 to at most {MAX_ORDER}")
    if not 8 <= shape.table_bits <= 27:
        raise ValueError(
            "table_bits must be from 8 to 27, so that the counters can be broadcast"
        )
    windows_df, metrics = materialize_with_metrics(
        documents_df.select(column(text_column).alias("text"))
        .mapInArrow(partial(_count_windows, shape), "window bigint, times bigint")
        .groupBy("window")
        .agg(F.sum("times").alias("times"))
    )
    streams_df = windows_df.withColumn(
        "stream",
        F.pmod(F.xxhash64("window"), F.lit(metrics["rows"] // stream_windows + 1)),
    )
    counters = _sum_over_streams(
        streams_df, partial(count_bits, shape), 2 << shape.table_bits, np.float32
    )
    mixer_stats = _sum_over_streams(
        streams_df,
        partial(learn_online, shape, counters),
        mixer_stats_size(shape),
        np.float64,
    )
    return MixingModel(shape, counters, build_mixer(shape, mixer_stats))


def score(
    df: DataFrame,
    model: MixingModel,
    text_column: str = "text",
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Add or replace `bits` (the text's total code length), `n_bytes` and `bits_per_byte`.

    Each text is normalized to its words, with A-Z lowercased and a space after each, plus an end marker,
    so a null or blank text has one byte. The final mixer adapts to each text at `learning_rate` and is
    then reset, so identical texts get the same score and no text affects another's.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bits, lengths = code_lengths(*model, texts, learning_rate)
        return pa.StructArray.from_arrays(
            [bits, lengths, bits / lengths], ["bits", "n_bytes", "bits_per_byte"]
        )

    temp_column = unique_column_name(df, "code_length")
    scores = map_texts(
        score_batch,
        column(text_column),
        "bits double, n_bytes bigint, bits_per_byte double",
        _SLICE_BYTES,
    )
    passthrough_columns = columns_except(df, "bits", "n_bytes", "bits_per_byte")
    return df.withColumn(temp_column, scores).select(
        *passthrough_columns, f"{temp_column}.*"
    )


def _count_windows(
    shape: ModelShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate window counts so that a frequent window is shuffled only once per batch."""
    for batch in batches:
        windows = np.empty(0, np.int64)
        totals = np.empty(0)
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            all_windows, starts, _ = shape.windows(batch["text"][chunk])
            padding_idx = starts[1:, None] - 1 - np.arange(MAX_ORDER)
            chunk_windows, counts = np.unique(
                np.delete(shape.masked(all_windows), padding_idx.ravel()),
                return_counts=True,
            )
            windows, inverse = np.unique(
                np.append(windows, chunk_windows), return_inverse=True
            )
            totals = np.bincount(inverse, np.append(totals, counts))
        yield pa.record_batch({"window": windows, "times": totals.astype(np.int64)})


def _sum_over_streams(
    streams_df: DataFrame,
    vector_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Apply `vector_fn` to each stream's pseudorandomly ordered windows and counts, and sum the resulting vectors.

    Executors sum the vectors page by page, so the driver collects one total regardless of the number of streams.
    """
    num_pages = -(-size // _PAGE_SIZE)

    def build_sparse_pages(stream: pa.Table) -> pa.Table:
        windows = stream["window"].to_numpy()
        counts = stream["times"].to_numpy()
        permutation = np.argsort(splitmix64(windows.view(np.uint64)))
        vector = vector_fn(windows[permutation], counts[permutation])
        nonzero_idx = np.flatnonzero(vector)
        offsets = np.searchsorted(nonzero_idx, np.arange(num_pages + 1) * _PAGE_SIZE)
        return pa.table(
            {
                "page": np.arange(num_pages),
                "places": from_bytes(
                    (nonzero_idx % _PAGE_SIZE).astype(np.uint16), offsets
                ).cast(pa.binary()),
                "amounts": from_bytes(vector[nonzero_idx], offsets).cast(pa.binary()),
            }
        )

    def sum_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PAGE_SIZE)
        for batch in batches:
            page = batch["page"][:1]
            np.add.at(
                total,
                to_bytes(batch["places"])[0].view(np.uint16),
                to_bytes(batch["amounts"])[0].view(float),
            )
        yield pa.record_batch(
            {"page": page, "amounts": [total.astype(dtype).tobytes()]}
        )

    totals = (
        streams_df.groupBy("stream")
        .applyInArrow(build_sparse_pages, "page bigint, places binary, amounts binary")
        .groupBy("page")
        .applyInArrow(sum_page, "page bigint, amounts binary")
        .toArrow()
    )
    vector = np.zeros((num_pages, _PAGE_SIZE), dtype)
    for page, values in zip(totals["page"], totals["amounts"]):
        vector[page.as_py()] = np.frombuffer(values.as_buffer(), dtype)
    return vector.ravel()[:size]
