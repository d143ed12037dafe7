"""Compression-ratio quality filters: repetitive text compresses too well, and noise too poorly."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, floor, log2, percentile

from coldledger.llm.columns import expand_struct
from coldledger.llm.words import TokenizedTexts, map_text_batches, record

type Bands = tuple[tuple[int, float, float], ...]

# Expected zstandard ratios (compressed / raw) for prose: (min UTF-8 bytes, min ratio, max ratio).
# Frame and code table overhead dominates short texts, while long texts have more matches to reuse.
PROSE_BANDS = (
    (0, 0.50, np.inf),
    (128, 0.40, 1.10),
    (256, 0.36, 0.92),
    (512, 0.33, 0.82),
    (1024, 0.30, 0.74),
    (4096, 0.24, 0.68),
    (16384, 0.20, 0.64),
    (65536, 0.15, 0.62),
)

# Four bins per doubling of length gives at most 124 bins in total.
_LENGTH_BINS_PER_DOUBLING = 4
_MIN_TEXTS = 12
# Tukey's fence for extreme outliers, in interquartile ranges beyond the quartile.
_OUTLIER_FACTOR = 3

_SYMBOLS = b"#*$%&|<>"
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, ratio double, low_share double, high_share double,"
    " reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``most_outside`` is the max fraction of bytes in out-of-band chunks."""

    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 1024
    most_outside: float = 0.3
    level: int = 3
    fewest_words: int = 50
    most_repeat_percent: int = 50

    def __post_init__(self) -> None:
        starts = [band[0] for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)):
            raise ValueError("Bands must start at 0 bytes and ascend")

    def compressor(self) -> zstandard.ZstdCompressor:
        """Create the compressor that the bands are calibrated for."""
        return zstandard.ZstdCompressor(level=self.level, write_content_size=False)

    def side(self, sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Compare each ratio with the band for its size: -1 if below, 1 if above, otherwise 0."""
        starts, lower_bounds, upper_bounds = np.array(self.bands).T
        band_indices = np.searchsorted(starts, sizes, side="right") - 1
        return (ratios > upper_bounds[band_indices]).astype(int) - (
            ratios < lower_bounds[band_indices]
        )


def fit_bands(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    margin: float = 0.1,
    *,
    text_col: str = "text",
) -> QualityRules:
    """Return ``rules`` with lower bounds tightened to fit the ratios in ``docs_df`` at each length.

    General-purpose bands are wide, whereas a single corpus closely follows one curve. Each length
    bin yields a candidate bound at its lower Tukey fence, at least ``margin`` times the median below
    the median. Candidates are smoothed with a five-bin rolling median, so duplicates that dominate
    a bin do not set its bound. Fit each writing system separately, as they compress differently.

    All rows are measured in full, including duplicates, and only one row per bin is collected.
    Null and empty texts and other columns are ignored. Bins with fewer than 12 texts yield no
    candidate, so empty input leaves the bands unchanged.
    """

    def measure_compression(texts: pa.Array) -> pa.Array:
        sizes, ratios = _compression_ratios(
            rules.compressor(), texts.cast(pa.binary()).to_pylist()
        )
        return record(size=sizes, ratio=ratios.round(3))

    ratios_df = docs_df.select(
        map_text_batches(
            measure_compression, "size long, ratio double", text_col
        ).alias("text")
    )
    by_length_bin = ratios_df.groupBy(
        floor(log2("text.size") * _LENGTH_BINS_PER_DOUBLING)
    )
    quartiles_df = by_length_bin.agg(
        count("*"), percentile("text.ratio", [0.25, 0.5, 0.75])
    )
    candidate_bounds = {
        bin_index: min(q1 - _OUTLIER_FACTOR * (q3 - q1), median * (1 - margin))
        for bin_index, n_texts, (q1, median, q3) in quartiles_df.collect()
        if bin_index is not None and n_texts >= _MIN_TEXTS
    }
    return replace(rules, bands=_raise_lower_bounds(rules.bands, candidate_bounds))


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add word statistics, compression ratios and a pass/fail flag to each row, without a shuffle.

    The base rules compute n_words; word_chars; n_symbols (any of ``#*$%&|<>``); n_dup_lines
    (non-blank lines that duplicate an earlier line); and n_repeat_words (words in a repeated
    trigram). base_failed flags texts with too few words or too many repeated words.

    Each text is then compressed in full (ratio) and in fixed-size chunks, each checked against the
    band for its length. low_share and high_share are the fractions of bytes in chunks below and
    above their band, which exposes junk embedded in otherwise clean text. kept is true if all rules
    pass; otherwise reason is too_short, repeated_words, repetitive or incompressible.

    Null text is treated as empty: all counts are 0, ratio is null and reason is too_short. Long
    texts are not truncated, and values exactly at a threshold pass. Rows are evaluated independently
    on their text alone, so duplicates get the same result and empty input produces empty output.
    The new columns replace any with the same name.
    """
    return expand_struct(
        docs_df,
        map_text_batches(partial(_evaluate_batch, rules), _RESULT_SCHEMA, text_col),
    )


def _raise_lower_bounds(bands: Bands, candidate_bounds: dict[int, float]) -> Bands:
    """Split bands at length bin edges, using the stricter of the current and fitted lower bounds."""
    smoothed_bounds = {0: 0.0}
    for bin_index in range(max(candidate_bounds, default=0) + 3):
        window = [
            candidate_bounds.get(bin_index + offset, 0) for offset in range(-2, 3)
        ]
        smoothed_bounds[math.ceil(2 ** (bin_index / _LENGTH_BINS_PER_DOUBLING))] = (
            float(np.median(window))
        )
    fitted_bands = []
    for start in sorted({*smoothed_bounds, *(band[0] for band in bands)}):
        _, lower, upper = max(band for band in bands if band[0] <= start)
        lower = max(
            lower,
            smoothed_bounds[max(size for size in smoothed_bounds if size <= start)],
        )
        if not fitted_bands or fitted_bands[-1][1:] != (lower, upper):
            fitted_bands.append((start, lower, upper))
    return tuple(fitted_bands)


def _evaluate_batch(rules: QualityRules, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    n_repeat_words = words.total(_repeated_trigram_mask(words))
    too_short = words.counts < rules.fewest_words
    too_repetitive = 100 * n_repeat_words > rules.most_repeat_percent * words.counts

    compressor = rules.compressor()
    sizes, ratios = _compression_ratios(compressor, encoded_texts)
    low_share, high_share = _out_of_band_fractions(rules, compressor, encoded_texts)
    band_side = rules.side(sizes, ratios)
    fails_chunk_check = (band_side == 0) & (low_share + high_share > rules.most_outside)
    band_side[fails_chunk_check] = np.where(low_share >= high_share, -1, 1)[
        fails_chunk_check
    ]

    reasons = np.select(
        [too_short, too_repetitive, band_side < 0, band_side > 0],
        ["too_short", "repeated_words", "repetitive", "incompressible"],
        "",
    )
    return record(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        n_symbols=sizes
        - np.array(
            [len(text.translate(None, _SYMBOLS)) for text in encoded_texts], int
        ),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in encoded_texts], int
        ),
        n_repeat_words=n_repeat_words,
        base_failed=too_short | too_repetitive,
        kept=reasons == "",
        ratio=pa.array(ratios, mask=sizes == 0),
        low_share=low_share,
        high_share=high_share,
        reason=pa.array(reasons, pa.string(), mask=reasons == ""),
    )


def _compression_ratios(
    compressor: zstandard.ZstdCompressor, buffers: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(buffer) for buffer in buffers], int)
    compressed_sizes = np.array(
        [len(compressor.compress(buffer)) for buffer in buffers], int
    )
    return sizes, compressed_sizes / np.maximum(sizes, 1)


def _out_of_band_fractions(
    rules: QualityRules, compressor: zstandard.ZstdCompressor, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's bytes in chunks below and above their band."""
    chunk_size = rules.chunk_bytes
    text_sizes = np.array([len(text) for text in texts], int)
    text_indices = np.repeat(np.arange(len(texts)), -(-text_sizes // chunk_size))
    chunks = [
        text[offset : offset + chunk_size]
        for text in texts
        for offset in range(0, len(text), chunk_size)
    ]
    sizes, ratios = _compression_ratios(compressor, chunks)
    band_side = rules.side(sizes, ratios)
    bytes_below, bytes_above = (
        np.bincount(text_indices, sizes * (band_side == sign), len(texts))
        for sign in (-1, 1)
    )
    return bytes_below / np.maximum(text_sizes, 1), bytes_above / np.maximum(
        text_sizes, 1
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = text_indices[starts]
    for offset in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask
