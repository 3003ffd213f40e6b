"""Detect licence notices in text with MinHash LSH, using only built-in Spark expressions.

Texts are scanned in overlapping windows of word shingles. Templates are split into chunks short
enough that every occurrence of a chunk fits entirely in some window, so one window size works for
templates of any length. A window that shares a MinHash band with a chunk makes its template a
candidate, which is verified by the exact containment of the template's shingles around that window.
All of this runs in the stage that scans the texts; only verified matches are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from aislerank.execution import get_broadcast_bytes, materialize
from aislerank.llm.license_notices import NoticeTemplate, iter_notice_templates

# Notice matching ignores case and punctuation.
_WORD_PATTERN = r"[\p{L}\p{N}]+"

_MIN_PASS_BYTES = 1 << 18


@dataclass(frozen=True)
class ScanSettings:
    """Shingling, windowing and LSH parameters for licence scanning.

    Shingles have `shingle_words` words, the length of the shortest notices. Each window covers
    `window` shingles and advances by `stride`. A template matches when the fraction of its shingles
    found is at least `containment`. The number of bands is chosen so that the false negative
    probability at that threshold is below `miss_chance`.
    """

    shingle_words: int = 3
    window: int = 8
    stride: int = 4
    containment: float = 0.8
    rows_per_band: int = 1
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride < self.window
            or min(self.shingle_words, self.rows_per_band) < 1
        ):
            raise ValueError(f"windows must overlap and sizes must be positive: {self}")
        if not (0 < self.containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(f"containment and miss_chance must be fractions: {self}")

    @property
    def piece(self) -> int:
        """Template chunk size: the longest run of shingles guaranteed to fit in one window."""
        return self.window - self.stride + 1

    def band_count(self, jaccard: float) -> int:
        """Return the minimum number of bands with (1 - jaccard^rows)^bands <= `miss_chance`."""
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(jaccard**self.rows_per_band))
        )


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return templates for common licences, with the columns `license`, `text` and `required`."""
    template_structs = [
        struct(lit(name), lit(text), lit(list(required)).cast("array<string>"))
        for name, text, required in iter_notice_templates()
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(template_structs)))
        .toDF(*NoticeTemplate._fields)
    )


def scan_licenses(
    documents: DataFrame, templates: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return the best match per `doc_id` and `license`, with its `containment` and `first_word`.

    `templates` has the columns `license` and `text`. A licence may have several templates, and
    notices or key paragraphs are cheaper to verify than full legal texts. An optional `required`
    column lists template phrases that a match must contain in full, which distinguishes notices that
    differ only in a name or version. A catalogue that exceeds the broadcast limit is searched in
    multiple passes. `first_word` is a zero-based word offset, where a word is an alphanumeric run.

    Texts and templates that are null or shorter than a shingle never match, nor do templates with a
    null `license`. Texts are never truncated. Rows with the same or a null id are aggregated
    together, and ties go to the earliest match. Empty inputs produce an empty result, and other
    columns are ignored.
    """
    named_templates = templates.where(col("license").isNotNull())
    phrases = (
        col("required") if "required" in named_templates.columns else array(lit(""))
    )
    required = transform(
        array_compact(phrases), lambda phrase: _shingles(_tokenize(phrase), settings)
    )
    required = coalesce(flatten(required), array())
    catalogue = materialize(
        _compute_shingles(
            named_templates.withColumn("required", required),
            settings,
            "license",
            "required",
        )
        .where(size("shingles") > 0)
        .distinct()
        .withColumn("template", xxhash64("license", "shingles", "required"))
    )
    chunks = materialize(
        _split_templates(catalogue.frame, settings), jaccard="min(jaccard)"
    )
    num_bands = settings.band_count(chunks.metrics["jaccard"]) if chunks.rows else 1
    lsh_index = materialize(
        _with_band_keys(
            chunks.frame.withColumn("start", lit(0)), num_bands, settings
        ).select("band_key", "template", "offset")
    )

    shingled_docs = _compute_shingles(documents, settings, "doc_id")
    last_start = greatest(size("shingles") - settings.piece, lit(0))
    starts = sequence(lit(0), last_start, lit(settings.stride))
    start = explode(when(size("shingles") > 0, starts))
    windows = _with_band_keys(
        shingled_docs.withColumn("start", start), num_bands, settings
    )

    bytes_per_pass = max(get_broadcast_bytes(documents.sparkSession), _MIN_PASS_BYTES)
    num_passes = max(lsh_index.pieces(bytes_per_pass), catalogue.pieces(bytes_per_pass))
    template_lookup = catalogue.frame.withColumnRenamed("shingles", "wanted")

    def find_matches(pass_index: int) -> DataFrame:
        in_pass = pmod("template", lit(num_passes)) == pass_index
        candidates = windows.join(broadcast(lsh_index.frame.where(in_pass)), "band_key")
        return _verify_candidates(
            candidates.join(broadcast(template_lookup.where(in_pass)), "template"),
            settings,
        )

    matches = reduce(DataFrame.unionByName, map(find_matches, range(num_passes)))
    earliest_matches = matches.groupBy("doc_id", "license", "containment").agg(
        F.min("first_word").alias("first_word")
    )
    return earliest_matches.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"),
        max_by("first_word", "containment").alias("first_word"),
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _shingles(words: Column, settings: ScanSettings) -> Column:
    def hash_shingle(first_word: Column, position: Column) -> Column:
        return xxhash64(
            first_word, *(words[position + n] for n in range(1, settings.shingle_words))
        )

    num_shingles = greatest(size(words) - (settings.shingle_words - 1), lit(0))
    return transform(F.slice(words, 1, num_shingles), hash_shingle)


def _compute_shingles(
    df: DataFrame, settings: ScanSettings, *keep_cols: str
) -> DataFrame:
    """Return `keep_cols` and a `shingles` array of the text's shingle hashes, in order."""
    tokenized = df.select(*keep_cols, _tokenize("text").alias("words"))
    return tokenized.select(
        *keep_cols, _shingles(col("words"), settings).alias("shingles")
    )


def _split_templates(catalogue: DataFrame, settings: ScanSettings) -> DataFrame:
    """Split templates into disjoint chunks, each with the minimum `jaccard` that LSH must detect.

    The shingles that a match may be missing are spread over the chunks, so at least one chunk is
    missing no more than the average. The bound is that chunk's similarity to its enclosing window.
    """
    length = size("shingles")
    num_chunks = greatest(floor(length / settings.piece).cast("int"), lit(1))
    max_missing = length - floor(length * settings.containment)
    offsets = sequence(lit(0), (num_chunks - 1) * settings.piece, lit(settings.piece))
    num_distinct = size(array_distinct("shingles"))
    min_overlap = greatest(num_distinct - col("lacking"), lit(1))
    return (
        catalogue.withColumn("lacking", floor(max_missing / num_chunks))
        .withColumn("offset", explode(offsets))
        .withColumn("shingles", F.slice("shingles", col("offset") + 1, settings.piece))
        .withColumn(
            "jaccard", min_overlap / (settings.window + num_distinct - min_overlap)
        )
    )


def _with_band_keys(
    windows: DataFrame, num_bands: int, settings: ScanSettings
) -> DataFrame:
    """Return one row per LSH band for the window of `shingles` that begins at `start`.

    Bands are rows rather than array elements, and the window is first unpacked into columns, so
    that Spark compiles the hashing into one tight loop.
    """
    last_index = size("shingles") - 1
    shingle_cols = {
        f"member_{n}": coalesce(
            get("shingles", least(col("start") + n, last_index)), lit(0)
        )
        for n in range(settings.window)
    }
    seeds = [
        col("band"),
        *(col("band") + n * num_bands for n in range(1, settings.rows_per_band)),
    ]
    minhashes = [
        least(*(xxhash64(seed, col_name) for col_name in shingle_cols))
        for seed in seeds
    ]
    band = explode(sequence(lit(0), lit(num_bands - 1)))
    banded = windows.withColumns(shingle_cols).withColumn("band", band)
    return banded.withColumn("band_key", xxhash64(*minhashes))


def _verify_candidates(candidates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Keep candidates with all required shingles and enough containment in the aligned region."""
    length = size("wanted")
    margin = settings.window + ceil(length * (1 - settings.containment)).cast("int")
    aligned_start = col("start") - col("offset")
    region_start = greatest(aligned_start - margin, lit(0))
    region = F.slice(
        "shingles", region_start + 1, aligned_start + length + margin - region_start
    )
    overlap = array_intersect(region, "wanted")
    scored = candidates.where(size(array_except("required", region)) == 0).select(
        "doc_id",
        "license",
        (size(overlap) / size(array_distinct("wanted"))).alias("containment"),
        (region_start + array_position(region, get(overlap, 0)) - 1).alias(
            "first_word"
        ),
    )
    return scored.where(col("containment") >= settings.containment)
