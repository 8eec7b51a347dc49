"""Detect benchmark contamination in training documents using winnowing, implemented in Spark SQL.

Each sliding window of ``span`` words is fingerprinted by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have identical fingerprints, so joining documents to the benchmark on fingerprint
has no false negatives. Adjacent windows usually share a fingerprint, so the join sees about one row per four words.
Each candidate match is then extended to the full benchmark window and compared exactly to remove false positives.
"""

import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.arrays import let, one_based_indices
from siftline.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    size_aware_join,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from siftline.workspace import Measured, materialize, store

DEFAULT_WINDOW_WORDS = 13
DEFAULT_MIN_SHARE = Fraction(1, 20)
# Matches runs of anything except non-alphanumeric ASCII. Listing characters individually lets Java use a bitmap lookup.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Low bits of a packed k-gram hash, reserved for its word offset in the window so that ties go to the leftmost k-gram.
_LEAD_BITS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    min_share: Fraction = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or all words of a shorter item.
    ``n_hit`` counts the words covered by any matching window. A document is contaminated if it has a match and at
    least ``min_share`` of its words are covered. Items without words match nothing. Item ids are returned as distinct
    strings, with null mapped to "". A null text has no words and is never contaminated. Duplicate input rows each
    produce an output row.
    """
    screened, matches = _find_benchmark_matches(
        documents, benchmark, window_words, min_share
    )
    document_rows = screened.select(
        *DOCUMENT_KEY, "n_words", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return size_aware_join(document_rows, matches, DOCUMENT_KEY, "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    min_share: Fraction = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    _, matches = _find_benchmark_matches(documents, benchmark, window_words, min_share)
    contaminated_keys = matches.where("contaminated").select(*DOCUMENT_KEY)
    return join_document_results(
        select_keyed_rows(documents), contaminated_keys, "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, min_share: Fraction
) -> tuple[DataFrame, DataFrame]:
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    spans = sorted(
        {
            window_words,
            *(row.span for row in windows.frame.select("span").distinct().collect()),
        }
    )
    screened = store(_find_candidates(documents, windows.frame, spans), "screened")
    return screened, _verify_candidates(
        documents, screened, windows, Fraction(min_share).limit_denominator()
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each window's ``item_id``, ``phrase``, ``length`` and ``span`` (the number of words fingerprinted).

    An item shorter than ``window_words`` is fingerprinted on its longest power-of-two prefix, so documents only need
    to be winnowed for a few spans regardless of the item lengths.
    """

    def sliding_windows(words: Column) -> Column:
        num_windows = F.least(
            F.size(words), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            one_based_indices(num_windows),
            lambda start: F.slice(words, start, window_words),
        )

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    spans = [
        window_words,
        *(1 << power for power in reversed(range(window_words.bit_length()))),
    ]
    return benchmark.select(
        item_id,
        F.explode(let(_ascii_lowercase_words(), sliding_windows)).alias("words"),
    ).select(
        "item_id",
        F.array_join("words", " ").alias("phrase"),
        F.size("words").alias("length"),
        F.coalesce(*(F.when(F.size("words") >= span, span) for span in spans)).alias(
            "span"
        ),
    )


def _find_candidates(
    documents: DataFrame, windows: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Return ``n_words``, the row count (``copies``) and candidate match ranges (``places``) per document key."""
    phrases = windows.select(
        "length", F.col("span").alias("own_span"), F.col("phrase").alias("text")
    )
    fingerprint_index = (
        _winnow_fingerprints(phrases, spans)
        .where(F.col("opens") & (F.col("span") == F.col("own_span")))
        .groupBy("fingerprint")
        .agg(
            F.collect_set(
                F.struct((F.col("position") - 1).alias("lead"), "length")
            ).alias("shapes")
        )
    )

    def to_range(entry: Column) -> Column:
        return F.struct(
            (F.col("position") - entry["lead"]).alias("start"),
            entry["length"].alias("length"),
        )

    once_per_row = F.col("opens") & (F.col("span") == spans[0])
    return (
        size_aware_join(
            _winnow_fingerprints(select_keyed_texts(documents), spans),
            fingerprint_index,
            ["fingerprint"],
            "left",
        )
        .where(once_per_row | F.isnotnull("shapes"))
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            F.count_if(once_per_row).alias("copies"),
            F.collect_set(F.transform("shapes", to_range)).alias("places"),
        )
        .withColumn("places", F.flatten("places"))
    )


def _winnow_fingerprints(texts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For each ``span``, return the ``fingerprint`` and ``position`` of every k-gram with a window's minimum hash.

    A k-gram is half a window long. The first window of a text is flagged by ``opens`` and always produces a row, even
    if the text is too short. ``text`` is replaced by ``n_words``; other columns pass through. Each window is a row
    with one column per word so that Spark can use code generation; higher-order array functions would be interpreted.
    """
    passthrough_cols = [*(name for name in texts.columns if name != "text"), "n_words"]
    shifts = range(max(spans) + 1)
    # Uppercasing can add false positives but never loses a match, and is much cheaper than case-folding only A-Z.
    tokenized = texts.withColumn("words", _extract_words(F.upper("text"))).withColumn(
        "n_words", F.size("words")
    )
    windows = F.arrays_zip(
        *(F.slice("words", shift + 1, "n_words").alias(str(shift)) for shift in shifts)
    )
    exploded = tokenized.select(
        *passthrough_cols, F.posexplode_outer(windows).alias("start", "stretch")
    )
    passthrough_cols.append("start")
    hashed = exploded.select(
        *passthrough_cols,
        *(F.xxhash64(f"stretch.{shift}").alias(f"word_{shift}") for shift in shifts),
    )

    start = F.coalesce("start", F.lit(0))
    packed_hashes, selected_hashes = {}, []
    for span in spans:
        gram_words = (span + 1) // 2
        hash_cols = [f"mark_{span}_{offset}" for offset in range(span - gram_words + 2)]
        for offset, name in enumerate(hash_cols):
            gram_hash = F.xxhash64(
                F.lit(span), *(f"word_{offset + shift}" for shift in range(gram_words))
            )
            packed_hashes[name] = F.shiftleft(gram_hash, _LEAD_BITS).bitwiseOR(offset)
        min_hash = _least(hash_cols[:-1])
        next_min_hash = _least(hash_cols[1:])
        remaining_words = F.col("n_words") - start - span
        is_last_in_run = (remaining_words == 0) | (
            (remaining_words > 0) & (min_hash != next_min_hash)
        )
        selected_hashes.append(F.when((start == 0) | is_last_in_run, min_hash))

    return (
        hashed.withColumns(packed_hashes)
        .select(
            *passthrough_cols,
            F.posexplode(F.array(*selected_hashes)).alias("tier", "mark"),
        )
        .where(F.isnotnull("mark"))
        .select(
            *passthrough_cols[:-1],
            F.lit(list(spans))[F.col("tier")].alias("span"),
            (start == 0).alias("opens"),
            F.shiftright("mark", _LEAD_BITS).alias("fingerprint"),
            (
                start + 1 + F.col("mark").bitwiseAND((1 << _LEAD_BITS) - 1).cast("int")
            ).alias("position"),
        )
    )


def _verify_candidates(
    documents: DataFrame, screened: DataFrame, windows: Measured, min_share: Fraction
) -> DataFrame:
    """Return ``n_hit``, ``item_ids`` and ``contaminated`` for each document key with an exact window match."""

    def extract_phrases(words: Column) -> Column:
        def is_in_bounds(match: Column) -> Column:
            return match["start"].between(1, F.size(words) - match["length"] + 1)

        def with_phrase(match: Column) -> Column:
            return match.withField(
                "phrase",
                F.array_join(F.slice(words, match["start"], match["length"]), " "),
            )

        return F.transform(F.filter("places", is_in_bounds), with_phrase)

    candidate_docs = screened.where(F.size("places") > 0).drop("copies")
    candidate_phrases = join_document_results(
        select_keyed_texts(documents), candidate_docs
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        F.inline(let(_ascii_lowercase_words(), extract_phrases)),
    )
    benchmark_phrases = windows.derive(
        windows.frame.select("phrase", "item_id").distinct()
    )
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hit_count = F.col("n_hit")
    word_count = F.col("n_words").cast("long")
    return (
        size_aware_join(candidate_phrases, benchmark_phrases, ["phrase"])
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(covered_positions))))
            .cast("long")
            .alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            hit_count * min_share.denominator >= word_count * min_share.numerator,
        )
        .drop("n_words")
    )


def _ascii_lowercase_words() -> Column:
    return _extract_words(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _least(cols: Sequence[str]) -> Column:
    return F.least(*cols) if len(cols) > 1 else F.col(cols[0])
