"""Detect credentials in text with Spark SQL, using known patterns and a token randomness score.

Two first-order character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged when it is far more likely under the first model than the second.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.arrays import let, one_based_indices, cumulative_sums
from siftline.llm.documents import text_or_empty

# The characters of hexadecimal, Base64 and URL-safe tokens.
ALPHABET = string.digits + string.ascii_letters + "+/_-"
_SMOOTHING = 0.5
_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,secret_start:int>>"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: ``group`` captures a secret of at least ``min_length`` characters at the end of ``pattern``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every character transition in ``ALPHABET``."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on bigram counts from ``sample``, labelled by ``is_random``. At most 2 x 66 x 66 counts are collected.

        Rows with a null and bigrams with characters outside the alphabet are ignored. Without samples every ratio is 0.
        """
        bigram_col = F.col("letters")
        bigrams = samples.dropna(subset=["sample", "is_random"]).select(
            F.col("is_random").cast("boolean").alias("is_random"),
            F.explode(_steps(F.col("sample"))).alias("letters"),
        )
        bigram_counts = (
            bigrams.groupBy("is_random", "letters")
            .count()
            .where(bigram_col.rlike(rf"\A[{ALPHABET}]{{2}}\z"))
        )
        counts = Counter(
            {
                (is_random, bigram): count
                for is_random, bigram, count in bigram_counts.collect()
            }
        )

        def compute_log_probs(is_random: bool, prev_char: str) -> list[float]:
            smoothed = [
                counts[is_random, prev_char + next_char] + _SMOOTHING
                for next_char in ALPHABET
            ]
            total = sum(smoothed)
            return [math.log(count / total) for count in smoothed]

        rows = (
            zip(compute_log_probs(True, prev_char), compute_log_probs(False, prev_char))
            for prev_char in ALPHABET
        )
        return cls(
            tuple(
                random_logp - ordinary_logp
                for row in rows
                for random_logp, ordinary_logp in row
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token over ``ALPHABET`` in nats. Positive values mean it is more likely random than ordinary."""
        table = F.from_json(F.lit(str(list(self.log_ratios))), "array<double>")

        def sum_log_ratios(codes: Column) -> Column:
            def add_transition(acc: Column, position: Column) -> Column:
                return (
                    acc + table[codes[position - 1] * len(ALPHABET) + codes[position]]
                )

            return F.aggregate(
                one_based_indices(F.size(codes) - 1), F.lit(0.0), add_transition
            )

        encoded = F.translate(
            token, ALPHABET, "".join(chr(code + 1) for code in range(len(ALPHABET)))
        )
        return let(
            F.transform(F.split(encoded, ""), lambda char: F.ascii(char) - 1),
            sum_log_ratios,
        )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_token_length: int = 16,
    min_log_ratio: float = 12.0,
    rules: tuple[SecretPattern, ...] = KNOWN_SECRET_PATTERNS,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``secret_start``.

    A span covers a full match, in zero-based code point offsets with an exclusive end. ``secret_start`` skips the name
    that a secret is assigned to. Each rule is matched independently, leftmost first and without overlaps. The model
    adds the kind ``random`` for tokens that score at least ``min_log_ratio`` and are not contained in another span.
    Spans are sorted by start, then by the order of ``rules``. Each row is scanned without a shuffle, regardless of its
    id, and null or empty text has no spans.
    """
    text = F.col("text")

    def match_rule(rank: int, rule: SecretPattern) -> Column:
        secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        lengths = F.transform(
            secrets,
            lambda secret: F.when(
                F.length(secret) >= rule.min_length, F.length(secret)
            ),
        )
        return _locate_match_spans(text, rule, rank, lengths)

    def length_if_random(token: Column) -> Column:
        return F.when(
            model.log_likelihood_ratio(token) >= min_log_ratio, F.length(token)
        )

    token_rule = SecretPattern(
        "random", f"(?<![{ALPHABET}])[{ALPHABET}]{{{min_token_length},}}"
    )
    candidates = F.regexp_extract_all(text, F.lit(token_rule.pattern), 0)
    random_spans = _locate_match_spans(
        text, token_rule, len(rules), F.transform(candidates, length_if_random)
    )

    def add_random_spans(spans: Column) -> Column:
        def is_uncovered(span: Column) -> Column:
            return ~F.exists(
                spans,
                lambda other: (other["start"] <= span["start"])
                & (other["end"] >= span["end"]),
            )

        return F.sort_array(F.concat(spans, F.filter(random_spans, is_uncovered)))

    def drop_rank(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "secret_start")
            )
        )

    known_spans = F.concat(
        F.array().cast(_SPANS_TYPE),
        *(match_rule(rank, rule) for rank, rule in enumerate(rules)),
    )
    spans = F.transform(let(known_spans, add_random_spans), drop_rank)
    return documents.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", spans.alias("spans")
    )


def generate_training_samples(documents: DataFrame) -> DataFrame:
    """Generate synthetic training data (``sample``, ``is_random``) from an unlabelled corpus.

    Negative samples are the first words of each line, formatted in common identifier styles, so they reflect the
    corpus's own languages. Positive samples are document digests in common key encodings.
    """

    def to_identifier(phrase: Column) -> Column:
        number = F.pmod(F.xxhash64(phrase), F.lit(2_100)).cast("string")
        styles = [
            _replace_spaces(F.lower(phrase), "_"),
            _replace_spaces(F.lower(phrase), "-"),
            _replace_spaces(F.lower(phrase), "/"),
            _replace_spaces(F.upper(phrase), "_"),
            _replace_spaces(F.initcap(phrase), ""),
            _replace_spaces(phrase, ""),
            _replace_spaces(F.concat_ws(" ", phrase, number), "_"),
            F.concat_ws("-", number, F.crc32(phrase).cast("string")),
        ]
        return _choose_by_hash(styles, phrase)

    def to_keys(digest: Column) -> Column:
        encoded = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
        alphanumeric = F.translate(encoded, "+/", "")
        encodings = [
            digest,
            encoded,
            F.translate(encoded, "+/", "-_"),
            F.upper(alphanumeric),
            F.lower(alphanumeric),
        ]
        return F.array(_choose_by_hash(encodings, digest))

    def add_label(samples: Column, is_random: bool) -> Column:
        label = F.lit(is_random).alias("is_random")
        return F.transform(
            samples, lambda sample: F.struct(sample.alias("sample"), label)
        )

    line_prefixes = F.regexp_extract_all(
        text_or_empty(), F.lit("(?md)^[A-Za-z]+(?: [A-Za-z]+){0,2}"), 0
    )
    negatives = add_label(F.transform(line_prefixes, to_identifier), False)
    return documents.select(
        F.inline(
            F.concat(
                negatives, add_label(let(F.sha2(text_or_empty(), 256), to_keys), True)
            )
        )
    )


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return F.elt(F.pmod(F.hash(seed), F.lit(len(choices))) + 1, *choices)


def _replace_spaces(phrase: Column, separator: str) -> Column:
    return F.replace(phrase, F.lit(" "), F.lit(separator))


def _steps(sample: Column) -> Column:
    """Extract all overlapping character bigrams."""
    return F.regexp_extract_all(sample, F.lit("(?=(..))."), 1)


def _locate_match_spans(
    text: Column, rule: SecretPattern, rank: int, secret_lengths: Column
) -> Column:
    """Return the spans of a rule's matches, given each match's secret length (null if it has no secret).

    Spark's regex extraction does not return offsets, so they are computed as cumulative sums of the match and gap
    lengths. This only runs for texts with at least one finding.
    """

    def build_spans(lengths: Column) -> Column:
        def locate_matches(matches: Column) -> Column:
            def make_span(end: Column, index: Column) -> Column:
                start = end - F.length(F.get(matches, index))
                secret_start = end - F.get(lengths, index)
                fields = F.struct(
                    start, F.lit(rank), end, F.lit(rule.kind), secret_start
                )
                return F.when(secret_start.isNotNull(), fields)

            deltas = F.zip_with(
                F.split(text, rule.pattern),
                matches,
                lambda gap, match: F.length(gap) + F.length(match),
            )
            return F.filter(
                F.transform(cumulative_sums(deltas), make_span),
                lambda span: span.isNotNull(),
            ).cast(_SPANS_TYPE)

        spans = let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)
        return F.when(F.array_max(lengths).isNotNull(), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(secret_lengths, build_spans)
