"""Distinguish random strings from ordinary identifiers using two character-level Markov models in Spark SQL."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_CHAR_TO_CLASS = {
    character: members for members in _CHAR_CLASSES for character in members
}
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_N_ASCII_CODES = 128
# Interpolation weight of the character-class probabilities; the per-character probabilities get the remainder.
_CLASS_WEIGHT = 0.2

# Common words in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
abstract access account adapter application array async attribute authentication base buffer builder cache callback
check child class client column component config connection constant content context controller count create current
data default delete directory document element empty error event exception factory field file filter find folder format
function get global group handler header http image index input instance interface item job json key layout length
library list load local lock logger manager map max message method model module name network node number object option
output package page parser path pool private property provider public query queue read request response result row
schema server service session set size socket source start state static stream string system table task test text
thread time type update user util value version view widget window with worker wrapper write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each transition between two ASCII codes."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per bigram for a token of two or more ASCII characters."""
        lookup = split(
            lit(",".join(f"{ratio:.4g}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")

        def add_log_ratio(acc: Column, bigram: Column) -> Column:
            return (
                acc
                + lookup[
                    F.ascii(bigram) * _N_ASCII_CODES + F.ascii(substring(bigram, 2, 1))
                ]
            )

        return aggregate(_steps(token), lit(0.0), add_log_ratio) / (length(token) - 1)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model on the bigram counts of `sample`, labelled by `is_random`. Null samples and labels are ignored.

    Only the counts per label and bigram (fewer than 9,000 rows) are collected to the driver.
    """
    bigrams = samples.dropna(subset="is_random").select(
        "is_random", explode(_steps(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigram] = count
    p_random = _transition_probabilities(counts[True])
    p_ordinary = _transition_probabilities(counts[False])
    log_ratios = [0.0] * _N_ASCII_CODES**2
    for bigram in p_random:
        log_ratios[ord(bigram[0]) * _N_ASCII_CODES + ord(bigram[1])] = math.log(
            p_random[bigram] / p_ordinary[bigram]
        )
    return RandomnessModel(tuple(log_ratios))


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, phrases_per_document: int = 20
) -> DataFrame:
    """Generate training rows (`sample`, `is_random`) for a corpus with no labelled secrets.

    Ordinary samples are three-word phrases formatted in common identifier styles. Half come from a list of programming
    words, and the rest from at most `max_documents` texts, sampled by hash. Random samples are digests of the same
    phrases in common key encodings.
    """
    modulus = max(docs.count() // max_documents, 1)
    sampled = (
        docs.select("text")
        .filter(xxhash64("text") % modulus == 0)
        .distinct()
        .orderBy(xxhash64("text"))
    )
    matches = regexp_extract_all(
        "text", lit("[A-Za-z]{1,30} [A-Za-z]{1,30} [A-Za-z]{1,30}"), 0
    )
    phrases = sampled.limit(max_documents).select(
        explode(F.slice(matches, 1, phrases_per_document)).alias("phrase")
    )
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    words = (
        code_words[pmod(F.hash("id", lit(i)), lit(len(_CODE_WORDS)))] for i in range(3)
    )
    code_phrases = docs.sparkSession.range(max_documents * phrases_per_document).select(
        concat_ws(" ", *words)
    )
    phrase = lower("phrase")

    def pick_sample(variants: list[Column], is_random: bool) -> Column:
        variant = array(*variants)[pmod(F.hash(phrase), lit(len(variants)))]
        return struct(variant.alias("sample"), lit(is_random).alias("is_random"))

    sample_pair = array(
        pick_sample(_identifier_variants(phrase), False),
        pick_sample(_synthetic_keys(phrase), True),
    )
    return phrases.union(code_phrases).select(inline(sample_pair))


def _identifier_variants(phrase: Column) -> list[Column]:
    numbered = concat(phrase, lit(" "), crc32(phrase) % 2100)
    styles = [
        (phrase, ""),
        (phrase, "_"),
        (phrase, "-"),
        (phrase, "/"),
        (numbered, "_"),
        (numbered, "/"),
    ]
    styles += [
        (initcap(phrase), ""),
        (initcap(numbered), ""),
        (upper(phrase), "_"),
        (upper(phrase), ""),
    ]
    return [replace(words, lit(" "), lit(separator)) for words, separator in styles]


def _synthetic_keys(phrase: Column) -> list[Column]:
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    hexadecimal = substring(digest, 1, 32)
    url_safe = translate(base64, "+/", "-_")
    return [
        hexadecimal,
        upper(hexadecimal),
        base64,
        url_safe,
        upper(alphanumeric),
        lower(alphanumeric),
    ]


def _steps(token: Column) -> Column:
    """Extract all overlapping bigrams of token characters."""
    return regexp_extract_all(token, lit(f"(?=({TOKEN_CHAR_PATTERN}{{2}}))"), 1)


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate P(second | first), smoothed by character class so that unseen bigrams have non-zero probability."""
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count
        class_totals[_CHAR_TO_CLASS[first]] += count
    probabilities = {}
    for first, source in _CHAR_TO_CLASS.items():
        for second, target in _CHAR_TO_CLASS.items():
            p_class = (
                (class_counts[source, target] + 1)
                / (class_totals[source] + len(_CHAR_CLASSES))
                / len(target)
            )
            p_char = (counts[first + second] + p_class) / (char_totals[first] + 1)
            probabilities[first + second] = (
                1 - _CLASS_WEIGHT
            ) * p_char + _CLASS_WEIGHT * p_class
    return probabilities
