"""DataFrame-based statistical tests of whether a token is uniformly random over its encoding's alphabet.

Secret keys are random; identifiers, paths and counters are not. The suite includes chi-squared tests on characters
and character classes, runs tests (above/below the alphabet midpoint and up/down), and a serial correlation test.
Each yields a p-value under the null hypothesis that the token is random, and Fisher's method combines them.
"""

from __future__ import annotations

from functools import reduce
from math import factorial
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    btrim,
    cbrt,
    ceil,
    coalesce,
    col,
    count_distinct,
    exp,
    floor,
    greatest,
    instr,
    length,
    lit,
    log,
    log10,
    log2,
    regexp_count,
    replace,
    signum,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

# Each alphabet is ordered by digit value. A token's encoding is the first one that contains all its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
_MIN_P_VALUE = 1e-30
_STEPS_PER_DECADE = 50


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the smallest matching encoding, or null if none matches."""
    candidates = (
        when(btrim(token, lit(alphabet)) == "", struct(lit(name), lit(alphabet)))
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*candidates).cast("struct<name: string, alphabet: string>")


def _two_sided_p_value(z: Column) -> Column:
    """Approximate the two-sided p-value of a z-score to within 0.3% (Börjesson and Sundberg, 1979)."""
    return (
        exp(-z * z / 2) * 0.7978845608 / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared statistic of character counts as a z-score, using the Wilson-Hilferty transformation."""
    n, k = length(token), length(alphabet)
    sum_squares = _array_sum(
        transform(
            split(alphabet, ""), lambda char: F.pow(n - length(replace(token, char)), 2)
        )
    )
    variance = 2 / (9 * (k - 1))
    return (cbrt((sum_squares * k / n - n) / (k - 1)) - 1 + variance) / sqrt(variance)


def _class_chi_squared(token: Column, alphabet: Column) -> Column:
    """Compute chi-squared over uppercase, lowercase and other characters. This has more power on short tokens."""

    def chi_squared_term(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern)) / length(alphabet) * length(token)
        )
        return zeroifnull(
            try_divide(F.pow(regexp_count(token, lit(pattern)) - expected, 2), expected)
        )

    return reduce(add, map(chi_squared_term, _CHARACTER_CLASSES))


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add `encoding`, a p-value per test and the combined `p_value` to rows with a `token` of two or more characters.

    All added columns are null if the token matches no encoding.
    """
    token = col("token")
    alphabet = col("encoding.alphabet")
    values = col("values")
    products = col("products")
    n_pairs = length(token) - 1
    k = length(alphabet)
    # Alphabet sizes are even, so centred values are never 0 and a negative product marks the end of a run.
    centred = transform(
        split(token, ""), lambda char: instr(alphabet, char) - (k + 1) / 2
    )
    z_scores = {
        "z_uniform": _uniformity_score(token, alphabet),
        "z_runs": _array_sum(transform(products, lambda product: signum(product)))
        / sqrt(n_pairs),
        "z_trend": _array_sum(col("steps"))
        / sqrt(n_pairs * (1 - 1 / k) - (n_pairs - 1) * 2 / 3 * (1 - 1 / k**2)),
        "z_serial": _array_sum(products) / ((k * k - 1) / 12) / sqrt(n_pairs),
    }
    tail_prob = _two_sided_p_value(col("z_uniform")) / 2
    p_values = {
        "p_uniform": when(col("z_uniform") > 0, tail_prob).otherwise(1 - tail_prob),
        "p_classes": when(
            alphabet.isNotNull(), exp(-_class_chi_squared(token, alphabet) / 2)
        ),
        "p_runs": _two_sided_p_value(col("z_runs")),
        "p_trend": _two_sided_p_value(col("z_trend")),
        "p_serial": _two_sided_p_value(col("z_serial")),
    }
    adjacent_values = (F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs))
    x = col("surprise")
    combined_p_value = exp(-x) * reduce(
        add, (x**power / factorial(power) for power in range(len(p_values)))
    )
    return (
        tokens.withColumn("encoding", infer_encoding(token))
        .withColumn("values", centred)
        .withColumn(
            "products", zip_with(*adjacent_values, lambda prev, curr: prev * curr)
        )
        .withColumn(
            "steps", zip_with(*adjacent_values, lambda prev, curr: signum(curr - prev))
        )
        .withColumns(z_scores)
        .withColumns(p_values)
        .withColumn(
            "surprise",
            -reduce(add, (log(col(name) + _MIN_P_VALUE) for name in p_values)),
        )
        .withColumns({"p_value": combined_p_value, "encoding": col("encoding.name")})
        .drop("values", "products", "steps", "surprise", *z_scores)
    )


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep the rows from `with_randomness_tests` for which the randomness hypothesis is not rejected.

    Test power grows with token length, so the Benjamini-Hochberg procedure runs separately on the distinct tokens
    in each log2 length bucket. At most about `false_discovery_rate` of the rejected tokens are actually random.
    P-values are rounded up to a fine grid, which bounds the data ranked and broadcast regardless of corpus size.
    """
    p_value_bucket = ceil(
        log10(greatest("p_value", lit(_MIN_P_VALUE))) * _STEPS_PER_DECADE
    )
    bucketed = scored_tokens.filter(col("p_value").isNotNull())
    bucketed = bucketed.withColumns(
        {"octave": floor(log2(length("token"))), "step": p_value_bucket}
    )
    histogram = bucketed.groupBy("octave", "step").agg(
        count_distinct(xxhash64("token")).alias("tokens")
    )
    length_window = Window.partitionBy("octave")
    cumulative_fraction = F.sum("tokens").over(length_window.orderBy("step")) / F.sum(
        "tokens"
    ).over(length_window)
    is_significant = (
        F.pow(10.0, col("step") / _STEPS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction
    )
    cutoffs = histogram.select(
        "octave", when(is_significant, col("step")).alias("step")
    )
    cutoffs = cutoffs.groupBy("octave").agg(F.max("step").alias("cutoff"))
    not_rejected = col("cutoff").isNull() | (col("step") > col("cutoff"))
    return (
        bucketed.join(broadcast(cutoffs), "octave")
        .filter(not_rejected)
        .drop("octave", "step", "cutoff")
    )
