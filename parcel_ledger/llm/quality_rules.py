"""Adaptive quality filtering per language and source, using only built-in Spark functions.

Fixed rules reject documents that are too short or too repetitive. The rest are checked for outliers
by comparing a few text statistics with a baseline for their language and source. The baseline is the
minimum covariance determinant (MCD) estimate (Rousseeuw and Van Driessen, 1999): the mean and
covariance of the most concentrated 75% of the documents, which is robust to low-quality outliers.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger.operators.balancing import salted_join
from parcel_ledger.sources.folders import ensure_checkpoint_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Per-feature scales whose squares are added to the covariance diagonal. Most clean texts have no symbols or
# duplicate lines, so without this regularisation a single symbol would give an infinite distance.
MIN_FEATURE_SCALES = {
    "word_length": 0.1,
    "symbols": 0.04,
    "capitals": 0.05,
    "duplicate_lines": 0.15,
    "repeats": 0.15,
}
DIMENSIONS = range(len(MIN_FEATURE_SCALES))
DIMENSION_PAIRS = list(combinations_with_replacement(DIMENSIONS, 2))

# Fraction of documents in the MCD support, and the correction for the resulting underestimate of a normal covariance.
SUPPORT_FRACTION = 0.75
CONSISTENCY_FACTOR = 1.41
# Square root of the 99.99% quantile of the chi-squared distribution with five degrees of freedom.
MAX_DISTANCE = 5.07

# Distances are ranked in log-scale bins of this width to avoid sorting each group.
BIN_WIDTH = 0.05
# Broadcast the estimates (about 400 bytes each) when there are at most this many groups.
MAX_BROADCAST_GROUPS = 50_000


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return the counts the rules use, with doc_id, lang, source and a text hash to distinguish rows sharing an id."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    keys = F.col("keys")
    candidates = F.col("suspects")

    # Sorting a text's word trigrams makes duplicates adjacent. Integers sort much faster than strings, so keys with
    # the hash in the high bits and the position in the low bits find the few candidates to compare as strings.
    def encode_trigram_key(first_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.hash(first_word, words[pos + 1], words[pos + 2]).cast("long"), 32
        ).bitwiseOR(pos)

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        return F.shiftright(key, 32).isin(
            *(F.shiftright(F.get(keys, index + offset), 32) for offset in (-1, 1))
        )

    def decode_trigram_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias(
                "window"
            ),
            pos.alias("start"),
        )

    def is_duplicate(candidate: Column, index: Column) -> Column:
        return candidate["window"].isin(
            *(F.get(candidates, index + offset)["window"] for offset in (-1, 1))
        )

    repeated_starts = F.filter(candidates, is_duplicate)["start"]
    repeated_words = F.array_distinct(
        F.flatten(F.transform(repeated_starts, lambda i: F.array(i, i + 1, i + 2)))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return (
        docs.select(
            "doc_id",
            "lang",
            "source",
            F.xxhash64("text").alias("text_hash"),
            text.alias("text"),
        )
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("keys", F.sort_array(F.transform(first_words, encode_trigram_key)))
        .withColumn(
            "suspects",
            F.sort_array(
                F.transform(F.filter(keys, has_duplicate_hash), decode_trigram_key)
            ),
        )
        .select(
            "doc_id",
            "lang",
            "source",
            "text_hash",
            *(n.cast("long").alias(name) for name, n in counts.items()),
        )
    )


def _squared_mahalanobis_distance() -> Column:
    """Return the squared Mahalanobis distance of `point` from `centre`, given the inverse covariance `precision`."""
    delta = [F.col("point")[i] - F.col("centre")[i] for i in DIMENSIONS]
    terms = (
        delta[i] * delta[j] * F.col("precision")[i][j] * (1 if i == j else 2)
        for i, j in DIMENSION_PAIRS
    )
    return F.greatest(sum(terms), F.lit(0.0))


def _invert_covariance(estimates: DataFrame) -> DataFrame:
    """Replace the positive definite `covariance` with its `determinant` and inverse, `precision`, via Gauss-Jordan."""
    matrix = F.col("covariance")
    estimates = estimates.withColumn("determinant", F.lit(1.0))
    for k in DIMENSIONS:
        pivot = matrix[k][k]

        def eliminate_row(row: Column, i: Column) -> Column:
            scaled = F.transform(
                row, lambda value, j: F.when(j == k, 1.0).otherwise(value) / pivot
            )
            reduced = F.transform(
                row,
                lambda value, j: F.when(j == k, -value / pivot).otherwise(
                    value - row[k] * matrix[k][j] / pivot
                ),
            )
            return F.when(i == k, scaled).otherwise(reduced)

        updated_cols = {
            "covariance": F.transform(matrix, eliminate_row),
            "determinant": F.col("determinant") * pivot,
        }
        estimates = estimates.withColumns(updated_cols)
    return estimates.withColumnRenamed("covariance", "precision")


def _join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    group_count: int,
    how: str = "inner",
) -> DataFrame:
    if group_count <= MAX_BROADCAST_GROUPS:
        return df.join(F.broadcast(groups), join_key, how)
    return salted_join(df, groups, join_key, how=how)


def fit_min_covariance_determinant(
    points: DataFrame, min_gain: float = 0.001
) -> DataFrame:
    """Fit an MCD estimate to the `point` vectors of each `group`, returning its size, centre and precision.

    Estimates are initialised from medians and interquartile ranges. Each concentration step (C-step)
    recomputes the mean and covariance from the points nearest the previous estimate, until the relative
    decrease in a group's determinant is below `min_gain`. A step is one aggregation over all points by group
    and distance bin, so large groups don't cause task skew. The bin at the support boundary is weighted pro rata.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    ensure_checkpoint_dir(points.sparkSession)
    point = F.col("point")
    min_scales = list(MIN_FEATURE_SCALES.values())

    # Pre-aggregate values rounded to two decimals, which bounds the memory needed for each group's quartiles.
    values = [F.when(F.col("pos") == i, F.col("value")) for i in DIMENSIONS]
    quartiles = [
        F.percentile(value, [0.25, 0.5, 0.75], F.col("count")) for value in values
    ]
    variances = [
        ((quartiles[i][2] - quartiles[i][0]) / 1.349) ** 2 + min_scales[i] ** 2
        for i in DIMENSIONS
    ]
    initial_precision = [
        [1 / variances[i] if i == j else F.lit(0.0) for j in DIMENSIONS]
        for i in DIMENSIONS
    ]
    estimates = (
        points.select("group", F.posexplode(point))
        .groupBy("group", "pos", (F.rint(100 * F.col("col")) / 100).alias("value"))
        .count()
        .groupBy("group")
        .agg(
            F.sum(F.when(F.col("pos") == 0, F.col("count"))).alias("size"),
            F.array(*(quartiles[i][1] for i in DIMENSIONS)).alias("centre"),
            F.array(*(F.array(*row) for row in initial_precision)).alias("precision"),
            F.lit(math.inf).alias("determinant"),
        )
        .checkpoint()
    )

    distance_bin = F.floor(F.log1p(_squared_mahalanobis_distance()) / BIN_WIDTH).alias(
        "bin"
    )
    moments = [
        F.count("*").alias("count"),
        *(F.sum(point[i]).alias(f"sum_{i}") for i in DIMENSIONS),
        *(F.sum(point[i] * point[j]).alias(f"sum_{i}_{j}") for i, j in DIMENSION_PAIRS),
    ]
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("bin")
    ) - F.col("count")
    support_size = F.ceil(SUPPORT_FRACTION * F.col("size"))
    weight = (
        F.greatest(
            F.lit(0.0),
            F.least(F.lit(1.0), (support_size - preceding_count) / F.col("count")),
        )
        / support_size
    )
    mean = [F.sum(F.col("weight") * F.col(f"sum_{i}")) for i in DIMENSIONS]
    covariance = {}
    for i, j in DIMENSION_PAIRS:
        scatter = F.sum(F.col("weight") * F.col(f"sum_{i}_{j}")) - mean[i] * mean[j]
        covariance[i, j] = covariance[j, i] = CONSISTENCY_FACTOR * scatter + (
            min_scales[i] ** 2 if i == j else 0.0
        )

    converged = estimates.limit(0)
    is_improving = F.col("determinant") < (1 - min_gain) * F.col("before")
    while active_count := estimates.count():
        refitted = (
            _join_groups(points, estimates, "group", active_count)
            .groupBy(
                "group", "size", F.col("determinant").alias("before"), distance_bin
            )
            .agg(*moments)
            .withColumn("weight", weight)
            .groupBy("group", "size", "before")
            .agg(
                F.array(*mean).alias("centre"),
                F.array(
                    *(
                        F.array(*(covariance[i, j] for j in DIMENSIONS))
                        for i in DIMENSIONS
                    )
                ).alias("covariance"),
            )
        )
        updated = _invert_covariance(refitted).checkpoint()
        converged = converged.unionByName(updated.filter(~is_improving).drop("before"))
        estimates = updated.filter(is_improving)
    return converged.drop("determinant")


def evaluate_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = MAX_DISTANCE,
    min_group_size: int = 30,
) -> DataFrame:
    """Return one row per row of `docs`, with the `compute_text_statistics` columns, base_failed, distance and kept.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in trigrams that it repeats. The others are kept unless
    their Mahalanobis distance from their group exceeds `max_distance`. A group is a (language, source)
    pair. Groups with fewer than `min_group_size` documents passing the base rules fall back to the
    language-level estimate or, if the language also has too few, to the corpus-level estimate.

    Null or empty texts have no words and fail. Long texts are not truncated and are never rejected for
    length alone. A null language or source is treated as a regular value. Duplicate rows are each counted
    and get the same result. Empty input gives empty output. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    passes_base = ~F.col("base_failed")
    # Checkpoint so the texts are read only once. All later steps use these narrow rows.
    statistics = (
        compute_text_statistics(docs)
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn("origin", F.struct("lang", "source"))
        .checkpoint()
    )

    lang = F.col("origin.lang")
    source = F.col("origin.source")
    null_string = F.lit(None).cast("string")
    origin_key, lang_key, corpus_key = (
        F.struct(
            F.lit(level).alias("level"),
            lang_col.alias("lang"),
            source_col.alias("source"),
        )
        for level, (lang_col, source_col) in enumerate(
            [(lang, source), (lang, null_string), (null_string, null_string)]
        )
    )
    origin_counts = (
        statistics.filter(passes_base)
        .groupBy("origin")
        .count()
        .withColumn("language", lang_key)
    )
    lang_counts = origin_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    group_key = F.when(F.col("count") >= min_group_size, origin_key).when(
        F.col("in_language") >= min_group_size, lang_key
    )
    groups = origin_counts.join(lang_counts, "language").select(
        "origin", group_key.otherwise(corpus_key).alias("group")
    )
    groups = groups.checkpoint()
    group_count = groups.count()

    # Log and square-root transforms make the skewed ratios roughly symmetric. The line count is smoothed
    # so that one duplicate line in a three-line text doesn't look like heavy repetition.
    word_chars = F.greatest("word_chars", F.lit(1))
    n_words = F.greatest("n_words", F.lit(1))
    features = {
        "word_length": F.log(word_chars / n_words),
        "symbols": F.sqrt(F.col("n_symbols") / word_chars),
        "capitals": F.sqrt(F.col("n_capitals") / word_chars),
        "duplicate_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 4)),
        "repeats": F.sqrt(F.col("n_repeat_words") / n_words),
    }
    points = statistics.withColumn(
        "point", F.array(*(features[name] for name in MIN_FEATURE_SCALES))
    )

    # A document contributes to its origin, language and corpus groups, but only those used to evaluate some document.
    exploded_group = F.explode(F.array(origin_key, lang_key, corpus_key)).alias("group")
    candidates = points.filter(passes_base).select(exploded_group, "point")
    members = _join_groups(
        candidates, groups.select("group").distinct(), "group", group_count
    ).checkpoint()
    estimates = groups.join(fit_min_covariance_determinant(members), "group").select(
        "origin", "centre", "precision"
    )
    return (
        _join_groups(points, estimates, "origin", group_count, how="left")
        .withColumn(
            "distance",
            F.when(passes_base, F.round(F.sqrt(_squared_mahalanobis_distance()), 4)),
        )
        .withColumn("kept", passes_base & (F.col("distance") <= max_distance))
        .drop("origin", "point", "centre", "precision")
    )


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality_rules(
        spark.read.parquet(f"{source_dir}/documents.parquet")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )
