"""Quality rules: text statistics per document and robust multivariate outliers.

Documents of one language and source are held against their own kind. For each such group
the minimum-covariance-determinant estimate finds the centre and covariance of its most
concentrated part, and documents far from it by Mahalanobis distance are rejected. All
steps are aggregations and expressions of Spark; nothing is collected.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import WHITE, read, stored, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

# Transformed statistics and, for each, the spread a group is given at the least. Without
# it a group in which nearly all documents have no symbols would reject the first symbol.


def _features() -> dict[str, tuple[Column, float]]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": (F.log1p("n_words"), 1.0),
        "word_length": (F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), 0.15),
        "symbols": (F.sqrt(F.col("n_symbols") / words), 0.05),
        "duplicate_lines": (F.log1p("n_dup_lines"), 0.5),
        "repeats": (F.col("n_repeat_words") / words, 0.08),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the word, symbol and repetition counts of every whole text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed,
    replacing columns of these names. A null text has no words. Empty texts fail the base
    rules, since they have fewer than 50 words.
    """
    text = text_or_empty()
    white = "[\\x20\\x09-\\x0D]+"
    trimmed = F.trim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, white))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")
    own = [c for c in docs.columns if c not in STATISTICS]
    measured = docs.select(
        *own,
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words.alias("_words"),
    )
    # Hashing pairs of neighbouring hashes twice over covers three words without indexing.
    single = F.transform("_words", lambda word: F.xxhash64(word))
    hashed = measured.select("*", F.size("_words").cast("long").alias("n_words"), single.alias("_single")).drop("_words")
    pairs = F.zip_with("_single", _from("_single", 2), lambda a, b: F.xxhash64(a, b))
    triples = F.slice(F.zip_with(pairs, _from("_single", 3), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(F.size("_single") - 2, F.lit(0)))
    windowed = hashed.select("*", triples.alias("_triples")).drop("_single")
    repeated = F.size(F.array_distinct("_triples")) < F.size("_triples")
    # The least power of two above every position.
    spaced = windowed.withColumn("_space", F.when(repeated, F.pow(F.lit(2), F.ceil(F.log2(F.size("_triples") + 1))).cast("long")))
    # Each hash gives its lowest bits to its position, so that plain numbers sort.
    coded = spaced.withColumn(
        "_codes",
        F.when(
            F.col("_space").isNotNull(),
            F.sort_array(F.transform("_triples", lambda h, i: h.bitwiseAND(-F.col("_space")).bitwiseOR(i.cast("long")))),
        ),
    )
    counted = coded.withColumn("n_repeat_words", F.coalesce(_covered_by_repeats(), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEAT_SHARE * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(*own, *STATISTICS)


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def _from(array: str, start: int) -> Column:
    return F.slice(array, F.lit(start), F.size(array))


def _covered_by_repeats() -> Column:
    """Words that lie in a three-word window found twice or more; null without such windows.

    Sorting puts equal windows side by side, which keeps the cost at n log n however often
    a text repeats itself. Neighbours that agree in the sorted bits are compared in full.
    """
    place = F.col("_space") - 1
    near = F.filter(
        F.zip_with("_codes", _from("_codes", 2), lambda a, b: F.when(a.bitwiseXOR(b).bitwiseAND(-F.col("_space")) == 0, F.struct(a.alias("a"), b.alias("b")))),
        lambda pair: pair.isNotNull(),
    )
    places = F.transform(near, lambda pair: F.array(pair["a"].bitwiseAND(place).cast("int"), pair["b"].bitwiseAND(place).cast("int")))
    same = F.filter(places, lambda both: F.get("_triples", F.get(both, F.lit(0))) == F.get("_triples", F.get(both, F.lit(1))))
    words = F.transform(F.array_distinct(F.flatten(same)), lambda i: F.array(i, i + 1, i + 2))
    return F.size(F.array_distinct(F.flatten(words)))


def _inverse(matrix: Column, p: int) -> Column:
    """Inverse of a positive definite p x p matrix held row by row, by the sweep operator."""

    def sweep(a: Column, k: Column) -> Column:
        pivot = F.get(a, k * p + k)

        def entry(old: Column, at: Column) -> Column:
            i, j = F.floor(at / p).cast("int"), (at % p).cast("int")
            row, column = F.get(a, i * p + k), F.get(a, k * p + j)
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when(i == k, column / pivot)
                .when(j == k, row / pivot)
                .otherwise(old - row * column / pivot)
            )

        return F.transform(a, entry)

    swept = F.aggregate(F.sequence(F.lit(0), F.lit(p - 1)), matrix, sweep)
    return F.transform(swept, lambda x: -x)


def _estimate(rows: DataFrame, group: list[str], floors: list[float], weight: int) -> DataFrame:
    """Centre and inverse covariance of each group's rows, held in array ``x``."""
    p = len(floors)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = rows.groupBy(*group).agg(
        F.count("*").alias("n"),
        *[F.avg(F.get("x", F.lit(i))).alias(f"m{i}") for i in range(p)],
        *[F.covar_pop(F.get("x", F.lit(i)), F.get("x", F.lit(j))).alias(f"c{i}_{j}") for i, j in pairs],
    )
    # The least spread counts as ``weight`` further rows, and as a floor on each variance.
    known = {
        (i, j): (F.col("n") * F.col(f"c{i}_{j}") + (weight * floors[i] ** 2 if i == j else 0)) / (F.col("n") + weight)
        + (floors[i] ** 2 if i == j else 0)
        for i, j in pairs
    }
    matrix = F.array(*[known[min(i, j), max(i, j)] for i in range(p) for j in range(p)])
    return sums.select(*group, F.array(*[F.col(f"m{i}") for i in range(p)]).alias("centre"), matrix.alias("covariance")).select(
        *group, "centre", _inverse(F.col("covariance"), p).alias("precision")
    )


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    gap = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(p)]
    terms = [F.get("precision", F.lit(i * p + j)) * gap[i] * gap[j] for i in range(p) for j in range(p)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def robust_outliers(
    docs: DataFrame,
    carry: tuple[str, ...] = ("doc_id",),
    group: tuple[str, ...] = ("lang", "source"),
    core: float = 0.75,
    steps: int = 3,
    cutoff: float = 60.0,
    prior_rows: int = 20,
) -> DataFrame:
    """The ``carry`` columns of every document, its text statistics, ``distance`` and ``kept``.

    ``kept`` is false for documents that fail the base rules and for those whose squared
    Mahalanobis distance from their group's minimum-covariance-determinant estimate is
    above ``cutoff``. ``core`` is the share of a group that the estimate rests on and
    ``steps`` the number of concentration steps. A null language or source forms a group of
    its own; a small group leans on ``prior_rows`` rows' worth of the least spread. Null and
    empty texts fail the base rules. ``distance`` is null in a group without a document that
    passes them. Repeated rows are judged one by one, and an empty table gives no rows.
    """
    features = _features()
    floors = [floor for _, floor in features.values()]
    p = len(floors)
    keys = [f"_group{i}" for i in range(len(group))]
    grouped = docs.select(
        *carry, "text", *[F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")).alias(k) for k, g in zip(keys, group)]
    )
    vector = F.array(*[value.cast("double") for value, _ in features.values()])
    measured = stored(text_statistics(grouped).drop("text").withColumn("x", vector), "text-statistics")
    judged = measured.filter(~F.col("base_failed"))
    quartiles = judged.groupBy(*keys).agg(
        *[F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)]
    )
    # Start from medians and quartile ranges, which a quarter of bad rows cannot move far.
    spread = [F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(2)) + floors[i] ** 2 for i in range(p)]
    estimate = stored(
        quartiles.select(
            *keys,
            F.array(*[F.get(f"q{i}", F.lit(1)) for i in range(p)]).alias("centre"),
            F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]).alias("precision"),
        ),
        "quality-estimate",
    )
    for _ in range(steps):
        placed = judged.join(estimate, keys).select(*keys, "x", _distance(p).alias("d"))
        radius = stored(placed.groupBy(*keys).agg(F.percentile_approx("d", F.lit(core), F.lit(1000)).alias("radius")), "quality-radius")
        inner = placed.join(radius, keys).filter(F.col("d") <= F.col("radius"))
        estimate = stored(_estimate(inner, keys, floors, prior_rows), "quality-estimate")
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return (
        measured.join(estimate, keys, "left")
        .withColumn("distance", _distance(p))
        .withColumn("kept", F.coalesce(kept, F.lit(False)))
        .select(*carry, *STATISTICS, "distance", "kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document of the ``documents`` table."""
    return robust_outliers(read(spark, folder, "documents"))
