"""Rejecting documents whose text statistics fit neither fixed rules nor their peers.

Every text gets counts of words, characters, symbols, repeated lines and repeated
phrases. Documents of one language and source are peers. Their centre and spread
come from the half to three quarters of them that lie closest together (the
minimum covariance determinant), so junk does not shift them. A document far from
the centre, measured in that spread, is rejected.

The estimate starts at medians and is refined in steps: keep the nearest share of
each group, take its mean and covariance, measure again. The determinant can only
fall, and the steps end when it no longer does. Only sums leave the tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.common import read, stored, without

PHRASE_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2

# Share of a group that its estimate rests on.
CORE = 0.75
# Chance that a document of a normally spread group is rejected.
REJECTED = 1e-9
# Parts into which a group is split where its rows are joined, as one may hold much of the corpus.
SPLITS = 64
# A determinant falls as long as its logarithm falls by more than this.
STEADY = 0.01

# Transformed statistics and the least standard deviation each is given. Ratios get
# the weight of 50 ordinary words on top, so that short texts are not extreme by chance.
FEATURES = {
    "word_length": ("ln((word_chars + 250D) / (n_words + 50D))", 0.05),
    "symbols": ("ln(1 + 20D * n_symbols / (n_words + 50D))", 0.15),
    "repeated_lines": ("sqrt(n_dup_lines / (n_lines + 10D))", 0.08),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 50D))", 0.08),
}
_SIZE = len(FEATURES)
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def add_statistics(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are separated by white space. ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words
    in phrases of five words that occur more than once in the text. All are 0 for
    a NULL text.
    """
    rows = without(rows, *STATISTICS, "n_lines")
    names = [f"`{n}`" for n in rows.columns]
    return (rows
            .selectExpr(*names, rf"regexp_extract_all(coalesce({text}, ''), r'[^\x20\x09-\x0D]+', 0) AS words",
                        rf"filter(split(coalesce({text}, ''), '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
                        f"length(regexp_replace(coalesce({text}, ''), '[^#*$%&|<>]+', '')) AS n_symbols")
            .selectExpr(*names, "CAST(size(words) AS BIGINT) AS n_words",
                        "CAST(length(array_join(words, '')) AS BIGINT) AS word_chars",
                        "CAST(n_symbols AS BIGINT) AS n_symbols", "CAST(size(lines) AS BIGINT) AS n_lines",
                        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
                        f"""IF(size(words) < {PHRASE_WORDS}, CAST(array() AS ARRAY<BIGINT>),
                            transform(sequence(0, size(words) - {PHRASE_WORDS}),
                                      i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(PHRASE_WORDS))}))) AS phrases""")
            # Only texts that repeat a phrase go on to find out where.
            .selectExpr("*", """IF(size(array_distinct(phrases)) = size(phrases), NULL, sort_array(
                                    transform(phrases, (p, i) -> named_struct('phrase', p, 'at', i)))) AS ordered""")
            .selectExpr("*", """sort_array(transform(filter(ordered, (p, i) ->
                                    p.phrase <=> get(ordered, i - 1).phrase OR p.phrase <=> get(ordered, i + 1).phrase),
                                    p -> p.at)) AS repeats""")
            .selectExpr(*names, *STATISTICS[:3], "n_lines", "n_dup_lines", f"""CAST(coalesce(aggregate(
                            transform(repeats, (at, i) -> least({PHRASE_WORDS}, coalesce(get(repeats, i + 1) - at, {PHRASE_WORDS}))),
                            0, (sum, n) -> sum + n), 0) AS BIGINT) AS n_repeat_words"""))


def _chi_square_cut(chance: float) -> float:
    """Value that a chi-square variable with 4 degrees of freedom exceeds with that chance."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        if math.exp(-middle / 2) * (1 + middle / 2) > chance:
            low = middle
        else:
            high = middle
    return low


def _core_inflation() -> float:
    """How much wider a normally spread group is than its nearest share ``CORE``."""
    cut = _chi_square_cut(1 - CORE)
    return CORE / (1 - math.exp(-cut / 2) * (1 + cut / 2 + cut ** 2 / 8))


def _with_peers(rows: DataFrame, language: str, source: str) -> DataFrame:
    """``rows`` with ``peers``, which names the language and source, and the features x0, x1, ..."""
    peers = f"concat(coalesce(concat('=', {language}), ''), '\\n', coalesce(concat('=', {source}), ''))"
    return rows.selectExpr("*", f"{peers} AS peers", *(f"{sql} AS x{i}" for i, (sql, _) in enumerate(FEATURES.values())))


def _factored(moments: DataFrame) -> DataFrame:
    """Adds to means and covariances m0.., c00.. their triangular factor l00.. and log determinant."""
    for i in range(_SIZE):
        for j in range(i + 1):
            done = "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
            value = f"c{i}{j}{done}"
            moments = moments.selectExpr("*", f"{f'sqrt({value})' if i == j else f'({value}) / l{j}{j}'} AS l{i}{j}")
    return moments.selectExpr("*", f"{' + '.join(f'2 * ln(l{i}{i})' for i in range(_SIZE))} AS log_determinant")


def _distances(points: DataFrame, models: DataFrame) -> DataFrame:
    """``points`` with their squared Mahalanobis ``distance`` from their peers' centre, NULL without a model."""
    names = [f"`{n}`" for n in points.columns]
    joined = points.join(models, "peers", "left")
    for i in range(_SIZE):
        done = "".join(f" - l{i}{k} * z{k}" for k in range(i))
        joined = joined.selectExpr("*", f"(x{i} - m{i}{done}) / l{i}{i} AS z{i}")
    return joined.selectExpr(*names, f"{' + '.join(f'z{i} * z{i}' for i in range(_SIZE))} AS distance")


def peer_models(points: DataFrame) -> DataFrame:
    """Centre and factored covariance of each group of peers.

    ``points`` has peers, split and x0, x1, ... Groups of any size get a model, since no
    feature's spread goes below its least one.
    """
    floors = [least ** 2 for _, least in FEATURES.values()]
    start = points.groupBy("peers").agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(_SIZE)))
    models = stored(_factored(start.selectExpr(
        "peers", *(f"q{i}[1] AS m{i}" for i in range(_SIZE)),
        *(f"{f'pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {floors[i]}D' if i == j else '0D'} AS c{i}{j}"
          for i in range(_SIZE) for j in range(i + 1)))), "peer-models")
    first = True
    while True:
        measured = stored(_distances(points, models), "peer-distances")
        core = measured.groupBy("peers").agg(F.percentile_approx("distance", CORE).alias("cut")).selectExpr(
            "peers", "cut", f"explode(sequence(0L, {SPLITS - 1}L)) AS split")
        moments = measured.join(core, ["peers", "split"]).where("distance <= cut").groupBy("peers").agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)),
            *((F.covar_pop(f"x{i}", f"x{j}") * _core_inflation() + F.lit(floors[i] if i == j else 0.0)).alias(f"c{i}{j}")
              for i in range(_SIZE) for j in range(i + 1)))
        better = stored(_factored(moments), "peer-models")
        fallen = first or better.join(models.selectExpr("peers", "log_determinant AS before"), "peers").where(
            f"log_determinant < before - {STEADY}").limit(1).count()
        models, first = better, False
        if not fallen:
            return models


def judge(rows: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``rows``, which have their statistics, with base_failed, distance and kept.

    ``base_failed`` marks texts of fewer than 10 words, or with more than a fifth
    of their words in repeated phrases. The estimates rest on the others. ``kept``
    is false for those that failed and for outliers among their peers. NULL
    languages and sources are groups of their own, NULL and empty texts fail, and
    repeated rows count each time. Columns with these names are replaced. Pass
    statistics that are written out: they are read several times.
    """
    rows = without(rows, "base_failed", "distance", "kept", "peers", *(f"x{i}" for i in range(_SIZE)))
    failed = f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {round(100 * MOST_REPEATED)} * n_words"
    counted = _with_peers(rows.selectExpr("*", f"{failed} AS base_failed"), language, source)
    points = counted.where("NOT base_failed").selectExpr(
        "peers", f"monotonically_increasing_id() % {SPLITS} AS split", *(f"x{i}" for i in range(_SIZE)))
    models = peer_models(stored(points, "peer-points"))
    return _distances(counted, models).selectExpr(
        *[f"`{n}`" for n in rows.columns], "base_failed", "distance",
        f"NOT base_failed AND distance <= {_chi_square_cut(REJECTED)}D AS kept")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    counted = stored(add_statistics(documents).drop("text"), "text-statistics")
    return judge(counted).select("doc_id", *STATISTICS, "base_failed", "kept")
