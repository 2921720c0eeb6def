"""Quality rules: text statistics and a learned decision list, all as Spark column expressions.

`text_statistics` measures each text. `learn_rules` grows a decision list from labelled statistics by sequential
covering: one rule at a time, a conjunction of thresholds is grown on two thirds of the labelled rows, pruned on the
rest, and the rows it covers are set aside. Spark counts the rows; only histograms come to the driver. `keep_column`
turns the list into one CASE expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.session import ensure_checkpoint_dir

MAX_LABELLED_ROWS = 20_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
FEATURES = ("n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "mark_share")


class Condition(NamedTuple):
    """One threshold: the feature is at most `limit`, or above it."""

    feature: str
    below: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.feature) <= self.limit if self.below else F.col(self.feature) > self.limit


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """`documents` with counts over the whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_marks.

    Words are what white space separates. n_repeat_words counts the words in three-word windows that occur twice or
    more in the text; windows are compared by hashes of at least 40 bits for texts of up to 16 million words. A null
    or blank text has zeros throughout. Existing columns of these names are replaced. Write or checkpoint the result
    before filtering on n_repeat_words: the optimiser would move such a filter below the steps that compute it and
    repeat them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_words = documents.withColumns({
        "_words": F.array_remove(F.split(text, WHITE_SPACE), ""),
        "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_marks": F.regexp_count(text, F.lit(r"[.,;:!?]")).cast("long"),
    })
    hashed = with_words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        "_bits": F.length(F.bin(F.size("_words"))),
    }).drop("_words", "_lines")
    # A window's hash in the high bits and its place in the low ones: sorting brings equal windows together.
    h, bits = F.col("_hashes"), F.col("_bits")
    window = lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))
    packed = F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long")))
    ordered = hashed.withColumn("_windows", F.when(F.size(h) >= 3, F.sort_array(packed)).otherwise(F.array().cast("array<long>"))).drop("_hashes")
    windows = F.col("_windows")
    same = lambda x, y: F.coalesce(F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0, F.lit(False))
    repeated = F.filter(windows, lambda x, i: same(x, F.get(windows, i + 1)) | same(x, F.get(windows, i - 1)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(place(x), place(x) + 1, place(x) + 2))))
    return ordered.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("_windows", "_bits")


def with_features(statistics: DataFrame) -> DataFrame:
    """The statistics as the shares that rules compare; 0 where a text has no words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return statistics.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "mark_share": share("n_marks", "n_words"),
    })


def _histogram(rows: DataFrame, limits: dict[str, list[float]]) -> dict[tuple[str, bool], list[list[int]]]:
    """For each (feature, growing part?), rows in each bin between its limits as [bad, good]."""
    bins = [F.struct(F.lit(name).alias("feature"), sum((F.col(name) > x).cast("int") for x in cuts).alias("bin")) for name, cuts in limits.items()]
    counts = rows.select("grow", "good", F.explode(F.array(*bins)).alias("at")).groupBy("grow", "good", "at.feature", "at.bin").count()
    out = {(name, grow): [[0, 0] for _ in range(len(cuts) + 1)] for name, cuts in limits.items() for grow in (True, False)}
    for grow, good, feature, at, n in counts.collect():
        out[feature, grow][at][good] = n
    return out


def _best_condition(rows: DataFrame, limits: dict[str, list[float]]) -> tuple[Condition | None, float, int]:
    """The threshold with the purest bad side on the growing part, weighed by how much it covers; its purity and bad rows."""
    best, best_value, purity, size = None, 0.0, 0.0, 0
    for (feature, grow), bins in _histogram(rows, limits).items():
        if not grow:
            continue
        all_bad, all_good = (sum(x[k] for x in bins) for k in (0, 1))
        bad = good = 0
        for limit, (b, g) in zip(limits[feature], bins, strict=False):
            bad, good = bad + b, good + g
            for below, x, y in ((True, bad, good), (False, all_bad - bad, all_good - good)):
                precision = x / (x + y + 2)
                value = precision**4 * x  # a rule that also takes good texts is worth little
                if value > best_value and y < all_good:
                    best, best_value, purity, size = Condition(feature, below, limit), value, precision, x
    return best, purity, size


def _precision(rows: DataFrame, rule: list[Condition]) -> tuple[float, int]:
    """Share of bad rows among those of the pruning part that the rule covers, and how many bad rows these are."""
    covered = rows.where(~F.col("grow") & _all(rule))
    bad, n = covered.agg(F.count_if(F.col("good") == 0), F.count("*")).first()
    return bad / (n + 1), bad


def _all(rule: list[Condition]) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def learn_rules(labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, min_precision: float = 0.85, min_rows: int = 3) -> list[list[Condition]]:
    """Rules that mark bad texts, in the order found. `labelled` has the features, `id` and `good` (1, 0 or null: left out).

    A rule stays only if it is right on at least `min_precision` of the rows it covers in the pruning part and covers
    `min_rows` bad ones there. No labels, or labels of one kind, give no rules.
    """
    rows = labelled.select(*FEATURES, F.col("good").cast("int").alias("good"), (F.pmod(F.xxhash64("id"), F.lit(3)) != 0).alias("grow")).checkpoint().where("good is not null")
    shares = [k / 32 for k in range(1, 32)] + [0.98, 0.99, 0.995]
    cuts = rows.agg(*(F.percentile_approx(name, shares, 10_000).alias(name) for name in FEATURES)).first()
    if cuts[0] is None:
        return []
    limits = {name: sorted(set(map(float, cuts[name]))) for name in FEATURES}
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule, inside, purity = [], rows, 0.0
        while len(rule) < max_conditions and purity < 0.98:
            condition, better, _ = _best_condition(inside, limits)
            if condition is None or better <= purity:
                break
            rule, purity = [*rule, condition], better
            inside = inside.where(condition.column())
        if not rule:
            break
        precision, bad = _precision(rows, rule)
        while len(rule) > 1 and (shorter := _precision(rows, rule[:-1]))[0] >= precision:
            rule, (precision, bad) = rule[:-1], shorter
        if precision < min_precision or bad < min_rows:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def keep_column(rules: list[list[Condition]]) -> Column:
    """False for the first rule that a text meets, true if it meets none."""
    if not rules:
        return F.lit(True)
    column = F
    for rule in rules:
        column = column.when(_all(rule), False)
    return column.otherwise(True)


def quality_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics and whether it is kept: by two fixed limits, then by rules learnt from `labels`."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marks = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality is not null")
    marks = marks.select("doc_id", F.col("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED_ROWS)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = with_features(text_statistics(documents.join(F.broadcast(marks), "doc_id")))
    rules = learn_rules(labelled.withColumns({"id": F.col("doc_id"), "good": F.when(~failed, F.col("good"))}))
    measured = with_features(text_statistics(documents)).withColumn("base_failed", failed)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & keep_column(rules)).alias("kept"),
    )
