"""Quality filtering by a learned decision list over text statistics.

Every whole text is described by counts that Spark's own expressions compute.
From labelled documents, sequential covering learns short conjunctions of
thresholds that pick out bad texts, tries to shorten each on held-out labels,
and keeps it only if it is precise there.  The result is an ordered Spark
conditional expression that people can read and that runs inside the scan.

Null and empty texts have no words and every count 0; they fail the base
rules.  Repeated rows are judged alike.  Extra columns of the input never
clash, as rows travel as one struct.  Without usable labels no rule is learned
and only the base rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import read_table, run_folder

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Length in words of the windows whose repeats are counted.
WINDOW = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaims"]
#: Statistics that conditions may test, from the counts; all are null without words.
FEATURES = {
    "words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_line_rate": "try_divide(n_dup_lines, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "exclaims_per_word": "try_divide(n_exclaims, n_words)",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns `row` (the input row as a struct) and one long per name in COUNTS."""
    lines = F.filter(F.split(F.col("body"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body")).select(
        "row", "body", F.array_remove(F.split("body", WORD_BREAK, -1), "").alias("words"), lines.alias("lines"))
    windows = F.transform("words", lambda _, i: F.struct(
        F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")))
    counted = base.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("body", F.lit("!")).cast("long").alias("n_exclaims"),
        F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))).alias("windows"))
    equal = F.zip_with("windows", F.slice("windows", F.lit(2), F.greatest(F.size("windows"), F.lit(1))),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    found = counted.select("*", F.sort_array(F.array_distinct(F.flatten(
        F.filter(equal, lambda pair: pair.isNotNull())))).alias("starts"))
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(1))),
                         lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return found.select("row", *[
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias(c) if c == "n_repeat_words" else c
        for c in COUNTS])


def base_failed() -> Column:
    """Too short, or more than half of the words repeat an earlier or later window."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


@dataclass(frozen=True)
class Condition:
    """A test of one feature against a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return F.coalesce(value >= self.threshold if self.above else value < self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def decision(rules: list[Rule]) -> Column:
    """The text of the first rule that a row matches, or null: an ordered conditional expression."""
    out = None
    for rule in rules:
        name = F.lit(" and ".join(map(str, rule)))
        out = F.when(matches(rule), name) if out is None else out.when(matches(rule), name)
    return F.lit(None).cast("string") if out is None else out


def learn_rules(labelled: DataFrame, bins: int = 64, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.97, min_support: int = 10) -> list[Rule]:
    """Learn a decision list from rows with the COUNTS and a boolean `bad`.

    Spark counts good and bad rows per feature and bin; only these small
    histograms reach the driver, whatever the number of labelled rows.  A
    third of the rows, chosen by hash, is held out for pruning and acceptance.
    """
    rows = labelled.where("n_words > 0 AND bad IS NOT NULL").withColumn(
        "held", F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0).select(*COUNTS, "bad", "held").persist()
    steps = [(k + 0.5) / bins for k in range(bins)]
    cuts = {False: {}, True: {}}
    for row in rows.groupBy("bad").agg(*[F.percentile_approx(F.expr(e).cast("double"), steps, 10000).alias(f)
                                          for f, e in FEATURES.items()]).collect():
        cuts[row["bad"]] = {f: row[f] for f in FEATURES}
    if not cuts[True] or not cuts[False]:
        rows.unpersist()
        return []
    limits = {f: sorted({*cuts[True][f], *cuts[False][f]}) for f in FEATURES}

    def bin_of(feature: str) -> Column:
        """How many thresholds the feature reaches."""
        value = F.expr(FEATURES[feature])
        return F.size(F.filter(F.array(*map(F.lit, limits[feature])), lambda cut: cut <= value))

    data = rows.withColumn("binned", F.array(*[
        F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in FEATURES])).persist()

    def best_condition(uncovered: DataFrame) -> Condition | None:
        """The threshold with the highest information gain for bad rows."""
        counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in FEATURES}
        for r in uncovered.select("bad", F.inline("binned")).groupBy("feature", "bin").agg(
                F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
            counts[r["feature"]][r["bin"]] = (r["bad"], r["good"])
        return max((c for f in FEATURES for c in gains(f, counts[f], limits[f])), key=lambda c: c[0], default=(0, None))[1]

    rules: list[Rule] = []
    left = data
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions and (
                found := best_condition(left.where(~F.col("held") & matches(rule)))) and found not in rule:
            rule += (found,)
        if not rule:
            break
        prefixes = [rule[: k + 1] for k in range(len(rule))]
        score = left.where("held").agg(*[F.count_if(matches(p) & (F.col("bad") == b)).alias(f"{k}{b}")
                                         for k, p in enumerate(prefixes) for b in (True, False)]).first()
        ratio = [score[f"{k}True"] / max(1, score[f"{k}True"] + score[f"{k}False"]) for k in range(len(rule))]
        pruned = next((k for k, r in enumerate(ratio) if r >= max(ratio) - 0.002), 0)
        if ratio[pruned] < min_precision or score[f"{pruned}True"] < min_support:
            break
        rules.append(prefixes[pruned])
        left = left.where(~matches(prefixes[pruned]))
    data.unpersist()
    rows.unpersist()
    return rules


def gains(feature: str, counts: dict[int, tuple[int, int]], limits: list[float]) -> list[tuple[float, Condition]]:
    """Information gain of each threshold of a feature that raises the share of bad rows."""
    from math import log2

    bad, good = sum(b for b, _ in counts.values()), sum(g for _, g in counts.values())
    out, low_bad, low_good = [], 0, 0
    for k, cut in enumerate(limits):
        low_bad, low_good = low_bad + counts.get(k, (0, 0))[0], low_good + counts.get(k, (0, 0))[1]
        for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
            if b and (gain := b * (log2(b / (b + g)) - log2(bad / (bad + good)))) > 1e-9:
                out.append((gain, Condition(feature, above, cut)))
    return out


def learn_from_labels(spark: SparkSession, statistics: DataFrame, labels: DataFrame, **options) -> list[Rule]:
    """Rules for the documents that `labels` marks with quality 0.

    statistics: doc_id and the COUNTS; labels: doc_id and quality (null: not used).
    """
    bad = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    return learn_rules(statistics.join(bad, "doc_id"), **options)


def judged(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds base_failed, the first matching `rule` (or null), and kept."""
    return statistics.withColumn("base_failed", base_failed()).withColumn("rule", decision(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels table."""
    folder = run_folder(spark, "quality")
    text_statistics(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", *COUNTS).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    rules = learn_from_labels(spark, statistics, read_table(spark, sf_dir, "labels"))
    return judged(statistics, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def keep_good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) that the base rules and the learned rules keep."""
    folder = run_folder(spark, "quality")
    text_statistics(docs.select("doc_id", "text")).select(
        "row.doc_id", F.xxhash64("row.text").alias("text_hash"), *COUNTS).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    good = judged(statistics, learn_from_labels(spark, statistics, labels)).where("kept").select(
        F.col("doc_id").alias("good_id"), F.col("text_hash").alias("good_hash"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(good, F.col("doc_id").eqNullSafe(F.col("good_id")) & (F.col("text_hash") == F.col("good_hash")),
                     "left_semi").select("row.*")
