"""Quality rules learned from labelled documents: an ordered list of conditions on text statistics.

Statistics and verdicts use built-in column functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the rules may compare, in terms of the columns of ``with_statistics``.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text column.

    Words are separated by ASCII white space; a null text has none.
    ``n_dup_lines`` counts lines that hold a word and equal an earlier line,
    ``n_repeat_words`` the words lying in a 3-word window that occurs twice or
    more in the text.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    docs = docs.withColumn("_lines", F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), _window)),
    }).drop("_lines", "_words")
    near = lambda i: F.get(F.col("_windows"), i)["h"]
    docs = docs.withColumn("_again", F.filter("_windows", lambda w, i: (w["h"] == near(i - 1)) | (w["h"] == near(i + 1)))).drop("_windows")
    # Windows in the order of the text, each adding the words that the last one didn't have.
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"))
    covered = F.aggregate(F.sort_array(F.transform("_again", lambda w: w["i"])), start, step, lambda a: a["n"])
    return docs.withColumn("n_repeat_words", covered.cast("long")).drop("_again")


def _window(word: Column, i: Column) -> Column:
    after = lambda k: F.get(F.col("_words"), i + k)
    return F.struct(F.xxhash64(word, after(1), after(2)).alias("h"), i.alias("i"))


@dataclass(frozen=True)
class Rule:
    """Rejects a document when all its conditions (feature, above, threshold) hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        found = np.ones(len(next(iter(rows.values()))), bool)
        for name, above, threshold in self.conditions:
            found &= rows[name] > threshold if above else rows[name] <= threshold
        return found

    def column(self) -> Column:
        found = F.lit(True)
        for name, above, threshold in self.conditions:
            value = F.expr(FEATURES[name])
            found = found & (value > threshold if above else value <= threshold)
        return found


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Learn rules for bad rows one after the other, each from the rows that no earlier rule covers.

    A rule grows on two thirds of these rows by the condition with the greatest
    information gain, and loses its last conditions again where that makes it
    better on the other third.  Learning ends with a rule that is not right there
    in ``precision`` of its cases.
    """
    rules, left = [], np.arange(len(bad))
    while len(rules) < most and bad[left].any():
        held = left % 3 == 2
        grow, prune = left[~held], left[held]
        conditions = _grown({k: v[grow] for k, v in rows.items()}, bad[grow])
        worth = []
        for n in range(1, len(conditions) + 1):
            hit = bad[prune][Rule(conditions[:n]).covers({k: v[prune] for k, v in rows.items()})]
            worth.append(((2 * hit.sum() - len(hit)) / (len(hit) + 1), hit.mean() if len(hit) else 0.0, n))
        if not worth:
            break
        _, right, n = max(worth, key=lambda w: (w[0], -w[2]))
        if right < precision:
            break
        rules.append(Rule(conditions[:n]))
        left = left[~rules[-1].covers({k: v[left] for k, v in rows.items()})]
    return rules


def _grown(rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple:
    conditions, inside = [], np.ones(len(bad), bool)
    while bad[inside].any() and not bad[inside].all() and len(conditions) < 4:
        p, n = bad[inside].sum(), inside.sum()
        best = (1e-9, None, None)
        for name, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65), method="lower")):
                for above in (True, False):
                    hit = inside & (values > threshold if above else values <= threshold)
                    q = bad[hit].sum()
                    if q and (gain := q * (np.log2(q / hit.sum()) - np.log2(p / n))) > best[0]:
                        best = gain, (name, above, float(threshold)), hit
        if best[1] is None:
            break
        conditions.append(best[1])
        inside = best[2]
    return tuple(conditions)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", max_rows: int = 20_000) -> list[Rule]:
    """Learn rules from documents labelled good (1) or bad (0).

    Reads at most ``max_rows`` labelled documents, picked by a hash of their key.
    Rows without a label are left out; without bad rows there are no rules.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    picked = F.broadcast(rows.orderBy(F.xxhash64("key"), "key").limit(max_rows))
    known = with_statistics(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(picked, "key"))
    found = known.select("key", "label", *(F.expr(e).alias(n) for n, e in FEATURES.items())).collect()
    found.sort(key=lambda r: r["key"])
    values = {name: np.array([r[name] for r in found], float) for name in FEATURES}
    return learn_rules(values, np.array([r["label"] == 0 for r in found], bool)) if found else []


def verdict(rules: list[Rule]) -> Column:
    """Whether a document with the columns of ``with_statistics`` is kept: the first rule that covers it rejects it."""
    found = None
    for rule in rules:
        found = (F.when if found is None else found.when)(rule.column(), False)
    return F.lit(True) if found is None else found.otherwise(True)
