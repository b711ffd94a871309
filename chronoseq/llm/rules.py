"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text. The ledger keeps the measurements and one bit per failed
rule, so that any policy (a set of rules that count) is a bit mask applied afterwards, and the effect
of each rule is counted from the bits without reading a text again.
"""

from __future__ import annotations

from itertools import compress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Rules in the order of their bits; each says when a text fails, in terms of its measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}
#: Policies by version: the rules that reject a text.
POLICIES = {1: ("few_words", "repeated_words"),
            2: ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length")}
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure(text: str) -> tuple[int, ...]:
    """Words are runs without ASCII white space. Lines count if they hold a word."""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(distinct := set(windows)) < len(windows):
        seen: set = set()
        twice = {w for w in windows if w in seen or seen.add(w)}
        del seen, distinct
        end = 0
        for i in compress(range(len(windows)), map(twice.__contains__, windows)):
            repeated += i + 3 - max(i, end)
            end = i + 3
    return (n, len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated)


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t or "") for t in texts],
                        columns=[x.split()[0] for x in MEASURES.split(", ")]).astype("int64")


def rule_mask(rules) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def rule_ledger(docs: DataFrame, text_col: str = "text", ledger_col: str = "ledger") -> DataFrame:
    """Add a struct with every measurement and ``failed``, the failure bits of all rules.

    A NULL text has no words. All rows and columns are kept; ``ledger_col`` must be a free name.
    """
    if ledger_col in docs.columns:
        raise ValueError(f"{ledger_col} is already a column")
    measured = docs.withColumn(ledger_col, F.pandas_udf(_measures, MEASURES).asNondeterministic()(F.col(text_col)))
    bits = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(
        _on(rule, ledger_col) for rule in RULES.values())), F.lit(0)).cast("long")
    return measured.withColumn(ledger_col, F.col(ledger_col).withField("failed", bits))


def _on(rule: str, ledger_col: str) -> str:
    """A rule with its measurements read from the ledger column."""
    for name in (x.split()[0] for x in MEASURES.split(", ")):
        rule = rule.replace(name, f"`{ledger_col}`.{name}")
    return rule


def passes(failed, version: int = max(POLICIES)) -> Column:
    """Whether a text with these failure bits passes a policy."""
    return (F.col(failed) if isinstance(failed, str) else failed).bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0


def only_rule(failed, version: int = max(POLICIES)) -> Column:
    """The rule that alone rejects a text with these failure bits under a policy; NULL if none or several do."""
    bits = (F.col(failed) if isinstance(failed, str) else failed).bitwiseAND(F.lit(rule_mask(POLICIES[version])))
    return F.coalesce(*[F.when(bits == rule_mask([r]), r) for r in POLICIES[version]])


def ablation(ledger: DataFrame, failed: str = "ledger.failed", version: int = max(POLICIES)) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule rejects.

    Counts are made per distinct set of failure bits first, of which there are at most 2 to the
    number of rules.
    """
    mask = rule_mask(POLICIES[version])
    sets = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit"))
                      for r in POLICIES[version]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (sets.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this")))
