"""Quality rules learned as an ordered decision list.

Sequential covering: a rule is a conjunction of thresholds on document statistics. It grows
greedily by the condition with the best information gain on two thirds of the sample, is
pruned on the last third by dropping trailing conditions while that does not make it worse,
and the rows it covers leave the sample before the next rule is sought. Rules that are not
precise enough on the pruning rows end the list. The list becomes one ``CASE WHEN``
expression, so applying it runs inside Spark's generated code, and it reads as plain text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .docstats import shares


def rule_inputs() -> dict[str, Column]:
    return {"n_words": F.col("n_words").cast("double"), **shares()}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """All conditions hold: the text is rejected."""

    conditions: tuple[Condition, ...]
    covered: int
    wrong: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleList:
    rules: tuple[Rule, ...]

    def accepts(self) -> Column:
        """False where a rule fires, else true."""
        verdict: Column | None = None
        inputs = rule_inputs()
        for rule in self.rules:
            fires = F.lit(True)
            for c in rule.conditions:
                x = inputs[c.statistic]
                fires = fires & ((x > F.lit(c.threshold)) if c.above else (x <= F.lit(c.threshold)))
            verdict = F.when(fires, F.lit(False)) if verdict is None else verdict.when(fires, F.lit(False))
        return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))

    def first_match(self) -> Column:
        """Text of the rule that fired, or NULL."""
        text: Column | None = None
        for rule in self.rules:
            one = RuleList((rule,)).accepts()
            text = F.when(~one, F.lit(str(rule))) if text is None else text.when(~one, F.lit(str(rule)))
        return F.lit(None).cast("string") if text is None else text


def _covers(x: np.ndarray, names: list[str], conditions: list[Condition]) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in conditions:
        column = x[:, names.index(c.statistic)]
        hit &= column > c.threshold if c.above else column <= c.threshold
    return hit


def _best_condition(x: np.ndarray, bad: np.ndarray, names: list[str], candidates: int) -> tuple[float, Condition | None]:
    """The threshold with the highest gain: covered bad rows times the growth of their log share."""
    base = np.log2(max(bad.mean(), 1e-9))
    best: tuple[float, Condition | None] = (1e-9, None)
    for j, name in enumerate(names):
        cuts = np.unique(np.quantile(x[:, j], np.linspace(0, 1, candidates + 2)[1:-1], method="lower"))
        for cut in cuts:
            over = x[:, j] > cut
            for above, hit in ((True, over), (False, ~over)):
                p = int((bad & hit).sum())
                if p:
                    gain = p * (np.log2(p / hit.sum()) - base)
                    if gain > best[0]:
                        best = (gain, Condition(name, above, float(cut)))
    return best


def learn(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          sample: int = 20_000, max_rules: int = 12, max_conditions: int = 4,
          precision: float = 0.9, least_covered: int = 5) -> RuleList:
    """Learn rules for the rows that ``labels`` marks 0, on at most about ``sample`` labelled
    rows picked by a hash of their key. Without both labels the list is empty."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("__label"))
    share = min(1.0, sample / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64(F.col(key), F.lit("rules")), F.lit(1_000_003)) < share * 1_000_003)
    inputs = rule_inputs()
    rows = statistics.join(picked, key).select(F.xxhash64(key).alias("h"), "__label", *[c.alias(n) for n, c in inputs.items()])
    table = rows.toPandas().sort_values(["h", "__label"]).drop(columns="h").to_numpy(float)
    if len(table) == 0 or len(np.unique(table[:, 0])) < 2:
        return RuleList(())
    bad, x, names = table[:, 0] == 0, table[:, 1:], list(inputs)
    prune = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules and (bad & left & ~prune).any():
        conditions: list[Condition] = []
        inside = left & ~prune
        while len(conditions) < max_conditions and (~bad & inside).any():
            _, found = _best_condition(x[inside], bad[inside], names, 64)
            if found is None:
                break
            conditions.append(found)
            inside &= _covers(x, names, [found])

        def worth(part: list[Condition]) -> float:
            hit = _covers(x, names, part) & left & prune
            return (int((hit & bad).sum()) - int((hit & ~bad).sum())) / max(int(hit.sum()), 1)

        while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
            conditions.pop()
        hit = _covers(x, names, conditions) & left
        wrong = int((hit & ~bad).sum())
        if not conditions or hit.sum() < least_covered or 1 - wrong / hit.sum() < precision:
            break
        rules.append(Rule(tuple(conditions), int(hit.sum()), wrong))
        left &= ~hit
    return RuleList(tuple(rules))
