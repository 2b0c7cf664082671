"""Gradient-boosted trees over a table of distinct 0/1 feature patterns.

All features are yes/no questions, so any number of rows reduces to one count
per pattern and label. The trees are fitted to those counts and score rows as
plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """Two levels of questions: ``values[first answer][second answer]``."""

    first: int
    second: tuple[int, int]
    values: tuple[tuple[float, float], tuple[float, float]]


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> int:
    """Feature whose two sides explain most of the gradient (second-order gain)."""
    def gain(side: np.ndarray) -> np.ndarray:
        return (side * gradient[:, None]).sum(0) ** 2 / ((side * weight[:, None]).sum(0) + 1.0)

    return int(np.argmax(gain(x) + gain(1 - x)))


def fit_trees(
    patterns: np.ndarray, positives: np.ndarray, negatives: np.ndarray, rounds: int = 40, rate: float = 0.3
) -> list[Tree]:
    """Trees that minimise logistic loss over patterns with counts of both labels."""
    x, total = patterns.astype(float), positives + negatives
    score, trees = np.zeros(len(x)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = positives - total * chance, total * chance * (1 - chance)
        first = _best_split(x, gradient, weight)
        second, values = [], []
        for answer in (0, 1):
            side = x[:, first] == answer
            question = _best_split(x[side], gradient[side], weight[side]) if side.any() else first
            leaves = [side & (x[:, question] == a) for a in (0, 1)]
            second.append(question)
            values.append(tuple(float(rate * gradient[m].sum() / (weight[m].sum() + 1.0)) for m in leaves))
            for m, v in zip(leaves, values[-1]):
                score[m] += v
        trees.append(Tree(first, (second[0], second[1]), (values[0], values[1])))
    return trees


def tree_scores(trees: list[Tree], patterns: np.ndarray) -> np.ndarray:
    """Log-odds of each pattern."""
    score = np.zeros(len(patterns))
    for t in trees:
        a = patterns[:, t.first].astype(int)
        b = patterns[np.arange(len(patterns)), np.array(t.second)[a]].astype(int)
        score += np.array(t.values)[a, b]
    return score


def score_column(trees: list[Tree], features: list[Column]) -> Column:
    """Log-odds as a column expression over yes/no feature columns."""
    def leaf(t: Tree, a: int) -> Column:
        return F.when(features[t.second[a]], t.values[a][1]).otherwise(t.values[a][0])

    total = F.lit(0.0)
    for t in trees:
        total = total + F.when(features[t.first], leaf(t, 1)).otherwise(leaf(t, 0))
    return total
