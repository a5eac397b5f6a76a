"""Score document quality with weak supervision, using only DataFrame functions.

Each labelling rule votes good or bad, or abstains. Expectation-maximisation uses the votes on the whole
corpus, without labels, to estimate each rule's vote distribution on good and bad documents (Dawid and
Skene, 1979). Documents are then filtered on their posterior probability of being good, so a single
unreliable rule cannot reject one, as it could if all rules had to pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spotgrid.llm.corpus import WHITESPACE_TOKEN_PATTERN, bind
from spotgrid.workspace import make_unique_path, store

BAD, ABSTAIN, GOOD = -1, 0, 1
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Counts per vote pattern are collected to the driver, and there are up to 3 ** n_rules patterns.
MAX_RULES = 12

_REPEAT_WINDOW = 3
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabellingRule:
    """A rule defined by SQL predicates on the ``text_statistics`` columns. It abstains if neither is true."""

    name: str
    bad_when: str
    good_when: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.bad_when), BAD)
            .when(expr(self.good_when), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabellingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabellingRule(
        "letters", "n_lower_case < 0.8 * word_chars", "n_lower_case > 0.9 * word_chars"
    ),
    LabellingRule("shouting", "n_upper_case > 0.3 * word_chars"),
    LabellingRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabellingRule("repetition", "n_repeat_words > 0.3 * n_words"),
    LabellingRule(
        "variety",
        "n_distinct_words < pow(n_words, 0.85)",
        "n_distinct_words > pow(n_words, 0.91)",
    ),
    LabellingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabellingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabellingRule(
        "line_ends", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.8 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """``vote_chances[c, r, v + 1]`` is the probability that rule ``r`` votes ``v`` on class ``c`` (0 bad, 1 good)."""

    good_share: float
    vote_chances: np.ndarray

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        bad, good = (
            self.vote_chances
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        p_correct = bad[:, BAD + 1] + good[:, GOOD + 1]
        p_incorrect = bad[:, GOOD + 1] + good[:, BAD + 1]
        return (p_correct / (p_correct + p_incorrect)).tolist()

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of being good and the log-likelihood ratio for each rule and vote."""
        return math.log(self.good_share / (1 - self.good_share)), np.log(
            self.vote_chances[1] / self.vote_chances[0]
        )

    def posterior(self, votes: Column) -> Column:
        prior, weights = self.log_odds()
        log_ratio = sum(
            lit(rule_weights)[votes[rule] + 1]
            for rule, rule_weights in enumerate(weights.tolist())
        )
        return 1 / (1 + exp(-prior - log_ratio))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``text_statistics`` plus the rules' ``votes``, the posterior ``p_good``, ``base_failed`` and ``kept``.

    Texts with fewer than ``MIN_WORDS`` words (including null and empty texts) or over ``MAX_REPEAT_PERCENT``
    percent repeated words are flagged ``base_failed`` and never kept. The rest are kept if ``p_good`` is at
    least ``min_probability``. All rows are used for fitting and are scored, including duplicates and null ids.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules.")
    statistics = store(
        text_statistics(docs), make_unique_path(docs.sparkSession, "text-statistics")
    )
    votes_df = statistics.withColumn("votes", array(*(rule.vote() for rule in rules)))
    p_good = fit_label_model(votes_df, len(rules)).posterior(col("votes"))
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return votes_df.withColumns(
        {
            "p_good": p_good,
            "base_failed": failed,
            "kept": ~failed & (p_good >= min_probability),
        }
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model by expectation-maximisation on the row count of each ``votes`` pattern.

    Labels are initialised by requiring all rules to pass. Prior pseudo-counts that favour correct votes
    prevent label switching and regularise the model on small corpora.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns], int).reshape(-1, n_rules)
    n_rows = np.array([row["count"] for row in patterns], float)
    one_hot = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    pseudo_counts = np.array([[2.0, 2.0, 0.5], [0.1, 2.0, 2.0]])[:, None, :]

    p_good = np.where((votes == BAD).any(axis=1), 0.0, 1.0)
    for _ in range(_MAX_STEPS):
        class_counts = np.array([1 - p_good, p_good]) * n_rows
        counts = np.einsum("cp,prv->crv", class_counts, one_hot) + pseudo_counts
        model = LabelModel(
            (class_counts[1].sum() + 1) / (n_rows.sum() + 2),
            counts / counts.sum(axis=2, keepdims=True),
        )
        prior, weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot, weights)))
        if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
            break
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over the full text for each row. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, ``n_dup_lines``
    those that duplicate an earlier line and ``n_ended_lines`` those with terminal punctuation.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    A plain word is alphabetic, with at most one leading and one trailing punctuation mark. Letters
    in caseless scripts count as lower case.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(WHITESPACE_TOKEN_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
            ),
            "marks": regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}]+", ""),
        }
    )
    word_chars = length(concat_ws("", words))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": length(regexp_replace("marks", "[^#*$%&|<>]+", "")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": size(lines),
        "n_ended_lines": size(
            F.filter(
                lines, lambda line: right(rtrim(line), lit(3)).rlike("[.!?…。！？]")
            )
        ),
        "n_distinct_words": size(array_distinct(words)),
        "n_plain_words": size(
            F.filter(
                words, lambda word: word.rlike(r"^\p{P}?\p{L}[\p{L}\p{M}'’-]*+\p{P}?$")
            )
        ),
        "n_lower_case": word_chars - length("marks"),
        "n_upper_case": length(regexp_replace("marks", r"\P{Lu}+", "")),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by a 64-bit hash to make duplicates adjacent."""

    def hash_ngram(_: Column, start: Column) -> Column:
        key = xxhash64(*(words[start + offset] for offset in range(_REPEAT_WINDOW)))
        return struct(key.alias("key"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["key"].isin(
                get(ngrams, index - 1)["key"], get(ngrams, index + 1)["key"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(_REPEAT_WINDOW))
        )

    start_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    return bind(
        bind(sort_array(transform(start_words, hash_ngram)), find_duplicate_starts),
        count_covered_words,
    )
