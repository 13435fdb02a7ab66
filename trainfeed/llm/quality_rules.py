"""Heuristic quality rules, with results stored as per-document metrics and a failure bitmask.

A single scan computes each text's metrics and evaluates every rule once. A policy is a mask over
the failure bits, so applying another policy or running a rule ablation reads only the small
results table, never the texts. Uses only built-in Spark functions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Lines are delimited by line feeds and are counted only if they contain a word.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.frames import let
from trainfeed.sources import folders

_BLANK = r"\x20\x09-\x0D"
_WORD = f"[^{_BLANK}]+"
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Rule:
    """A quality rule. A text fails it if the SQL predicate ``fails`` is true for its metrics."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a text must pass."""

    version: str
    rules: tuple[str, ...]


# A rule's index is its bit position, so new rules must be appended at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("mostly_capitals", "100 * n_capitals > 40 * word_chars"),
    Rule("few_letters", "100 * n_non_letters > 30 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("ellipsis_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("many_words", "n_words > 100000"),
)
BASE = Policy("base-1", ("few_words", "repeated_words"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "mostly_capitals",
        "few_letters",
    ),
)
STRICT = Policy(
    "strict-1",
    (*STANDARD.rules, "repeated_lines", "bullet_lines", "ellipsis_lines", "many_words"),
)


@dataclass(frozen=True)
class RuleResults:
    """Rule results for each corpus row: ``doc_id``, text metrics and the ``failures`` bitmask."""

    entries: DataFrame
    rules: Sequence[Rule]

    def save(self, parent_dir: str | None = None) -> str:
        """Write the results and rule definitions to a new directory and return its path."""
        spark = self.entries.sparkSession
        path = folders.new_dir_path(
            spark, "ledger", parent_dir or folders.cache_root(spark)
        )
        folders.write_table(self.entries, path)
        folders.write_manifest(
            spark, path, {"rules": [asdict(rule) for rule in self.rules]}
        )
        return path

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load saved results along with the rule definitions that produced them."""
        rules = [Rule(**rule) for rule in folders.read_manifest(spark, path)["rules"]]
        return cls(spark.read.parquet(path), rules)

    def mask(self, policy: Policy) -> int:
        """Return the bitmask of the policy's rules."""
        names = [rule.name for rule in self.rules]
        if missing := sorted(set(policy.rules) - set(names)):
            raise ValueError(
                f"policy {policy.version} needs rules the ledger lacks: {missing}"
            )
        return sum(1 << bit for bit, name in enumerate(names) if name in policy.rules)

    def passes(self, policy: Policy) -> Column:
        """Return a boolean column that is true for rows passing all of the policy's rules."""
        return F.col("failures").bitwiseAND(self.mask(policy)) == 0

    def verdicts(self, policy: Policy) -> DataFrame:
        """Return the results with ``kept``, ``policy`` (version) and ``reasons`` (failed rules)."""
        failed_rules = [
            F.when(F.bit_get("failures", F.lit(bit)) == 1, rule.name)
            for bit, rule in enumerate(self.rules)
            if rule.name in policy.rules
        ]
        reasons = F.array_compact(F.array(*failed_rules).cast("array<string>"))
        return self.entries.withColumns(
            {
                "kept": self.passes(policy),
                "policy": F.lit(policy.version),
                "reasons": reasons,
            }
        )

    def ablations(self, policy: Policy) -> DataFrame:
        """Report the effect on a policy of toggling each evaluated rule individually.

        Returns one row per ``rule``, with the ``in_policy`` flag; ``n_failed``, the rows that fail
        it; ``n_decided`` and ``words_decided``, the rows and words that it alone rejects or would
        reject; and ``n_kept_if_switched``, the rows that would pass with the rule toggled.
        """
        mask = self.mask(policy)
        failures = F.col("failures")
        failure_counts = self.entries.groupBy("failures").agg(
            F.count("*").alias("n"), F.sum("n_words").alias("words")
        )
        names = F.lit([rule.name for rule in self.rules])
        bit = F.expr("shiftleft(1L, place)")
        fails = failures.bitwiseAND(bit) != 0
        passes_others = failures.bitwiseAND(mask).bitwiseAND(F.bitwise_not(bit)) == 0
        passes_if_toggled = failures.bitwiseAND(bit.bitwiseXOR(mask)) == 0

        def sum_if(condition: Column, col_name: str) -> Column:
            return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

        return (
            failure_counts.select("*", F.posexplode(names).alias("place", "rule"))
            .groupBy("rule", (bit.bitwiseAND(mask) != 0).alias("in_policy"))
            .agg(
                sum_if(fails, "n").alias("n_failed"),
                sum_if(fails & passes_others, "n").alias("n_decided"),
                sum_if(fails & passes_others, "words").alias("words_decided"),
                sum_if(passes_if_toggled, "n").alias("n_kept_if_switched"),
            )
        )


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> RuleResults:
    """Compute full-text metrics and evaluate every rule, in a single pass with no shuffle.

    All metrics are 0 for null or empty text, and a predicate that evaluates to null is a pass.
    Every row gets a result, including those with null or duplicate IDs. Other columns are ignored,
    and empty input returns empty results.
    """
    if len(rules) > 63 or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("a ledger takes at most 63 rules, with distinct names")
    metrics = frames.select_texts(docs).select(
        "doc_id", frames.expand_struct_once(_compute_text_metrics(F.col("text")))
    )
    bits = (
        F.when(F.expr(rule.fails), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules)
    )
    failures = reduce(operator.add, bits, F.lit(0).cast("long"))
    return RuleResults(metrics.withColumn("failures", failures), rules)


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
        )

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_lines(predicate) -> Column:
            return F.size(F.filter(lines, predicate))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(rf"[^\p{{L}}{_BLANK}\p{{M}}]"),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_lines(
                lambda line: F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")
            ),
            "n_ellipsis_lines": count_lines(
                lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_words_in_repeated_ngrams(words: Column, n: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these finds the few candidate duplicates. Only the candidates are then compared
    as strings, so the count is exact despite hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(n)]

    def find_duplicates(values: Column, key) -> Column:
        return let(
            F.sort_array(values),
            lambda sorted_values: F.filter(
                sorted_values,
                lambda value, idx: (key(value) == key(F.get(sorted_values, idx - 1)))
                | (key(value) == key(F.get(sorted_values, idx + 1))),
            ),
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed = F.transform(
        F.sequence(F.lit(0), F.size(words) - n),
        lambda start: F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK) + start,
    )
    candidates = find_duplicates(packed, lambda value: F.shiftright(value, 31))
    duplicates = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    newly_covered = let(
        F.sort_array(F.transform(duplicates, lambda ngram: ngram["start"])),
        lambda starts: F.transform(
            starts, lambda start, idx: F.least(start - F.get(starts, idx - 1), F.lit(n))
        ),
    )
    n_covered = F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.size(words) > n, n_covered).otherwise(0)
