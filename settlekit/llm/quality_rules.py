"""Quality rules: a ledger of failed rules per document, and policies over it.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit per failed rule; a policy is a versioned set of rules, applied to the bits alone, so
changing a policy never reads the texts again. Ablations (how many documents would come
back if a rule were dropped) come from counts per distinct bit pattern.

Everything is a DataFrame expression over whole texts; no Python runs on the executors
and no row leaves its partition until policies are summed up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
#: A word without small letters but with two capitals in a row. Nothing is tried twice: a word
#: is read at most three times, however long it is.
SHOUTED = r"(?<![^ ])(?=[^ \p{Ll}]++(?![^ ]))(?=[^ ]*?\p{Lu}{2})[^ ]++"
#: Characters that pile up in markup, code leftovers and tables.
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the measurements that a bad document fulfils."""

    name: str
    fails: str


#: In the order of their bits. Ratios are written as products, so no division by zero.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("shouting", "2 * n_shouted > n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("no_letters", "5 * n_letter_words < 3 * n_words"),
)

#: Versions of what must hold for a document to be kept.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(r.name for r in RULES),
}


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    known = [r.name for r in rules]
    return sum(1 << known.index(n) for n in names)


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the measurements of each whole text, all of type long.

    A NULL text has no words and no lines, like an empty one. A word is a run of
    characters other than ASCII white space; a line counts if it holds a word.
    ``n_repeat_words`` counts words inside five-word windows that occur more than once
    in the text, the first occurrence included.
    """
    split = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), f"{SPACE}+"), "").alias("words"),
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    joined = F.array_join("words", " ")
    # A window's hash with its position: equal neighbours after sorting are repeats.
    windows = F.when(
        F.size("words") >= 5,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 5),
                lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(5)]).alias("h"), i.alias("at")),
            )
        ),
    )
    counted = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        joined.alias("joined"),
        windows.alias("windows"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
    )
    pairs = F.zip_with(
        "windows",
        F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])),
    )
    repeats = counted.withColumn(
        "repeats", F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    )
    # Each repeated window covers five words, less what the next one covers anyway.
    covered = F.zip_with(
        "repeats",
        F.slice("repeats", 2, F.greatest(F.size("repeats"), F.lit(1))),
        lambda a, b: F.least(F.lit(5), F.coalesce(b - a, F.lit(5))),
    )
    count = lambda pattern: F.regexp_count("joined", F.lit(pattern))
    return repeats.select(
        "doc_id",
        *[
            c.cast("long").alias(name)
            for name, c in {
                "n_words": F.col("n_words"),
                "word_chars": F.char_length("joined") - F.greatest(F.col("n_words") - 1, F.lit(0)),
                "n_symbols": count(SYMBOLS),
                "n_lines": F.col("n_lines"),
                "n_dup_lines": F.col("n_dup_lines"),
                "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
                "n_shouted": count(SHOUTED),
                "n_letter_words": count(r"\p{L}[^ ]*"),
            }.items()
        ],
    )


def rule_ledger(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``failed_rules``: bit k is set if rule k fails."""
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def passes(policy: tuple[str, ...], rules: tuple[Rule, ...] = RULES, ledger_column: str = "failed_rules") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(ledger_column).bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policies: dict[str, tuple[str, ...]] = POLICIES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per policy and rule: documents that fail it, and that fail nothing else.

    ``only_this`` is what dropping the rule from the policy would bring back. Documents
    are first counted per distinct bit pattern, so the rest works on a few rows.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    cases = F.array(
        *[
            F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(mask((r,), rules)).cast("long").alias("bit"), F.lit(mask(names, rules)).cast("long").alias("mask"))
            for p, names in policies.items()
            for r in names
        ]
    )
    rows = patterns.select("failed_rules", "n", F.explode(cases).alias("c")).select("failed_rules", "n", "c.*")
    hit = F.col("failed_rules").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed_rules").bitwiseAND(F.col("mask")) == F.col("bit")
    return rows.groupBy("policy", "rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("only_this"),
    )


def judge_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and the verdict of ``policy`` for each document.

    ``base_failed`` tells documents too short or too repetitive for any policy;
    ``kept`` is false for these and else what the policy says. Texts that are NULL have no
    words and fail; repeated rows and NULL ids give a row each, other columns are ignored and an
    empty table gives no rows.
    """
    ledger = rule_ledger(measure(docs))
    base = ~passes(POLICIES["base"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & passes(POLICIES[policy])).alias("kept"),
        "failed_rules", "n_lines", "n_shouted", "n_letter_words",
    )
