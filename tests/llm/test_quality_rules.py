import re
import time
from collections import defaultdict

from settlekit.llm.quality_rules import POLICIES, RULES, ablations, judge_documents, mask, measure, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    """The measurements by counting in plain Python."""
    text = text or ""
    words, seen, covered = WORD.findall(text), defaultdict(list), set()
    for k in range(len(words) - 4):
        seen[tuple(words[k : k + 5])].append(k)
    for at in seen.values():
        if len(at) > 1:
            covered.update(k + i for k in at for i in range(5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_plain_counting(documents, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e", "a a a a a a a", "x\ny\nx\n \nx", "one two three four five " * 3 + "six", "p # q | r"]
    rows = list(enumerate([*texts, texts[-2]]))
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in measure(documents(rows)).collect()}
    assert got == {i: measured(t) for i, t in rows}


def test_shouted_words_and_long_runs_of_capitals(documents):
    cases = {"AB": 1, "A": 0, "ABc": 0, "aBC": 0, "A1B2": 0, "1AB-2": 1, "ÄÖ!": 1, "AB CD ef": 2, "": 0, "AB\nCD\tE": 2, "A" * 500_000 + "b": 0, "A" * 500_000: 1}
    began = time.monotonic()
    got = {r["doc_id"]: r["n_shouted"] for r in measure(documents(list(enumerate(cases)))).collect()}
    assert got == dict(enumerate(cases.values()))
    assert time.monotonic() - began < 60


def test_verdicts_and_ablations(documents):
    prose = "The quick brown fox jumps over the lazy dog while seven small birds watch from an old tree"
    rows = [(1, prose), (2, "too short"), (3, prose.upper().replace(" ", "!! ")), (4, "a b c d e f g " * 5), (5, " ".join(w + "***" for w in prose.split())), (None, None)]
    docs = documents(rows)
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_documents(docs).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (False, False), 4: (True, False), 5: (False, False), None: (True, False)}

    ledger = rule_ledger(measure(docs))
    bits = [r["failed_rules"] for r in ledger.collect()]
    for row in ablations(ledger).collect():
        bit, policy = mask((row["rule"],)), mask(POLICIES[row["policy"]])
        assert row["failed"] == sum(b & bit != 0 for b in bits)
        assert row["only_this"] == sum(b & policy == bit for b in bits)
    assert mask(tuple(r.name for r in RULES)) == 2 ** len(RULES) - 1


def test_empty_table(documents):
    assert judge_documents(documents([])).count() == 0
