"""Secret scans: credentials found by patterns and by how random a string looks.

Three patterns find secrets that announce themselves. Beyond them, two character Markov
models, one of random strings and one of ordinary words and identifiers, are compared by
the log-likelihood ratio of every long token: keys and hashes without any label around
them stand out because their letters follow each other like dice.

Everything is a DataFrame expression over whole texts; the models are fitted with one
aggregation over all of them and used as a table of fixed size. No Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and what of a match must have a least length: the group and the length.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "random")
#: Characters that tokens are made of; the position in this string is a character's number.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: Fewest characters of a token that is long enough to be judged.
LONG = 16
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LONG},}}"
SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Where a text can be cut without touching any match: at characters that no match holds, and
#: at single spaces that don't stand beside a colon or an equals sign.
CUT = r"""(?:[^A-Za-z0-9+/_.=:'"\x20-]|(?<![:=\x20])\x20(?![:=\x20]))"""
#: Texts are scanned in pieces of about this many characters, so that finding what stands at a
#: position never has to count through a long text.
PIECE = 2000


def spans_of(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Where ``pattern`` matches: array of start, kind and end, in code points.

    Matches whose ``group`` is shorter than ``least`` are left out, but still keep later
    matches from overlapping them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"), groups.alias("value"))

    def add(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.char_length(p["before"])
        end = start + F.char_length(p["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(F.char_length(p["value"]) >= least, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    # Most texts have no match: they are neither split nor folded.
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add)["spans"]).otherwise(F.array().cast(SPANS))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of all pairs of characters, random against ordinary.

    Random strings without small letters have their own ratios, ``capitals``.
    """

    ratios: tuple[float, ...]
    capitals: tuple[float, ...]
    threshold: float = 15.0

    def ratio(self, token: Column) -> Column:
        """The log-likelihood ratio of a token; positive if random is likelier."""
        mixed, capitals = (F.array(*[F.lit(x) for x in r]) for r in (self.ratios, self.capitals))
        numbers = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

        def total(table: Column) -> Column:
            def add(acc: Column, n: Column) -> Column:
                pair = F.when(acc["before"] >= 0, F.get(table, acc["before"] * len(ALPHABET) + n)).otherwise(0.0)
                return F.struct((acc["total"] + pair).alias("total"), n.alias("before"))

            return F.aggregate(numbers, F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("before")), add, lambda acc: acc["total"])

        return F.when(token == F.upper(token), total(capitals)).otherwise(total(mixed))


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples from the corpus: ``value`` and whether it ``is_random``.

    From every text: tokens of eight or more characters are ordinary, unless they are part
    of a secret that a pattern finds; those secrets and a digest of each text, written in
    base 64 as it is and in capitals, are random.
    """
    texts = docs.select(F.col(text).alias("text")).where("text != ''")
    plain, secrets = F.col("text"), []
    for _, pattern, group, _ in PATTERNS:
        secrets.append(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)))
        plain = F.regexp_replace(plain, pattern, " ")
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2("text", 256))), "=", "")
    pick = lambda values, label: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(label).alias("is_random")))
    ordinary = F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0))
    both = F.concat(pick(F.concat(*secrets, F.array(digest, F.upper(digest))), True), pick(ordinary, False))
    return texts.select(F.explode(both).alias("s")).select("s.*")


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Count character pairs of labelled ``samples`` (value, is_random) and compare them.

    Every pair counts once more than it was seen, so nothing is impossible; without any
    samples all ratios are 0 and no token is called random.
    """
    size = len(ALPHABET)
    kind = F.when(~F.col("is_random"), "ordinary").when(F.col("value") == F.upper("value"), "capitals").otherwise("mixed")
    # Looking ahead finds overlapping pairs in one pass, however long a value is.
    pairs = samples.select(kind.alias("kind"), F.explode(F.regexp_extract_all("value", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
    counts = {k: [1.0] * size**2 for k in ("ordinary", "capitals", "mixed")}
    # At most three rows for each pair of characters.
    for r in pairs.groupBy("kind", "pair").agg(F.count("*").alias("n")).collect():
        a, b = map(ALPHABET.find, r["pair"])
        if a >= 0 and b >= 0:
            counts[r["kind"]][a * size + b] += r["n"]

    def against_ordinary(kind: str) -> tuple[float, ...]:
        ratios = []
        for a in range(size):
            random, ordinary = (counts[k][a * size : (a + 1) * size] for k in (kind, "ordinary"))
            ratios += [round(math.log(x / sum(random)) - math.log(y / sum(ordinary)), 4) for x, y in zip(random, ordinary)]
        return tuple(ratios)

    return RandomnessModel(against_ordinary("mixed"), against_ordinary("capitals"))


def find_secrets(text: Column) -> tuple[Column, Column]:
    """Spans that the patterns find, and those of all long tokens, which may be random.

    Both are arrays of start, kind (its number in ``KINDS``) and end, in that order.
    """
    base = F.concat(*[spans_of(text, p, k, group, least) for k, (_, p, group, least) in enumerate(PATTERNS)])
    return F.sort_array(base), spans_of(text, TOKEN, len(PATTERNS))


def pieces_of(text: Column) -> Column:
    """The text in pieces that no match crosses; only one without any cut is longer than usual."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{PIECE}}}.*?{CUT}|.+"), F.lit(0))


def parts_outside(token: Column, base: Column) -> Column:
    """The long parts of a token's span that no span of ``base``, in order, covers."""

    def part(start: Column, end: Column) -> Column:
        span = F.array(F.struct(start.alias("start"), token["kind"].alias("kind"), end.alias("end")))
        return F.when(end - start >= LONG, span).otherwise(F.array().cast(SPANS))

    def cut(acc: Column, b: Column) -> Column:
        before = part(acc["at"], F.least(b["start"], token["end"]))
        return F.struct(F.greatest(acc["at"], b["end"]).alias("at"), F.concat(acc["parts"], before).alias("parts"))

    start = F.struct(token["start"].alias("at"), F.array().cast(SPANS).alias("parts"))
    return F.aggregate(base, start, cut, lambda acc: F.concat(acc["parts"], part(acc["at"], token["end"])))


def scan_texts(docs: DataFrame, model: RandomnessModel, text: str = "text") -> DataFrame:
    """``docs`` as column ``row`` (a struct), and the ``pieces`` of each text, empty if NULL.

    A piece has its ``text``, ``base`` with the spans of the patterns, and ``spans`` with those
    and the tokens called random, or what the patterns leave of them, counted from its start.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("content"))

    def find(piece: Column) -> Column:
        base, tokens = find_secrets(piece)
        return F.struct(piece.alias("text"), base.alias("base"), tokens.alias("tokens"))

    def judge(piece: Column) -> Column:
        is_new = lambda t: model.ratio(piece["text"].substr(t["start"] + 1, t["end"] - t["start"])) > model.threshold
        parts = F.flatten(F.transform(piece["tokens"], lambda t: parts_outside(t, piece["base"])))
        spans = F.when(F.size(piece["tokens"]) > 0, F.sort_array(F.concat(piece["base"], F.filter(parts, is_new)))).otherwise(piece["base"])
        return F.struct(piece["text"].alias("text"), piece["base"].alias("base"), spans.alias("spans"))

    return rows.select("row", F.transform(F.transform(pieces_of(F.col("content")), find), judge).alias("pieces"))


def in_whole_text(pieces: Column) -> Column:
    """``base`` and ``spans`` of all pieces, counted from the start of the text."""
    moved = lambda spans, by: F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end")))

    def add(acc: Column, piece: Column) -> Column:
        joined = [F.concat(acc[name], moved(piece[name], acc["at"])).alias(name) for name in ("base", "spans")]
        return F.struct((acc["at"] + F.char_length(piece["text"])).alias("at"), *joined)

    none = F.array().cast(SPANS)
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("base"), none.alias("spans")), add)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame, model: RandomnessModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many secrets of each kind, and where.

    Columns: doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (digest of the spans
    that the patterns find) and spans (all of them). A NULL text counts as empty, repeated rows
    and NULL ids give a row each, other columns are ignored and an empty table gives no rows.
    """
    scanned = scan_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model)
    found = scanned.select("row", in_whole_text(F.col("pieces")).alias("all")).select("row", "all.base", "all.spans")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "row.doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    found = scan_texts(docs, model, text)

    def replace(piece: Column) -> Column:
        def add(acc: Column, s: Column) -> Column:
            # A span that overlaps the one before only extends it.
            before = F.concat(piece["text"].substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
            new = F.when(s["start"] >= acc["at"], before).otherwise("")
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["text"], new).alias("text"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        rest = lambda acc: F.concat(acc["text"], piece["text"].substr(acc["at"] + 1, F.char_length(piece["text"])))
        return F.when(F.size(piece["spans"]) > 0, F.aggregate(piece["spans"], start, add, rest)).otherwise(piece["text"])

    has_any = F.exists("pieces", lambda p: F.size(p["spans"]) > 0)
    redacted = F.when(has_any, F.array_join(F.transform("pieces", replace), "")).otherwise(F.col(f"row.`{text}`"))
    return found.select(*[redacted.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
