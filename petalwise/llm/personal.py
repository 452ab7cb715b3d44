"""Personal data in texts, found by weak supervision with Spark SQL functions alone.

Patterns propose spans: e-mail and network addresses, card and phone numbers,
and, more loosely, spelled-out e-mail addresses, national phone numbers and
names. Three labelers vote on each proposal:

* its form (check digit, number ranges, digit counts),
* a gazetteer (top-level domains, calling codes, card issuers, given names),
* the words ahead of it, for or against.

Nobody labels spans by hand. Expectation-maximisation estimates how reliable
each labeler is and how likely each proposal is real, from the counts of all
combinations of votes in the corpus. A naive Bayes classifier learns from these
likelihoods and also sees the length of a span and what touches it. Spans of
the four strict patterns with a valid form are always reported; the classifier
adds others that it is sure of.

Every row gives one row. Null and empty texts have no spans, repeated rows are
treated alike, and texts are searched whole at any length. An empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.llm.components import stored
from petalwise.sources.tables import read_table

CONTEXT = 40  # characters that the context labeler reads
SURE = 0.95
ROUNDS = 50
BLOCK = 256

TOP_DOMAINS = "com|org|net|edu|gov|mil|int|info|io|eu|uk|de|fr|es|it|nl|be|at|ch|pl|se|no|dk|fi|pt|ie|us|ca|mx|br|ar|cl|au|nz|jp|kr|cn|in|ru|za"
CALLING_CODES = (
    "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[08][0-9]|9[679][0-9]"
)
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[0-8]|6[0245]"
GIVEN_NAMES = (
    "James|Mary|John|Patricia|Robert|Jennifer|Michael|Linda|David|Elizabeth|William|Barbara|Richard|Susan|Joseph|Jessica|Thomas|Sarah"
    "|Daniel|Karen|Paul|Nancy|Mark|Lisa|Peter|Anna|Hans|Ursula|Klaus|Monika|Wolfgang|Petra|Stefan|Sabine|Pierre|Marie|Jean|Nathalie"
    "|Michel|Isabelle|Philippe|Sylvie|Antonio|Carmen|José|María|Manuel|Ana|Francisco|Laura|Juan|Isabel"
)
AGAINST = "version|release|build|order|invoice|isbn|serial|part|article|total|chapter"


@dataclass(frozen=True)
class Kind:
    """One sort of proposal.

    ``needed`` is a short pattern that every text with a match contains, ``known``
    what the gazetteer lists and ``cues`` words that speak for a match after them.
    """

    name: str
    pattern: str
    needed: str
    known: str
    cues: str
    strict: bool = False


# Runs are taken whole (possessive) and only from their first character, so that long ones are read once.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        rf"(?i)\.(?:{TOP_DOMAINS})$",
        "mail|contact|write|kontakt|contacto|écrire",
        True,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        r"^(?!0|10\.|127\.)(?:[0-9]{1,2}|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
        r"\bip\b|host|server|login|client|address",
        True,
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+",
        "[0-9]",
        rf"^(?:{CARD_ISSUERS})",
        "card|visa|credit|karte|carte|tarjeta|payment",
        True,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        rf"^\+(?:{CALLING_CODES})",
        r"phone|\btel|call|fax|mobil|telef|appel|llam",
        True,
    ),
    Kind(
        "email",
        r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]++)++",
        r"(?i)[\[(]at[\])]",
        rf"(?i)(?:\.|[\])])\x20?(?:{TOP_DOMAINS})$",
        "mail|contact|write|kontakt|contacto|écrire",
    ),
    Kind(
        "phone",
        r"(?<![0-9+(.-])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[.-][0-9])",
        r"[0-9]{3}[\x20.-][0-9]{4}",
        r"^\(?[2-9]",
        r"phone|\btel|call|fax|mobil|telef|appel|llam",
    ),
    Kind(
        "name",
        r"(?<!\p{L})\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}+(?!\p{L})",
        r"\p{Ll}\x20\p{Lu}\p{Ll}",
        rf"^(?:{GIVEN_NAMES})\x20",
        r"\b(?:mr|mrs|ms|dr|prof|herr|frau|señor|señora|monsieur|madame)\b\.?\x20$|name is|regards",
    ),
)
NAMES = tuple(dict.fromkeys(kind.name for kind in KINDS))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0)).cast("long")

    return _sum(F.transform(F.sequence(F.lit(1), F.length(digits)), worth)) % 10 == 0


def _valid(kind: Kind, value: Column) -> Column:
    """The form labeler."""
    digits = _digits(value)
    if kind.name == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind.name == "card":
        return F.when(F.length(digits) <= 19, luhn_valid(digits)).otherwise(False)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _proposal(kind: Kind, span: Column) -> Column:
    """A span with its votes and what else the classifier sees; a vote is 0 (against), 1 (for) or 2 (none)."""
    value, start = span["value"], span["start"]
    before, after = F.right(span["before"], F.lit(CONTEXT)), F.left(span["after"], F.lit(1))
    valid = _valid(kind, value)
    ahead = F.lower(before)
    touched = before.rlike(r"[\p{L}0-9]$") | after.rlike(r"^[\p{L}0-9]")
    return F.struct(
        F.lit(NAMES.index(kind.name)).alias("kind"),
        start.alias("start"),
        (start + F.length(value)).alias("end"),
        (valid & kind.strict).alias("base"),
        F.lit(int(kind.strict)).alias("strict"),
        F.when(~valid, 0).otherwise(1 if kind.strict or kind.name == "phone" else 2).alias("form"),
        value.rlike(kind.known).cast("int").alias("listed"),
        F.when(ahead.rlike(kind.cues), 1).when(ahead.rlike(AGAINST), 0).otherwise(2).alias("context"),
        touched.cast("int").alias("touched"),
        F.least(F.length(value) / 8, F.lit(4)).cast("int").alias("size"),
    )


def propose_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``proposals``, all spans of all patterns in a text.

    Positions are sums of the lengths of matches and of the text between them,
    taken in blocks so that a text with very many matches stays cheap.
    """
    number = range(len(KINDS))
    table = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = [
        F.when(F.col("text").rlike(k.needed), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).alias(f"found{i}")
        for i, k in enumerate(KINDS)
    ]
    table = table.select("doc_id", "text", *found)
    between = [F.when(F.size(f"found{i}") > 0, F.split("text", k.pattern, -1)).alias(f"between{i}") for i, k in enumerate(KINDS)]
    table = table.select("doc_id", *[f"found{i}" for i in number], *between)

    def steps(i: int) -> Column:
        found, between = F.col(f"found{i}"), F.col(f"between{i}")
        moved = F.transform(found, lambda _, at: (F.length(between[at]) + F.coalesce(F.length(F.get(found, at - 1)), F.lit(0))).cast("long"))
        return F.when(between.isNotNull(), moved).alias(f"steps{i}")

    table = table.select("*", *map(steps, number))

    def spans(i: int) -> Column:
        steps, between = F.col(f"steps{i}"), F.col(f"between{i}")
        firsts = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK))
        ahead = F.transform(firsts, lambda first: F.struct(first.alias("first"), _sum(F.slice(steps, F.lit(1), first - 1)).alias("sum")))

        def starts(block: Column) -> Column:
            part = F.slice(steps, block["first"], F.lit(BLOCK))
            return F.transform(part, lambda _, at: block["sum"] + _sum(F.slice(steps, block["first"], at + 1)))

        zipped = F.arrays_zip(
            f"found{i}", F.flatten(F.transform(ahead, starts)), F.slice(between, 1, F.size(steps)), F.slice(between, 2, F.size(steps))
        ).cast("array<struct<value:string,start:bigint,before:string,after:string>>")
        return F.when(steps.isNotNull(), F.transform(zipped, lambda span: _proposal(KINDS[i], span)))

    return table.select("doc_id", F.flatten(F.array_compact(F.array(*map(spans, number)))).alias("proposals"))


VOTES = ("form", "listed", "context")


def estimate_reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Likelihood that proposals are real, by kind and votes, from the counts of these combinations.

    Labelers are taken to err independently of each other. Each has a rate for
    every vote on real and on false proposals; each kind has its share of real
    ones. A form that fails its check rules a proposal out, which anchors the false side.
    """
    possible = {key: float(key[1] != 0) for key in counts}
    real = {key: possible[key] * (1 + sum(v == 1 for v in key[1:])) / (2 + sum(v != 2 for v in key[1:])) for key in counts}
    for _ in range(ROUNDS):
        share, rates = {}, {}
        for side in (True, False):
            weights = {key: n * (real[key] if side else 1 - real[key]) for key, n in counts.items()}
            for kind in {key[0] for key in counts}:
                share[side, kind] = 1 + sum(w for key, w in weights.items() if key[0] == kind)
            for labeler in range(len(VOTES)):
                for vote in (0, 1, 2):
                    rates[side, labeler, vote] = (1 + sum(w for key, w in weights.items() if key[labeler + 1] == vote)) / (
                        3 + sum(weights.values())
                    )

        def log_odds(key: tuple[int, ...]) -> float:
            votes = sum(math.log(rates[True, i, v] / rates[False, i, v]) for i, v in enumerate(key[1:]))
            return votes + math.log(share[True, key[0]] / share[False, key[0]])

        real = {key: possible[key] / (1 + math.exp(-max(-30.0, min(30.0, log_odds(key))))) for key in counts}
    return real


# Fields of a proposal that the classifier sees, with the number of their values.
SEEN = {"kind": len(NAMES), "strict": 2, "form": 3, "listed": 2, "context": 3, "touched": 2, "size": 5}


def train_span_classifier(proposed: DataFrame) -> dict[str, list[float]]:
    """What each value of each field adds to the log-odds that a proposal is real; nothing without proposals.

    Only counts of equal proposals, at most the product of ``SEEN``, reach the driver.
    """
    counts = proposed.select(F.inline("proposals")).groupBy(*SEEN).agg(F.count("*").alias("n")).collect()
    votes: Counter[tuple[int, ...]] = Counter()
    for row in counts:
        votes[tuple(row[c] for c in ("kind", *VOTES))] += row["n"]
    real = estimate_reliabilities(votes) if votes else {}
    weights = {field: [[1.0] * values, [1.0] * values] for field, values in SEEN.items()}
    for row in counts:
        p = real[tuple(row[c] for c in ("kind", *VOTES))]
        for field, (true, false) in weights.items():
            true[row[field]] += p * row["n"]
            false[row[field]] += (1 - p) * row["n"]
    if not counts:
        return {}
    odds = {f: [math.log(t / sum(true) / (n / sum(false))) for t, n in zip(true, false)] for f, (true, false) in weights.items()}
    share = math.log(sum(weights["kind"][0]) / sum(weights["kind"][1]))
    return {**odds, "kind": [w + share for w in odds["kind"]]}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``base``) of every text, by kind and start.

    Positions count code points and ``end`` is exclusive. ``base`` marks valid
    matches of the strict patterns; the classifier found the others.
    """
    proposed = stored(propose_spans(documents), "proposed_spans")
    weights = train_span_classifier(proposed)

    def sure(span: Column) -> Column:
        margin = F.lit(0.0)
        for field, values in weights.items():
            margin = margin + F.array(*map(F.lit, values))[span[field]]
        return margin > math.log(SURE / (1 - SURE))

    kept = F.filter("proposals", lambda span: (span["form"] != 0) & (span["base"] | sure(span)))
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))))
    names = F.array(*map(F.lit, NAMES))
    return proposed.select("doc_id", ordered.alias("spans")).select(
        "doc_id",
        F.transform("spans", lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"),
    )


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts of valid strict matches per document, their digest, and all spans as text (``kind:start:end``)."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def valid(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(documents).select("doc_id", "spans", F.filter("spans", lambda s: s["base"]).alias("base"))
    return found.select(
        "doc_id",
        *map(valid, ("email", "ip", "card", "phone")),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents table."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))
