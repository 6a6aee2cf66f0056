"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything runs as DataFrame expressions. A span is found by cutting the text
at a pattern's matches: the lengths of the pieces give its position. The
patterns start a match only where a run of its characters starts, which finds
the same matches as a plain search and keeps long runs from being tried again
from each of their characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.storage import own_columns

# How far before a match context words count, in characters.
CONTEXT_CHARS = 40
MIN_SCORE = 0.8
CONTEXT_BONUS = 0.3

# Lengths of account codes (IBAN), and the countries whose codes have them.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

SPAN = "struct<start:int,rank:int,end:int,kind:string,text:string,score:double>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``always`` keeps every confirmed match whatever its score."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True


def digits(text: Column) -> Column:
    """The digits of a text."""
    return F.regexp_replace(text, "[^0-9]", "")


def _fold_characters(text: Column, step: Callable[[Column, Column], Column]) -> Column:
    places = F.sequence(F.lit(1), F.length(text))
    return F.aggregate(places, F.lit(0), lambda total, i: step(total, F.substring(text, i, F.lit(1))))


def luhn(number: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    size = F.length(number)

    def value(i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when((size - i) % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account code passes the mod-97 check: first four characters last, letters as 10 to 35."""
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def step(rest: Column, character: Column) -> Column:
        code_point = F.ascii(character)
        letter = code_point >= 65
        return F.when(letter, rest * 100 + code_point - 55).otherwise(rest * 10 + code_point - 48) % 97

    return _fold_characters(turned, step) == 1


def _ip(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))


def iban_pattern() -> str:
    """Account codes of their country's length, in groups of four or unbroken; codes of other countries have any length."""
    forms = []
    for length, countries in IBAN_COUNTRIES.items():
        fours, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{last}")
    known = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    forms.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip, 0.7, "address|host|server|login|adresse"),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        lambda match: luhn(digits(match)), 0.9, "card|visa|credit|karte|carte|tarjeta",
    ),
    Kind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(digits(match)).between(10, 15), 0.8, "phone|call|mobile|fax|telefon|tel",
    ),
    Kind(
        "iban", iban_pattern(),
        lambda match: mod97(F.replace(match, F.lit(" "), F.lit(""))), 0.8, "iban|bank|account|konto|compte|cuenta",
        always=False,
    ),
    # A plain number is personal only where a word before it says so.
    Kind(
        "account",
        r"(?<![0-9+.])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){7,12}+(?![ .-]?[0-9])",
        lambda match: F.lit(True), 0.5, "account|passport|konto|compte|cuenta|ssn|social security|customer no",
        always=False,
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.always)


def _spans(text: Column, matches: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind, given its matches in order."""
    pieces = F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["match"])
        near = F.lower(F.right(pair["piece"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        score = F.least(F.lit(kind.score) + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0)), F.lit(1.0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), pair["match"].alias("text"), score.alias("score"),
        )
        keep = kind.confirm(pair["match"]) & F.lit(True if kind.always else score >= MIN_SCORE)
        found = F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.zip_with(
        F.slice(pieces, F.lit(1), F.size(matches)), matches,
        lambda piece, match: F.struct(piece.alias("piece"), match.alias("match")),
    )
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step, lambda state: state["found"])).otherwise(none)


@own_columns("doc_id", "text")
def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: every span of personal data in ``text``, by start and then kind.

    A span has ``start`` and ``end`` in characters (end exclusive), ``kind``,
    ``text`` and ``score``. Matches of one kind never overlap; those of two
    kinds may. A null or empty text has no spans. A ``spans`` column that the
    input already has is replaced.
    """
    inputs = documents.drop("spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    # The matches are a column of their own, so that no text is searched twice for them.
    matched = inputs.withColumns(
        {f"_{kind.name}_matches": F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)) for kind in KINDS}
    )
    found = F.concat(
        *[_spans(text, F.col(f"_{kind.name}_matches"), rank, kind) for rank, kind in enumerate(KINDS)]
    )
    return matched.select(*inputs.columns, F.array_sort(found).alias("spans"))


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace each span of ``text`` by its kind in brackets; a null text stays null.

    Spans that overlap become one mark. The ``spans`` column is dropped.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(
            span["start"] >= state["at"], F.concat(state["parts"], F.array(between, mark))
        ).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        rest = F.substring(text, state["at"] + 1, F.length(text))
        return F.concat(F.array_join(state["parts"], ""), rest)

    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(text)
    return found.withColumn("text", masked).drop("spans")
