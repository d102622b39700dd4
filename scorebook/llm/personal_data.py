"""Finding and masking personal data in texts.

Patterns propose spans. Checks confirm them: value ranges for addresses, the Luhn
sum for card numbers, the remainder by 97 for bank accounts. Each kind starts with
a score for how sure a confirmed span is, and a telling word shortly before the
span raises it. Spans that reach the least score count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.common import read, without
from scorebook.llm.spans import count_kind, find_spans, fold_in_blocks, span_list

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

_DIGITS = "regexp_replace(s.hit, '[^0-9]', '')"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Every second digit from the right is doubled and its digits added: 5 gives 1, 6 gives 3.
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + CAST(IF(i % 2 = 1,
    substring({_DIGITS}, -i, 1), translate(substring({_DIGITS}, -i, 1), '0123456789', '0246813579')) AS INT)) % 10 = 0"""
# Country and check digits go to the end; letters count as 10 to 35.
_ACCOUNT = "replace(s.hit, ' ', '')"
_MOD_97 = f"""aggregate(split(concat(substring({_ACCOUNT}, 5), substring({_ACCOUNT}, 1, 4)), ''), 0, (rest, c) ->
    CASE WHEN c = '' THEN rest WHEN c <= '9' THEN (rest * 10 + ascii(c) - 48) % 97
         ELSE (rest * 100 + ascii(c) - 55) % 97 END) = 1"""


@dataclass(frozen=True)
class Kind:
    """How to find one kind of personal data; ``check`` is a condition on the match ``s.hit``."""

    name: str
    pattern: str
    check: str
    score: float
    context: str


# Look-behinds keep long runs of letters or digits from being tried at every place in them.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         rf"s.hit RLIKE r'^{_BYTE}(\.{_BYTE}){{3}}$'", 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9]){11,}+",
         f"length({_DIGITS}) <= 19 AND {_LUHN}", 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         f"length({_DIGITS}) BETWEEN 9 AND 15", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         _MOD_97, 0.8, "iban|account|bank"),
    # Without a country code only a telling word makes a number a telephone number.
    Kind("local_phone", r"(?<![0-9+.-])0[1-9](?:[\x20/-]?[0-9]){6,10}(?![0-9])",
         "true", 0.3, "phone|tel|call|mobile|fax"),
)


def find_personal_data(rows: DataFrame, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``rows`` with ``personal_data``: kind, start, end and score of each span, by kind and start.

    Places are in characters, end exclusive. NULL and empty texts have no spans. A
    column named ``personal_data`` is replaced.
    """
    rows = without(rows, "personal_data")
    names = rows.columns
    found = find_spans(rows.selectExpr("struct(*) AS row", f"coalesce({text}, '') AS content"), "content",
                       {k.name: k.pattern for k in KINDS}, CONTEXT_CHARS)
    scored = ", ".join(f"""transform(filter({k.name}, s -> {k.check}), s -> named_struct(
        'kind', '{k.name}', 'start', s.start, 'end', s.end, 'score',
        {k.score}D + IF(lower(s.before) RLIKE '{k.context}', {CONTEXT_BONUS}D, 0D)))""" for k in KINDS)
    return found.selectExpr(*[f"row.`{n}`" for n in names],
                            f"filter(concat({scored}), s -> s.score >= {least_score}) AS personal_data")


def mask_personal_data(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with every span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are masked as one. NULL and empty texts, repeated rows and all other
    columns stay as they are.
    """
    names = rows.columns
    found = find_personal_data(rows.withColumnRenamed("personal_data", "personal_data_before"), text)
    pieces = fold_in_blocks(
        "array_sort(transform(personal_data, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind)))", "STRING",
        "array_max(own.end)", "greatest(s[i], t)",
        """named_struct('at', greatest(a.at, x.end), 'out', IF(x.start < a.at, a.out, concat(a.out, array(
            substring(part, a.at - s[i] + 1, x.start - a.at), concat('<', upper(x.kind), '>')))))""",
        f"substring({text}, s[i] + 1, greatest(array_max(own.end) - s[i], 0))")
    masked = f"concat(array_join({pieces}, ''), substring({text}, array_max(personal_data.end) + 1))"
    masked = f"IF(size(personal_data) = 0, {text}, {masked})"
    return found.selectExpr(*(f"{masked} AS `{n}`" if n == text
                              else "personal_data_before AS personal_data" if n == "personal_data" else f"`{n}`" for n in names))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    base = ["email", "ip", "card", "phone"]
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "personal_data").selectExpr(
        "doc_id", *(f"{count_kind('personal_data', k)} AS n_{k}" for k in base),
        f"sha2({span_list('personal_data', base)}, 256) AS base_sha256",
        f"{span_list('personal_data', [k.name for k in KINDS])} AS spans")
