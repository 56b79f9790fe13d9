"""Question-name normalisation, keyword labelling and code labels.

Everything here is built from Spark's own string and binary functions, so
the expressions run inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of the placeholder labelling rule: a name that contains one of them
# is "benign", every other name (the empty name included) is "suspicious".
BENIGN_KEYWORDS = ("mozilla", "google", "firefox", "microsoft", "windows")

# Question types that have a name in the reports; any other code is shown as
# its decimal digits.
QTYPE_NAMES = {
    1: "A",
    2: "NS",
    5: "CNAME",
    6: "SOA",
    12: "PTR",
    15: "MX",
    16: "TXT",
    28: "AAAA",
    33: "SRV",
    255: "ANY",
}

# Response codes that have a name in the response report.
RCODE_NAMES = {
    0: "NOERROR",
    1: "FORMERR",
    2: "SERVFAIL",
    3: "NXDOMAIN",
    4: "NOTIMP",
    5: "REFUSED",
}

# Well-formed UTF-8 sequences (group 1) or a lone byte that belongs to none.
# Applied to the bytes read as ISO-8859-1, so each byte is one character.
_UTF8_SEQUENCE = (
    r"([\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})|[\x80-\xFF]"
)

# The 29 characters Python's str.strip() removes: Unicode white space plus
# the four information separators U+001C..U+001F.
_WHITE_SPACE_CODES = (
    [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE = "".join(chr(c) for c in _WHITE_SPACE_CODES)


def utf8_ignore(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not part of a valid sequence."""
    latin = F.decode(raw, "ISO-8859-1")
    kept = F.regexp_replace(latin, _UTF8_SEQUENCE, "$1")
    return F.encode(kept, "ISO-8859-1").cast("string")


def normalize_qname(raw: Column) -> Column:
    """Normalise a raw question name (binary or string) to its report form.

    Steps, in this order: decode as UTF-8 dropping invalid bytes, strip
    leading and trailing white space, lower-case, remove all trailing dots.
    The root name and a missing name give ''.  Never NULL.  Names that are
    already valid UTF-8 (nearly all) skip the byte-repair expression.
    """
    as_binary = raw.cast("binary")
    text = as_binary.cast("string")
    repaired = F.when(F.is_valid_utf8(text), text).otherwise(utf8_ignore(as_binary))
    stripped = F.trim(repaired, F.lit(WHITE_SPACE))
    lowered = F.lower(stripped)
    return F.coalesce(F.rtrim(lowered, F.lit(".")), F.lit(""))


def classify_name(name: Column, keywords: Iterable[str] = BENIGN_KEYWORDS) -> Column:
    """'benign' if the normalised name contains any keyword, else 'suspicious'.

    A NULL name is 'suspicious'.  This is a placeholder rule, not threat detection.
    """
    keywords = list(keywords)
    if not keywords:
        return F.lit("suspicious")
    hit = F.lit(False)
    for word in keywords:
        hit = hit | F.coalesce(name.contains(word), F.lit(False))
    return F.when(hit, F.lit("benign")).otherwise(F.lit("suspicious"))


def _code_label(code: Column, names: dict[int, str]) -> Column:
    pairs = []
    for key, value in names.items():
        pairs += [F.lit(key), F.lit(value)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, code.cast("int")), code.cast("string"))


def qtype_label(code: Column) -> Column:
    """Name of a question type code, or its decimal digits; NULL for NULL."""
    return _code_label(code, QTYPE_NAMES)


def rcode_name(code: Column) -> Column:
    """Name of a response code, or its decimal digits; NULL for NULL."""
    return _code_label(code, RCODE_NAMES)


# The same normalisation as a DuckDB expression over a BLOB column ``qname``,
# used by the SQL statements that restate jobs for testing.  Valid UTF-8
# sequences are kept by a regular expression over the hex text, then Python's
# white space (29 characters) is trimmed, the text lower-cased and trailing
# dots removed.
_VALID_UTF8_HEX = (
    "([0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|[0-9A-F][0-9A-F]"
)
NORMALIZED_QNAME_SQL = (
    "coalesce(rtrim(lower(trim(decode(unhex(regexp_replace(hex(qname), "
    f"'{_VALID_UTF8_HEX}', '\\1', 'g'))), "
    + "||".join(f"chr({c})" for c in _WHITE_SPACE_CODES)
    + ")), '.'), '')"
)

# Keyword rule and type labels as DuckDB expressions over ``name`` / a code.
CLASSIFY_SQL = (
    "CASE WHEN " + " OR ".join(f"contains({{name}}, '{k}')" for k in BENIGN_KEYWORDS)
    + " THEN 'benign' ELSE 'suspicious' END"
)
QTYPE_LABEL_SQL = (
    "coalesce(CASE {code} " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in QTYPE_NAMES.items())
    + " END, CAST({code} AS VARCHAR))"
)
RCODE_NAME_SQL = (
    "coalesce(CASE {code} " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in RCODE_NAMES.items())
    + " END, CAST({code} AS VARCHAR))"
)
