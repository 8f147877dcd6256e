"""Scalar building blocks: JSON paths, Python-style value text, hosts, templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex MD5 of the empty string: the body a crawl compares its first 200 page with.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"

# Scheme, optional user info, then the host (a bracketed IPv6 literal or a name).
_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"

PAGE_MARKER = "{0}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(dotted: Column | str) -> Column:
    """Turn a dotted key path such as ``Data.Posts`` into a variant path.

    Each segment is quoted (``$['Data']['Posts']``) so keys holding spaces or
    other special characters are still followed literally.
    """
    segments = F.split(_col(dotted), r"\.")
    # A key with both kinds of quotes cannot be written; its null part makes the path null.
    quoted = F.transform(segments, lambda s: F.when(~s.contains("'"), F.concat(F.lit("['"), s, F.lit("']")))
                         .when(~s.contains('"'), F.concat(F.lit('["'), s, F.lit('"]'))))
    return F.when(~F.exists(quoted, lambda q: q.isNull()), F.concat(F.lit("$"), F.array_join(quoted, "")))


def variant_member(v: Column, key: Column | str) -> Column:
    """The member ``key`` of a variant object, or null when absent or not an object."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(F.try_variant_get(v, "$", "map<string,variant>"), k)


def python_text(v: Column) -> Column:
    """Render a variant value the way Python's ``str`` renders the parsed JSON.

    Strings appear as they are, integers as digits, booleans as ``True`` or
    ``False``, null or a missing value as ``None``; anything else as compact
    JSON. A JSON ``1.0`` is stored as a decimal and so renders as ``1``. The
    value is serialised once and the kind read off its first character.
    """
    def shown(x: Column) -> Column:
        value, text = x["value"], x["text"]
        return (
            F.when(text.isNull() | (text == "null"), F.lit("None"))
            .when(text.startswith('"'), F.try_variant_get(value, "$", "string"))
            .when(text == "true", F.lit("True"))
            .when(text == "false", F.lit("False"))
            .otherwise(text)
        )
    # As a lambda's argument the text is computed once; written out, each use would serialise the value again.
    return F.transform(F.array(F.struct(v.alias("value"), F.to_json(v).alias("text"))), shown)[0]


def json_string(s: Column) -> Column:
    """JSON string literal for a text column (quotes and escapes, keeps non-ASCII)."""
    return F.regexp_extract(F.to_json(F.array(s)), r"^\[(.*)\]$", 1)


def compact_json_object(entries: Column) -> Column:
    """Compact JSON object text from an array of ``struct(name, json_text)``, in array order.

    A null value text is written as ``null``.
    """
    members = F.transform(
        entries,
        lambda e: F.concat(json_string(e["name"]), F.lit(":"), F.coalesce(e["json"], F.lit("null"))),
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def host_of(url: Column | str) -> Column:
    """Lower-cased host of a URL, tolerant of templates such as ``{0}``; null when none."""
    host = F.lower(F.regexp_extract(_col(url), _HOST_PATTERN, 1))
    return F.when(host != "", host)


def is_blank(s: Column | str) -> Column:
    """True when a text column is null or the empty string."""
    c = _col(s)
    return c.isNull() | (c == "")


def fill_page(template: Column, page: Column) -> Column:
    """Replace every ``{0}`` in a template with the page number in decimal."""
    return F.replace(template, F.lit(PAGE_MARKER), page.cast("string"))



# Spark's text of a double in scientific notation: sign, leading digit,
# fraction digits and a non-negative exponent.
_SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(\d+)$"


def plain_number_text(x: Column | str) -> Column:
    """A double as decimal text in plain notation, as Python's ``str`` writes it.

    Spark writes ``1.711686583872038E9`` where Python writes
    ``1711686583.872038``. Exponents 0 to 15 are shifted into place. Other
    values keep Spark's text.
    """
    text = _col(x).cast("string")
    is_sci = text.rlike(_SCIENTIFIC)
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    lead = F.regexp_extract(text, _SCIENTIFIC, 2)
    fraction = F.regexp_extract(text, _SCIENTIFIC, 3)
    exp = F.regexp_extract(text, _SCIENTIFIC, 4).cast("int")
    # A whole mantissa is written d.0; that zero is not a digit of the value.
    fraction = F.when(fraction == "0", F.lit("")).otherwise(fraction)
    digits = F.concat(lead, fraction)
    n_frac = F.length(fraction)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), F.greatest(exp - n_frac, F.lit(0))), F.lit(".0"))
    split = F.concat(sign, digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(1 << 30)))
    shifted = F.when(exp >= n_frac, whole).otherwise(split)
    return F.when(is_sci & (exp <= 15), shifted).otherwise(text)
