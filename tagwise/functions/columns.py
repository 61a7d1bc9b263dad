"""Column expressions shared by batch and streaming code.

All of them are built-in Spark expressions, so they run inside the JVM and,
apart from the higher-order string hash, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwise.functions import rules

_LOW_32_BITS = (1 << 32) - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(text: Column | str) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of a string column, as BIGINT.

    The hash folds ``h = 31*h + u`` over UTF-16 code units; a character beyond
    U+FFFF is a surrogate pair, so two of them.  The fold stays in BIGINT modulo
    2^32, and shifting its sign bit up and down again gives the signed value.
    """

    def add(h: Column, character: Column) -> Column:
        u = F.ascii(character).cast("bigint")  # the code point
        high, low = F.shiftright(u, 10) + 0xD7C0, u.bitwiseAND(0x3FF) + 0xDC00
        return F.when(u > 0xFFFF, h * 961 + high * 31 + low).otherwise(h * 31 + u).bitwiseAND(F.lit(_LOW_32_BITS))

    folded = F.aggregate(F.split(col_of(text), ""), F.lit(0).cast("bigint"), add)
    return F.shiftright(F.shiftleft(folded, 32), 32)


def age_band(user_id: Column | str, bands=rules.AGE_BANDS) -> Column:
    """Age band placeholder: |java hash| mod len(bands), |.| taken in 64 bits."""
    idx = F.abs(java_string_hash(user_id)) % len(bands)
    return F.element_at(F.array(*[F.lit(b) for b in bands]), (idx + 1).cast("int"))


def round_half_up(x: Column, places: int) -> Column:
    """floor(x * 10^places + 0.5) / 10^places, the rounding the tags use."""
    scale = float(10**places)
    return F.floor(x * scale + 0.5) / scale


def raw_bmi(height_cm: Column, weight_kg: Column) -> Column:
    """weight / (m*m) with m = height/100; null unless both set and height > 0."""
    m = height_cm / 100.0
    return F.when(height_cm.isNotNull() & weight_kg.isNotNull() & (height_cm > 0), weight_kg / (m * m))


def bmi_class(raw: Column, classes=rules.BMI_CLASSES, top=rules.BMI_TOP_CLASS) -> Column:
    """Class of the unrounded BMI; null when the BMI is null."""
    expr = None
    for bound, label in classes:
        expr = F.when(raw < bound, label) if expr is None else expr.when(raw < bound, label)
    return F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(top))


_BIRTHDAY = r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"


def zodiac_sign(birthday: Column | str, signs=rules.ZODIAC_SIGNS, unknown=rules.UNKNOWN_SIGN) -> Column:
    """Zodiac sign of ``yyyy-MM-dd`` text; ``unknown`` for anything unusable.

    The whole text must be 4-2-2 ASCII digits with nothing around it
    (``\\z`` rejects a trailing newline), year >= 1, month 1-12, day 1-31.
    Days past a month's end are taken as written: clamping them to the
    month's last day never crosses a sign boundary.
    """
    b = col_of(birthday)

    def sign_of(day: Column) -> Column:
        expr = None
        for sign, start, end in signs:
            first, last = (f"{d // 100:02d}-{d % 100:02d}" for d in (start, end))
            cond = ((day >= first) | (day <= last)) if start > end else day.between(first, last)
            expr = F.when(cond, sign) if expr is None else expr.when(cond, sign)
        return expr.otherwise(unknown)

    # as an element, the day is taken out of the text once and not for every sign
    return F.transform(F.array(F.when(b.rlike(_BIRTHDAY), F.substring(b, 6, 5))), sign_of)[0]


def double_text(x: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit."""
    return x.cast("string")


def epoch_millis_from_mixed(ts: Column | str, seconds_below: float = rules.EPOCH_SECONDS_BELOW) -> Column:
    """Whole epoch milliseconds from a value in seconds or (fractional) milliseconds.

    Values below ``seconds_below`` are seconds.  The result is truncated
    toward zero, like a cast of the millisecond value to BIGINT.
    """
    t = col_of(ts).cast("double")
    return F.when(t < seconds_below, t * 1000.0).otherwise(t).cast("bigint")


def epoch_millis_text_to_timestamp(text: Column | str) -> Column:
    """Event time from epoch-millisecond text; null unless it is an integer within the years 1 to 9999."""
    t = col_of(text)
    ok = t.rlike(r"^-?[0-9]{1,15}\z") & t.try_cast("bigint").between(-62135596800000, 253402300799999)
    return F.when(ok, F.timestamp_millis(t.try_cast("bigint")))


def is_one_json_value(text: Column | str) -> Column:
    """Whether the text is a single JSON value, with nothing but white space around it."""
    # a stray bracket or comma would change the number of elements
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), col_of(text), F.lit(",0]"))) == 2, F.lit(False))


def whole_json_object(text: Column | str) -> Column:
    """The text if it is exactly one JSON object in double quotes, else null."""
    t = col_of(text)
    return F.when(is_one_json_value(t) & F.from_json(t, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull(), t)


# anything up to a number that stands outside of strings, and the number
_BARE_NUMBER = r'(?s)\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def json_with_wrapped_numbers(text: Column | str, names: list[str]) -> Column:
    """The named values of a valid JSON object, each number in an array of one string.

    The JSON reader rewrites numbers with a point or an exponent (``1.10`` to
    ``1.1``), but not strings.  Null if no number can be one of these.
    """
    t = col_of(text)
    wrapped = F.from_json(F.regexp_replace(t, _BARE_NUMBER, r'$1["$2"]'), ", ".join(f"`{n}` string" for n in names))
    return F.when(t.rlike("[0-9][.eE]"), wrapped)


def wrapped_number_text(wrapped: Column, plain: Column) -> Column:
    """A number as it is written, null for anything else, from a value read with and without wrapped numbers."""
    found = F.regexp_extract(wrapped, r'^\["(-?[0-9][0-9.eE+-]*)"\]\z', 1)
    return F.when(~plain.startswith("["), F.nullif(found, F.lit("")))


def json_number_texts(text: Column | str, names: list[str]) -> dict[str, Column]:
    """For the named values of a valid JSON object: a number as it is written, null for anything else."""
    wrapped = json_with_wrapped_numbers(text, names)
    plain = F.from_json(col_of(text), ", ".join(f"`{n}` string" for n in names))
    return {n: wrapped_number_text(wrapped.getField(n), plain.getField(n)) for n in names}


def utc_datetime_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp; the session time zone must be UTC."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def literal_map(mapping: dict, value_type: str = "double") -> Column:
    """A literal MAP column, for lookups with ``try_element_at``."""
    parts = []
    for k, v in mapping.items():
        parts += [F.lit(k), F.lit(v).cast(value_type)]
    return F.create_map(*parts)
