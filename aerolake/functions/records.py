"""Column expressions for message bodies, records and typed fields.

A *body* is the text of one message. A *record* is a JSON object: a body
that is an object is one record, a body that is an array holds one record per
object element, and any other body holds none.

Records are represented as ``map<string,string>`` built by ``from_json``:
each top-level key maps to the value's text the way Spark's JSON reader keeps
it for a string column (string content unquoted, numbers and booleans as
written, objects and arrays as JSON text, JSON null as NULL). Typed columns
are then derived with casts, which is what the JSON reader plus a
``cast``/``from_json`` would produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: DDL of a measurement such as an elevation or a height.
MEASUREMENT_DDL = "struct<value:double,unit:int,referenceDatum:int>"

RECORD_MAP = "map<string,string>"
RECORD_KINDS = "map<string,variant>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value) -> Column:
    """Message value bytes as text (invalid UTF-8 sequences become U+FFFD)."""
    return _col(value).cast("string")


def first_char(text) -> Column:
    """First non-whitespace character of a text, '' when there is none."""
    return F.regexp_extract(_col(text), r"^\s*(\S)", 1)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_json(text) -> Column:
    """A text that is exactly one JSON value, as a variant; NULL for any other text.

    The parser stops after the first value. So the text is parsed as an element of an array that goes on
    with the text's own hash: nothing but a single value leaves exactly these two elements.
    """

    def whole(text: Column) -> Column:
        mark = F.xxhash64(text)
        pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
        pair = F.try_variant_get(pair, "$", "array<variant>")
        return bind(pair, lambda p: F.when((F.size(p) == 2) & (F.try_variant_get(F.get(p, 1), "$", "bigint") == mark), F.get(p, 0)))

    return bind(_col(text), whole)


#: A JSON string, or a number outside strings.
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|((?<![\w.+-])-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?![\w.+-]))'

#: Stands around numbers while a text is taken apart; a noncharacter, so no text holds it.
_CUT = "\uFFFF"

#: What a parser may not keep exactly: exponents, and more digits than a double or a decimal holds.
_HARD_NUMBER = r"(?:^|[:\[,\s])-?(?:\d+(?:\.\d+)?[eE][+-]?\d|[\d.]{36})"


def _each_number(text: Column, use) -> Column:
    """JSON text with every number outside strings replaced by ``use(number)``."""
    pieces = F.split(F.regexp_replace(text, _STRING_OR_NUMBER, f"$1{_CUT}$2{_CUT}"), _CUT, -1)
    return F.array_join(F.transform(pieces, lambda piece, i: F.when((i % 2 == 1) & (piece != ""), use(piece)).otherwise(piece)), "")


def plain_number(number) -> Column:
    """The text of a JSON number as a plain decimal without needless zeros; exponents beyond 60 places stay."""
    number = _col(number)
    fraction = F.regexp_extract(number, r"\.(\d+)", 1)
    digits = F.concat(F.regexp_extract(number, r"^-?(\d+)", 1), fraction)
    significant = F.regexp_replace(digits, "^0+|0+$", "")
    power = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?\d+)", 1).try_cast("int"), F.when(number.rlike("[eE]"), None).otherwise(0))
    power = power - F.length(fraction) + F.length(digits) - F.length(F.regexp_replace(digits, "0+$", ""))

    def write(n: Column) -> Column:
        whole, power = n["digits"], n["power"]
        size = F.length(whole)
        text = (
            F.when(power >= 0, F.concat(whole, F.repeat(F.lit("0"), power)))
            .when(-power < size, F.concat(F.substring(whole, F.lit(1), size + power), F.lit("."), F.substring(whole, size + power + 1, -power)))
            .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - size), whole))
        )
        text = F.when(F.abs(power) <= 60, text).otherwise(F.concat(whole, F.lit("E"), power.cast("string")))
        return F.when(whole == "", "0").otherwise(F.concat(F.when(number.startswith("-"), "-").otherwise(""), text))

    return F.coalesce(bind(F.struct(significant.alias("digits"), power.alias("power")), write), number)


def plain_numbers(text) -> Column:
    """JSON text whose numbers all have one spelling: ``1.5E-4`` becomes ``0.00015``.

    Only texts with numbers that a parser would round or respell are rewritten.
    """
    return bind(_col(text), lambda t: F.when(t.rlike(_HARD_NUMBER), _each_number(t, plain_number)).otherwise(t))


#: Numbers whose spelling the JSON reader changes, as it writes decimals the shortest way.
_RESPELLED_NUMBER = r"(?:^|[:\[,\s])-?\d+(?:\.\d*0(?!\d)|\.?\d*[eE]|[\d.]{14})"


def _text_map(text: Column) -> Column:
    """A JSON object as a map of texts, each number spelled as in the object."""
    # Numbers pass the reader as marked strings.
    marked = _each_number(text, lambda number: F.concat(F.lit(f'"{_CUT}'), number, F.lit('"')))

    def unmark(_, value: Column) -> Column:
        return F.replace(F.regexp_replace(value, f'"{_CUT}([^"]*)"', "$1"), F.lit(_CUT), F.lit(""))

    return F.when(text.rlike(_RESPELLED_NUMBER), F.transform_values(F.from_json(marked, RECORD_MAP), unmark)).otherwise(F.from_json(text, RECORD_MAP))


def body_records(body, value_type: str = RECORD_MAP, keep_spelling: bool = False) -> Column:
    """Array of the records a body holds, NULL elements marking non-objects.

    Text that is not valid UTF-8 holds no records (such bodies are
    quarantined as encoding errors). Positions in the array are positions in
    the body (0 for an object body). ``value_type`` is the map value type: ``string`` for values as text,
    ``variant`` to keep each value's JSON kind. With ``keep_spelling``, texts of numbers stay as written
    (``48.10``).
    """
    body = _col(body)
    texts = F.when(first_char(body) == "[", F.from_json(body, "array<string>")).otherwise(F.array(body))
    if keep_spelling:
        marked = _each_number(body, lambda number: F.concat(F.lit(f'"{_CUT}'), number, F.lit('"')))
        listed = F.transform(F.from_json(marked, "array<string>"), lambda t: F.regexp_replace(t, f'"{_CUT}([^"]*)"', "$1"))
        texts = F.when(first_char(body) == "[", listed).otherwise(F.array(body))
    read = _text_map if keep_spelling else lambda text: F.from_json(text, value_type)
    records = _objects(parse_json(F.when(F.is_valid_utf8(body), body)))
    return F.zip_with(texts, records, lambda text, record: F.when(record.isNotNull(), read(text)))


def field(record, name: str) -> Column:
    """Text of a record field; NULL when missing or JSON null."""
    return F.element_at(_col(record), F.lit(name))


def to_double(text) -> Column:
    """A JSON number as is, a string as a SQL text-to-double cast reads it, else NULL."""
    return _col(text).try_cast("double")


def to_bigint(text) -> Column:
    return _col(text).try_cast("bigint")


def to_boolean(text) -> Column:
    return _col(text).try_cast("boolean")


def parse_measurement(text) -> Column:
    """JSON text of a measurement as ``struct<value double, unit int, referenceDatum int>``.

    Each part is NULL unless it has the JSON type (a quoted number is NULL);
    unreadable text gives a struct of NULLs; NULL or empty text gives NULL.
    """
    text = _col(text)
    return F.when(F.trim(text) != "", F.from_json(text, MEASUREMENT_DDL))


#: Metres in one unit, by the unit codes of measurements and limits: metre, foot, flight level.
UNIT_METRES = {0: 1.0, 1: 0.3048, 6: 30.48}


def in_metres(value, unit) -> Column:
    """A value in metres; NULL where it is not finite or the unit is another one."""
    value, unit = _col(value), _col(unit)
    factor = F.create_map(*[F.lit(x) for pair in UNIT_METRES.items() for x in pair])
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value * F.element_at(factor, unit.cast("int")))


def typed(text, data_type: str | DataType) -> Column:
    """Convert a field's text to a Spark type the way the JSON reader would."""
    ddl = data_type if isinstance(data_type, str) else data_type.simpleString()
    base = ddl.strip().lower()
    if base == "string":
        return _col(text)
    if base in ("bigint", "double", "boolean", "int", "float", "smallint", "tinyint"):
        return _col(text).try_cast(base)
    return F.from_json(_col(text), ddl)


def canonical_json(text) -> Column:
    """Canonical text of a JSON value, NULL when the text is not valid JSON.

    Object keys are sorted and numbers written as plain decimals without trailing
    zeros, so two values that are equal as JSON (key order, spacing, 1, 1.0 and
    10E-1) get the same text. Numbers of over 38 digits are rounded to doubles.
    """
    return canonical_variant(parse_json(plain_numbers(text)))


def canonical_variant(v) -> Column:
    """Canonical text of a variant value (see :func:`canonical_json`)."""
    out = F.to_json(_col(v))
    # Possessive quantifiers consume a run of plain characters per step, so
    # long strings (such as embedded geometries) cannot exhaust the stack.
    return F.regexp_replace(out, r'("(?:[^"\\]++|\\.)*+")|(?<=[\[:,])(-?\d+)\.0(?=[,\]}])', "$1$2")


def record_variants(body) -> Column:
    """Records of a body as variants with exact numbers, NULL elements marking non-objects.

    Positions match :func:`body_records`.
    """
    body = _col(body)
    return _objects(parse_json(F.when(F.is_valid_utf8(body), plain_numbers(body))))


def _objects(parsed: Column) -> Column:
    """The elements of a parsed array, or a parsed value alone, with NULL for those that are no objects."""
    listed = bind(parsed, lambda v: F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.when(v.isNotNull(), F.array(v))))
    return F.transform(listed, lambda e: F.when(F.try_variant_get(e, "$", "map<string,variant>").isNotNull(), e))
