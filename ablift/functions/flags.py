"""Parse the single-quoted, JSON-like user payload into experiment flags.

The export writes user properties as Python-ish text such as
``{'$exp_checkout': '1', 'country': 'US'}``.  Every ``'`` becomes ``"`` and
the text is read as a JSON object into ``map<string, variant>``, which keeps
the source order of keys and the JSON type of every value.  Keys lose all
leading and trailing ``$``; a value becomes

* true  when it converts to a non-zero integer,
* false when it converts to zero,
* null  otherwise.

JSON numbers convert by truncation toward zero, booleans as 1 and 0, and
strings only when they hold an optional sign and decimal digits, optionally
surrounded by white space.  When keys coincide after stripping (or repeat),
the later one in the text wins.  Text that is not one JSON object gives a
null map, so a broken payload never aborts a load.

Most payloads are plain: strings without escapes, short numbers, true, false and
null, written as Python prints them.  Those are read a batch at a time, see
:mod:`ablift.functions.entries`.  Patterns read plain payloads that are spaced otherwise or
hold a comma and a space in a text; every other payload goes to the JSON reader, at many times the cost.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.functions import entries as plain_entries

STRICT = {"allowNonNumericNumbers": "false"}
END = "end of payload"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

QUOTE = "['\"]"
# Control characters are listed one by one, since a class of single characters is matched faster than one with a range.
PLAIN_TEXT = QUOTE + "[^'\"\\\\" + "".join(rf"\x{c:02x}" for c in range(32)) + "]*+" + QUOTE
PLAIN_NUMBER = r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,15}+)?+"
PLAIN_ENTRY = f"{PLAIN_TEXT}: ?+(?:{PLAIN_TEXT}|{PLAIN_NUMBER}|true|false|null)"
PLAIN_PAYLOAD = rf"\A\{{{PLAIN_ENTRY}(?:, ?+{PLAIN_ENTRY})*+\}}\z"


def json_text(payload: Column) -> Column:
    """The payload with single quotes turned into double quotes."""
    return F.replace(payload, F.lit("'"), F.lit('"'))


def _worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def whole_value(payload: Column, kind: str) -> Column:
    """The payload read as one JSON value of this type, null if it is anything else.

    The reader stops at the end of the first value and ignores what follows.  So the text is
    read as the first of two entries of a list, which both must be there.
    """
    entries = F.from_json(F.concat(F.lit("["), json_text(payload), F.lit(f',{{"{END}":0}}]')), f"array<{kind}>", STRICT)

    def first(entries: Column) -> Column:
        last = F.get(entries, F.lit(1)).cast("map<string,variant>") if kind == "variant" else F.get(entries, F.lit(1))
        return F.when((F.size(entries) == 2) & F.map_contains_key(last, END), F.get(entries, F.lit(0)))

    return _worked_out_once(entries, first)


def parsed_payload(payload: Column) -> Column:
    """``map<string, variant>`` of the payload, null when it is no JSON object."""
    return whole_value(payload, "map<string,variant>")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let nested objects repeat a key, which loses the whole payload otherwise; a setting of the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def flag_value(value: Column) -> Column:
    """True / false / null for one variant payload value."""
    text = F.try_variant_get(value, "$", "string")
    as_double = F.try_variant_get(value, "$", "double")
    as_decimal = F.try_variant_get(value, "$", "decimal(38,18)")
    finite = ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    numeric_flag = F.when(
        finite, F.coalesce(F.abs(as_decimal) >= F.lit(1), F.abs(as_double) >= F.lit(1))
    )
    return _worked_out_once(F.schema_of_variant(value), lambda kind: (
        F.when(kind == "STRING", F.when(text.rlike(INTEGER_TEXT), text.rlike("[1-9]")))
        .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL"), numeric_flag)
    ))


def _later_key_wins(entries: Column) -> Column:
    """A map of entries in source order; each replaces an earlier one with the same key."""
    empty = F.create_map().cast("map<string,boolean>")
    return F.aggregate(
        entries, empty,
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["key"]), F.create_map(e["key"], e["value"])
        ),
    )


def is_plain(payload: Column) -> Column:
    """Whether the payload is a JSON object of plain entries only, which needs no JSON reader."""
    return payload.rlike(PLAIN_PAYLOAD)


def _plain_flags(payload: Column, prefix: str) -> Column:
    """Flags of a plain payload, found in one pass.

    The pattern takes the text from a key's name to the end of its value's sign and digits, true or false;
    for values that are no flag it takes the name only.
    """
    name = rf"{prefix}(?:[^'\"$]++|\$++(?!{QUOTE}))*+"
    integer_text = rf"{QUOTE} *+[+-]?+(?=[0-9]++ *+{QUOTE})"
    value = rf"\$*+{QUOTE}: ?+(?:{integer_text})?+-?+(?:true|false|[0-9]++)"
    rest = rf"(?:\$*+{QUOTE}: ?+(?:{QUOTE}[^'\"]*+{QUOTE}|null)|(?:\.[0-9]++)?+ *+{QUOTE}?+)"
    entries = F.regexp_extract_all(payload, F.lit(rf"{QUOTE}\$*+({name}(?:{value}|(?=\$*+{QUOTE}:))){rest}"), F.lit(1))

    def key(entry: Column) -> Column:
        return F.rtrim(F.substring_index(F.substring_index(entry, "'", 1), '"', 1), F.lit("$"))

    def flag(entry: Column) -> Column:
        is_set = entry.endswith("true") | F.right(F.rtrim(entry, F.lit("0")), F.lit(1)).between("1", "9")
        return F.when(entry.contains("'") | entry.contains('"'), is_set)

    def as_map(found: Column) -> Column:
        flags = F.transform(found, flag)
        return _worked_out_once(F.transform(found, key), lambda names: F.when(
            F.size(F.array_distinct(names)) == F.size(names), F.map_from_arrays(names, flags)).otherwise(
            _later_key_wins(F.zip_with(names, flags, lambda k, v: F.struct(k.alias("key"), v.alias("value"))))))

    return _worked_out_once(entries, as_map)


def flags_column(payload: Column, prefix: str = "") -> Column:
    """``map<string, boolean>`` parsed from a payload column (null when invalid).

    Only keys that start with ``prefix``, once stripped, are kept; the values of others are
    not looked at.
    """
    read = reader_flags(payload, prefix)
    if not re.fullmatch(r"[A-Za-z0-9_]*", prefix):
        return read
    return F.coalesce(plain_entries.plain_flags(payload, prefix), F.when(is_plain(payload), _plain_flags(payload, prefix)).otherwise(read))


def reader_flags(payload: Column, prefix: str) -> Column:
    """Flags found by the JSON reader.  Only payloads that repeat a key take the fold in which the later one wins."""
    entries = F.transform(
        F.map_entries(parsed_payload(payload)),
        lambda e: F.struct(F.btrim(e["key"], F.lit("$")).alias("key"), e["value"].alias("value")),
    )
    if prefix:
        entries = F.filter(entries, lambda e: e["key"].startswith(prefix))
    flags = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), flag_value(e["value"]).alias("value")))
    return _worked_out_once(flags, lambda found: F.when(
        F.size(F.array_distinct(found["key"])) == F.size(found), F.map_from_entries(found)).otherwise(_later_key_wins(found)))


def with_flags(df: DataFrame, payload_col: str = "ampl_user_data", out_col: str = "flags", prefix: str = "") -> DataFrame:
    """Add ``out_col`` (``map<string, boolean>``) parsed from ``payload_col``; see :func:`flags_column`."""
    allow_repeated_keys(df.sparkSession)
    return df.withColumn(out_col, flags_column(F.col(payload_col), prefix))


def experiment_flags(flags: Column, prefix: str = "exp") -> Column:
    """Entries whose key starts with ``prefix`` (case-sensitive) and whose value is set."""
    return F.map_filter(flags, lambda k, v: k.startswith(prefix) & v.isNotNull())


def payload_problem(payload: Column) -> Column:
    """Why a payload cannot be parsed, or null when it is one JSON object.

    ``null`` for a null payload, ``empty`` for blank text, ``not_object`` for
    valid JSON that is not an object, ``not_json`` for anything else.
    """
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(is_plain(payload), F.lit(None).cast("string"))
        .when(payload.rlike(r"^\s*$"), F.lit("empty"))
        .when(parsed_payload(payload).isNotNull(), F.lit(None).cast("string"))
        .when(whole_value(payload, "variant").isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
