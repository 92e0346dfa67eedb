"""Column expressions shared by the operators.

All of these build JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# A decimal number with white space around it; Spark's own cast also takes '5d' and '5f'.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMBER_WORDS = ("nan", "infinity", "+infinity", "-infinity", "inf", "+inf", "-inf")


def entry_value(entries: Column | str, key: str) -> Column:
    """Value of the first ``{key, value}`` entry with the given key, else null."""
    arr = F.col(entries) if isinstance(entries, str) else entries
    return F.get(F.filter(arr, lambda e: e["key"] == F.lit(key)), 0)["value"]


def has_entry(entries: Column | str, key: str) -> Column:
    arr = F.col(entries) if isinstance(entries, str) else entries
    return F.exists(arr, lambda e: e["key"] == F.lit(key))


def is_usable_number(c: Column) -> Column:
    """Not null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: Column) -> Column:
    return is_usable_number(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def decimal_text_to_double(text: Column) -> Column:
    """Text holding a decimal number (white space around allowed) as a double.

    'NaN', 'Infinity' and '-Infinity' are read as the IEEE values; anything
    else that is not a number gives null.
    """
    number = F.regexp_like(text, F.lit(DECIMAL_TEXT)) | F.lower(F.trim(text)).isin(*NUMBER_WORDS)
    return F.when(number, F.trim(F.regexp_replace(text, r"^\s+|\s+$", "")).try_cast("double"))


def json_value(text: Column) -> Column:
    """The text as VARIANT if it is one JSON value and nothing else, else null.

    Spark's parser stops after the first value.  Inside a list and inside an
    object, what follows that value makes the text invalid in at least one
    of the two.  Repeated keys are valid JSON; the last one counts, which is a session setting.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_list, "$[0]", "variant"))


def version_number(version: Column | str) -> Column:
    """Version text compared as an integer ("10" after "9")."""
    v = F.col(version) if isinstance(version, str) else version
    return F.trim(v).try_cast("decimal(38,0)")


def normal_quantile_sql(p: str) -> str:
    """SQL text for the standard normal quantile of ``p`` (0 < p < 1).

    Wichura's algorithm AS 241 (PPND16), accurate to about 1e-16.  The text
    is plain SQL arithmetic so Spark and DuckDB evaluate the same formula.
    """
    def lit(x: float) -> str:
        # Exponent notation makes both engines read a DOUBLE, not a DECIMAL.
        return "%.17e" % x

    q = f"(({p}) - {lit(0.5)})"
    # Central region, |q| <= 0.425.
    a = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
         13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
         33430.575583588128105, 2509.0809287301226727]
    b = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
         21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
         5226.495278852545925]
    # Intermediate tail, r <= 5.
    c = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
         3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
         0.0227238449892691845833, 7.7454501427834140764e-4]
    d = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
         0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
         1.05075007164441684324e-9]
    # Far tail, r > 5.
    e = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
         0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
         2.71155556874348757815e-5, 2.01033439929228813265e-7]
    f = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
         7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
         2.04426310338993978564e-15]

    def poly(coef: list[float], x: str) -> str:
        text = lit(coef[-1])
        for k in reversed(coef[:-1]):
            text = f"({text} * {x} + {lit(k)})"
        return text

    r_central = f"({lit(0.180625)} - {q} * {q})"
    central = f"({q} * {poly(a, r_central)} / {poly(b, r_central)})"
    r_tail = f"sqrt(-ln(least(({p}), {lit(1.0)} - ({p}))))"
    mid = f"({poly(c, f'({r_tail} - {lit(1.6)})')} / {poly(d, f'({r_tail} - {lit(1.6)})')})"
    far = f"({poly(e, f'({r_tail} - {lit(5.0)})')} / {poly(f, f'({r_tail} - {lit(5.0)})')})"
    tail_abs = f"(CASE WHEN {r_tail} <= {lit(5.0)} THEN {mid} ELSE {far} END)"
    tail = f"(CASE WHEN {q} < 0 THEN -{tail_abs} ELSE {tail_abs} END)"
    return f"(CASE WHEN abs({q}) <= {lit(0.425)} THEN {central} ELSE {tail} END)"
