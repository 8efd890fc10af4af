"""Common Log Format parsing, as column expressions.

A line is valid when its start matches

    host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD endpoint PROTOCOL" status size

with anything allowed after the size. ``Mon`` is one of Jan..Dec exactly, the fields must
form a real date-time, and the size is ``-`` (meaning 0) or an integer within 64 bits. The
zone offset is matched and ignored: ``ts`` is the wall-clock time as written, a
``TIMESTAMP_NTZ``. Invalid lines keep their ``line_id`` and get null fields, so the valid
rows and the rejects together are exactly the input.

Each line is matched once in the JVM: ``regexp_replace`` rewrites it into its groups
joined by tabs (groups never contain whitespace), which a single ``split`` takes apart.
Pulling each field with its own ``regexp_extract`` would run the pattern once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_long
from quarry.operators.rows import project_once

# Month abbreviations of the log's time stamps, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The Common Log Format. A protocol needs white space before it, so endpoint and protocol cannot trade characters and a
# broken line is rejected in time linear in its length.
LOG_PATTERN = r"""(?x) ^
    (\S+) \x20 (\S+) \x20 (\S+) \x20                                              # host, client and user
    \[ (\d\d) / (\S{3}) / (\d{4}) : (\d\d) : (\d\d) : (\d\d) \s [-+] \d{4} \] \x20  # day, month, year, time, zone
    " (\S+) \x20 (\S+) (?: \s+ (\S+) )? \s* " \x20                                # method, endpoint, protocol
    (\d{3}) \x20 (\S+)                                                          # status and size
"""
_GROUPS = 14

PARSED_COLUMNS = ["line_id", "is_valid", "host", "client_id", "user_id", "ts", "method", "endpoint",
                  "protocol", "status", "size"]


def _fields(line: Column, rewritten: Column) -> list[Column]:
    """``is_valid`` and the typed fields, from a line and its rewrite into tab-joined groups.

    The rewrite leaves a line unchanged exactly when the grammar does not match it (a match
    always turns spaces into tabs), so matching needs no second regular expression.
    """
    matched = F.coalesce(rewritten != line, F.lit(False))
    parts = F.split(rewritten, "\t", _GROUPS)

    def part(i: int) -> Column:
        return F.get(parts, i)

    def number(i: int) -> Column:
        # Non-matching lines leave arbitrary text here; try_cast keeps them from raising.
        return part(i).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(4)).cast("int")
    second = number(8)
    ts = F.try_make_timestamp_ntz(
        number(5), month, number(3), number(6), number(7), F.when(second < 60, second))
    size_text = part(13)
    size = F.when(size_text == "-", F.lit(0).cast("bigint")).otherwise(strict_long(size_text))
    valid = matched & F.coalesce((month > 0) & ts.isNotNull() & size.isNotNull(), F.lit(False))
    fields = {
        "host": part(0), "client_id": part(1), "user_id": part(2), "ts": ts, "method": part(9),
        "endpoint": part(10), "protocol": part(11), "status": number(12), "size": size,
    }
    return [valid.alias("is_valid"), *[F.when(valid, value).alias(name) for name, value in fields.items()]]


def _rewrite(line: Column) -> Column:
    return F.regexp_replace(line, f"(?s){LOG_PATTERN}.*", "\t".join(f"${i}" for i in range(1, _GROUPS + 1)))


def parse_access_log(lines: DataFrame, id_col: str = "line_id", line_col: str = "line",
                     keep_line: bool = False) -> DataFrame:
    """One row per input line: ``line_id``, ``is_valid`` and the typed request fields.

    The grammar runs once per line and the fields are built in code-generated projections
    (sharing the split of the rewritten line); the parsed struct is then unpacked by a
    one-row generator. Filters on ``is_valid`` or on a field therefore apply to the parsed
    values: Catalyst cannot push them below the generator, where they would evaluate the
    grammar again for every condition and column.
    """
    keep = ["line"] if keep_line else []
    rewritten = lines.select(F.col(id_col).alias("line_id"), F.col(line_col).alias("line"),
                             _rewrite(F.col(line_col)).alias("_rewritten"))
    return project_once(rewritten, ["line_id", *keep], _fields(F.col("line"), F.col("_rewritten")))


def split_valid_rejects(lines: DataFrame, id_col: str = "line_id", line_col: str = "line"):
    """The parsed valid rows and the raw rejected lines, as two DataFrames over one parse."""
    flagged = parse_access_log(lines, id_col, line_col, keep_line=True)
    valid = flagged.where(F.col("is_valid")).drop("line")
    rejects = flagged.where(~F.col("is_valid")).select("line_id", "line")
    return valid, rejects
