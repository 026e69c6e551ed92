"""Line rows with the wrong number of fields, and the tab that is likely missing or too many.

A row one field short or long is aligned with the declared columns.  For every
place where a tab could go in or out, the fields before it keep their columns
and those behind it move by one.  Whether a field is valid where it stands, one
column later or one earlier is found once per field; only where all others
align is the field at that place cut or joined.  Several repairs may be valid,
as in ``-120.50879.50``; then the balance of the line before decides, if it can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form, parse_amount, parse_date, parse_line_no
from ledgerflow.operators.typing import type_lines
from ledgerflow.schemas import LINE_COLUMNS, LINE_WIDTHS, MONEY
from ledgerflow.session import materialize

DLV, STMT = "delivery_id", "statement_no"
WANTED = len(LINE_COLUMNS)
PLACE = ["candidates", "row", DLV, "raw", "found"]


def valid_field(column: str, text: Column) -> Column:
    """Whether a text is within the column's width and can become its typed value."""
    amount = lambda c: parse_amount(c).isNotNull() & ~c.rlike("^-?0[0-9]")  # 0879.50 is the end of another number
    readable = {STMT: lambda c: key_form(c) != "", "line_no": lambda c: parse_line_no(c).isNotNull(),
                "op_date": lambda c: parse_date(c).isNotNull(), "amount": amount, "balance_after": amount}
    fits = F.length(text) <= LINE_WIDTHS[column]
    return F.coalesce(fits & readable[column](text) if column in readable else fits, F.lit(False))


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _candidates(field: str, here: str, later: str, earlier: str) -> Column:
    """Every way to get valid fields by one tab; the last three arrays say which fields are valid where."""
    f, none = lambda i: F.get(F.col(field), F.lit(i)), F.array().cast("array<array<string>>")
    valid = lambda flags, places: _all([F.get(F.col(flags), F.lit(i)) for i in places])
    part = lambda start, size: F.slice(field, start + 1, size)

    def cut(i: int) -> Column:
        ends = F.filter(F.sequence(F.lit(0), F.length(f(i))), lambda n: valid_field(LINE_COLUMNS[i], F.substr(f(i), F.lit(1), n))
                        & valid_field(LINE_COLUMNS[i + 1], F.substr(f(i), n + 1)))
        return F.when(valid(here, range(i)) & valid(later, range(i + 1, WANTED - 1)), F.transform(ends, lambda n: F.concat(
            part(0, i), F.array(F.substr(f(i), F.lit(1), n), F.substr(f(i), n + 1)), part(i + 1, WANTED))))

    def joined(i: int) -> Column:
        both = F.concat(f(i), f(i + 1))
        return F.when(valid(here, range(i)) & valid(earlier, range(i + 2, WANTED + 1)) & valid_field(LINE_COLUMNS[i], both),
                      F.array(F.concat(part(0, i), F.array(both), part(i + 2, WANTED))))

    ways = lambda options: F.array_distinct(F.flatten(F.array(*[F.coalesce(o, none) for o in options])))
    return (F.when(F.col("found") == WANTED - 1, ways([cut(i) for i in range(WANTED - 1)]))
            .when(F.col("found") == WANTED + 1, ways([joined(i) for i in range(WANTED)])).otherwise(none))


def repairs(unreadable: DataFrame, readable: DataFrame) -> DataFrame:
    """Each row of ``unreadable(delivery_id, raw)`` with its number of fields and of valid repairs.

    ``readable`` are the raw lines that could be split.  ``fields`` holds the
    repaired row if exactly one repair remains.  Repeated rows stay.
    """
    fields = unreadable.select(DLV, "raw", F.split("raw", "\t", -1).alias("f"))
    at = lambda i: F.get("f", F.lit(i))
    flags = lambda move: F.array(*[valid_field(LINE_COLUMNS[i + move], at(i)) if 0 <= i + move < WANTED else F.lit(False)
                                   for i in range(WANTED + 1)])
    aligned = fields.select(DLV, "raw", "f", F.size("f").alias("found"), flags(0).alias("here"), flags(1).alias("later"),
                            flags(-1).alias("earlier"))
    rows = materialize(aligned.select(F.monotonically_increasing_id().alias("row"), DLV, "raw", "found",
                                      _candidates("f", "here", "later", "earlier").alias("candidates")))
    several = rows.where(F.size("candidates") > 1).select("row", DLV, "raw", "found", F.explode("candidates").alias("fields"))
    value = lambda name: F.col("fields")[LINE_COLUMNS.index(name)]
    before = [F.col(DLV), key_form(value(STMT)), parse_line_no(value("line_no")) - 1,
              (parse_amount(value("balance_after")) - parse_amount(value("amount"))).try_cast(MONEY)]
    keys = ["_delivery", "_statement", "_line", "_balance"]
    known = type_lines(readable).select(DLV, STMT, "line_no", "balance_after").distinct().toDF(*keys).withColumn("fits", F.lit(True))
    tried = several.select("row", DLV, "raw", "found", "fields", *[c.alias(k) for c, k in zip(before, keys, strict=True)]).join(
        known, keys, "left")
    # at most a few hundred repairs a row, as the widths bound the fields
    kept = tried.groupBy("row").agg(
        F.first(DLV).alias(DLV), F.first("raw").alias("raw"), F.first("found").alias("found"),
        F.collect_list("fields").alias("every"), F.collect_list(F.when(F.col("fits"), F.col("fields"))).alias("fitting"))
    decided = kept.withColumn("candidates", F.when(F.size("fitting") > 0, F.col("fitting")).otherwise(F.col("every")))
    return rows.where(F.size("candidates") <= 1).select(PLACE).unionByName(decided.select(PLACE)).select(
        DLV, "raw", "found", F.size("candidates").alias("repairs"),
        F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("fields"))
