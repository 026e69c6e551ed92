"""The known account that was probably meant by an unknown number.

Two texts that one edit turns into each other share a text with at most one
character left out.  So every number is looked up by itself and by all its
shortened forms, which is a join on equal texts; only what it finds is compared
letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACC = "account_no"


def _shortened(text: str) -> Column:
    """The text and all forms of it with one character left out."""
    c = F.col(text)
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                          lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)))
    return F.explode(F.array_distinct(F.concat(F.array(c), without))).alias("form")


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether inserting, removing or replacing one character, or swapping two neighbours, turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (a != b) & swapped)


def suggest_accounts(numbers: DataFrame, known: DataFrame) -> DataFrame:
    """Each number of ``numbers(account_no)`` that is not in ``known(account_no)``, with the accounts it may stand for.

    ``headers`` counts its rows.  Accounts that differ only in blanks come
    first (``edits`` 0), then those one edit away (``edits`` 1); without
    either, ``suggestions`` is empty.  Null numbers stand for nothing and are left out.
    """
    plain = F.replace(F.col(ACC), F.lit(" "), F.lit("")).alias("plain")
    unknown = (numbers.where(F.col(ACC).isNotNull()).groupBy(ACC).agg(F.count(F.lit(1)).alias("headers"))
               .join(known.select(ACC), ACC, "left_anti"))
    wanted, index = unknown.select(ACC, plain), known.select(F.col(ACC).alias("known"), plain.alias("known_plain")).distinct()
    near = (wanted.select(ACC, "plain", _shortened("plain"))
            .join(index.select("known", "known_plain", _shortened("known_plain")), "form")
            .select(ACC, "known", F.when(F.col("plain") == F.col("known_plain"), 0)
                    .when(one_edit_apart(F.col("plain"), F.col("known_plain")), 1).alias("edits"))
            .where("edits is not null"))
    at = lambda edits: F.collect_set(F.when(F.col("edits") == edits, F.col("known")))
    found = near.groupBy(ACC).agg(F.min("edits").alias("edits"), at(0).alias("same"), at(1).alias("close"))
    return unknown.join(found, ACC, "left").select(
        ACC, "headers", "edits", F.array_sort(F.when(F.col("edits") == 0, F.col("same")).when(F.col("edits") == 1, F.col("close"))
                                              .otherwise(F.array().cast("array<string>"))).alias("suggestions"))
