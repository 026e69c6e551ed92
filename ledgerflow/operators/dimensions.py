"""Dimension feeds: entities, the account-to-entity map and accepted currencies.

Each loader keeps only complete and unambiguous rows: exact repeats count
once, and a key that carries two different rows is dropped whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form
from ledgerflow.schemas import ENTITY_COLUMNS


def _unambiguous(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key whose rows are all equal (exact repeats allowed).

    A single aggregation: the smallest and the largest row of a key are equal
    exactly when the key has one distinct row.
    """
    row = F.struct(*[F.col(c) for c in values])
    return (rows.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, *[F.col(f"_lo.{c}").alias(c) for c in values]))


def load_entities(entities: DataFrame) -> DataFrame:
    """Entities with one distinct row per ``entity_id`` and no NULL field."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ENTITY_COLUMNS])
    return _unambiguous(entities, "entity_id", ENTITY_COLUMNS[1:]).where(complete)


def load_currencies(currencies: DataFrame) -> DataFrame:
    """Accepted codes: trimmed, upper-cased, de-duplicated, empty ones dropped."""
    code = F.upper(F.trim("code"))
    return currencies.select(code.alias("code")).where(F.col("code").isNotNull() & (F.col("code") != "")).distinct()


def load_accounts(accounts: DataFrame, loaded_entities: DataFrame) -> DataFrame:
    """Accounts (key form) owned by exactly one entity of ``loaded_entities``.

    ``loaded_entities`` is the output of ``load_entities``.
    """
    rows = accounts.select(key_form("account_no").alias("account_no"), "entity_id")
    return (_unambiguous(rows, "account_no", ["entity_id"])
            .join(loaded_entities.select("entity_id"), "entity_id", "left_semi")
            .select("account_no", "entity_id"))


def entity_rejections(entities: DataFrame) -> DataFrame:
    """Why raw entity rows are not loaded: ``key_conflict`` or ``incomplete``."""
    rows = entities.select(*ENTITY_COLUMNS).distinct()
    variants = rows.groupBy("entity_id").agg(F.count("*").alias("variants"))
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ENTITY_COLUMNS])
    return (rows.join(variants, "entity_id")
            .select("entity_id",
                    F.when(F.col("variants") > 1, "key_conflict").when(incomplete, "incomplete").alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def account_rejections(accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Why raw account rows are not loaded: ``key_conflict`` or ``dangling_entity``."""
    rows = accounts.select(key_form("account_no").alias("account_no"), "entity_id").distinct()
    variants = rows.groupBy("account_no").agg(F.count("*").alias("variants"))
    known = load_entities(entities).select("entity_id", F.lit(True).alias("_known"))
    return (rows.join(variants, "account_no").join(known, "entity_id", "left")
            .select("account_no", "entity_id",
                    F.when(F.col("variants") > 1, "key_conflict")
                    .when(F.col("_known").isNull(), "dangling_entity").alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())
